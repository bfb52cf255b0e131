"""Shards, web archives and nearest neighbours against direct computation."""

from __future__ import annotations

import numpy as np
import pyarrow.fs
from pyspark.sql import functions as F

from tests.llm.texts import documents
from vacancy_analytics.llm import nearest, sharding, web_archive
from vacancy_analytics.sources.scratch import Scratch


def test_shards_are_level_and_keep_equal_texts_together(spark):
    texts = [f"text {i % 900} " * (1 + i % 7) for i in range(2000)] + ["copy"] * 400
    rows = sharding.shard_by_bytes(documents(spark, texts), shards=4).collect()
    loads, places, slots = [0] * 4, {}, {}
    for r in rows:
        loads[r.shard] += r.size
        places.setdefault(r.text, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and max(loads) <= 1.02 * sum(loads) / 4
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_text_larger_than_a_shard_is_divided_and_odd_rows_stay(spark):
    rows = sharding.shard_by_bytes(documents(spark, ["same"] * 3000), shards=4).groupBy("shard").count().collect()
    assert len(rows) == 4 and max(r["count"] for r in rows) < 800
    docs = documents(spark)
    assert sharding.shard_by_bytes(docs).count() == docs.count() and sharding.shard_by_bytes(docs.limit(0)).count() == 0


def test_a_few_large_copies_are_placed_one_by_one(spark):
    texts = ["large" * 1000] * 3 + [f"{i:04d}" + "x" * 28 for i in range(397)]
    loads = {r.shard: r.size for r in sharding.shard_by_bytes(documents(spark, texts), shards=4).groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    assert len(loads) == 4 and max(loads.values()) <= 1.02 * sum(loads.values()) / 4


def test_copies_without_an_id_are_divided(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"))
    rows = sharding.shard_by_bytes(docs, shards=4).collect()
    counts = [sorted(r.slot for r in rows if r.shard == i) for i in range(4)]
    assert all(len(c) < 1100 and c == list(range(len(c))) for c in counts) and len(rows) == 4000


def test_splitters_stand_where_sorted_sizes_put_them(spark):
    rng = np.random.default_rng(1)
    keys, sizes = rng.integers(0, 1 << 63, 3000), rng.integers(1, 500, 3000)
    keys[:400] = keys[0] + np.arange(400)  # close together, found only in the last rounds
    cuts = [0.1 * sizes.sum(), 0.5 * sizes.sum(), 0.9 * sizes.sum()]
    table = spark.createDataFrame([(int(k), int(s)) for k, s in zip(keys, sizes)], "key long, size long")
    for cut, splitter in zip(cuts, sharding.find_splitters(table, cuts, slack=500.0)):
        assert abs(sizes[keys < splitter].sum() - cut) <= 500


def test_archives_give_pages_back_and_store_payloads_once(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "a\r\n\r\nb", "x" * 3_000_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://made.up/a b\n{i}" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, path string")
    scratch = Scratch(spark, "test-archive")
    folder = scratch.path("bundles")
    index = web_archive.write_archives(pages, folder, scratch, "2027-01-01T00:00:00Z")
    rows = {r.page_id: r for r in web_archive.read_archives(index, folder).collect()}
    for i, text in enumerate(html):
        payload, first = (text or "").encode(), next(k for k, h in enumerate(html) if (h or "") == (text or ""))
        assert rows[i].payload_digest == web_archive.payload_digest(payload) and rows[i].payload_bytes == len(payload)
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert bytes(rows[i].payload) == (payload if first == i else b"")
    store = pyarrow.fs.LocalFileSystem()
    for r in index.collect():
        head, _ = web_archive.read_page(store, r.path, r.frame, r.offset, r.length)
        assert head["WARC-Record-ID"] == f"<urn:page:{r.page_id}>"
    assert web_archive.archive_report(pages.limit(0), "2027-01-01T00:00:00Z").count() == 0


def test_neighbours_reach_the_recall_with_exact_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 24)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [None] * 24), (980, [float("inf")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for q, got in found.items():
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(scores, 9))) if i != q][:10]
        hits += len(set(best) & {i for i, _ in got.values()})
        assert sorted(got) == list(range(1, 11)) and all(abs(scores[i] - s) < 1e-9 for i, s in got.values())
    assert hits / (10 * len(found)) >= 0.9
    assert nearest.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_queries_with_few_candidates_get_all_of_them(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=24).tolist()) for i in range(15)] + [(20 + i, rng.normal(size=6).tolist()) for i in range(3)]
    vectors += [vectors[3], (40, [1.0, 2.0])]  # a repeated row, and a vector without any other of its length
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(table, F.col("vec_id") % 5 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    by_id = dict(vectors)
    for query in (0, 5, 10, 20):
        others = [i for i, v in by_id.items() if i != query and len(v) == len(by_id[query])]
        assert found.pop(query) == sorted(others, key=lambda i: -np.dot(by_id[i], by_id[query]))
    assert not found
