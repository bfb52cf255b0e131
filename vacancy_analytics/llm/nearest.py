"""Nearest neighbours by inner product with cross-polytope hashing.

Vectors are scaled by the longest one and given one more coordinate that makes
their length one, so the largest inner product belongs to the smallest angle.  Each
table turns them by its own pseudo-rotation (three rounds of random signs and a fast
Hadamard transform) and files them under the axis, with its sign, that they lie
closest to.  A query looks into the buckets of the axes it lies closest to, in
every table, and the vectors found there are ranked by their exact inner product.

How many buckets a query opens is measured, not guessed: for a bounded sample of
queries the true neighbours are searched among all vectors, and the queries open as
many buckets as those needed to reach the wanted recall.  Queries whose buckets hold
fewer than k vectors are compared with all vectors.

Equal vectors are filed once, with as many of their smallest ids as can appear in a
result.  Buckets and their queries are cut into blocks of bounded size, so that a
full bucket is shared by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.llm.folds import sampled
from vacancy_analytics.sources.scratch import Scratch

TABLES = 8
RECALL = 0.95
SAMPLE = 200
_BLOCK = 4096
_BLOCK_QUERIES = 1024


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """Turn unit vectors (padded to a power of two) by the pseudo-rotation of a table."""
    size = 1 << (rows.shape[1] - 1).bit_length()
    turned = np.zeros((len(rows), size))
    turned[:, : rows.shape[1]] = rows
    for signs in np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size)):
        turned *= signs
        half = 1
        while half < size:
            pairs = turned.reshape(len(rows), -1, 2, half)
            turned = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
            half *= 2
        turned /= math.sqrt(size)
    return turned


def axis_order(rows: np.ndarray, table: int) -> np.ndarray:
    """Buckets of a table from the nearest axis to the farthest: axis i is 2i, its opposite 2i + 1."""
    turned = rotate(rows, table)
    both = np.stack([turned, -turned], axis=2).reshape(len(rows), -1)
    return np.argsort(-both, axis=1, kind="stable")


def lifted(rows: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors of length one whose angles follow the inner products."""
    norms = np.linalg.norm(rows, axis=1)
    scale = norms if query else np.full(len(rows), longest)
    rest = np.zeros(len(rows)) if query else np.sqrt(np.maximum(0, 1 - (norms / longest) ** 2))
    return np.column_stack([rows / scale[:, None], rest])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _buckets(vectors: DataFrame, longest: float, probes: int, query: bool) -> DataFrame:
    """``vectors`` with an array column bucket (table * 2^16 + bucket): the nearest ``probes`` of each table."""

    @F.arrow_udf("array<int>")
    def assign(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy()
        found: list = [None] * len(column)
        for size in np.unique(lengths):
            own = np.flatnonzero(lengths == size)
            rows = lifted(_matrix(column.take(pa.array(own))), longest, query)
            codes = np.concatenate([(t << 16) + axis_order(rows, t)[:, :probes] for t in range(TABLES)], axis=1)
            for i, code in zip(own, codes.astype(np.int32)):
                found[i] = code
        return pa.array(found, pa.list_(pa.int32()))

    return vectors.withColumn("bucket", assign("vector"))


def _best(scores: np.ndarray, ids: list[list[int]], own: int, k: int) -> list[tuple[float, int]]:
    """The k best (score, id) of a query among classes of equal vectors, without the query itself."""
    keep = min(len(scores), k + 1)
    edge = np.partition(scores, len(scores) - keep)[len(scores) - keep]
    pairs = [(-scores[c], i) for c in np.flatnonzero(scores >= edge) for i in ids[c] if i != own]
    return [(-s, i) for s, i in sorted(pairs)[:k]]


def _search(k: int):
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        asks = pc.is_null(rows["ids"])
        queries, filed = rows.filter(asks), rows.filter(pc.invert(asks))
        result = ([], [], [])
        if len(queries) and len(filed):
            scores = _matrix(queries["vector"].combine_chunks()) @ _matrix(filed["vector"].combine_chunks()).T
            ids = filed["ids"].to_pylist()
            for own, row in zip(queries["id"].to_pylist(), scores):
                best = _best(row, ids, own, k)
                result[0].append(own)
                result[1].append([i for _, i in best])
                result[2].append([s for s, _ in best])
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, t) for c, t in zip(result, types)], names=["query_id", "ids", "scores"])

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct results per query of (query_id, ids, scores), with their rank."""
    pairs = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    pairs = pairs.groupBy("query_id", F.col("hit.ids").alias("vec_id")).agg(F.max("hit.scores").alias("score"))
    ranked = pairs.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def needed_probes(classes: DataFrame, queries: DataFrame, longest: float, k: int, recall: float) -> int:
    """Buckets per table that a query must open to find ``recall`` of its true neighbours.

    The neighbours of about ``SAMPLE`` queries are searched among all vectors, and
    for each the earliest bucket that holds it is looked up.
    """
    share = min(1.0, SAMPLE / max(1, queries.count()))
    asked = {r["id"]: np.array(r["vector"], dtype=np.float64) for r in queries.where(sampled(F.col("id"), share)).limit(4 * SAMPLE).collect()}
    if not asked:
        return 1
    names = list(asked)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == size)))
                matrix, own = _matrix(rows.column("vector")), rows.column("ids").to_pylist()
                for name in names:
                    if len(asked[name]) == size:
                        best = _best(matrix @ asked[name], own, name, k)
                        found = [[name], [[i for _, i in best]], [[s for s, _ in best]]]
                        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, types)], ["query_id", "ids", "scores"])

    found = classes.select("ids", "vector").mapInArrow(exact, "query_id long, ids array<long>, scores array<double>")
    near = F.broadcast(_top(found, k))  # at most k rows per sampled query
    filed = classes.select(F.explode("ids").alias("vec_id"), "bucket").join(near, "vec_id").select("query_id", "bucket").collect()
    first = []
    places = {name: [np.argsort(axis_order(lifted(asked[name][None], longest, True), t)[0]) for t in range(TABLES)] for name in names}
    for row in filed:
        first.append(min(places[row["query_id"]][code >> 16][code & 0xFFFF] for code in row["bucket"]) + 1)
    return int(np.quantile(first, recall, method="higher")) if first else 1


def _compare(filed: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """The k best of ``filed`` (id, ids, vector, bucket) for each of ``asking`` among those that share a bucket.

    Buckets are cut into blocks of bounded size on both sides, which separate tasks compare.
    """
    key = ["bucket", "size"]
    filed = filed.select("id", "ids", "vector", F.explode("bucket").alias("bucket"), F.size("vector").alias("size"))
    asking = asking.select("id", F.lit(None).cast("array<long>").alias("ids"), "vector", F.explode("bucket").alias("bucket"), F.size("vector").alias("size"))
    blocks = filed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("rows")).join(
        asking.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / _BLOCK_QUERIES).cast("int").alias("columns")), key
    )
    blocks = F.broadcast(blocks)  # one row per bucket; their number is fixed by the tables and the vectors' length

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(blocks, key).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    rows = dealt(filed, "rows", "columns").unionByName(dealt(asking, "columns", "rows"))
    found = rows.groupBy("bucket", "size", "rows", "columns").applyInArrow(_search(k), "query_id long, ids array<long>, scores array<double>")
    return _top(found, k)


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k rows with the largest inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its rows.  Rows
    without an id or whose vector is NULL, zero, or has a NULL or non-finite component take no
    part, and vectors are compared with others of their length only.  Ties go to the
    smaller vec_id.  A query with fewer than k candidates gets all of them.
    """
    scratch = Scratch(vectors.sparkSession, "nearest")
    sound = F.expr("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    usable = vectors.where(sound).select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x + 0.0).alias("vector"), is_query.alias("asks"))
    queries = scratch.store(usable.where("asks").select("id", "vector").dropDuplicates(["id", "vector"]), "queries")
    few = usable.withColumn("place", F.expr("row_number() over (partition by vector order by id)")).where(F.col("place") <= k + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest = usable.agg(F.max(norm)).first()[0] or 1.0
    classes = scratch.store(_buckets(distinct, longest, 1, query=False), "classes")
    probes = needed_probes(classes, queries, longest, k, recall)

    filed = classes.select(F.col("ids")[0].alias("id"), "ids", "vector", "bucket")
    found = scratch.store(_compare(filed, scratch.store(_buckets(queries, longest, probes, query=True), "probes"), k), "found")
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = scratch.store(queries.join(full, "id", "left_anti"), "short")
    if short.isEmpty():
        return found
    everything = F.array(F.lit(-1))
    rest = _compare(filed.withColumn("bucket", everything), short.withColumn("bucket", everything), k)
    return found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)
