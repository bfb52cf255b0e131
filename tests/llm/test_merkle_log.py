"""Merkle manifests against trees built level by level on lists."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from tests.llm.texts import documents
from vacancy_analytics.llm import merkle_log


def _hash(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root over a list of digests, and for each its siblings level by level."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    proofs = []
    for i in range(len(nodes)):
        proof = []
        for level in levels[:-1]:
            start = i - i % 16
            proof.append((level[start:i], level[i + 1 : start + 16]))
            i //= 16
        proofs.append(proof)
    return levels[-1][0], proofs


def _expected(rows):
    """One tuple per row (doc_id, source, leaf, leaf of the checked copy)."""
    families = {}
    for row in rows:
        families.setdefault(row[1], []).append(row)
    names = sorted(families, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        families[name].sort(key=lambda r: (r[0] is not None, r[0], r[2]))
        trees[name] = _tree([r[2] for r in families[name]])
    root, above = _tree([trees[n][0] for n in names])
    out = []
    for name, upper in zip(names, above):
        subroot, proofs = trees[name]
        for (doc_id, _, leaf, checked), proof in zip(families[name], proofs):
            node = checked
            for before, after in proof + upper:
                node = _hash([*before, node, *after])
            siblings = _hash([d for before, after in proof + upper for d in before + after])
            out.append((doc_id, leaf, subroot, root, siblings, node, node == root))
    return sorted(out, key=str)


def _leaf(r, text):
    values = [r.doc_id, r.source, r.lang, r.n_chars, text]
    return _hash(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _lowered(text):
    return text and "".join(c.lower() if c.isascii() else c for c in text)


def test_positions_follow_the_completion_order():
    for leaves in (1, 2, 16, 17, 255, 256, 257, 4096, 4100, 9000):
        log, height, nodes = [], 0, [str(i) for i in range(leaves)]
        for index, digest in enumerate(nodes):
            log.append((0, index))
            while merkle_log.width(height, leaves) > 1 and ((index + 1) % 16 == 0 or index == merkle_log.width(height, leaves) - 1):
                height, index = height + 1, index // 16
                log.append((height, index))
            height = 0
        assert [merkle_log.log_position(h, i, leaves) for h, i in log] == list(range(len(log)))


def test_reports_match_trees_built_on_lists(spark):
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark)
    many = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"), F.lit(None).cast("string").alias("lang"),
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("é"), F.col("id") % 5)).when(F.col("id") > 20, "hot").alias("source"),
        F.col("id").alias("n_chars"), F.lit("x").alias("leaf"), F.lit(1).alias("index"),
    )
    for table in (docs, many, docs.limit(1)):
        rows = [
            (r.doc_id, r.source, _leaf(r, r.text), _leaf(r, _lowered(r.text) if r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0 else r.text))
            for r in table.collect()
        ]
        got = sorted((tuple(r) for r in merkle_log.manifest_report(table, tampered).collect()), key=str)
        assert got == _expected(rows)
    assert merkle_log.manifest_report(docs.limit(0), tampered).count() == 0


def test_a_changed_leaf_is_found_and_columns_stay(spark):
    rows = merkle_log.manifest_report(documents(spark), F.lit(True)).collect()
    assert {r.verified for r in rows if r.doc_id in (0, 1)} == {False}
    assert {r.verified for r in rows if r.doc_id in (2, 4, 5, 8)} == {True}
