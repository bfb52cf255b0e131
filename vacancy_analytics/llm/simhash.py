"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's 64-bit fingerprint takes the majority of each bit over the XXH64
hashes of its word shingles.  Two fingerprints link when they differ in at
most a few bits; linked documents form a group through any chain of links.

Equal fingerprints are collapsed first.  The distinct ones are then dealt into
shards in which all fingerprints agree outside ``distance`` of their eight
8-bit bands: two fingerprints within the distance agree outside some choice of
that many bands, so no link is lost.  A shard can hold at most
2^(8 * distance) fingerprints, however large the corpus.  Each shard is a BK-tree:
a child hangs on the edge named by its Hamming distance to the parent, and a
search follows only the edges that the triangle inequality allows.  A tree
lives in the task that holds its shard; nothing is sent to all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.operators.components import connected_components
from vacancy_analytics.sources.scratch import Scratch

SEED = 42
BANDS = 8
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 for a text without words.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text with fewer words than a shingle hashes its whole word sequence.  A bit
    is set if it is set in more than half of the hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    width = min(shingle_words, len(words))
    spans = zip(ends, ends[width:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(body[start : end - 1], SEED) for start, end in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return fingerprints(text.cast("binary"))


class BKTree:
    """Fingerprints arranged so that a search within a radius skips most branches."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Insert a fingerprint that the tree does not hold yet."""
        self.values.append(value)
        self.children.append({})
        new, at = len(self.values) - 1, 0
        while new:
            edge = (self.values[at] ^ value).bit_count()
            if edge not in self.children[at]:
                self.children[at][edge] = new
                return
            at = self.children[at][edge]

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of the fingerprints at most ``radius`` bits from ``value``."""
        found, todo = [], [0] if self.values else []
        while todo:
            at = todo.pop()
            gap = (self.values[at] ^ value).bit_count()
            if gap <= radius:
                found.append(at)
            todo += [child for edge, child in self.children[at].items() if abs(edge - gap) <= radius]
        return found


def shard_links(shard: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a shard exactly as all pairs within the radius would.

    Each fingerprint is linked to one member of its group, so a shard of n
    fingerprints gives fewer than n links.
    """
    tree, group = BKTree(), list(range(len(shard)))

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, value in enumerate(shard):
        for other in tree.within(value, radius):
            a, b = sorted((top(i), top(other)))
            group[b] = a
        tree.add(value)
    return [(shard[i], shard[top(i)]) for i in range(len(shard)) if top(i) != i]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of each shard of two or more, from rows sorted by shard."""
    held = np.empty((0, 3), dtype=np.int64)
    for batch in batches:
        rows = np.column_stack([np.asarray(c) for c in batch.columns])
        rows = np.concatenate([held, rows])
        edges = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        bounds = np.concatenate([[0], edges])
        for k in np.flatnonzero(np.diff(bounds) > 1):
            yield rows[bounds[k] : bounds[k + 1], 2]
        held = rows[bounds[-1] :]
    if len(held) > 1:
        yield held[:, 2]


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(src, dst) links between distinct fingerprints (column fingerprint) within ``distance`` bits."""
    masks = []
    for free in combinations(range(BANDS), distance):
        mask = sum(0xFF << (8 * band) for band in range(BANDS) if band not in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shards = F.array(*[F.struct(F.lit(i).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("fixed")) for i, m in enumerate(masks)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            links = shard_links(shard.view(np.uint64).tolist(), distance)
            if links:
                ends = np.array(links, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["src", "dst"])

    return (
        distinct.select(F.explode(shards).alias("shard"), "fingerprint")
        .select("shard.choice", "shard.fixed", "fingerprint")
        .repartition("choice", "fixed")
        .sortWithinPartitions("choice", "fixed")
        .mapInArrow(search, "src long, dst long")
    )


def _groups(rows: DataFrame, distance: int, scratch: Scratch) -> DataFrame:
    """Per fingerprint of ``rows`` (doc_id, place, fingerprint): component_id and the place of its first document."""
    own = scratch.store(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.coalesce(F.min_by("place", "doc_id"), F.min("place")).alias("first_place")
        ),
        "fingerprints",
    )
    roots = connected_components(fingerprint_links(own, distance), scratch)
    labels = own.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    firsts = labels.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.coalesce(F.min_by("first_place", "first_id"), F.min("first_place")).alias("keep_place"),
    )
    return scratch.store(labels.join(firsts, "root").select("fingerprint", "component_id", "keep_place"), "components")


def near_duplicate_report(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits), component_id.

    ``component_id`` is the smallest doc_id reachable through links, the
    document's own included; it is NULL only if no document of the group has an
    id.  NULL and empty texts have fingerprint zero and link like any other.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.store(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).withColumn("place", F.monotonically_increasing_id()),
        "documents",
    )
    groups = _groups(rows, distance, scratch)
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(groups, "fingerprint").select("doc_id", hexed.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One document of each near-duplicate group, all columns kept as they are.

    The document with the smallest doc_id stays; NULL ids come last, and of
    repeated rows exactly one stays.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    rows = scratch.store(
        docs.select(F.struct("*").alias("row"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")).withColumn("place", F.monotonically_increasing_id()),
        "documents",
    )
    groups = _groups(rows.select("row.doc_id", "place", "fingerprint"), distance, scratch)
    extra = rows.select("place", "fingerprint").join(groups, "fingerprint").where("place != keep_place").select("place")
    return rows.join(scratch.store(extra, "extra"), "place", "left_anti").select("row.*")
