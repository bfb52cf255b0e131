"""Merkle manifests of a dataset, kept as a log that only grows.

Rows are leaves.  Within a family (a data source, say) every 16 consecutive nodes
become one parent until a single node, the family's root, remains; the family roots form
one more tree in the same way, whose root stands for the whole dataset.

The nodes of a family are logged in the order in which they are completed: sixteen
leaves, their parent, sixteen more leaves, and so on.  In this postorder a node's place
follows from the sizes of the subtrees before it (:func:`log_position`), so readers find
any sibling without an index.  *Builders* work on aligned blocks of 4,096 nodes: no two
of them share a parent below their top node, so they run side by side, and the next tier
of builders starts from their tops.

A *proof* of a leaf lists, level by level up to the dataset root, what stands before and
after the node in its run.  Hashing a leaf with its proof gives the root again, unless the
leaf was changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch

FANOUT = 16
TIER = 3
"""Levels that one builder adds; it takes up to FANOUT ** TIER nodes."""

_LOG = "family string, leaves long, height int, index long, position long, digest string, top boolean"
_PROOF = "array<struct<before:string,after:string>>"
_ROW_BITS = 33


def log_position(height: int, index: int, leaves: int) -> int:
    """Place in its family's log of the ``index``-th node at ``height``, all counted from 0.

    A node is logged after its last leaf and the nodes between them.  Before that leaf
    stand all earlier leaves and every subtree that ended with one of them.
    """
    last = min((index + 1) * FANOUT**height, leaves) - 1
    position, complete = last + height, last // FANOUT
    while complete:
        position += complete
        complete //= FANOUT
    return position


def width(height: int, leaves: int) -> int:
    """Number of nodes at ``height`` in a tree over ``leaves`` leaves."""
    return -(-leaves // FANOUT**height)


def completed_nodes(first: int, digests: list[str], height: int, leaves: int) -> Iterator[tuple[int, int, str]]:
    """(height, index, digest) of the nodes above an aligned block, in completion order.

    ``digests`` are the block's nodes at ``height``, from index ``first`` on.  At the foot
    of the tree the leaves themselves are part of the log.
    """
    runs: list[list[str]] = [[] for _ in range(TIER + 1)]
    for index, digest in enumerate(digests, first):
        if height == 0:
            yield 0, index, digest
        runs[0].append(digest)
        for step in range(TIER):
            size = width(height + step, leaves)
            if size == 1 or (len(runs[step]) < FANOUT and index < size - 1):
                break
            digest = hashlib.sha256("".join(runs[step]).encode()).hexdigest()
            index //= FANOUT
            runs[step] = []
            runs[step + 1].append(digest)
            yield height + step + 1, index, digest


def siblings(log: dict[int, str], height: int, index: int, leaves: int) -> dict[str, str]:
    """What stands before and after a node in its run, read from the log by position."""
    start = index - index % FANOUT
    end = min(start + FANOUT, width(height, leaves))
    run = [log[log_position(height, at, leaves)] for at in range(start, end)]
    return {"before": "".join(run[: index - start]), "after": "".join(run[index - start + 1 :])}


def record_digest(*columns: Column) -> Column:
    """SHA-256 over all columns: each as its UTF-8 byte count, a colon and its value, or ``-`` if NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset root that a leaf's digest gives together with a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(leaves: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``leaves`` (family, place, digest, row) with their index in the family and its number of leaves.

    Rows are range-partitioned by family and place, so a large family spreads over tasks.
    """
    keys = ["family", "place", "digest"]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = scratch.store(placed, f"{name}-sorted").withColumn("task", F.shiftright("at", _ROW_BITS))
    tasks = placed.groupBy("task").agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("task")) - F.col("rows")
    tasks = tasks.select("task", before.alias("before"))  # one row per task of the sort
    row = F.col("at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    placed = placed.join(F.broadcast(tasks), "task").withColumn("at", F.col("before") + row)
    families = placed.groupBy("family").agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("leaves"))
    families = scratch.store(families, f"{name}-families")
    index = (F.col("at") - F.col("start")).alias("index")
    return placed.join(families, "family").select("family", "leaves", index, "digest", "row")


def _build(nodes: DataFrame, foot: int) -> DataFrame:
    """The part of the log above the nodes at height ``foot``, written by one builder per block."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("index")
        family, leaves, first = (block[c][0].as_py() for c in ("family", "leaves", "index"))
        made = [
            (family, leaves, height, index, log_position(height, index, leaves), digest, width(height, leaves) == 1)
            for height, index, digest in completed_nodes(first, block["digest"].to_pylist(), foot, leaves)
        ]
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        names = ["family", "leaves", "height", "index", "position", "digest", "top"]
        return pa.table([pa.array(list(c), t) for c, t in zip(zip(*made), types)], names)

    block = F.shiftright("index", 4 * TIER).alias("block")
    return nodes.select("family", "leaves", "index", "digest", block).groupBy("family", "block").applyInArrow(build, _LOG)


def _prove(log: DataFrame, wanted: DataFrame, above: DataFrame, foot: int) -> DataFrame:
    """Proofs for the ``wanted`` nodes (family, index, row) at height ``foot``.

    ``above`` has the proof of each block's top node (family, block, proof), which
    every proof of the block ends with.
    """
    row = wanted.schema["row"].dataType
    schema = f"family string, index long, row {row.simpleString()}, proof {_PROOF}"

    def prove(nodes: pa.Table, asked: pa.Table) -> pa.Table:
        leaves = nodes["leaves"][0].as_py()
        by_position = dict(zip(nodes["position"].to_pylist(), nodes["digest"].to_pylist()))
        rest = asked["proof"].drop_null()[0].as_py()
        asked = asked.filter(asked["index"].is_valid())
        known: dict[tuple[int, int], list] = {}

        def proof(height: int, index: int) -> list:
            if height == foot + TIER or width(height, leaves) == 1:
                return rest
            if (height, index) not in known:
                known[height, index] = [siblings(by_position, height, index, leaves), *proof(height + 1, index // FANOUT)]
            return known[height, index]

        proofs = pa.array([proof(foot, i) for i in asked["index"].to_pylist()], asked["proof"].type)
        return pa.table([asked["family"], asked["index"], asked["row"], proofs], ["family", "index", "row", "proof"])

    block = F.expr(f"shiftright(index, 4 * ({foot + TIER} - height))").alias("block")
    in_tier = F.col("height").between(foot, foot + TIER - 1) & (F.lit(foot == 0) | (F.col("height") > foot) | ~F.col("top"))
    nodes = log.where(in_tier).select("family", "leaves", "position", "digest", block)
    nodes = nodes.toDF(*nodes.columns)  # columns of its own, as both sides may read the same log
    none = F.lit(None)
    asked = wanted.select("family", F.shiftright("index", 4 * TIER).alias("block"), "index", "row", none.cast(_PROOF).alias("proof"))
    asked = asked.unionByName(above.select("family", "block", none.cast("long").alias("index"), none.cast(row).alias("row"), "proof"))
    return nodes.groupBy("family", "block").cogroup(asked.groupBy("family", "block")).applyInArrow(prove, schema)


class _Forest:
    """The logged trees of all families over one set of leaves (family, place, digest, row)."""

    def __init__(self, leaves: DataFrame, scratch: Scratch, name: str):
        self.leaves = _numbered(leaves, scratch, name)
        most = self.leaves.agg(F.max("leaves")).first()[0] or 0
        self.feet = [0]
        nodes = self.leaves
        logged = scratch.store(_build(nodes, 0), f"{name}-log-0")
        self.log = logged
        while width(self.feet[-1] + TIER, most) > 1:
            foot = self.feet[-1] + TIER
            nodes = logged.where(F.col("height") == foot).where("not top")
            logged = scratch.store(_build(nodes, foot), f"{name}-log-{foot}")
            self.log = self.log.unionByName(logged)
            self.feet.append(foot)
        self.roots = self.log.where("top").select("family", "height", "digest")

    def proofs(self, of_roots: DataFrame) -> DataFrame:
        """(family, index, row, proof) of every leaf; ``of_roots`` has each root's own proof (family, proof)."""
        tops = self.roots.select("family", "height").join(of_roots, "family").withColumn("block", F.lit(0).cast("long"))
        found = None
        for foot in reversed(self.feet):
            inside = (F.col("height") > foot) | F.lit(foot == 0)
            above = tops.where(inside & (F.col("height") <= foot + TIER)).select("family", "block", "proof")
            if found is not None:
                above = above.unionByName(found.select("family", F.col("index").alias("block"), "proof"))
            if foot:
                wanted = self.log.where((F.col("height") == foot) & ~F.col("top")).select("family", "index", F.struct("height").alias("row"))
            else:
                wanted = self.leaves
            found = _prove(self.log, wanted, above, foot)
        return found


def manifest(rows: DataFrame, family: str, order: str, digest: str, scratch: Scratch) -> DataFrame:
    """``rows`` with the columns subroot (their family's root), root (the dataset's) and proof.

    Leaves ascend by ``order`` within their family, rows equal in it by digest; families
    ascend by their name's UTF-8 bytes.  A NULL family is one of its own and comes first, as
    do NULLs in ``order``.  Repeated rows are leaves of their own.  An empty table gives an
    empty result.  Columns of ``rows`` with one of the new names are replaced.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(family)), F.lit(""))
    forest = _Forest(
        rows.select(key.alias("family"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct("*").alias("row")), scratch, "rows"
    )
    roots = scratch.store(forest.roots, "roots")
    label = F.struct(F.col("family").alias("name"), F.col("digest").alias("subroot")).alias("row")
    dataset = _Forest(roots.select(F.lit("").alias("family"), F.col("family").alias("place"), "digest", label), scratch, "families")
    root = dataset.roots.select("family", F.array().cast(_PROOF).alias("proof"))
    families = dataset.proofs(root).select(F.col("row.name").alias("family"), "row.subroot", "proof")
    families = scratch.store(families.crossJoin(F.broadcast(dataset.roots.select(F.col("digest").alias("root")))), "families")
    proved = forest.proofs(families.select("family", "proof"))
    given = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return proved.join(families.drop("proof"), "family").select(*given, "subroot", "root", "proof")


def manifest_report(docs: DataFrame, tampered: Column) -> DataFrame:
    """Every document's place in the manifest, and whether an altered copy of it is found out.

    Where ``tampered`` holds, the copy that is checked has its text's letters A to Z in
    lower case.  A document without such letters stays as it was and is still verified.
    Returns doc_id, leaf, subroot, root, proof_sha256 (over all siblings, in order),
    folded_root (from the checked copy and the original siblings) and verified.
    """
    def leaf(text: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text")
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    scratch = Scratch(docs.sparkSession, "manifest")
    leaves = docs.select("doc_id", "source", leaf(text).alias("leaf"), F.when(tampered, leaf(lowered)).alias("checked"))
    proved = manifest(scratch.store(leaves, "leaves"), "source", "doc_id", "leaf", scratch)
    everything = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    folded = proved.withColumn("folded_root", folded_root(F.coalesce("checked", "leaf"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(everything, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
