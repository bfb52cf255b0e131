"""Shards of nearly equal size by histogram sort.

Documents are ordered by a key and cut at splitters.  The splitters are found
without sorting: each round counts the exact bytes per key range, keeps the
boundaries that meet the tolerance, and looks more finely only into the ranges
that still hold a cut.  Then every document moves once, to its final place.

Equal texts share a shard.  The key is a hash of the text, so a cut never
separates them, and a group heavy enough to upset a cut is placed whole on the
emptiest shard before the rest is cut around it.  Only a group larger than a
whole shard is divided, since sizes could not be equal otherwise; its documents are
then placed one by one, heavy ones first.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch

KEY_BITS = 63
ROUND_BITS = 9
_SLICE_BYTES = 8 << 20
_LEAST_SLICES = 32


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (NULL: none) plus one, so that empty documents weigh something."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _key(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def place_heavy(groups: list[tuple[int, int]], total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """Deal heavy groups (key, bytes) to shards, largest first, each to the emptiest.

    Returns the shard of each key, and how many bytes of the other documents each
    shard should take for all to end as level as possible.
    """
    load, shard_of = [0] * shards, {}
    for key, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        shard_of[key] = min(range(shards), key=lambda i: (load[i], i))
        load[shard_of[key]] += size
    rest = total - sum(load)
    order = sorted(load)
    level = next(
        (rest + sum(order[:n])) / n
        for n in range(shards, 0, -1)
        if (rest + sum(order[:n])) / n >= order[n - 1]
    )
    return shard_of, [max(0.0, level - used) for used in load]


def find_splitters(sized: DataFrame, cuts: list[float], slack: float) -> list[int]:
    """Keys below which the rows of ``sized`` (key, size) hold ``cuts`` bytes, each within ``slack``.

    A cut that no boundary meets within the slack ends at the closest boundary
    between two keys.
    """
    found: dict[int, int] = {}
    open_cuts = {0: (0, list(range(len(cuts))))}  # range of keys -> bytes below it, cuts inside
    bits = 0
    while open_cuts:
        step = min(ROUND_BITS, KEY_BITS - bits)
        inside = F.shiftright("key", KEY_BITS - bits).isin(list(open_cuts)) if bits else F.lit(True)
        bits += step
        histogram = sized.where(inside).groupBy(F.shiftright("key", KEY_BITS - bits).alias("bin")).agg(F.sum("size").alias("size"))
        counted = {r["bin"]: r["size"] for r in histogram.collect()}  # at most 512 bins per open cut
        finer: dict[int, tuple[int, list[int]]] = {}
        for parent, (below, wanted) in open_cuts.items():
            bounds = [(parent << step, below)]
            for b in sorted(k for k in counted if k >> step == parent):
                bounds.append((b + 1, bounds[-1][1] + counted[b]))
            for i in wanted:
                edge, under = min(bounds, key=lambda x: abs(x[1] - cuts[i]))
                if abs(under - cuts[i]) <= slack or bits == KEY_BITS or cuts[i] <= below or cuts[i] >= bounds[-1][1]:
                    found[i] = edge << (KEY_BITS - bits)
                    continue
                k = next(n for n in range(1, len(bounds)) if bounds[n][1] > cuts[i])
                finer.setdefault(bounds[k][0] - 1, (bounds[k - 1][1], []))[1].append(i)
        open_cuts = finer
    return [found[i] for i in range(len(cuts))]


def _heavy(sized: DataFrame, key: str, least: float) -> list[tuple[int, int]]:
    """(key, bytes) of the keys whose rows have more than ``least`` bytes together."""
    groups = sized.groupBy(key).agg(F.sum("size").alias("size"))
    return [tuple(r) for r in groups.where(F.col("size") > least).collect()]


def _with_keys(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """(row, size, group, own): each row of ``docs`` with its bytes, its text's key and a key of its own.

    Rows without a doc_id are numbered and stored first, so that they keep their numbers.
    """
    row = F.struct("*").alias("row")
    named = docs.where("doc_id is not null").select(row, _key(F.col("doc_id")).alias("own"))
    nameless = docs.where("doc_id is null").select(row, _key(F.monotonically_increasing_id()).alias("own"))
    rows, text = named.unionByName(scratch.store(nameless, "nameless")), F.col("row.text")
    return rows.select("row", text_bytes(text).alias("size"), _key(F.coalesce(text, F.lit(""))).alias("group"), "own")


def shard_by_bytes(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """The documents with size, shard (0 to shards - 1) and slot (gapless from 0 within the shard).

    ``tolerance`` is the share of a shard by which a cut may miss its place.  At
    most ``2 * shards / tolerance`` groups and documents are heavy; only their keys reach the driver.
    Input columns named size, shard or slot are replaced.  Rows that share both text and doc_id
    are never divided.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    rows = _with_keys(docs, scratch)
    sizes = scratch.store(rows.select("size", "group", "own"), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    heavy = _heavy(sizes, "group", tolerance * share)
    divided = [key for key, size in heavy if size > share]
    heavy = [g for g in heavy if g[1] <= share]
    if divided:
        heavy += _heavy(sizes.where(F.col("group").isin(divided)), "own", tolerance * share)
    shard_of, room = place_heavy(heavy, total, shards)
    key = F.when(F.col("group").isin(divided), F.col("own")).otherwise(F.col("group"))
    light = sizes.select(key.alias("key"), "size").where(~F.col("key").isin(list(shard_of)))
    cuts = [sum(room[: i + 1]) for i in range(shards - 1)]
    splitters = find_splitters(light, cuts, tolerance * share / 2) if total else []

    shard = reduce(lambda a, b: a + b, [(key >= s).cast("int") for s in splitters], F.lit(0))
    for i in range(shards):
        if placed := [k for k, at in shard_of.items() if at == i]:
            shard = F.when(key.isin(placed), F.lit(i)).otherwise(shard)
    slices = max(_LEAST_SLICES, math.ceil(share / _SLICE_BYTES))
    place = {"shard": shard, "slice": F.pmod(F.col("own"), F.lit(slices))}

    counts = sizes.withColumns(place).groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    starts = counts.selectExpr("shard", "slice", "sum(n) over (partition by shard order by slice) - n as start")
    moved = (
        rows.withColumns(place)
        .withColumn("rank", F.expr("row_number() over (partition by shard, slice order by own)"))
        .join(starts, ["shard", "slice"])
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return moved.select(*kept, "size", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))
