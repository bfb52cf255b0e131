"""Connected components of a graph given as an edge table.

Every round runs two passes over the edges.  The *large* pass points each
larger neighbour of a node at the smallest node that node can see; the
*small* pass points each node and its smaller neighbours at the smallest of
them.  Long chains fold in half each round, so the number of rounds grows with
the logarithm of the longest path.  A node with very many neighbours is never
gathered: minimums are combined map-side, and the joins meet a table with one
row per node, so Spark can split a hot node's edges between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (columns src, dst) except the roots themselves.

    ``root`` is the smallest node of the component.  Self-loops, repeated
    edges and edges with a NULL end are ignored; an empty edge table gives an
    empty result.  Nodes may be of any type that Spark can order.
    """
    links = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("root")
    )
    step = 0
    links = scratch.store(links.distinct(), f"{name}-{step}")
    state = _fingerprint(links)
    while state[0]:
        step += 1
        seen = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lower = seen.groupBy("node").agg(F.min("root").alias("low")).where("low < node")
        lower = scratch.store(lower.select(F.col("node").alias("root"), "low"), f"{name}-{step}-lower")
        pulled = links.join(lower, "root", "left").select("node", F.coalesce("low", "root").alias("root")).distinct()
        smallest = pulled.groupBy("node").agg(F.min("root").alias("low"))
        pair = F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))
        folded = pulled.join(smallest, "node").select(F.explode(pair).alias("e"))
        links = scratch.store(folded.select("e.*").where("node != root").distinct(), f"{name}-{step}")
        scratch.drop(f"{name}-{step}-lower")
        scratch.drop(f"{name}-{step - 1}")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and order-free checksum, to see whether a round changed any edge."""
    return tuple(
        links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    )
