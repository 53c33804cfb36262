"""Helpers for link tables: lineage cuts, size-checked broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chatlens.session import checkpoint_dir

MAX_ROUNDS = 60
BROADCAST_BYTES = 32 << 20


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from there."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def small_side(frame: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a written table of a few narrow columns for a broadcast if it takes at most ``most`` bytes.

    A row counts as 32 bytes and each value in an array as 8 more.  A larger table is
    returned as it is, and Spark shuffles both sides.
    """
    arrays = [F.greatest(F.size(f.name), F.lit(0)) * 8 for f in frame.schema if isinstance(f.dataType, ArrayType)]
    taken = frame.agg(F.sum(sum(arrays, F.lit(32)))).first()[0] or 0
    return F.broadcast(frame) if taken <= most else frame


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that it can reach.

    ``links`` has integer columns ``a`` and ``b``; direction, repeated rows and
    self-links do not matter, and links with a null end are ignored.  Returns one
    row ``id, component_id`` per id with a link to another id.

    Rounds of distributed union-find: every id hands its larger neighbours, then
    its smaller ones, to the smallest neighbour, until only stars are left.  A
    neighbourhood is never gathered: minima are aggregated before the shuffle and
    joined back, where adaptive execution can split a hub.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    edges = links.where(a.isNotNull() & b.isNotNull() & (a != b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    edges = cut_lineage(edges.distinct())
    before = None
    for _ in range(MAX_ROUNDS):
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == before or not found[0]:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).union(roots)
        before = found
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(small.where("u != v").distinct())
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
