"""Connected components of an edge table, kept distributed throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stage


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of an edge table; two numbers for the driver."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge.

    ``component`` is the smallest node reachable. Nodes may be of any orderable
    type; rows with a null end, loops and repeated edges change nothing, and an
    empty table gives an empty result.

    Each round links every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise. This keeps components intact while their
    depth shrinks quickly, and needs no node's neighbours in one place: the
    smallest is an aggregate that combines before the shuffle.
    """
    spark = edges.sparkSession
    pair = (edges.dropna(subset=[left, right])
            .select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
            .where("u > v").distinct())
    current = stage(spark, pair, "components")
    before = _state(current)
    while before[0]:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("least"))
        small = (large.join(lowest, "u").where("v > least")
                 .select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .union(lowest.select("u", F.col("least").alias("v"))).distinct())
        current = stage(spark, small, "components")
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("node")).distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
