"""Connected components of a graph held in a DataFrame, by alternating the
large-star and small-star steps until no link changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.common import written


def _large_star(links: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that has a link: `id, component_id`, where
    component_id is the smallest node of the component.

    Links may repeat, run in either direction or join a node to itself; those
    with a null end are ignored. Each round is written to the shared folder.
    """
    pairs = links.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    current = written(pairs.distinct(), "links")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    seen = mark(current)
    while seen[0]:
        current = written(_small_star(_large_star(current).distinct()).distinct(), "links")
        now = mark(current)
        if now == seen:
            break
        seen = now
    nodes = current.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return nodes.unionByName(current.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
