"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

EDGES_PER_TASK = 200_000


def _joined_to_lowest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest v of its u."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    return pairs.join(lowest, "u")


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node points to one centre at most, and no centre to another."""
    ends = edges.selectExpr("u as node", "1L as out", "0 as centre").union(
        edges.selectExpr("v", "0L", "1"))
    return (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("centre").alias("centre"))
            .where("out + centre > 1 and out > 0").isEmpty())


def components(edges: DataFrame) -> DataFrame:
    """(node, component): each node of ``edges`` (two long columns) with the
    smallest node that it is connected with.

    Alternates two steps until every node points to its component: every node
    hands its larger neighbours to its smallest neighbour, then its smaller
    ones. Chains halve with each round, so a few rounds do for any number of
    nodes. Each round is checkpointed and runs in as many tasks as its edges
    need, since hundreds of tasks for a few edges cost time and shuffle files.
    Loops and null ends are ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = (edges.dropna().select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v").distinct().checkpoint())
    tasks = 1 + edges.count() // EDGES_PER_TASK
    edges = edges.coalesce(tasks)
    while not _are_stars(edges):
        both = edges.union(edges.select("v", "u"))
        larger = (_joined_to_lowest(both).where("v > u")
                  .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).coalesce(tasks))
        smaller = _joined_to_lowest(larger)
        edges = (smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v")
                 .union(smaller.select("u", "low")).coalesce(tasks).distinct().coalesce(tasks).checkpoint())
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
