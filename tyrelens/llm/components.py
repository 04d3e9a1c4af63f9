"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tyrelens.llm.storage import checkpointed


EDGES_PER_TASK = 1_000_000


def connect(edges: DataFrame) -> DataFrame:
    """The smallest reachable ``root`` of every ``node`` that has an edge (``a``, ``b``).

    Large-star and small-star steps alternate: each joins a node's neighbours to
    the smallest of them, until every component is a star around its root.
    Neighbours are never gathered, so a node may have any number of them.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = checkpointed(edges)
    # Neither step adds edges, so this many tasks suffice for all of them.
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, edges.count() // EDGES_PER_TASK)
    edges = edges.coalesce(tasks)
    while not are_stars(edges):
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("b", "least").unionAll(least).toDF("a", "b").where("a <> b").distinct()
        edges = checkpointed(small.coalesce(tasks))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(edges.select("b", "b").distinct())


def are_stars(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one edge, to a ``b`` that has none of its own."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
    return ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0").isEmpty()
