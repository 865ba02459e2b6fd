"""Connected components of a graph given as links, without holding the graph in one place."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path


def _pull(links: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours to the least node around each node: all greater ones, or all lesser ones and itself."""
    around = links if not upward else links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = around.join(least, "a").select(F.col("b").alias("x"), "m", "a")
    if upward:
        return moved.filter("x > a").select(F.col("x").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.select(F.col("x").alias("a"), F.col("m").alias("b")).union(own).filter("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked to, for every node with a link (``a``, ``b``).

    Each round hangs nodes on lesser ones until every component is a star around its least node; rounds
    grow with the logarithm of the number of nodes. Their links are written as files, so that few links need few tasks.
    """
    spark, path = links.sparkSession, scratch_path(links.sparkSession, "components")

    def stored(found: DataFrame, number: int) -> DataFrame:
        found.write.parquet(f"{path}/{number}")
        return spark.read.schema(found.schema).parquet(f"{path}/{number}")

    now = stored(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    mark = None
    for number in count(1):
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        now = stored(_pull(_pull(now, True).distinct(), False).distinct(), number)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
