"""Synthetic fact and dimension tables generated on the cluster from ``spark.range``.

Values are functions of the row id and a seed, so a regenerated table is identical
and every partition is generated by its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def gen_star(spark: SparkSession, n: int, parts: int | None = None, seed: int = 42,
             countries: list[str] | None = None) -> dict[str, DataFrame]:
    """``transactions`` (n rows), ``stores`` (ids 0-98) and ``countries`` (ids 0-11).

    Country names are ``country_00`` to ``country_11`` unless ``countries`` gives
    twelve names.

    Transactions point at store ``id % 100``, so store 99 is missing on purpose
    and one transaction in a hundred finds no store.
    """
    parts = parts or spark.sparkContext.defaultParallelism
    transactions = spark.range(0, n, 1, parts).select(
        F.col("id"),
        F.round(F.rand(seed) * 10000, 2).alias("amount"),
        (F.col("id") % 10).alias("country_id"),
        (F.col("id") % 100).alias("store_id"),
    )
    stores = spark.range(0, 99, 1, 1).select(
        F.col("id"),
        F.round(F.rand(seed + 1) * 1000, 0).alias("employees"),
        (F.col("id") % 10).alias("country_id"),
        F.expr("uuid()").alias("name"),
    )
    names = countries or [f"country_{i:02d}" for i in range(12)]
    if len(names) != 12:
        raise ValueError("the country lookup has twelve rows")
    lookup = spark.createDataFrame(list(enumerate(names)), "id bigint, name string")
    return {"transactions": transactions, "stores": stores, "countries": lookup}


def gen_readings(spark: SparkSession, n: int, start_epoch: int = 1701692381, parts: int | None = None,
                 seed: int = 42, sensors: int = 100) -> DataFrame:
    """One reading per second from ``start_epoch``: hashed sensor id, uniform value, time as text."""
    parts = parts or spark.sparkContext.defaultParallelism
    return spark.range(0, n, 1, parts).select(
        F.hash(F.col("id") % sensors).alias("id"),
        F.rand(seed).alias("value"),
        F.from_unixtime(F.lit(start_epoch) + F.col("id")).alias("time"),
    )
