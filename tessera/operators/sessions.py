"""Batch sessionization that stays parallel when one key holds a large share of the events.

A session per key is a run of events each at most ``gap`` after the previous one;
it starts at its first event and ends ``gap`` after its last (Spark's
``session_window`` rule). Spark builds all sessions of a key in one task. Here
events are cut into time buckets (at least as wide as the gap) and sessionized per
``(key, bucket)`` in parallel. Only the first and last session of each bucket can
continue into a neighbouring bucket; those (at most two per bucket, so bounded by
the time span rather than the data) are merged per key in a second, small pass.
Interior sessions are already final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _micros(interval: str) -> int:
    n, unit = interval.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600,
             "day": 86400, "days": 86400}[unit]
    return int(float(n) * scale * 1_000_000)


def _runs(df: DataFrame, keys: Sequence[Column], order: str, start: str, end: str, gap_us: int) -> DataFrame:
    """Number the runs of rows (ordered by ``order``) whose ``start`` is within ``gap_us`` of the previous ``end``."""
    w = Window.partitionBy(*keys).orderBy(order)
    fresh = F.when(F.lag(end).over(w).isNull() | (F.col(start) - F.lag(end).over(w) > gap_us), 1).otherwise(0)
    return df.withColumn("__run", F.sum(fresh).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def session_counts(df: DataFrame, key: str, gap: str, time_col: str = "event_time", bucket: str = "1 hour",
                   name: str = "session_window", count: str = "session_count") -> DataFrame:
    """Sessions per ``key`` with their event counts, exact and equal to Spark's ``session_window`` grouping.

    ``bucket`` must be at least ``gap``; rows with a NULL time are left out.
    """
    gap_us, bucket_us = _micros(gap), _micros(bucket)
    if bucket_us < gap_us:
        raise ValueError("bucket must be at least as wide as the gap")
    events = (df.filter(F.col(time_col).isNotNull())
                .select(F.col(key).alias("__key"), F.unix_micros(time_col).alias("__t"))
                .withColumn("__b", F.floor(F.col("__t") / F.lit(bucket_us))))
    local = (_runs(events, [F.col("__key"), F.col("__b")], "__t", "__t", "__t", gap_us)
             .groupBy("__key", "__b", "__run")
             .agg(F.min("__t").alias("__s"), F.max("__t").alias("__e"), F.count(F.lit(1)).alias("__n")))
    last = F.max("__run").over(Window.partitionBy("__key", "__b"))
    local = local.withColumn("__edge", (F.col("__run") == 1) | (F.col("__run") == last))
    interior = local.filter(~F.col("__edge")).select("__key", "__s", "__e", "__n")
    merged = (_runs(local.filter(F.col("__edge")).drop("__run"), [F.col("__key")], "__s", "__s", "__e", gap_us)
              .groupBy("__key", "__run")
              .agg(F.min("__s").alias("__s"), F.max("__e").alias("__e"), F.sum("__n").alias("__n"))
              .drop("__run"))
    sessions = interior.unionByName(merged)
    return sessions.select(
        F.struct(F.timestamp_micros("__s").alias("start"),
                 F.timestamp_micros(F.col("__e") + F.lit(gap_us)).alias("end")).alias(name),
        F.col("__key").alias(key),
        F.col("__n").cast("bigint").alias(count),
    )
