"""Event-time windows over rides and profile messages: tumbling, sliding and session windows.

Each takes a batch or a streaming frame. On a stream the watermark closes windows
(append mode emits a window once the watermark passes its end) and drops rows
arriving behind it; on a batch it is a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_watermark(df: DataFrame, time_col: str, delay: str | None) -> DataFrame:
    return df.withWatermark(time_col, delay) if delay else df


def window_tumbling(df: DataFrame, key: str, size: str, aggs: Sequence[Column], time_col: str = "event_time",
                    watermark: str | None = "1 minute", name: str = "tumbling_window") -> DataFrame:
    """Aggregates per key per fixed, epoch-aligned window ``[start, end)``."""
    src = with_watermark(df, time_col, watermark)
    return src.groupBy(F.window(time_col, size).alias(name), F.col(key)).agg(*aggs)


def window_sliding(df: DataFrame, key: str, size: str, slide: str, aggs: Sequence[Column],
                   time_col: str = "event_time", watermark: str | None = "1 minute",
                   name: str = "sliding_window") -> DataFrame:
    """Aggregates per key per overlapping window of length ``size`` starting every ``slide``."""
    src = with_watermark(df, time_col, watermark)
    return src.groupBy(F.window(time_col, size, slide).alias(name), F.col(key)).agg(*aggs)


def window_session(df: DataFrame, key: str, gap: str, aggs: Sequence[Column], time_col: str = "event_time",
                   watermark: str | None = "5 minutes", name: str = "session_window") -> DataFrame:
    """Aggregates per key per session: messages at most ``gap`` apart; a session ends ``gap`` after its last."""
    src = with_watermark(df, time_col, watermark)
    return src.groupBy(F.session_window(time_col, gap).alias(name), F.col(key)).agg(*aggs)


def fare_per_minute(rides: DataFrame, size: str = "1 minute", watermark: str | None = "1 minute") -> DataFrame:
    """Fare total and ride count per driver per tumbling window."""
    return window_tumbling(rides, "driver_id", size,
                           [F.sum("fare").alias("total_fare"), F.count("ride_id").alias("ride_count")],
                           watermark=watermark)


def customer_activity(customers: DataFrame, size: str = "5 minutes", slide: str = "2 minutes",
                      watermark: str | None = "1 minute") -> DataFrame:
    """Profile messages per customer per sliding window."""
    return window_sliding(customers, "customer_id", size, slide, [F.count(F.lit(1)).alias("activity_count")],
                          watermark=watermark)


def driver_sessions(drivers: DataFrame, gap: str = "10 minutes", watermark: str | None = "5 minutes") -> DataFrame:
    """Profile messages per driver session."""
    return window_session(drivers, "driver_id", gap, [F.count(F.lit(1)).alias("session_count")],
                          watermark=watermark)


def closed_windows(df: DataFrame, window_col: str, time_max, delay_seconds: int) -> DataFrame:
    """Batch twin of append mode's final output: windows whose end is at most ``time_max - delay``."""
    return df.filter(F.col(f"{window_col}.end") <= (F.lit(time_max) - F.expr(f"INTERVAL {delay_seconds} SECONDS")))
