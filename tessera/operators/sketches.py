"""Summaries that merge: keys above a share of the rows, and distinct counts over any range of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch that tracks so many keys misjudges a count by less than a thousandth of the rows.
TRACKED_KEYS = 10_000
# Registers of a distinct-count sketch as a power of two: a standard error of 0.6 %.
DISTINCT_PRECISION = 15


def frequent_keys(df: DataFrame, columns: Sequence[str], share: float = 0.01) -> DataFrame:
    """Every value that holds at least ``share`` of all rows: ``column_name``, ``key_value``, ``rows`` and ``share``.

    One scan keeps a sketch of frequent values per task and column, whatever the number of keys; only sketches are
    shuffled. It names all values that may reach the share, at most a little over ``1 / share`` for each column. A second scan
    counts these exactly. NULL is a value of its own.
    """
    if not 10 / TRACKED_KEYS <= share <= 1:
        raise ValueError(f"share must lie between {10 / TRACKED_KEYS} and 1")
    names = {f"c{i}": c for i, c in enumerate(columns)}
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(n) for n, c in names.items()])
    most = int(2 / share)
    found = text.agg(F.count(F.lit(1)).alias("n"), *[F.expr(f"approx_top_k({n}, {most}, {TRACKED_KEYS})").alias(n) for n in names]).first()
    total = found["n"]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(
        F.col(n).isNull() | F.col(n).isin([r["item"] for r in found[n] or []]), F.struct(F.col(n).alias("v"))).alias("key")) for n, c in names.items()])
    counts = text.select(F.inline(cells)).filter("key is not null").groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= share * total).select(
        "column_name", F.col("key.v").alias("key_value"), "rows", (F.col("rows") / F.lit(max(total, 1))).alias("share"))


def daily_distinct(df: DataFrame, day: Column, value: Column) -> DataFrame:
    """One mergeable sketch of the distinct non-NULL values per day (``day``, ``seen``)."""
    return df.select(day.alias("day"), value.alias("value")).filter("day is not null").groupBy("day").agg(
        F.hll_sketch_agg("value", DISTINCT_PRECISION).alias("seen"))


def distinct_over_days(daily: DataFrame, days: int) -> DataFrame:
    """Estimated distinct values in the ``days`` days that end with each stored day (``day``, ``found``)."""
    ends = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "seen")
    merged = ends.join(daily.select("day"), "day", "left_semi").groupBy("day").agg(F.hll_union_agg("seen").alias("seen"))
    return merged.select("day", F.hll_sketch_estimate("seen").alias("found"))
