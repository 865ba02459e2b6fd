"""Grouped and global aggregates. Spark plans each as a partial (map-side) plus final aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import FARE_PARTS, total_fare

_AGGREGATES = {"avg": F.avg, "sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def row_count(df: DataFrame, alias: str = "count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def aggregate(df: DataFrame, by: str | Sequence[str], col: str, func: str, alias: str) -> DataFrame:
    """Named grouped aggregate: avg, sum, count, min or max; anything else raises."""
    if func not in _AGGREGATES:
        raise ValueError(f"unsupported aggregate {func!r}; expected one of {sorted(_AGGREGATES)}")
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(_AGGREGATES[func](col).alias(alias))


def average_rating(reviews: DataFrame, key: str = "business_id", stars: str = "stars",
                   alias: str = "avg_rating") -> DataFrame:
    """Mean review stars per business."""
    return reviews.groupBy(key).agg(F.avg(stars).alias(alias))


def average_over_join(fact: DataFrame, dim: DataFrame, key: str, by: str | Column, value: str,
                      alias: str) -> DataFrame:
    """Mean of ``value`` per ``by`` over the inner join of fact and dimension on ``key``."""
    joined = fact.join(dim, key, "inner")
    return joined.groupBy(by).agg(F.avg(value).alias(alias))


def trip_totals(trips: DataFrame, by: Sequence[str]) -> DataFrame:
    """The six trip sums per group: fare (NULL-part trips add nothing), miles, reported time and durations."""
    return trips.groupBy(*by).agg(
        F.sum(total_fare(FARE_PARTS)).alias("total_fare"),
        F.sum("trip_miles").alias("total_trip_miles"),
        F.sum("trip_time").alias("total_trip_time"),
        F.sum("time_taken_seconds").alias("total_time_taken_seconds"),
        F.sum("time_taken_minutes").alias("total_time_taken_minutes"),
        F.sum("time_taken_hours").alias("total_time_taken_hours"),
    )


ROUTE_KEYS = ["ingestion_timestamp", "PU_Borough", "PU_Zone", "DO_Borough", "DO_Zone"]
COMPANY_KEYS = ["ingestion_timestamp", "hvfhs_license_num"]


def route_totals(trips: DataFrame) -> DataFrame:
    """Trip sums per load date, pickup borough and zone, drop-off borough and zone."""
    return trip_totals(trips, ROUTE_KEYS)


def company_totals(trips: DataFrame) -> DataFrame:
    """Trip sums per load date and company."""
    return trip_totals(trips, COMPANY_KEYS)


def route_and_company_sets(trips: DataFrame) -> DataFrame:
    """Route and company totals from one scan, as grouping sets marked by a ``__set`` grouping id.

    Zone names may be NULL in real groups, so the grouping id, not NULL tests,
    separates the two result sets (see ``split_route_and_company``). Persist the
    result when both sets are used.
    """
    keys = list(dict.fromkeys(ROUTE_KEYS + COMPANY_KEYS))
    return trips.groupingSets([ROUTE_KEYS, COMPANY_KEYS], *keys).agg(
        F.sum(total_fare(FARE_PARTS)).alias("total_fare"),
        F.sum("trip_miles").alias("total_trip_miles"),
        F.sum("trip_time").alias("total_trip_time"),
        F.sum("time_taken_seconds").alias("total_time_taken_seconds"),
        F.sum("time_taken_minutes").alias("total_time_taken_minutes"),
        F.sum("time_taken_hours").alias("total_time_taken_hours"),
        F.grouping_id().alias("__set"),
    )


TOTAL_COLUMNS = ["total_fare", "total_trip_miles", "total_trip_time", "total_time_taken_seconds",
                 "total_time_taken_minutes", "total_time_taken_hours"]


def split_route_and_company(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The route totals and the company totals held in a ``route_and_company_sets`` result."""
    keys = list(dict.fromkeys(ROUTE_KEYS + COMPANY_KEYS))
    routes = sets.filter(F.col("__set") == _grouping_id(keys, ROUTE_KEYS)).select(*ROUTE_KEYS, *TOTAL_COLUMNS)
    companies = sets.filter(F.col("__set") == _grouping_id(keys, COMPANY_KEYS)).select(*COMPANY_KEYS,
                                                                                       *TOTAL_COLUMNS)
    return routes, companies


def _grouping_id(keys: Sequence[str], grouped: Sequence[str]) -> int:
    """Spark's grouping id: one bit per key, most significant first, set when the key is not grouped."""
    gid = 0
    for k in keys:
        gid = (gid << 1) | (0 if k in grouped else 1)
    return gid


def count_per_key(df: DataFrame, key: str, alias: str = "total") -> DataFrame:
    """``COUNT(key)`` per key, so the NULL group reports 0."""
    return df.groupBy(key).agg(F.count(key).alias(alias))


def value_counts(df: DataFrame, col: str, alias: str = "count") -> DataFrame:
    """Frequency of each value, NULL included, most frequent first (ties by value, NULL last)."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(alias))
              .orderBy(F.col(alias).desc(), F.col(col).asc_nulls_last()))


def hot_keys(df: DataFrame, key: str, alias: str = "count", only=None) -> DataFrame:
    """Rows per key, busiest first; with ``only`` just that suspect key."""
    src = df if only is None else df.filter(F.col(key) == F.lit(only))
    return value_counts(src, key, alias)


def range_average(df: DataFrame, value: str, col: str, lo, hi, alias: str = "avg_value") -> DataFrame:
    """Global mean of ``value`` over rows with ``lo <= col <= hi``."""
    return df.filter((F.col(col) >= F.lit(lo)) & (F.col(col) <= F.lit(hi))).agg(F.avg(value).alias(alias))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

DESCRIBE_STATS = ["count", "mean", "stddev", "min", "max"]


def describe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric column, in long form.

    All statistics of all columns come from one aggregate (one scan), then are
    unpivoted to ``(column, statistic, value)`` rows.
    """
    names = list(cols) if cols is not None else [f.name for f in df.schema.fields
                                                 if isinstance(f.dataType, _NUMERIC)]
    exprs = []
    for c in names:
        x = F.col(f"`{c}`").cast("double")
        exprs += [F.count(x).cast("double").alias(f"{c}\u0001count"), F.avg(x).alias(f"{c}\u0001mean"),
                  F.stddev_samp(x).alias(f"{c}\u0001stddev"), F.min(x).alias(f"{c}\u0001min"),
                  F.max(x).alias(f"{c}\u0001max")]
    wide = df.agg(*exprs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(s).alias("statistic"), F.col(f"`{c}\u0001{s}`").alias("value"))
        for c in names for s in DESCRIBE_STATS]))
    return wide.select(stack.alias("r")).select("r.*")


def approx_distinct(df: DataFrame, col: str, alias: str, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(alias))


def quantiles(df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch merged across partitions) as ``(quantile, value)`` rows.

    With the default accuracy the rank error is at most ``n / accuracy``.
    """
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    row = df.agg(arr.alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("v").alias("value"))
    return row.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("double").alias("value"))


def stage_totals(stages: DataFrame) -> DataFrame:
    """Roll per-stage run metrics up to run totals: stage count, wall span when known, summed counters."""
    names = set(stages.columns)
    counters = [f.name for f in stages.schema.fields
                if isinstance(f.dataType, (T.LongType, T.IntegerType))
                and f.name not in ("jobId", "stageId", "submissionTime", "completionTime")]
    exprs = [F.count(F.lit(1)).alias("numStages"), F.countDistinct("jobId").alias("numJobs")]
    if {"submissionTime", "completionTime"} <= names:
        exprs.append((F.max("completionTime") - F.min("submissionTime")).alias("elapsedTime"))
    return stages.agg(*exprs, *[F.sum(c).alias(c) for c in counters])
