"""Data-quality rules: missing values, repeated keys, range and step rules, and table validations.

Every rule is an aggregate or a filter, so a whole table is checked in one or two
scans; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATING = (T.FloatType, T.DoubleType)


def is_missing(df: DataFrame, col: str) -> Column:
    """NULL, or NaN for float and double columns (``isnan`` is never applied to text or dates)."""
    c = F.col(f"`{col}`")
    if isinstance(df.schema[col].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row with, per column, the number of missing cells; all columns in one pass."""
    names = list(cols) if cols is not None else df.columns
    return df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in names])


def missing_cells(df: DataFrame) -> Column:
    """Aggregate expression: total missing cells over all columns."""
    total = None
    for c in df.columns:
        term = F.count_if(is_missing(df, c))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0).cast("bigint")


def duplicate_keys(df: DataFrame, key: str, alias: str = "count") -> DataFrame:
    """One ``(key, count)`` row per key value found in more than one row (NULL counts as a value)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
              .filter(F.col(alias) > 1))


def out_of_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows with ``col`` below ``lo``, above ``hi`` or NaN; NULL passes."""
    return df.filter(range_violation(F.col(col), lo, hi))


def range_violation(c: Column, lo: float, hi: float) -> Column:
    """True outside the closed bounds or NaN, false inside, NULL for NULL (so NULL rows never fail)."""
    return (c < F.lit(lo)) | (c > F.lit(hi)) | F.isnan(c.cast("double"))


def step_violation(c: Column, lo: float, hi: float, step: float) -> Column:
    """A range violation, or a value that is not a whole multiple of ``step``."""
    return range_violation(c, lo, hi) | (F.pmod(c.cast("double"), F.lit(step)) != F.lit(0.0))


def off_step(df: DataFrame, col: str, lo: float, hi: float, step: float) -> DataFrame:
    """Rows outside the bounds, NaN or off the ``step`` grid; NULL passes."""
    return df.filter(step_violation(F.col(col), lo, hi, step))


@dataclass(frozen=True)
class Validation:
    """The three outputs of a table check."""

    summary: DataFrame      # one row: missing_cells, duplicate_keys, invalid_rows
    missing: DataFrame      # one row: missing count per column
    duplicates: DataFrame   # (key, count) per repeated key
    invalid: DataFrame      # rows failing the rating rule


def row_missing(df: DataFrame) -> Column:
    """Number of missing cells in one row."""
    total = F.lit(0)
    for c in df.columns:
        total = total + is_missing(df, c).cast("int")
    return total


def validate(df: DataFrame, key: str, invalid: Column) -> Validation:
    """Missing cells, repeated keys and rows failing ``invalid``, with a one-row summary.

    The summary is a single pass: rows are grouped by key (partial aggregation
    before the shuffle) into per-key row, missing-cell and invalid-row counts, which
    a final global aggregate adds up.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(row_missing(df)).alias("missing"),
        F.count_if(invalid).alias("invalid"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("missing"), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid_rows"),
    )
    return Validation(summary, missing_counts(df), duplicate_keys(df, key), df.filter(invalid))


def validate_business(df: DataFrame) -> Validation:
    """Businesses: missing cells, repeated ``business_id``, stars off 0.5 to 5 by 0.5."""
    return validate(df, "business_id", step_violation(F.col("stars"), 0.5, 5.0, 0.5))


def validate_reviews(df: DataFrame) -> Validation:
    """Reviews: missing cells, repeated ``review_id``, stars outside 1 to 5."""
    return validate(df, "review_id", range_violation(F.col("stars"), 1, 5))


def validate_users(df: DataFrame) -> Validation:
    """Reviewers: missing cells, repeated ``user_id``, ``average_stars`` outside 0 to 5."""
    return validate(df, "user_id", range_violation(F.col("average_stars"), 0.0, 5.0))


def write_validation(v: Validation, out: str) -> DataFrame:
    """Write a check's three outputs under ``out`` and return the summary computed from them.

    ``missing`` (one row of per-column counts), ``duplicates`` (key, count) and
    ``invalid`` (the failing rows) are overwritten as Parquet. The summary reads
    them back: row counts come from the Parquet footers, and missing cells are the
    sum of the one-row missing table.
    """
    for name, df in (("missing", v.missing), ("duplicates", v.duplicates), ("invalid", v.invalid)):
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    spark = v.missing.sparkSession
    missing = spark.read.parquet(f"{out}/missing")
    duplicates = spark.read.parquet(f"{out}/duplicates").count()
    invalid = spark.read.parquet(f"{out}/invalid").count()
    total = F.lit(0)
    for c in missing.columns:
        total = total + F.coalesce(F.col(f"`{c}`"), F.lit(0))
    return missing.select(total.cast("bigint").alias("missing_cells"),
                          F.lit(duplicates).cast("bigint").alias("duplicate_keys"),
                          F.lit(invalid).cast("bigint").alias("invalid_rows"))


@dataclass(frozen=True)
class Checked:
    """The two tables that a gate leaves of one."""

    good: DataFrame   # rows without a fault, columns as they were
    bad: DataFrame    # all other rows, each once, with all their ``reasons``


def set_aside(df: DataFrame, out: str, key: str, faults: Mapping[str, Column], parents: Mapping[str, DataFrame] | None = None) -> Checked:
    """Write the rows of ``df`` that pass to ``<out>/good`` and the others, with their reasons, to ``<out>/bad``.

    ``faults`` names the conditions that fail a row (NULL passes). ``repeated_id`` fails rows whose ``key`` stands in more
    than one row. ``parents`` holds, for each further reason, the ids that a column of the same name may have; NULL is none of
    them. Only ids are shuffled to find faults: faulty ones are written first, and rows move to meet them only if these files
    are too large to send to every task. Raises ValueError unless both tables together have as many rows as ``df``.
    """
    spark = df.sparkSession
    faulty = {"repeated_id": duplicate_keys(df, key).select(key)}
    for reason, known in (parents or {}).items():
        column = known.columns[0]
        faulty[reason] = df.select(column).distinct().join(known, column, "left_anti")
    marked, reasons = df, [F.when(fault, F.lit(reason)) for reason, fault in faults.items()]
    for reason, ids in faulty.items():
        column = ids.columns[0]
        ids.write.mode("overwrite").parquet(f"{out}/{reason}")
        found = spark.read.parquet(f"{out}/{reason}").select(F.col(column).alias(f"__{reason}"), F.lit(True).alias(f"__has_{reason}"))
        marked = marked.join(found, F.col(column).eqNullSafe(F.col(f"__{reason}")), "left")
        reasons.append(F.when(F.col(f"__has_{reason}"), F.lit(reason)))
    marked = marked.select(*[F.col(f"`{c}`") for c in df.columns], F.array_compact(F.array(*reasons)).alias("reasons"))
    marked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/good")
    marked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/bad")
    checked = Checked(spark.read.parquet(f"{out}/good"), spark.read.parquet(f"{out}/bad"))
    rows, good, bad = df.count(), checked.good.count(), checked.bad.count()
    if good + bad != rows:
        raise ValueError(f"{good} good and {bad} bad rows were written to {out}, but the table has {rows}")
    return checked
