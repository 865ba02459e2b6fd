"""Projections, filters, sorts, limits, samples and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def project(df: DataFrame, cols: Sequence[str | Column], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select columns (names or expressions), then rename some of them."""
    out = df.select(*cols)
    return out.withColumnsRenamed(dict(rename)) if rename else out


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows meeting a Column predicate or SQL predicate text."""
    return df.filter(F.expr(condition) if isinstance(condition, str) else condition)


def filter_active(df: DataFrame, min_stars: float = 1.0, col: str = "stars") -> DataFrame:
    """Businesses rated at least ``min_stars``; NULL ratings are not active and ``is_open`` is ignored."""
    return df.filter(F.col(col) >= F.lit(min_stars))


def filter_time_range(df: DataFrame, col: str, lo, hi, closed: str = "left") -> DataFrame:
    """Rows whose ``col`` lies between ``lo`` and ``hi``.

    ``closed`` is ``left`` (half-open, for timestamps) or ``both`` (closed, for
    fixed-width time text). Bounds are literals typed like the column, so the
    comparison reaches the Parquet scan as a pushed filter.
    """
    dtype = df.schema[col].dataType
    lo_l, hi_l = F.lit(lo).cast(dtype), F.lit(hi).cast(dtype)
    upper = F.col(col) <= hi_l if closed == "both" else F.col(col) < hi_l
    return df.filter((F.col(col) >= lo_l) & upper)


def point_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``; on directory-partitioned data this prunes folders."""
    return df.filter(F.col(key) == F.lit(value).cast(df.schema[key].dataType))


def flatten_struct(df: DataFrame, col: str, names: Mapping[str, str] | None = None) -> DataFrame:
    """Promote the fields of struct ``col`` (recursively) to top-level columns in its place.

    A NULL struct gives NULL in all of its fields. ``names`` renames promoted fields.
    """
    out: list[Column] = []
    for f in df.schema.fields:
        if f.name == col:
            out.extend(_leaves(F.col(f"`{col}`"), f.dataType, names or {}))
        else:
            out.append(F.col(f"`{f.name}`"))
    return df.select(*out)


def flatten_all(df: DataFrame) -> DataFrame:
    """Promote every struct column's leaf fields to top-level columns."""
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            df = flatten_struct(df, f.name)
    return df


def _leaves(base: Column, dtype: T.StructType, names: Mapping[str, str]) -> list[Column]:
    cols: list[Column] = []
    for f in dtype.fields:
        child = base.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            cols.extend(_leaves(child, f.dataType, names))
        else:
            cols.append(child.alias(names.get(f.name, f.name)))
    return cols


def stamp_ingestion(df: DataFrame, at, name: str = "ingestion_timestamp") -> DataFrame:
    """Add a load-date column; ``at`` is a date, date text or a Column."""
    value = at if isinstance(at, Column) else F.lit(str(at)).cast("date")
    return df.withColumn(name, value)


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global sort (a range shuffle); use only where the output order is the product."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k plus one small final merge,
    never a full sort; the rank is numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A bounded fetch, in place of collecting a whole table."""
    return df.limit(n)


# Up to this size a sample is a per-partition top-n, for which each task buffers up to 2n rows.
TOP_SAMPLE = 1_000_000
_DRAW_BINS = 1 << 20


def sample_rows(df: DataFrame, n: int, seed: int = 42, top_sample: int = TOP_SAMPLE) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement.

    Each row draws a seeded uniform number where it is read; the ``n`` smallest
    draws are kept through a per-partition top-``n`` and one small merge, so the
    cost is a single scan with no full shuffle. The same seed over the same files
    gives the same rows. When ``n`` reaches the row count every row is returned. Above
    ``top_sample`` rows the cut-off draw is located in a histogram first, and rows below it are kept
    where they are read.
    """
    if n <= 0:
        return df.limit(0)
    draw = "__draw"
    drawn = df.withColumn(draw, F.rand(seed))
    if n <= top_sample:
        return drawn.orderBy(draw).limit(n).drop(draw)
    place = F.floor(F.col(draw) * _DRAW_BINS)
    upto = F.sum("count").over(Window.orderBy("bin"))
    cut = drawn.groupBy(place.alias("bin")).count().withColumn("upto", upto).filter(F.col("upto") >= n).orderBy("bin").first()
    if cut is None:
        return df
    rest = drawn.filter(place == cut["bin"]).orderBy(draw).limit(n - cut["upto"] + cut["count"])
    return drawn.filter(place < cut["bin"]).unionByName(rest).drop(draw)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union of every input, columns matched by name."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def amplify_skew(df: DataFrame, col: str, value, copies: int = 5) -> DataFrame:
    """The original rows plus ``copies`` copies of each row with ``col`` set to ``value``.

    The copies come from one ``explode`` per row, so the work spreads with the input
    partitions; no shuffle is needed.
    """
    dtype = df.schema[col].dataType
    moved = (df.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
               .withColumn(col, F.lit(value).cast(dtype))
               .drop("__copy"))
    return df.unionByName(moved)
