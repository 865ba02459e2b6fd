"""Column expressions built from Spark's native functions (JVM-side, code-generated)."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# For-hire licence codes and the company each one belongs to.
LICENCE_COMPANIES = {
    "HV0002": "Juno",
    "HV0003": "Uber",
    "HV0004": "Via",
    "HV0005": "Lyft",
}
UNKNOWN_COMPANY = "Unknown"

# The six fare parts that make up a trip's total fare.
FARE_PARTS = ["base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "tips"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_values(col: str | Column, mapping: Mapping[str, str], default: str | Column | None = None) -> Column:
    """Map exact values through ``mapping`` as one CASE expression.

    ``default`` is what an unmapped or NULL value becomes; ``None`` keeps the
    original value (so NULL stays NULL).
    """
    c = _col(col)
    expr = None
    for code, name in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(name)) if expr is None else expr.when(c == F.lit(code), F.lit(name))
    fallback = c if default is None else (F.lit(default) if isinstance(default, str) else default)
    return fallback if expr is None else expr.otherwise(fallback)


def company_name(col: str | Column = "hvfhs_license_num", default: str | None = UNKNOWN_COMPANY) -> Column:
    """Decode a for-hire licence code to its company; anything else becomes ``default``."""
    return decode_values(col, LICENCE_COMPANIES, default)


def epoch_seconds(col: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.unix_seconds(_col(col))


def durations(start: str | Column, end: str | Column, prefix: str = "time_taken") -> list[Column]:
    """Seconds between two timestamps (whole seconds each) and the same span in minutes and hours."""
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return [
        seconds.alias(f"{prefix}_seconds"),
        (seconds / F.lit(60.0)).alias(f"{prefix}_minutes"),
        (seconds / F.lit(3600.0)).alias(f"{prefix}_hours"),
    ]


def total_fare(parts: Sequence[str] = FARE_PARTS) -> Column:
    """Sum of the fare parts; NULL when any part is NULL, like SQL ``+``."""
    expr = _col(parts[0])
    for p in parts[1:]:
        expr = expr + _col(p)
    return expr


def epoch_to_text(col: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as text in the session time zone."""
    return F.from_unixtime(_col(col), fmt)


def text_length(col: str | Column) -> Column:
    """Number of characters in a text value; NULL stays NULL."""
    return F.char_length(_col(col))


def is_blank(col: str | Column) -> Column:
    """True for NULL, empty text or text of only space characters (tabs are not blank)."""
    c = _col(col)
    return c.isNull() | (F.rtrim(F.ltrim(c)) == F.lit(""))


def salt_key(col: str | Column, bucket: Column) -> Column:
    """``<key>_<bucket>``; a NULL key stays NULL so it still matches nothing."""
    c = _col(col)
    return F.when(c.isNotNull(), F.concat(c.cast("string"), F.lit("_"), bucket.cast("string")))


def deterministic_bucket(cols: Sequence[str | Column], n: int, seed: int = 42) -> Column:
    """A bucket in ``[0, n)`` from a hash of ``cols``: the same row always lands in the same bucket."""
    return F.pmod(F.xxhash64(F.lit(seed), *[_col(c) for c in cols]), F.lit(n)).cast("int")


def round_half_up(col: str | Column, digits: int = 2) -> Column:
    """Half-up rounding of a number to ``digits`` decimals."""
    return F.round(_col(col), digits)


def parse_json(col: str | Column, schema: T.StructType) -> Column:
    """Bytes or text to a struct under ``schema``.

    A field that is absent or of the wrong kind is NULL; input that is NULL or not
    one parsable JSON object gives NULL in every field. Text fields keep the digits
    of a JSON number.
    """
    text = _col(col).cast("string")
    # from_json keeps the fields read before a truncation point or ahead of trailing text;
    # only one whole object counts.
    whole = F.json_object_keys(text).isNotNull() & text.rlike(r"\}\s*$")
    return F.when(whole, F.from_json(text, schema, {"mode": "PERMISSIVE"}))


def to_json_value(cols: Sequence[str | Column]) -> Column:
    """Encode columns as one JSON object, nested structs as nested objects."""
    return F.to_json(F.struct(*[_col(c) for c in cols]))


def normalize_name(name: str) -> str:
    """Column-name normal form: trimmed, lower case, spaces to underscores, no parentheses."""
    return re.sub(r"[()]", "", name.strip().lower().replace(" ", "_"))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normal form."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every float and double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType))
                        .otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def clean_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NaN to NULL in floating columns, then per-column defaults for NULLs."""
    return nan_to_null(df).fillna(dict(defaults))


def stamp_text(at: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """A load time as text with milliseconds; ``at`` is a timestamp column or timestamp text."""
    c = F.to_timestamp(F.lit(at)) if isinstance(at, str) else at
    return F.date_format(c, fmt)


def surrogate_ids(df: DataFrame, key_cols: Sequence[str], seed: int = 42) -> DataFrame:
    """Add ``hash_id`` (Murmur3 of the key columns), ``uuid`` (random) and ``rand_id`` (seeded integer).

    Only ``hash_id`` is reproducible from the data; the others differ on every run.
    """
    return df.select(
        "*",
        F.hash(*[_col(c) for c in key_cols]).alias("hash_id"),
        F.expr("uuid()").alias("uuid"),
        F.floor(F.rand(seed) * F.lit(2**31 - 1)).cast("int").alias("rand_id"),
    )
