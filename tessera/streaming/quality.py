"""Quarantine of ride messages that cannot be parsed, with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_OR_TEXT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)|STRING)$"


def _kind(v: Column, path: str) -> Column:
    """Type name of the JSON value at ``path`` (NULL when absent, VOID for a JSON null)."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _bad(kind: Column, pattern: str) -> Column:
    return kind.isNotNull() & ~kind.rlike(pattern)


def _bad_location(v: Column, field: str) -> Column:
    loc = _kind(v, f"$.{field}")
    not_object = loc.isNotNull() & ~loc.startswith("OBJECT")
    bad_coord = (_bad(_kind(v, f"$.{field}.lat"), _NUMBER) | _bad(_kind(v, f"$.{field}.lon"), _NUMBER))
    return not_object | (loc.startswith("OBJECT") & bad_coord)


def ride_message_reason(value: str = "value") -> Column:
    """Why a ride message cannot be used: null_value, malformed, bad_field; NULL when it is good.

    Kinds are read from the message's own JSON (as a variant), so a fare sent as
    text is told apart from a fare that is absent. A JSON null is a value of the wrong
    kind, and times must be written without a fraction.
    """
    raw = F.col(value)
    text = raw.cast("string")
    v = F.try_parse_json(text)
    top = F.schema_of_variant(v)
    malformed = (~F.is_valid_utf8(text) | v.isNull() | ~top.startswith("OBJECT")
                 | ~text.rlike(r"\}\s*$"))
    bad_field = (
        _bad(_kind(v, "$.ride_id"), _NUMBER_OR_TEXT)
        | _bad(_kind(v, "$.driver_id"), _NUMBER_OR_TEXT)
        | _bad(_kind(v, "$.customer_id"), _NUMBER_OR_TEXT)
        | _bad(_kind(v, "$.start_time"), _INTEGER)
        | _bad(_kind(v, "$.end_time"), _INTEGER)
        | _bad(_kind(v, "$.fare"), _NUMBER)
        | _bad_location(v, "start_location")
        | _bad_location(v, "end_location")
    )
    return (F.when(raw.isNull(), F.lit("null_value"))
             .when(malformed, F.lit("malformed"))
             .when(bad_field, F.lit("bad_field")))


def split_messages(raw: DataFrame, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """(good messages, bad messages with a ``reason`` column), from one classification pass."""
    tagged = raw.withColumn("reason", ride_message_reason(value))
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())
