"""Run numpy or Python helpers over columns of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

Compute = Callable[..., Sequence[pa.Array]]


def with_columns(df: DataFrame, inputs: Sequence[str], compute: Callable[[], Compute],
                 fields: dict[str, DataType], keep: Sequence[str] | None = None) -> DataFrame:
    """``df``'s ``keep`` columns (all by default) plus the columns that ``compute`` derives from ``inputs``.

    ``compute`` is called once per task and returns the function that turns the input arrays of
    each batch into the new arrays. A new column replaces a kept one of the same name.
    """
    kept = [c for c in (df.columns if keep is None else keep) if c not in fields]
    schema = StructType([df.schema[c] for c in kept] + [StructField(n, t) for n, t in fields.items()])
    names = [*kept, *fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = compute()
        for batch in batches:
            if batch.num_rows:
                made = step(*(batch.column(c) for c in inputs))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *made], names=names)

    return df.select(*dict.fromkeys([*kept, *inputs])).mapInArrow(run, schema)


def numbered(df: DataFrame, **used: str) -> DataFrame:
    """``df`` with the ``used`` columns under the names given and all others named by their place.

    Columns that are added afterwards then clash with none, whatever the caller's are called; ``toDF`` gives the names back.
    """
    names = {column: name for name, column in used.items()}
    return df.toDF(*[names.get(c, f"column{i}") for i, c in enumerate(df.columns)])


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def identified(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """``doc_id``, ``text`` and ``text_key``, a hash that tells rows apart that share an id."""
    return df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *more,
                     F.xxhash64(text_col).alias("text_key"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on both parts of a document's identity; null ids match each other."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])
