"""Readers for lake files: Parquet, header CSV, JSON, schema-enforced and many-file scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READ_FORMATS = ("parquet", "csv", "json", "orc", "text", "avro")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a Parquet table kept as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_data(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read Parquet, header CSV (every column text) or JSON (schema inferred) from a path or glob.

    An unknown format raises instead of returning nothing.
    """
    if fmt == "parquet":
        return spark.read.parquet(*_paths(path))
    if fmt == "csv":
        return read_csv(spark, path)
    if fmt == "json":
        return spark.read.json(_paths(path))
    raise ValueError(f"unsupported input format {fmt!r}; expected parquet, csv or json")


def read_csv(spark: SparkSession, path: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Header CSV where every column stays text; callers cast on entry."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(_paths(path))


def read_many(spark: SparkSession, paths: Sequence[str], schema: T.StructType, fmt: str = "json") -> DataFrame:
    """One parallel scan over a list of (small) files under a declared schema.

    Spark lists all files once and packs them into read tasks, instead of one job
    per file followed by a chain of unions.
    """
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(list(paths))


class SchemaMismatch(ValueError):
    """A declared column is missing from the files or stored with another type."""


def read_with_schema(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read files under a declared schema, refusing files that do not match it.

    The file schema is compared with the declaration before any data is read, so a
    type mismatch fails fast with the column's name instead of surfacing (or being
    hidden) at the first action. Undeclared columns are left out.
    """
    found = spark.read.format(fmt).load(_paths(path)).schema
    by_name = {f.name: f.dataType for f in found.fields}
    for field in schema.fields:
        if field.name not in by_name:
            raise SchemaMismatch(f"declared column {field.name!r} is absent from {path}")
        if by_name[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name!r} is {by_name[field.name].simpleString()} in {path}, "
                f"declared {field.dataType.simpleString()}")
    return spark.read.schema(schema).format(fmt).load(_paths(path)).select(*schema.fieldNames())


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal lookup table (or an empty one) under a declared schema."""
    return spark.createDataFrame(list(rows), schema)
