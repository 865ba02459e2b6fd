"""Writers: whole-table overwrite, partitioned append, one-file reports, landing areas, lakehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WRITE_FORMATS = ("parquet", "json", "csv", "orc")
LAKEHOUSE_FORMATS = ("delta", "iceberg")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write ``df`` at ``path`` (overwrite by default) in a built-in file format."""
    if fmt not in WRITE_FORMATS:
        raise ValueError(f"unsupported output format {fmt!r}; expected one of {WRITE_FORMATS}")
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def write_partitioned(df: DataFrame, path: str, by: str | Sequence[str], mode: str = "append",
                      fmt: str = "parquet", rebalance: bool = True) -> str:
    """Append (or overwrite) a directory-partitioned dataset.

    With ``rebalance`` the rows are shuffled on the partition columns under Spark's
    ``REBALANCE`` hint: adaptive execution then splits a partition value that is
    too large for one task into several files and merges small ones, so each
    folder gets few, reasonably sized files even when one value holds a third of
    the rows.
    """
    cols = [by] if isinstance(by, str) else list(by)
    out = df.hint("rebalance", *cols) if rebalance else df
    out.write.mode(mode).format(fmt).partitionBy(*cols).save(path)
    return path


def replace_partition(df: DataFrame, path: str, by: str, value: object, fmt: str = "parquet") -> str:
    """Make the rows of ``df`` the only ones that a partitioned dataset has for ``by`` = ``value``.

    Other partitions and their files stay as they are. New files replace the old when all of them are written, so a
    failed run leaves the old rows in place. Without rows the partition ends up empty.
    """
    seen = Observation()
    rows = df.filter(F.col(by) == F.lit(value)).observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").format(fmt).partitionBy(by).save(path)
    if not seen.get["rows"]:
        df.drop(by).limit(0).write.mode("overwrite").format(fmt).save(f"{path}/{by}={value}")
    return path


def write_bucketed(df: DataFrame, table: str, path: str, by: str, buckets: int | None = None) -> str:
    """Store ``df`` at ``path`` as table ``table``, dealt into buckets by ``by`` and sorted by it.

    Tables with equal buckets join on ``by`` without moving a row. The number of buckets defaults to the session's
    shuffle partitions. An existing table of that name is replaced.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    (df.repartition(buckets, by).write.mode("overwrite").format("parquet").option("path", path)
       .bucketBy(buckets, by).sortBy(by).saveAsTable(table))
    return table


def write_sorted(df: DataFrame, path: str, key: str, *order: str, row_group_bytes: int = 16 << 20) -> str:
    """Write ``df`` sorted by ``key`` over all files, with a Bloom filter on it in every row group.

    A lookup of one key skips all row groups but those that hold it, without a folder for each key.
    """
    (df.repartitionByRange(key, *order).sortWithinPartitions(key, *order).write.mode("overwrite")
       .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.block.size", str(row_group_bytes)).parquet(path))
    return path


def write_report(df: DataFrame, path: str, order: str | Sequence[str], fmt: str = "json") -> str:
    """Write a small result as exactly one file, rows in ``order``.

    Only for results already reduced to report size (totals per company or day):
    the rows are gathered into one writer task.
    """
    cols = [order] if isinstance(order, str) else list(order)
    (df.repartition(1).sortWithinPartitions(*cols)
       .write.mode("overwrite").format(fmt).save(path))
    return path


def landing_path(root: str, source: str, entity: str, fmt: str) -> str:
    """Folder of one landed entity: ``root/source/entity/format/``."""
    return f"{root.rstrip('/')}/{source}/{entity}/{fmt}"


def write_landing(df: DataFrame, root: str, source: str, entity: str, fmt: str = "json") -> str:
    """Append a batch of records under ``root/source/entity/format/``."""
    path = landing_path(root, source, entity, fmt)
    write_table(df, path, fmt=fmt, mode="append")
    return path


# A class each optional connector ships, to tell whether its package is on the session's classpath.
CONNECTOR_CLASSES = {
    "delta": "io.delta.sql.DeltaSparkSessionExtension",
    "iceberg": "org.apache.iceberg.spark.source.IcebergSource",
    "kafka": "org.apache.spark.sql.kafka010.KafkaSourceProvider",
    "avro": "org.apache.spark.sql.avro.AvroDataToCatalyst",
}


def connector_available(spark: SparkSession, name: str) -> bool:
    """True when the optional connector ``name`` (delta, iceberg, kafka, avro) is installed in the session."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(CONNECTOR_CLASSES[name])
        return True
    except Exception:
        return False


def lakehouse_available(spark: SparkSession, fmt: str) -> bool:
    """True when the session can load the ``delta`` or ``iceberg`` data source."""
    return connector_available(spark, fmt)


class FormatUnavailable(RuntimeError):
    """The requested table format is not installed in this session."""


def write_lakehouse(df: DataFrame, path: str, fmt: str = "delta") -> str:
    """Replace a transactional (Delta or Iceberg) table with ``df`` in one commit.

    The table format's own overwrite keeps the previous version readable until the
    new one commits. When the format is not installed this raises instead of quietly
    writing plain files, which would lose the atomic replace.
    """
    if fmt not in LAKEHOUSE_FORMATS:
        raise ValueError(f"{fmt!r} is not a transactional table format; expected one of {LAKEHOUSE_FORMATS}")
    if not lakehouse_available(df.sparkSession, fmt):
        raise FormatUnavailable(
            f"the {fmt} table format is not available in this Spark session; "
            f"add its package to the session to write transactional tables")
    df.write.format(fmt).mode("overwrite").save(path)
    return path
