"""Physical layout and reuse: repartition, coalesce, partition profiles, file inventories, caching, statistics."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files under this size are reported as small: each costs a task and a footer read.
SMALL_FILE_BYTES = 32 * 1024 * 1024


def suggested_partitions(spark: SparkSession, per_core: int = 3) -> int:
    """Three to four partitions per core keeps every core busy through stragglers."""
    return max(1, spark.sparkContext.defaultParallelism * per_core)


def repartition_to(df: DataFrame, n: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Shuffle into ``n`` partitions (hash on ``by`` when given)."""
    n = n or suggested_partitions(df.sparkSession)
    return df.repartition(n, *by) if by else df.repartition(n)


def coalesce_to(df: DataFrame, n: int) -> DataFrame:
    """Merge down to at most ``n`` partitions without a shuffle; never increases the count."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df`` as ``(partition, rows)``: a distributed count, not a driver listing."""
    return (df.select(F.spark_partition_id().alias("partition"))
              .groupBy("partition").agg(F.count(F.lit(1)).alias("rows")))


def file_inventory(spark: SparkSession, path: str, fmt: str = "parquet",
                   small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Files of a dataset with their size and row count, flagging small files.

    Uses the scan's hidden ``_metadata`` column, so files are listed and counted by
    the executors reading them; nothing is listed on the driver beyond Spark's own
    file index.
    """
    df = spark.read.format(fmt).load(path)
    return (df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("bytes"))
              .groupBy("file_path", "bytes").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("small_file", F.col("bytes") < F.lit(small_bytes)))


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` in memory (spilling to disk) for the block, then release it."""
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def column_statistics(spark: SparkSession, table: str, cols: Sequence[str], distinct_error: float = 0.01) -> DataFrame:
    """Compute optimizer statistics (distinct count, min, max, nulls) for join keys of a catalog table.

    The statistics land in the catalog, where the cost-based optimizer reads them to
    order joins and size broadcasts; they are returned as ``(column, statistic, value)``.
    """
    setting = "spark.sql.statistics.ndv.maxError"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(distinct_error))
    try:
        spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(cols)}")
    finally:
        spark.conf.set(setting, before)
    rows = [spark.sql(f"DESCRIBE EXTENDED {table} {c}").withColumn("column", F.lit(c)) for c in cols]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("column", F.col("info_name").alias("statistic"), F.col("info_value").alias("value"))
