"""Message topics stored as files: append keyed records with consecutive offsets, and read them back.

A stand-in for a broker where none can be reached. Each topic has a fixed number of partitions; a record's key
decides its partition, and offsets count up within it, as consumers of a broker expect.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

RECORD_SCHEMA = "key binary, value binary, topic string, offset long, timestamp timestamp, partition int"


class TopicUnavailable(RuntimeError):
    """The named topic does not exist in the log."""


class PublishMismatch(RuntimeError):
    """What was read back from a topic differs from what was published."""


def create_topic(spark: SparkSession, log: str, topic: str, partitions: int = 8) -> None:
    """Create an empty topic; an existing one is refused."""
    spark.range(1).select(F.lit(partitions).alias("partitions")).write.mode("errorifexists").parquet(f"{log}/{topic}/settings")
    spark.createDataFrame([], RECORD_SCHEMA).write.partitionBy("partition").parquet(f"{log}/{topic}/records")


def topic_partitions(spark: SparkSession, log: str, topic: str) -> int:
    """Number of partitions of a topic."""
    try:
        return spark.read.schema("partitions int").parquet(f"{log}/{topic}/settings").first()[0]
    except AnalysisException as error:
        raise TopicUnavailable(f"topic {topic!r} does not exist in the message log {log}") from error


def read_topic(spark: SparkSession, log: str, topic: str, start: Mapping[int, int] | None = None) -> DataFrame:
    """All records of a topic, or those from the offsets ``start`` names for its partitions."""
    partitions = topic_partitions(spark, log, topic)
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{log}/{topic}/records")
    if start:
        first = F.element_at(F.create_map(*(F.lit(x) for p in range(partitions) for x in (p, start.get(p, 0)))), F.col("partition"))
        records = records.filter(F.col("offset") >= first)
    return records.select("key", "value", "topic", "partition", "offset", "timestamp")


def append_messages(messages: DataFrame, log: str, topic: str) -> dict[int, int]:
    """Append ``key`` and ``value`` (text or bytes) to a topic and return the next offset of each partition before it.

    Every task numbers its own records; offsets follow from the counts of the tasks before it, so
    no partition passes through one task. Only one job may append to a topic at a time.
    """
    spark = messages.sparkSession
    partitions = topic_partitions(spark, log, topic)
    start = {r[0]: r[1] for r in read_topic(spark, log, topic).groupBy("partition").agg(F.max("offset") + 1).collect()}
    path = scratch_path(spark, "messages")
    keyed = messages.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    dealt = keyed.withColumn("partition", F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(partitions)).cast("int"))
    dealt.sortWithinPartitions("partition").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    counts = rows.groupBy("partition", "task").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.select("partition", "task", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    next_offset = F.element_at(F.create_map(*(F.lit(x) for p in range(partitions) for x in (p, start.get(p, 0)))), F.col("partition"))
    offset = F.col("row") - F.col("first") + F.col("before") + next_offset
    (rows.join(known, ["partition", "task"])
     .select("key", "value", F.lit(topic).alias("topic"), offset.cast("long").alias("offset"), F.current_timestamp().alias("timestamp"), "partition")
     .write.mode("append").partitionBy("partition").parquet(f"{log}/{topic}/records"))
    return {p: start.get(p, 0) for p in range(partitions)}


def check_published(messages: DataFrame, records: DataFrame) -> None:
    """Raise unless ``records`` hold each message of ``messages`` as often as it was sent, and nothing else.

    Messages are compared by two hashes of key and value, so that neither side's text is shuffled.
    """
    def counted(df: DataFrame, sign: int) -> DataFrame:
        key, value = F.col("key").cast("binary"), F.col("value").cast("binary")
        return df.select(F.xxhash64(key.isNull(), key, value.isNull(), value).alias("a"), F.xxhash64(F.lit(1), value, key).alias("b"), F.lit(sign).alias("n"))

    left = counted(messages, 1).unionByName(counted(records, -1)).groupBy("a", "b").agg(F.sum("n").alias("n")).filter("n != 0")
    missing, extra = left.agg(F.coalesce(F.sum(F.greatest("n", F.lit(0))), F.lit(0)), F.coalesce(F.sum(F.greatest(-F.col("n"), F.lit(0))), F.lit(0))).first()
    if missing or extra:
        raise PublishMismatch(f"{missing} published records are missing or changed; {extra} records were read that nobody published")


def publish_checked(messages: DataFrame, log: str, topic: str) -> DataFrame:
    """Append ``messages`` to a topic, read them back and compare; returns the records read back."""
    start = append_messages(messages, log, topic)
    records = read_topic(messages.sparkSession, log, topic, start)
    check_published(messages, records)
    return records
