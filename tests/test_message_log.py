"""The stored message log: offsets, checks on reading back, and missing topics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.streaming import message_log as M


@pytest.fixture
def log(spark):
    path = scratch_path(spark, "log-test")
    M.create_topic(spark, path, "rides", partitions=3)
    return path


@pytest.fixture(scope="module")
def messages(spark):
    # Made-up messages with a repeated one, one without a key and one without a value.
    return (spark.range(500).selectExpr("cast(id % 90 as string) as key", "concat('message ', id) as value").repartition(7)
            .union(spark.createDataFrame([("1", "again"), ("1", "again"), (None, "no key"), ("2", None)], "key string, value string")))


def test_offsets_count_up_within_each_partition(spark, log, messages):
    for _ in range(2):
        assert M.publish_checked(messages, log, "rides").count() == 504
    records = M.read_topic(spark, log, "rides")
    by = records.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"), F.countDistinct("offset").alias("d"))
    rows = by.collect()
    assert len(rows) == 3 and sum(r.n for r in rows) == 1008
    assert all(r.first == 0 and r.last == r.n - 1 == r.d - 1 for r in rows)
    assert records.filter("key is not null").groupBy("key").agg(F.countDistinct("partition").alias("p")).filter("p > 1").isEmpty()


@pytest.mark.parametrize("change", ["value != 'message 7'", "changed", "extra"])
def test_reading_back_notices_differences(messages, change):
    records = messages
    if change == "changed":
        records = messages.withColumn("value", F.when(F.col("value") == "message 7", "message seven").otherwise(F.col("value")))
    elif change == "extra":
        records = messages.union(messages.filter("value = 'again'").limit(1))
    else:
        records = messages.filter(f"value is null or {change}")
    with pytest.raises(M.PublishMismatch):
        M.check_published(messages, records)
    M.check_published(messages, messages.repartition(3))


def test_a_missing_topic_is_named(spark, log, messages):
    with pytest.raises(M.TopicUnavailable, match="'trips' does not exist"):
        M.append_messages(messages, log, "trips")
