"""Streams really run: restarts neither lose nor repeat messages, the fraud alert job matches its queries,
windows agree with their batch twins, and continuous landing runs on a continuous source."""

from __future__ import annotations

import pytest

import time

from pyspark.sql import functions as F

from tessera.plans import rides as R
from tessera.session import scratch_path
from tessera.sources.schemas import RIDE_SCHEMA
from tessera.streaming.topics import parse_topic, topic_source
from tessera.streaming.windows import closed_windows, fare_per_minute


def _rows(df):
    from tests.oracle import norm
    return sorted(repr(norm(tuple(r))) for r in df.collect())


def test_topic_landing_resumes_without_loss_or_duplicates(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/ride_feed.parquet")
    src = scratch_path(spark, "feed-parts")
    feed.filter("offset % 2 = 0").coalesce(1).write.parquet(src)
    out = scratch_path(spark, "landing-restart")
    R.land_topics(spark, src, out, [R.RIDE_TOPIC, R.CUSTOMER_TOPIC], file_glob=None)
    first = spark.read.parquet(f"{out}/{R.RIDE_TOPIC}").count()
    feed.filter("offset % 2 = 1").coalesce(1).write.mode("append").parquet(src)
    R.land_topics(spark, src, out, [R.RIDE_TOPIC, R.CUSTOMER_TOPIC], file_glob=None)
    R.land_topics(spark, src, out, [R.RIDE_TOPIC, R.CUSTOMER_TOPIC], file_glob=None)
    landed = spark.read.parquet(f"{out}/{R.RIDE_TOPIC}")
    assert 0 < first < landed.count()
    expected = R.ride_topic_landing(spark, sf001)
    assert _rows(landed.select(*expected.columns)) == _rows(expected)


def test_fraud_alert_job_matches_the_alert_queries(spark, sf001):
    out = scratch_path(spark, "fraud-alerts")
    paths = R.run_fraud_alerts(spark, sf001, out, file_glob="ride_feed.parquet")
    customers = spark.read.parquet(paths["customer_alerts"]).select("window", "customer_id", "total_fare",
                                                                     "ride_count")
    drivers = spark.read.parquet(paths["driver_alerts"]).select("window", "driver_id", "ride_count", "customer_ids")
    assert _rows(customers) == _rows(R.customer_fraud_alerts(spark, sf001))
    assert _rows(drivers) == _rows(R.driver_fraud_alerts(spark, sf001))


def test_stream_windows_equal_batch_windows_closed_by_the_watermark(spark, odd):
    streamed = R.driver_fare_per_minute(spark, odd)
    rides = parse_topic(topic_source(spark, odd, [R.RIDE_TOPIC], streaming=False, file_glob="ride_feed.parquet"),
                        RIDE_SCHEMA)
    latest = rides.agg(F.max("event_time")).first()[0]
    batch = closed_windows(fare_per_minute(rides, watermark=None), "tumbling_window", latest, 60)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_salted_stream_joins_equal_plain_joins(spark, odd):
    from tessera.streaming.joins import stream_join, stream_join_three
    rides = R.parsed(spark, odd, R.RIDE_TOPIC, streaming=False)
    customers = R.parsed(spark, odd, R.CUSTOMER_TOPIC, streaming=False).drop("event_time")
    drivers = R.parsed(spark, odd, R.DRIVER_TOPIC, streaming=False).drop("event_time")
    plain = stream_join(rides, customers)
    assert _rows(stream_join(rides, customers, salts=5)) == _rows(plain)
    plain3 = stream_join_three(rides, customers, drivers)
    salted3 = stream_join_three(rides, customers, drivers, salts=5)
    assert salted3.columns == plain3.columns
    assert _rows(salted3) == _rows(plain3)


def test_stream_sessions_equal_bucketed_batch_sessions(spark, sf001):
    from tessera.operators.sessions import session_counts
    streamed = R.driver_sessions(spark, sf001)
    drivers = R.parsed(spark, sf001, R.DRIVER_TOPIC, streaming=False)
    latest = drivers.agg(F.max("event_time")).first()[0]
    batch = closed_windows(session_counts(drivers, "driver_id", "10 minutes"), "session_window", latest, 300)
    assert _rows(streamed) == _rows(batch.select(*streamed.columns))


def test_feed_reads_the_same_from_one_file_and_from_several(spark, tiny):
    from tessera.session import scratch_path
    several = scratch_path(spark, "feed-parts")
    spark.read.parquet(f"{tiny}/ride_feed.parquet").repartition(4).write.parquet(f"{several}/ride_feed.parquet")
    for query in (R.customer_topic_landing, R.customer_activity_sliding, R.ride_customer_stream_join):
        one, four = query(spark, tiny), query(spark, several)
        assert one.count() == four.count() > 0 and one.exceptAll(four).isEmpty()


def test_null_and_fractional_fields_are_bad(spark):
    from tessera.streaming.quality import ride_message_reason
    # Made-up messages for the test.
    texts = {'{"ride_id": null}': "bad_field", '{"start_time": 1710000000.0}': "bad_field", '{"start_time": 1710000000}': None,
             '{"end_time": null}': "bad_field", '{"ride_id": "7", "fare": 2.5}': None, '{"start_location": null}': "bad_field"}
    rows = spark.createDataFrame([(t.encode(), t) for t in texts], "value binary, text string")
    assert {r.text: r.reason for r in rows.select("text", ride_message_reason().alias("reason")).collect()} == texts


def test_an_unreadable_report_is_an_error(spark):
    with pytest.raises(Exception):
        R.late_ride_drops_from(spark, "/no/such/feed")
