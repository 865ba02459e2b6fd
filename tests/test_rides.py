"""Ride-stream jobs: SQL twins over the feed, Avro decoding by brute force, message round trips, restarts."""

from __future__ import annotations

import struct

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.plans import rides as R
from tessera.sources.schemas import RIDE_SCHEMA
from tests.oracle import assert_same

CASES = [
    (R.driver_fare_per_minute, R.DRIVER_FARE_PER_MINUTE_SQL),
    (R.customer_activity_sliding, R.CUSTOMER_ACTIVITY_SLIDING_SQL),
    (R.driver_sessions, R.DRIVER_SESSIONS_SQL),
    (R.ride_customer_stream_join, R.RIDE_CUSTOMER_STREAM_JOIN_SQL),
    (R.ride_profile_stream_join, R.RIDE_PROFILE_STREAM_JOIN_SQL),
    (R.customer_fraud_alerts, R.CUSTOMER_FRAUD_ALERTS_SQL),
    (R.driver_fraud_alerts, R.DRIVER_FRAUD_ALERTS_SQL),
    (R.fraud_alert_streams, R.FRAUD_ALERT_STREAMS_SQL),
    (R.ride_message_publish, R.RIDE_MESSAGE_PUBLISH_SQL),
    (R.enriched_rides, R.ENRICHED_RIDES_SQL),
    (R.profile_history, R.PROFILE_HISTORY_SQL),
    (R.ride_topic_landing, R.RIDE_TOPIC_LANDING_SQL),
    (R.customer_topic_landing, R.CUSTOMER_TOPIC_LANDING_SQL),
    (R.driver_topic_landing, R.DRIVER_TOPIC_LANDING_SQL),
    (R.ride_message_quarantine, R.RIDE_MESSAGE_QUARANTINE_SQL),
    (R.driver_ride_sessions, R.DRIVER_RIDE_SESSIONS_SQL),
    (R.ride_arrival_lateness, R.RIDE_ARRIVAL_LATENESS_SQL),
    (R.late_ride_drops_exact, R.LATE_RIDE_DROPS_EXACT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ride_streams_match_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), root, sql)


def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def test_encoded_messages_parse_back_to_the_same_rides(spark, sf001):
    encoded = R.ride_message_encoding(spark, sf001)
    back = encoded.select("key", F.from_json("value", RIDE_SCHEMA).alias("r")).select("key", "r.*")
    source = R.parsed(spark, sf001, R.RIDE_TOPIC, streaming=False).drop("event_time").dropna()
    source = source.filter("start_location.lat IS NOT NULL AND start_location.lon IS NOT NULL "
                           "AND end_location.lat IS NOT NULL AND end_location.lon IS NOT NULL")
    assert back.filter(F.col("key") != F.col("ride_id")).count() == 0
    assert back.drop("key").exceptAll(source).count() == 0
    assert source.exceptAll(back.drop("key")).count() == 0


def test_parse_json_takes_only_one_whole_object(spark):
    from tessera.functions.columns import parse_json
    from tessera.streaming.quality import ride_message_reason
    # Made-up message values: good, trailing text, truncated, wrong kind, not an object, NULL.
    values = ['{"ride_id": 1, "fare": 2.5}', '{"ride_id": 1} trailing', '{"ride_id": 1, "fare"',
              '{"ride_id": 1, "fare": "2.5"}', '[1, 2]', None, '{"ride_id": 1, "start_location": 5}\n']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    out = df.select(parse_json("value", RIDE_SCHEMA).alias("r"), ride_message_reason().alias("why")).collect()
    assert [(r.r.ride_id if r.r else None) for r in out] == ["1", None, None, "1", None, None, "1"]
    assert out[3].r.fare is None and out[0].r.fare == 2.5
    assert [r.why for r in out] == [None, "malformed", "malformed", "bad_field", "malformed", "null_value",
                                    "bad_field"]


def test_arrival_lateness_chunks_do_not_change_the_answer(spark, sf001):
    from tessera.streaming.late import arrival_lateness
    rides = R.parse_topic(R.feed(spark, sf001, [R.RIDE_TOPIC], streaming=False), RIDE_SCHEMA,
                          keep=["partition", "offset"])
    one = arrival_lateness(rides, chunk=10**9).select("partition", "offset", "seen_max", "lateness")
    many = arrival_lateness(rides, chunk=7).select("partition", "offset", "seen_max", "lateness")
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


def test_messages_behind_the_watermark_of_their_batch_are_dropped(spark):
    from tessera.streaming.late import dropped_messages
    # Made-up feed: minute of each offset; offset 3 comes a minute too late, offset 4 just in time, offset 9 is never read.
    minutes = {0: 10, 1: 12, 2: 11, 3: 9, 4: 11, 9: 1}
    messages = spark.createDataFrame([("t", 0, o, m) for o, m in minutes.items()], "topic string, partition int, offset long, m int")
    messages = messages.selectExpr("topic", "partition", "offset", "timestamp_seconds(m * 60) as event_time")
    reads = spark.createDataFrame([("t", 0, 0, 2, 4), ("t", 0, 2, 5, 7), ("t", 0, 3, 5, 8), ("t", 0, 5, 5, 9)],
                                  "topic string, partition int, from_offset long, until_offset long, batch long")
    for step in (1, 1000):
        late = dropped_messages(messages, reads, step=step).selectExpr("offset", "batch", "unix_timestamp(watermark) div 60 as mark")
        assert [tuple(r) for r in late.collect()] == [(3, 7, 11)]
    assert dropped_messages(messages, reads.limit(0)).count() == 0
