"""Bucketed sessionization equals Spark's own session windows, hot keys and bucket edges included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.sessions import session_counts
from tessera.plans import rides as R


def _native(df, key, gap):
    return (df.groupBy(F.session_window("event_time", gap).alias("session_window"), F.col(key))
              .agg(F.count(F.lit(1)).alias("session_count")))


def _rows(df):
    return sorted(map(repr, df.select("session_window", df.columns[1], "session_count").collect()))


@pytest.mark.parametrize("bucket", ["10 minutes", "30 minutes", "1 day"])
def test_matches_native_sessions_on_ride_messages(spark, odd, bucket):
    rides = R.parsed(spark, odd, R.RIDE_TOPIC, streaming=False)
    assert _rows(session_counts(rides, "driver_id", "10 minutes", bucket=bucket)) == \
        _rows(_native(rides, "driver_id", "10 minutes"))


def test_hot_key_session_spanning_many_buckets(spark):
    t0 = dt.datetime(2024, 3, 4, 0, 0, 0)
    # Made-up events: key 'hot' every 9 minutes for 20 hours (one long session), then a lone event
    # exactly 10 minutes later (joins), one 11 minutes after that (new session); NULL key and NULL time rows.
    hot = [("hot", t0 + dt.timedelta(minutes=9 * i)) for i in range(134)]
    last = hot[-1][1]
    rows = hot + [("hot", last + dt.timedelta(minutes=10)), ("hot", last + dt.timedelta(minutes=21)),
                  (None, t0), (None, t0 + dt.timedelta(minutes=10)), ("cold", None), ("cold", t0)]
    df = spark.createDataFrame(rows, "driver_id string, event_time timestamp")
    got = session_counts(df, "driver_id", "10 minutes", bucket="10 minutes")
    assert _rows(got) == _rows(_native(df, "driver_id", "10 minutes"))
    assert max(r.session_count for r in got.collect()) == 135


def test_bucket_narrower_than_gap_is_refused(spark):
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1))], "k string, event_time timestamp")
    with pytest.raises(ValueError):
        session_counts(df, "k", "10 minutes", bucket="5 minutes")
