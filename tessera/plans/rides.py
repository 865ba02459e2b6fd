"""Ride-stream jobs: topic landing, windows, stream joins, fraud alerts, Avro decoding, quarantine, encoding.

Every job runs as a Structured Streaming query over the message feed, draining
what is available (``availableNow``) into a checkpointed table folder, and
returns that table. Restarting a job on the same folders resumes from its
checkpoint without loss or duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.avro import decode_avro
from tessera.functions.columns import parse_json, to_json_value
from tessera.operators.history import version_history
from tessera.session import PARTITION_BYTES, scratch_path
from tessera.sources.files import read_table
from tessera.sources.schemas import AVRO_RIDE_SCHEMA, CUSTOMER_SCHEMA, DRIVER_SCHEMA, RIDE_SCHEMA
from tessera.sources.sinks import write_table
from tessera.streaming.joins import fraud_customers, fraud_drivers, stream_join, stream_join_three
from tessera.streaming.message_log import create_topic, publish_checked
from tessera.streaming.quality import split_messages
from tessera.streaming.sinks import run_until_done, stream_fan_out, stream_to_table
from tessera.streaming.topics import parse_topic, topic_source
from tessera.streaming.windows import customer_activity, driver_sessions as sessions_per_driver, fare_per_minute

FEED = "ride_feed"
RIDE_TOPIC, CUSTOMER_TOPIC, DRIVER_TOPIC, AVRO_TOPIC = "ride-json", "customer-json", "driver-json", "ride-avro"
TOPIC_SCHEMAS = {RIDE_TOPIC: RIDE_SCHEMA, CUSTOMER_TOPIC: CUSTOMER_SCHEMA, DRIVER_TOPIC: DRIVER_SCHEMA}

# Join partitions each customer and driver is spread over in the ride-profile joins (hot riders and drivers).
PROFILE_SALTS = 4


def _feed_store(spark: SparkSession, root: str):
    """Path of the feed and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{FEED}.parquet")
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def feed_files(spark: SparkSession, root: str) -> tuple[str, str | None]:
    """Folder to stream the feed from, and which of its files belong to the feed (all if None).

    Streams read folders only, so a feed stored as one file is picked out of the folder around it.
    """
    path, store = _feed_store(spark, root)
    return (path.toString(), None) if store.getFileStatus(path).isDirectory() else (root, f"{FEED}.parquet")


def feed(spark: SparkSession, root: str, topics: Sequence[str], streaming: bool = True) -> DataFrame:
    """The message feed stored as ``<root>/ride_feed.parquet`` (one file or a folder), narrowed to ``topics``."""
    location, file_glob = feed_files(spark, root)
    return topic_source(spark, location, topics, streaming=streaming, file_glob=file_glob)


def parsed(spark: SparkSession, root: str, topic: str, streaming: bool = True) -> DataFrame:
    """One JSON topic parsed under its schema, with the record time as ``event_time``."""
    return parse_topic(feed(spark, root, [topic], streaming), TOPIC_SCHEMAS[topic])


def state_partitions(spark: SparkSession, root: str) -> int:
    """State partitions for a new stream checkpoint: one per core, or more if that leaves each over 128 MiB of the feed."""
    path, store = _feed_store(spark, root)
    return max(spark.sparkContext.defaultParallelism, -(-store.getContentSummary(path).getLength() // PARTITION_BYTES))


def drain(spark: SparkSession, root: str, df: DataFrame, name: str) -> DataFrame:
    """Run a stream until its input is drained into a fresh table folder; return the table."""
    base = scratch_path(spark, name)
    run_until_done([stream_to_table(df, f"{base}/table", f"{base}/checkpoint",
                                    state_partitions=state_partitions(spark, root))])
    return spark.read.parquet(f"{base}/table")


def driver_fare_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Fare total and ride count per driver per one-minute window, 1 minute watermark."""
    out = fare_per_minute(parsed(spark, root, RIDE_TOPIC))
    return drain(spark, root, out, "fare-per-minute").select("tumbling_window", "driver_id", "total_fare", "ride_count")


def customer_activity_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Customer profile messages per customer in 5-minute windows sliding every 2 minutes."""
    out = customer_activity(parsed(spark, root, CUSTOMER_TOPIC))
    return drain(spark, root, out, "customer-activity").select("sliding_window", "customer_id", "activity_count")


def driver_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Driver profile messages per driver session (10-minute gap, 5-minute watermark)."""
    out = sessions_per_driver(parsed(spark, root, DRIVER_TOPIC))
    return drain(spark, root, out, "driver-sessions").select("session_window", "driver_id", "session_count")


def driver_ride_sessions(spark: SparkSession, root: str, gap: str = "10 minutes") -> DataFrame:
    """Sessions of ride messages per driver over the whole feed (a new session after ``gap`` without a ride).

    Batch, and split by time bucket so the busiest drivers are sessionized by many
    tasks; equal to Spark's ``session_window`` grouping.
    """
    from tessera.operators.sessions import session_counts

    return session_counts(parsed(spark, root, RIDE_TOPIC, streaming=False), "driver_id", gap)


RIDE_FIELDS = [f.name for f in RIDE_SCHEMA.fields]
JOINED_RIDE_COLUMNS = RIDE_FIELDS + ["event_time", "customer_name", "email", "phone_number", "address"]
PROFILE_RIDE_COLUMNS = JOINED_RIDE_COLUMNS + ["driver_name", "license_number", "rating"]


def ride_customer_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Rides joined to customer messages on customer id (stream-stream inner join)."""
    rides = parsed(spark, root, RIDE_TOPIC)
    customers = parsed(spark, root, CUSTOMER_TOPIC).drop("event_time")
    out = stream_join(rides, customers, salts=PROFILE_SALTS).select(*JOINED_RIDE_COLUMNS)
    return drain(spark, root, out, "ride-customer-join").select(*JOINED_RIDE_COLUMNS)


def _profiled_rides(spark: SparkSession, root: str, salts: int = PROFILE_SALTS) -> DataFrame:
    rides = parsed(spark, root, RIDE_TOPIC)
    customers = parsed(spark, root, CUSTOMER_TOPIC).drop("event_time")
    drivers = parsed(spark, root, DRIVER_TOPIC).drop("event_time")
    return stream_join_three(rides, customers, drivers, salts=salts)


def ride_profile_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Rides joined to customer and driver messages (two chained stream-stream inner joins)."""
    out = _profiled_rides(spark, root).select(*PROFILE_RIDE_COLUMNS)
    return drain(spark, root, out, "ride-profile-join").select(*PROFILE_RIDE_COLUMNS)


def customer_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for customers with more than five joined rides in a one-minute window."""
    alerts = fraud_customers(_profiled_rides(spark, root))
    return drain(spark, root, alerts, "customer-fraud").select("window", "customer_id", "total_fare", "ride_count")


def driver_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for drivers with more than one joined ride in a one-minute window, with the customers."""
    alerts = fraud_drivers(_profiled_rides(spark, root))
    return drain(spark, root, alerts, "driver-fraud").select("window", "driver_id", "ride_count", "customer_ids")


def land_topics(spark: SparkSession, location: str, out: str, topics: Sequence[str],
                trigger: dict | None = None, file_glob: str | None = None) -> dict[str, str]:
    """Land each JSON topic concurrently into ``out/<topic>`` with its own checkpoint.

    ``location`` is a folder of envelope files (all of them when ``file_glob`` is None).
    """
    streams = {t: parse_topic(topic_source(spark, location, [t], file_glob=file_glob), TOPIC_SCHEMAS[t])
                   .drop("event_time") for t in topics}
    return stream_fan_out(streams, out, trigger=trigger)


def _land_feed(spark: SparkSession, root: str, topics: Sequence[str]) -> dict[str, str]:
    location, file_glob = feed_files(spark, root)
    return land_topics(spark, location, scratch_path(spark, "topics"), topics, file_glob=file_glob)


def ride_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the ride topic, together with the customer and driver topics, and return the ride table."""
    paths = _land_feed(spark, root, [RIDE_TOPIC, CUSTOMER_TOPIC, DRIVER_TOPIC])
    return spark.read.parquet(paths[RIDE_TOPIC]).select(*RIDE_FIELDS)


def customer_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the customer profile topic and return the landed table."""
    paths = _land_feed(spark, root, [CUSTOMER_TOPIC])
    return spark.read.parquet(paths[CUSTOMER_TOPIC]).select(*CUSTOMER_SCHEMA.fieldNames())


def driver_topic_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the driver profile topic and return the landed table."""
    paths = _land_feed(spark, root, [DRIVER_TOPIC])
    return spark.read.parquet(paths[DRIVER_TOPIC]).select(*DRIVER_SCHEMA.fieldNames())


def ride_avro_decode(spark: SparkSession, root: str) -> DataFrame:
    """Framed binary Avro ride messages decoded to typed columns with their event time."""
    decoded = decode_avro(feed(spark, root, [AVRO_TOPIC]), AVRO_RIDE_SCHEMA)
    return drain(spark, root, decoded, "ride-avro")


def ride_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unparsable ride messages with the reason, landed with their original value next to the good rides."""
    good, bad = split_messages(feed(spark, root, [RIDE_TOPIC]))
    base = scratch_path(spark, "ride-quarantine")
    run_until_done([
        stream_to_table(bad.select("topic", "partition", "offset", "reason", "key", "value", "timestamp"),
                        f"{base}/quarantine", f"{base}/checkpoint-quarantine",
                        state_partitions=state_partitions(spark, root)),
        stream_to_table(parse_topic(good, RIDE_SCHEMA).drop("event_time"), f"{base}/rides", f"{base}/checkpoint-rides"),
    ])
    return spark.read.parquet(f"{base}/quarantine").select("topic", "partition", "offset", "reason")


def ride_message_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Fully parsed rides turned back into keyed JSON messages (key = ride id)."""
    rides = parsed(spark, root, RIDE_TOPIC, streaming=False)
    complete = rides.filter(F.col("start_location.lat").isNotNull() & F.col("start_location.lon").isNotNull()
                            & F.col("end_location.lat").isNotNull() & F.col("end_location.lon").isNotNull())
    for c in RIDE_FIELDS:
        complete = complete.filter(F.col(c).isNotNull())
    return complete.select(F.col("ride_id").alias("key"), to_json_value(RIDE_FIELDS).alias("value"))


def ride_message_publish(spark: SparkSession, root: str, topic: str = "rides") -> DataFrame:
    """Publish every complete ride as a keyed message to a stored topic; return the topic as read back and checked."""
    log = scratch_path(spark, "message-log")
    create_topic(spark, log, topic)
    records = publish_checked(ride_message_encoding(spark, root), log, topic)
    return records.select(F.col("key").cast("string").alias("key"), parse_json("value", RIDE_SCHEMA).alias("ride")).select("key", "ride.*")


def _json_text(field: str) -> str:
    return f"json_extract_string(j, '$.{field}')"


def _json_double(path: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN json_extract(j, '$.{path}')::DOUBLE END")


def _json_bigint(path: str) -> str:
    return f"CASE WHEN json_type(j, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN json_extract(j, '$.{path}')::BIGINT END"


def _json_location(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') = 'OBJECT' THEN "
            f"{{'lat': {_json_double(field + '.lat')}, 'lon': {_json_double(field + '.lon')}}} END")


def _messages_sql(topic: str) -> str:
    return (f"SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
            f"AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j "
            f"FROM ride_feed WHERE topic = '{topic}'")


# Parsed ride messages with their record time.
RIDES_SQL = f"""
SELECT {_json_text('ride_id')} AS ride_id, {_json_text('driver_id')} AS driver_id,
       {_json_text('customer_id')} AS customer_id, {_json_location('start_location')} AS start_location,
       {_json_location('end_location')} AS end_location, {_json_bigint('start_time')} AS start_time,
       {_json_bigint('end_time')} AS end_time, {_json_double('fare')} AS fare, timestamp AS event_time
FROM ({_messages_sql('ride-json')})
"""

RIDE_MESSAGE_PUBLISH_SQL = f"""
SELECT ride_id AS key, * EXCLUDE (event_time) FROM ({RIDES_SQL})
WHERE ride_id IS NOT NULL AND driver_id IS NOT NULL AND customer_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
  AND fare IS NOT NULL AND start_location.lat IS NOT NULL AND start_location.lon IS NOT NULL
  AND end_location.lat IS NOT NULL AND end_location.lon IS NOT NULL
"""

CUSTOMERS_SQL = f"""
SELECT {_json_text('customer_id')} AS customer_id, {_json_text('name')} AS name, {_json_text('email')} AS email,
       {_json_text('phone_number')} AS phone_number, {_json_text('address')} AS address, timestamp AS event_time
FROM ({_messages_sql('customer-json')})
"""

DRIVERS_SQL = f"""
SELECT {_json_text('driver_id')} AS driver_id, {_json_text('name')} AS name,
       {_json_text('license_number')} AS license_number, {_json_double('rating')} AS rating, timestamp AS event_time
FROM ({_messages_sql('driver-json')})
"""


def _minute_window(ts: str) -> str:
    return (f"{{'start': to_timestamp(floor(epoch_ms({ts}) / 60000) * 60), "
            f"'end': to_timestamp(floor(epoch_ms({ts}) / 60000) * 60 + 60)}}")


DRIVER_FARE_PER_MINUTE_SQL = f"""
WITH r AS ({RIDES_SQL}),
w AS (SELECT {_minute_window('event_time')} AS tumbling_window, * FROM r)
SELECT tumbling_window, driver_id, sum(fare) AS total_fare, count(ride_id) AS ride_count
FROM w GROUP BY tumbling_window, driver_id
HAVING tumbling_window['end'] <= (SELECT max(event_time) FROM r) - INTERVAL 1 MINUTE
"""

CUSTOMER_ACTIVITY_SLIDING_SQL = f"""
WITH c AS ({CUSTOMERS_SQL}),
w AS (
  SELECT customer_id, to_timestamp(floor(epoch_ms(event_time) / 120000) * 120 - k * 120) AS s, event_time
  FROM c, range(3) t(k)
)
SELECT {{'start': s, 'end': s + INTERVAL 5 MINUTE}} AS sliding_window, customer_id, count(*) AS activity_count
FROM w WHERE s + INTERVAL 5 MINUTE > event_time
GROUP BY s, customer_id
HAVING sliding_window['end'] <= (SELECT max(event_time) FROM c) - INTERVAL 1 MINUTE
"""

DRIVER_SESSIONS_SQL = f"""
WITH d AS ({DRIVERS_SQL}),
g AS (
  SELECT driver_id, event_time,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time)
                   <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM d
),
s AS (SELECT driver_id, event_time, sum(fresh) OVER (PARTITION BY driver_id ORDER BY event_time
                                                      ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT {{'start': min(event_time), 'end': max(event_time) + INTERVAL 10 MINUTE}} AS session_window, driver_id,
       count(*) AS session_count
FROM s GROUP BY driver_id, sid
HAVING max(event_time) + INTERVAL 10 MINUTE <= (SELECT max(event_time) FROM d) - INTERVAL 5 MINUTE
"""

RIDE_CUSTOMER_STREAM_JOIN_SQL = f"""
WITH r AS ({RIDES_SQL}), c AS ({CUSTOMERS_SQL})
SELECT r.ride_id, r.driver_id, r.customer_id, r.start_location, r.end_location, r.start_time, r.end_time,
       r.fare, r.event_time, c.name AS customer_name, c.email, c.phone_number, c.address
FROM r JOIN c ON r.customer_id = c.customer_id
"""

RIDE_PROFILE_STREAM_JOIN_SQL = f"""
WITH r AS ({RIDES_SQL}), c AS ({CUSTOMERS_SQL}), d AS ({DRIVERS_SQL})
SELECT r.ride_id, r.driver_id, r.customer_id, r.start_location, r.end_location, r.start_time, r.end_time,
       r.fare, r.event_time, c.name AS customer_name, c.email, c.phone_number, c.address,
       d.name AS driver_name, d.license_number, d.rating
FROM r JOIN c ON r.customer_id = c.customer_id JOIN d ON r.driver_id = d.driver_id
"""

_PROFILED = f"""
r AS ({RIDES_SQL}), c AS ({CUSTOMERS_SQL}), d AS ({DRIVERS_SQL}),
j AS (SELECT r.* FROM r JOIN c ON r.customer_id = c.customer_id JOIN d ON r.driver_id = d.driver_id)
"""

CUSTOMER_FRAUD_ALERTS_SQL = f"""
WITH {_PROFILED}, w AS (SELECT {_minute_window('event_time')} AS "window", * FROM j)
SELECT "window", customer_id, sum(fare) AS total_fare, count(ride_id) AS ride_count
FROM w GROUP BY "window", customer_id
HAVING count(ride_id) > 5 AND "window"['end'] <= (SELECT max(event_time) FROM j) - INTERVAL 1 MINUTE
"""

DRIVER_FRAUD_ALERTS_SQL = f"""
WITH {_PROFILED}, w AS (SELECT {_minute_window('event_time')} AS "window", * FROM j)
SELECT "window", driver_id, count(ride_id) AS ride_count, list(customer_id ORDER BY customer_id) AS customer_ids
FROM w GROUP BY "window", driver_id
HAVING count(ride_id) > 1 AND "window"['end'] <= (SELECT max(event_time) FROM j) - INTERVAL 1 MINUTE
"""

FRAUD_ALERT_STREAMS_SQL = f"""
SELECT 'customer' AS alert, "window", customer_id AS id, ride_count, total_fare, NULL::VARCHAR[] AS customer_ids
FROM ({CUSTOMER_FRAUD_ALERTS_SQL})
UNION ALL SELECT 'driver', "window", driver_id, ride_count, NULL, customer_ids FROM ({DRIVER_FRAUD_ALERTS_SQL})
"""

_FIRST, _LAST = ('QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY timestamp, "partition", "offset") = 1',
                 'QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY timestamp DESC, "partition" DESC, "offset" DESC) = 1')

ENRICHED_RIDES_SQL = f"""
WITH r AS ({RIDES_SQL} {_FIRST.format(key=_json_text("ride_id"))}),
c AS ({CUSTOMERS_SQL} {_LAST.format(key=_json_text("customer_id"))}),
d AS ({DRIVERS_SQL} {_LAST.format(key=_json_text("driver_id"))})
SELECT r.*, c.name AS customer_name, c.email, c.phone_number, c.address, d.name AS driver_name, d.license_number, d.rating
FROM r LEFT JOIN c ON r.customer_id = c.customer_id LEFT JOIN d ON r.driver_id = d.driver_id
WHERE r.ride_id IS NOT NULL
"""

RIDE_TOPIC_LANDING_SQL = f"""
SELECT ride_id, driver_id, customer_id, start_location, end_location, start_time, end_time, fare
FROM ({RIDES_SQL})
"""

CUSTOMER_TOPIC_LANDING_SQL = f"SELECT customer_id, name, email, phone_number, address FROM ({CUSTOMERS_SQL})"

DRIVER_TOPIC_LANDING_SQL = f"SELECT driver_id, name, license_number, rating FROM ({DRIVERS_SQL})"


def _bad_kind(path: str, kinds: str) -> str:
    return f"(json_type(j, '$.{path}') IS NOT NULL AND json_type(j, '$.{path}') NOT IN ({kinds}))"


_NUM = "'BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'"
_INT = "'BIGINT', 'UBIGINT', 'HUGEINT'"


def _bad_location_sql(field: str) -> str:
    return (f"(json_type(j, '$.{field}') <> 'OBJECT' OR (json_type(j, '$.{field}') = 'OBJECT' AND "
            f"({_bad_kind(field + '.lat', _NUM)} OR {_bad_kind(field + '.lon', _NUM)})))")


RIDE_MESSAGE_QUARANTINE_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", value,
                  CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                       AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
           FROM ride_feed WHERE topic = 'ride-json'),
t AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'malformed'
              WHEN {_bad_kind('ride_id', _NUM + ", 'VARCHAR'")} OR {_bad_kind('driver_id', _NUM + ", 'VARCHAR'")}
                OR {_bad_kind('customer_id', _NUM + ", 'VARCHAR'")} OR {_bad_kind('start_time', _INT)}
                OR {_bad_kind('end_time', _INT)} OR {_bad_kind('fare', _NUM)}
                OR coalesce({_bad_location_sql('start_location')}, false)
                OR coalesce({_bad_location_sql('end_location')}, false) THEN 'bad_field' END AS reason
  FROM m)
SELECT * FROM t WHERE reason IS NOT NULL
"""


def late_ride_drops_from(spark: SparkSession, feed_dir: str, delay: str = "1 minute", window: str = "1 minute",
                         files_per_batch: int = 1) -> DataFrame:
    """Ride messages the per-minute fare window (1 minute watermark) drops, replaying a feed folder batch by batch.

    ``feed_dir`` holds envelope files in arrival order; each micro-batch reads
    ``files_per_batch`` of them.
    """
    from tessera.streaming.late import late_drop_report

    raw = topic_source(spark, feed_dir, [RIDE_TOPIC], options={"maxFilesPerTrigger": str(files_per_batch)})
    rides = parse_topic(raw, RIDE_SCHEMA, keep=["topic", "partition", "offset"])
    base = scratch_path(spark, "late-rides")
    run_until_done([late_drop_report(rides, f"{base}/report", f"{base}/checkpoint", delay=delay, window=window)])
    return spark.read.parquet(f"{base}/report/late").select(
        "topic", "partition", "offset", "ride_id", "event_time", "watermark", "batch_id")


def late_ride_drops_exact(spark: SparkSession, root: str) -> DataFrame:
    """Ride messages that a per-minute window with a one-minute watermark drops when read as ``ride_batches`` says."""
    from tessera.streaming.late import dropped_messages

    rides = feed(spark, root, [RIDE_TOPIC], streaming=False).withColumnRenamed("timestamp", "event_time")
    return dropped_messages(rides, read_table(spark, root, "ride_batches")).drop("topic")


def ride_arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Ride messages delivered after a later event of their broker partition, with how late they are.

    Each row is a ride message whose event time trails the greatest event time
    already delivered in its partition; ``lateness`` (seconds) against a window's
    watermark delay shows which messages a stream with that delay would be at risk
    of dropping, and how large a delay would keep them.
    """
    from tessera.streaming.late import arrival_lateness

    rides = parse_topic(feed(spark, root, [RIDE_TOPIC], streaming=False), RIDE_SCHEMA,
                        keep=["topic", "partition", "offset"])
    out = arrival_lateness(rides).filter(F.col("lateness") > 0)
    return out.select("topic", "partition", "offset", "ride_id", "event_time", "seen_max", "lateness")


def run_fraud_alerts(spark: SparkSession, location: str, out: str, fmt: str = "parquet",
                        file_glob: str | None = None, trigger: dict | None = None,
                     partitions: int | None = None) -> dict[str, str]:
    """Three topics in, two alert tables out: customer and driver fraud alerts as concurrent streams.

    Each alert stream has its own checkpoint under ``out/_checkpoints`` and appends
    windows as the one-minute watermark closes them.
    """
    def topic(name: str) -> DataFrame:
        return parse_topic(topic_source(spark, location, [name], fmt=fmt, file_glob=file_glob), TOPIC_SCHEMAS[name])

    joined = stream_join_three(topic(RIDE_TOPIC), topic(CUSTOMER_TOPIC).drop("event_time"), topic(DRIVER_TOPIC).drop("event_time"),
                               salts=PROFILE_SALTS)
    return stream_fan_out({
        "customer_alerts": fraud_customers(joined),
        "driver_alerts": fraud_drivers(joined),
    }, out, trigger=trigger, state_partitions=partitions or spark.sparkContext.defaultParallelism)


def fraud_alert_streams(spark: SparkSession, root: str) -> DataFrame:
    """Customer and driver fraud alerts from one job over the three topics, in one table."""
    location, file_glob = feed_files(spark, root)
    paths = run_fraud_alerts(spark, location, scratch_path(spark, "fraud-alerts"), file_glob=file_glob,
                             partitions=state_partitions(spark, root))
    customers = spark.read.parquet(paths["customer_alerts"]).withColumn("customer_ids", F.lit(None).cast("array<string>"))
    drivers = spark.read.parquet(paths["driver_alerts"]).withColumn("total_fare", F.lit(None).cast("double"))
    sides = [df.select(F.lit(alert).alias("alert"), "window", F.col(key).alias("id"), "ride_count", "total_fare", "customer_ids")
             for alert, key, df in (("customer", "customer_id", customers), ("driver", "driver_id", drivers))]
    return sides[0].unionByName(sides[1])


def _one_message(spark: SparkSession, root: str, topic: str, key: str, pick) -> DataFrame:
    """One message of a topic for each ``key``: the first or last by record time, as ``pick`` (min_by or max_by) says."""
    schema = TOPIC_SCHEMAS[topic]
    messages = parse_topic(feed(spark, root, [topic], streaming=False), schema, keep=["partition", "offset"])
    chosen = pick(F.struct(*schema.fieldNames(), "event_time"), F.struct("event_time", "partition", "offset"))
    return messages.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(chosen.alias("m")).select("m.*")


def enriched_rides(spark: SparkSession, root: str) -> DataFrame:
    """Every ride once, as first reported, with the latest profiles of its customer and driver where there are any."""
    rides = _one_message(spark, root, RIDE_TOPIC, "ride_id", F.min_by)
    customers = _one_message(spark, root, CUSTOMER_TOPIC, "customer_id", F.max_by).withColumnRenamed("name", "customer_name")
    drivers = _one_message(spark, root, DRIVER_TOPIC, "driver_id", F.max_by).withColumnRenamed("name", "driver_name")
    table = rides.join(customers.drop("event_time"), "customer_id", "left").join(drivers.drop("event_time"), "driver_id", "left")
    return spark.read.parquet(write_table(table.select(*PROFILE_RIDE_COLUMNS), scratch_path(spark, "enriched-rides")))


PROFILE_FIELDS = {"name": "string", "email": "string", "phone_number": "string", "address": "string", "license_number": "string",
                  "rating": "double"}


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer and driver profile with the time it held, written as the history table."""
    sides = []
    for profile, topic, key in (("customer", CUSTOMER_TOPIC, "customer_id"), ("driver", DRIVER_TOPIC, "driver_id")):
        schema = TOPIC_SCHEMAS[topic]
        messages = parse_topic(feed(spark, root, [topic], streaming=False), schema, keep=["partition", "offset"])
        fields = [(F.col(f) if f in schema.fieldNames() else F.lit(None).cast(kind)).alias(f) for f, kind in PROFILE_FIELDS.items()]
        sides.append(messages.filter(F.col(key).isNotNull()).select(F.lit(profile).alias("profile"), F.col(key).alias("id"), *fields,
                                                                    "event_time", "partition", "offset"))
    history = version_history(sides[0].unionByName(sides[1]), ["profile", "id"], list(PROFILE_FIELDS), "event_time", ["partition", "offset"])
    return spark.read.parquet(write_table(history, scratch_path(spark, "profile-history")))


PROFILE_HISTORY_SQL = f"""
WITH m AS (
  SELECT 'customer' AS profile, {_json_text('customer_id')} AS id, {_json_text('name')} AS name, {_json_text('email')} AS email,
         {_json_text('phone_number')} AS phone_number, {_json_text('address')} AS address, NULL AS license_number, NULL::DOUBLE AS rating,
         timestamp AS t, "partition", "offset"
  FROM ({_messages_sql('customer-json')})
  UNION ALL
  SELECT 'driver', {_json_text('driver_id')}, {_json_text('name')}, NULL, NULL, NULL, {_json_text('license_number')},
         {_json_double('rating')}, timestamp, "partition", "offset"
  FROM ({_messages_sql('driver-json')})),
o AS (SELECT *, row(name, email, phone_number, address, license_number, rating) AS fields FROM m WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY profile, id, t ORDER BY "partition" DESC, "offset" DESC) = 1),
v AS (SELECT * FROM o WINDOW w AS (PARTITION BY profile, id ORDER BY t)
      QUALIFY lag(t) OVER w IS NULL OR fields IS DISTINCT FROM lag(fields) OVER w)
SELECT profile, id, name, email, phone_number, address, license_number, rating, t AS valid_from,
       lead(t) OVER (PARTITION BY profile, id ORDER BY t) AS valid_to
FROM v
"""

DRIVER_RIDE_SESSIONS_SQL = f"""
WITH d AS ({RIDES_SQL}),
g AS (
  SELECT driver_id, event_time,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time)
                   <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM d WHERE event_time IS NOT NULL
),
s AS (SELECT driver_id, event_time, sum(fresh) OVER (PARTITION BY driver_id ORDER BY event_time
                                                      ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT {{'start': min(event_time), 'end': max(event_time) + INTERVAL 10 MINUTE}} AS session_window, driver_id,
       count(*) AS session_count
FROM s GROUP BY driver_id, sid
"""

RIDE_ARRIVAL_LATENESS_SQL = f"""
WITH m AS (SELECT topic, "partition", "offset", {_json_text('ride_id')} AS ride_id, timestamp AS event_time
           FROM ({_messages_sql('ride-json')})),
s AS (SELECT *, max(event_time) OVER (PARTITION BY "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max FROM m)
SELECT topic, "partition", "offset", ride_id, event_time, seen_max,
       (epoch_us(seen_max) - epoch_us(event_time)) / 1e6 AS lateness
FROM s WHERE seen_max > event_time
"""

LATE_RIDE_DROPS_EXACT_SQL = """
WITH m AS (
  SELECT f."partition", f."offset", f.timestamp AS event_time, min(b.batch) AS batch
  FROM ride_feed f JOIN ride_batches b
    ON f.topic = b.topic AND f."partition" = b."partition" AND f."offset" >= b.from_offset AND f."offset" < b.until_offset
  WHERE f.topic = 'ride-json' GROUP BY ALL),
w AS (SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - INTERVAL 1 MINUTE AS watermark FROM m GROUP BY batch)
SELECT m."partition", m."offset", m.event_time, m.batch, w.watermark
FROM m JOIN w ON m.batch = w.batch WHERE date_trunc('minute', m.event_time) + INTERVAL 1 MINUTE <= w.watermark
"""
