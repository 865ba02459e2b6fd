"""Landing-area jobs for app records (rides, nested users) and sensor readings.

Batches are appended under ``root/source/entity/format/``. Cleaning is column
expressions only: name normalisation, NaN to NULL, defaults and a load-time stamp.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import clean_missing, normalize_columns, stamp_text
from tessera.operators.aggregates import count_per_key, range_average
from tessera.operators.layout import file_inventory
from tessera.operators.relational import flatten_struct, point_lookup, sample_rows
from tessera.session import scratch_path
from tessera.sources.files import read_data, read_many, read_table
from tessera.sources.schemas import CAB_RIDE_SCHEMA
from tessera.sources.sinks import write_landing, write_partitioned, write_sorted

# Fields promoted from each nested app-user struct (coordinates sit inside address).
APP_USER_STRUCTS = ["employment", "address", "credit_card", "subscription"]

HOT_SENSOR = 519220707
READINGS_FROM, READINGS_TO = "2023-12-04 12:19:00", "2023-12-04 13:01:20"


def now_text() -> str:
    """The current UTC time as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def clean_cab_rides(rides: DataFrame, load_time: str) -> DataFrame:
    """Normalised names, NaN to NULL in doubles, missing price 0, load time stamped."""
    cleaned = clean_missing(normalize_columns(rides), {"price": 0.0})
    return cleaned.withColumn("dt_current_timestamp", stamp_text(load_time))


def cab_ride_landing(spark: SparkSession, root: str, load_time: str | None = None, fmt: str = "json",
                     out: str | None = None) -> DataFrame:
    """Clean a batch of app ride records and append it to the landing area; return the landed batch."""
    batch = clean_cab_rides(read_table(spark, root, "cab_rides"), load_time or now_text())
    path = write_landing(batch, out or scratch_path(spark, "landing"), "mongodb", "rides", fmt)
    return spark.read.schema(batch.schema).format(fmt).load(path)


def stamp_app_users(users: DataFrame, load_time: str) -> DataFrame:
    """Nested app users with the load time stamped; nested structs are kept as they are."""
    return users.withColumn("dt_current_timestamp", stamp_text(load_time))


def app_user_landing(spark: SparkSession, root: str, load_time: str | None = None, fmt: str = "json",
                     out: str | None = None) -> DataFrame:
    """Append a batch of nested app users to the landing area; return the landed batch."""
    batch = stamp_app_users(read_table(spark, root, "app_users"), load_time or now_text())
    path = write_landing(batch, out or scratch_path(spark, "landing"), "mongodb", "users", fmt)
    return spark.read.schema(batch.schema).format(fmt).load(path)


def flatten_app_users(users: DataFrame) -> DataFrame:
    """Promote every nested app-user field to a top-level column, in place of its struct."""
    for struct_col in APP_USER_STRUCTS:
        users = flatten_struct(users, struct_col)
    return users


def app_user_flatten(spark: SparkSession, root: str) -> DataFrame:
    """App users with every nested field promoted to a top-level column (a NULL struct gives NULL fields)."""
    return flatten_app_users(read_table(spark, root, "app_users"))


def cab_ride_sample(spark: SparkSession, root: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` landed ride records without replacement, fixed by ``seed``."""
    return sample_rows(read_table(spark, root, "cab_rides"), n, seed)


def ride_counts_per_rider(spark: SparkSession, paths: Sequence[str], fmt: str = "json") -> DataFrame:
    """Rides per rider over many landing files read in one parallel scan under the declared schema."""
    rides = read_many(spark, paths, CAB_RIDE_SCHEMA, fmt)
    return count_per_key(rides, "user_id", "total")


def plan_revenue(rides: DataFrame, users: DataFrame) -> DataFrame:
    """Riders, rides and revenue per subscription plan; a ride landed several times counts once.

    Rides take the plan of their rider's newest record. They are summed per rider before the join, so no rider is hot.
    """
    newest = F.max(F.struct("dt_current_timestamp", "id", F.col("subscription.plan").alias("plan")))
    current = users.groupBy("user_id").agg(newest["plan"].alias("plan"))
    priced = F.when(~F.isnan("price"), F.col("price"))
    ridden = (rides.drop("dt_current_timestamp").distinct().groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("rides"), F.sum(priced).alias("revenue")))
    return ridden.join(current, "user_id", "left").groupBy("plan").agg(
        F.count("user_id").alias("riders"), F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))


def ride_revenue_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Riders, rides and revenue of the ride app per subscription plan."""
    return plan_revenue(read_table(spark, root, "cab_rides"), read_table(spark, root, "app_users"))


def compact_rides(spark: SparkSession, landing: str, out: str) -> DataFrame:
    """Rewrite many JSON landing files as a few evenly filled Parquet files, under the schema found in them.

    ``out/report`` counts files and rows before and after. Columns without a value in any file are NULL.
    """
    landed = read_data(spark, landing, "json")
    missing = {f.name: F.lit(None).cast(f.dataType) for f in CAB_RIDE_SCHEMA if f.name not in landed.columns}
    landed.withColumns(missing).hint("rebalance").write.parquet(f"{out}/rides")
    rides = spark.read.parquet(f"{out}/rides")
    counts = [df.agg(F.lit(state).alias("state"), F.lit(len(df.inputFiles())).alias("files"), F.count(F.lit(1)).alias("rows"))
              for state, df in (("before", landed), ("after", rides))]
    counts[0].union(counts[1]).write.json(f"{out}/report")
    return rides.select(*CAB_RIDE_SCHEMA.fieldNames())


def readings_range_average(spark: SparkSession, root: str, lo: str = READINGS_FROM,
                           hi: str = READINGS_TO) -> DataFrame:
    """Mean reading over a closed range of fixed-width time text (pushed to the scan)."""
    return range_average(read_table(spark, root, "readings"), "value", "time", lo, hi)


def write_readings_by_sensor(readings: DataFrame, path: str) -> str:
    """Write readings partitioned by sensor id (a folder per sensor), hot sensors spread over several files."""
    return write_partitioned(readings, path, "id", mode="overwrite")


def sensor_lookup(spark: SparkSession, path: str, sensor: int) -> DataFrame:
    """Readings of one sensor answered from the partitioned files: only that folder is read."""
    written = spark.read.schema("value double, time string, id int").parquet(path)
    return point_lookup(written, "id", sensor).select("id", "value", "time")


def sensor_point_lookup(spark: SparkSession, root: str, sensor: int = HOT_SENSOR) -> DataFrame:
    """Write readings partitioned by sensor id, then look one sensor up from the written files."""
    path = write_readings_by_sensor(read_table(spark, root, "readings"), scratch_path(spark, "readings-by-id"))
    return sensor_lookup(spark, path, sensor)


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Readings per sensor and clock hour (UTC): rows, missing values, mean and range; rows without a valid time are left out."""
    time = F.try_to_timestamp(F.concat("time", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    value = F.when(~F.isnan("value"), F.col("value"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
    return (readings.select("id", hour.alias("hour"), value.alias("value")).filter("hour is not null").groupBy("id", "hour")
            .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("value").isNull()).alias("missing"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def sensor_hours(spark: SparkSession, path: str, sensor: int) -> DataFrame:
    """The stored hours of one sensor; row groups of other sensors are skipped."""
    return point_lookup(spark.read.parquet(path), "id", sensor)


def sensor_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly summary sorted by sensor, for quick lookups without a folder per sensor, and return it."""
    path = write_sorted(hourly_readings(read_table(spark, root, "readings")), scratch_path(spark, "sensor-hours"), "id", "hour")
    return spark.read.parquet(path)


def dataset_inventory(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Files of a dataset with sizes, row counts and a small-file flag."""
    return file_inventory(spark, path, fmt)


CAB_RIDE_LANDING_SQL_TEMPLATE = """
SELECT user_id, vehicle_id, time_stamp, source, destination,
       CASE WHEN (lower(CAST(distance AS VARCHAR)) LIKE '%nan') THEN NULL ELSE distance END AS distance,
       coalesce(CASE WHEN (lower(CAST(price AS VARCHAR)) LIKE '%nan') THEN NULL ELSE price END, 0.0) AS price,
       CASE WHEN (lower(CAST(surge_multiplier AS VARCHAR)) LIKE '%nan') THEN NULL ELSE surge_multiplier END AS surge_multiplier,
       id, product_id, name, cab_type, '{load_time}' AS dt_current_timestamp
FROM cab_rides
"""

APP_USER_LANDING_SQL_TEMPLATE = """
SELECT * REPLACE ('{load_time}' AS dt_current_timestamp) FROM app_users
"""

APP_USER_FLATTEN_SQL = """
SELECT id, uid, first_name, last_name, username, email, gender, phone_number, date_of_birth,
       employment.title AS title, employment.key_skill AS key_skill,
       address.city AS city, address.street_name AS street_name, address.street_address AS street_address,
       address.zip_code AS zip_code, address.state AS state, address.country AS country,
       address.coordinates.lat AS lat, address.coordinates.lng AS lng,
       credit_card.cc_number AS cc_number,
       subscription.plan AS plan, subscription.status AS status,
       subscription.payment_method AS payment_method, subscription.term AS term,
       user_id, dt_current_timestamp
FROM app_users
"""

RIDER_RIDE_COUNTS_SQL = "SELECT user_id, count(user_id) AS total FROM cab_rides GROUP BY user_id"

RIDE_REVENUE_BY_PLAN_SQL = """
WITH r AS (SELECT DISTINCT * EXCLUDE (dt_current_timestamp) FROM cab_rides),
u AS (SELECT user_id, subscription.plan AS plan FROM app_users
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY dt_current_timestamp DESC NULLS LAST, id DESC NULLS LAST,
                                 subscription.plan DESC NULLS LAST) = 1)
SELECT u.plan, count(DISTINCT r.user_id) AS riders, count(*) AS rides,
       sum(CASE WHEN lower(CAST(price AS VARCHAR)) NOT LIKE '%nan' THEN price END) AS revenue
FROM r LEFT JOIN u ON r.user_id = u.user_id GROUP BY u.plan
"""

SENSOR_HOURLY_SUMMARY_SQL = """
WITH r AS (SELECT id, time_bucket(INTERVAL 1 hour, try_strptime(time, '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ AS hour,
                  CASE WHEN lower(value::VARCHAR) NOT LIKE '%nan' THEN value END AS value FROM readings)
SELECT id, hour, count(*) AS readings, count(*) - count(value) AS missing, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM r WHERE hour IS NOT NULL GROUP BY id, hour
"""

RIDE_LANDING_COMPACTION_SQL = """
SELECT * REPLACE (CASE WHEN isfinite(distance) THEN distance END AS distance, CASE WHEN isfinite(price) THEN price END AS price,
                  CASE WHEN isfinite(surge_multiplier) THEN surge_multiplier END AS surge_multiplier)
FROM cab_rides
"""

READINGS_RANGE_AVERAGE_SQL = """
SELECT avg(value) AS avg_value FROM readings
WHERE time >= '2023-12-04 12:19:00' AND time <= '2023-12-04 13:01:20'
"""

SENSOR_POINT_LOOKUP_SQL = "SELECT id, value, time FROM readings WHERE id = 519220707"
