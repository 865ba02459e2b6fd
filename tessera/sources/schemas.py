"""Declared schemas of the business, review and user tables, the ride topics and landing records.

Every field is nullable: keys are checked after reading, never enforced by the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("stars", T.FloatType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.IntegerType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
])

# Reviewer compliment counters, in the order the user table declares them.
COMPLIMENTS = ["compliment_hot", "compliment_more", "compliment_profile", "compliment_cute", "compliment_list", "compliment_note",
               "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer", "compliment_photos"]

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("yelping_since", T.StringType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("fans", T.LongType()),
        T.StructField("average_stars", T.FloatType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COMPLIMENTS]
)

_LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])

# JSON ride message; ids are read as text so a JSON number keeps its digits.
RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("start_location", _LOCATION),
    T.StructField("end_location", _LOCATION),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("fare", T.DoubleType()),
])

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("address", T.StringType()),
])

DRIVER_SCHEMA = T.StructType([
    T.StructField("driver_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("license_number", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])

_FLOAT_LOCATION = T.StructType([T.StructField("lat", T.FloatType()), T.StructField("lon", T.FloatType())])

# Binary Avro ride record: int ids, float coordinates and fare, long epoch seconds.
AVRO_RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.IntegerType()),
    T.StructField("driver_id", T.IntegerType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("start_location", _FLOAT_LOCATION),
    T.StructField("end_location", _FLOAT_LOCATION),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("fare", T.FloatType()),
])

# Broker envelope of a topic message.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

CAB_RIDE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("time_stamp", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("surge_multiplier", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cab_type", T.StringType()),
    T.StructField("dt_current_timestamp", T.StringType()),
])

# Stage metrics as a job-metrics listener dumps them, one JSON line per stage.
STAGE_METRICS_SCHEMA = T.StructType([
    T.StructField("jobId", T.LongType()),
    T.StructField("stageId", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("submissionTime", T.LongType()),
    T.StructField("completionTime", T.LongType()),
    T.StructField("stageDuration", T.LongType()),
    T.StructField("numTasks", T.LongType()),
    T.StructField("executorRunTime", T.LongType()),
    T.StructField("executorCpuTime", T.LongType()),
    T.StructField("jvmGCTime", T.LongType()),
    T.StructField("recordsRead", T.LongType()),
    T.StructField("bytesRead", T.LongType()),
    T.StructField("recordsWritten", T.LongType()),
    T.StructField("bytesWritten", T.LongType()),
    T.StructField("memoryBytesSpilled", T.LongType()),
    T.StructField("diskBytesSpilled", T.LongType()),
    T.StructField("shuffleTotalBytesRead", T.LongType()),
    T.StructField("shuffleBytesWritten", T.LongType()),
])
