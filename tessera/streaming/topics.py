"""Topic sources: a broker envelope (key, value, topic, partition, offset, timestamp) read as a stream.

The envelope can come from Kafka (when its connector is installed) or from a
folder of Parquet files holding the same columns, which is how landed topic dumps
are replayed. The same functions build batch frames, so every stream job can be
checked against its batch twin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import parse_json
from tessera.sources.sinks import FormatUnavailable, connector_available
from tessera.sources.schemas import MESSAGE_SCHEMA


def topic_source(spark: SparkSession, location: str, topics: Sequence[str], streaming: bool = True,
                 file_glob: str | None = None, fmt: str = "parquet",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Messages of ``topics`` from the earliest offset.

    ``fmt="kafka"`` subscribes to a broker (``location`` is the bootstrap servers);
    otherwise ``location`` is a folder of envelope files, optionally narrowed to the
    files matching ``file_glob``. A missing connector raises instead of falling back.
    """
    if fmt == "kafka":
        if not connector_available(spark, "kafka"):
            raise FormatUnavailable("the Kafka connector is not available in this Spark session; add the "
                                    "spark-sql-kafka package to read topics from a broker")
        reader = spark.readStream if streaming else spark.read
        raw = (reader.format("kafka").option("kafka.bootstrap.servers", location)
               .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest")
               .options(**(options or {})).load())
        return raw
    reader = (spark.readStream if streaming else spark.read).schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.options(**(options or {})).format(fmt).load(location)
    return raw.filter(F.col("topic").isin(list(topics)))


def parse_topic(raw: DataFrame, schema: T.StructType, time_col: str = "event_time",
                keep: Sequence[str] = ()) -> DataFrame:
    """Parse each JSON value under ``schema`` and flatten it; the record timestamp becomes ``time_col``.

    A field absent or of the wrong kind is NULL; a NULL or unparsable value gives
    NULL in every field. ``keep`` carries envelope columns along.
    """
    return raw.select(parse_json("value", schema).alias("__v"), F.col("timestamp").alias(time_col),
                      *[F.col(c) for c in keep]).select("__v.*", time_col, *keep)
