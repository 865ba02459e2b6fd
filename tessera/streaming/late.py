"""Report the rows an event-time stream drops for arriving behind its watermark.

Spark discards such rows silently. This job replays the same rule in
``foreachBatch``. A stateful operator filters late input against the watermark
of the previous micro-batch: in batch N that is the greatest event time seen in
batches before N-1, minus the delay. A windowed aggregate drops a row when the
window it falls in has already closed (window end at or before the watermark);
without a window, when its event time is at or before the watermark. Those rows
are written to a report table. Each batch writes its own ``batch_id=N`` folder in
overwrite mode, and the running maximum is a one-row table per batch, so a
replayed batch after a failure rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window


def _seconds(delay: str) -> int:
    n, unit = delay.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(n) * scale


def late_drop_report(stream: DataFrame, out: str, checkpoint: str, time_col: str = "event_time",
                     delay: str = "1 minute", window: str | None = "1 minute",
                     trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writing rows behind the watermark to ``out/late``; ``out/max`` keeps the running maximum."""
    delay_s = _seconds(delay)

    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = None
        if batch_id > 0:
            previous = (spark.read.parquet(f"{out}/max").filter(F.col("batch_id") < batch_id - 1)
                             .agg(F.max("max_time")).first()[0])
        batch = batch.persist()
        try:
            # Without a watermark nothing is late; the empty table is written all the same, so a reader finds one.
            watermark = None if previous is None else previous - dt.timedelta(seconds=delay_s)
            bound = F.window(time_col, window).end if window else F.col(time_col)
            late = (batch.filter(bound <= F.lit(watermark).cast("timestamp"))
                         .withColumn("watermark", F.lit(watermark).cast("timestamp")))
            late.write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
            current = batch.agg(F.max(time_col).alias("max_time")).first()[0]
            (spark.createDataFrame([(batch_id, current)], "batch_id bigint, max_time timestamp")
                  .write.mode("overwrite").parquet(f"{out}/max/part={batch_id}"))
        finally:
            batch.unpersist()

    return (stream.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
                  .trigger(**(trigger or {"availableNow": True})).start())


def arrival_lateness(messages: DataFrame, time_col: str = "event_time", partition: str = "partition",
                     offset: str = "offset", chunk: int = 100_000) -> DataFrame:
    """How far each message's event time lies behind the latest one already delivered in its partition.

    Delivery order is offset order within a broker partition. ``seen_max`` is the
    greatest event time at a lower offset of the same partition and ``lateness``
    the seconds by which the message trails it (NULL for a partition's first
    message). The running maximum is a parallel prefix scan: offsets are cut into
    chunks of ``chunk``; each chunk's maximum is computed in parallel, a small
    window over those maxima gives each chunk the maximum of all earlier chunks,
    and a window inside each chunk finishes the job. No partition is scanned by
    one task.
    """
    ck = F.floor(F.col(offset) / F.lit(chunk))
    keyed = messages.withColumn("__chunk", ck)
    maxima = keyed.groupBy(partition, "__chunk").agg(F.max(time_col).alias("__chunk_max"))
    earlier = Window.partitionBy(partition).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.select(partition, "__chunk", F.max("__chunk_max").over(earlier).alias("__before"))
    inside = Window.partitionBy(partition, "__chunk").orderBy(offset).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("__local", F.max(time_col).over(inside))
    seen = (local.join(prefix, [partition, "__chunk"], "left")
                 .withColumn("seen_max", F.greatest("__local", "__before")))
    lateness = (F.unix_micros("seen_max") - F.unix_micros(time_col)) / F.lit(1_000_000.0)
    return seen.withColumn("lateness", lateness).drop("__chunk", "__local", "__before")


def dropped_messages(messages: DataFrame, reads: DataFrame, time_col: str = "event_time", delay: str = "1 minute",
                     window: str = "1 minute", step: int = 1000) -> DataFrame:
    """Messages that a windowed stream drops as late, given which offsets each of its micro-batches reads.

    ``reads`` has ``topic``, ``partition``, ``from_offset`` (inclusive), ``until_offset`` (exclusive) and ``batch``.
    A message is read in the lowest batch whose range holds it, or never. The watermark of a batch is the greatest
    event time of all earlier batches minus ``delay``; a message whose window ends by then is dropped. Ranges are cut
    every ``step`` offsets, so messages meet only the ranges near them.
    """
    near = F.explode(F.sequence(F.expr(f"from_offset div {step}"), F.expr(f"(until_offset - 1) div {step}"))).alias("__step")
    ranges = reads.filter("from_offset < until_offset").select("topic", "partition", "from_offset", "until_offset", "batch", near)
    found = messages.withColumn("__step", F.expr(f"offset div {step}")).join(ranges, ["topic", "partition", "__step"])
    read = (found.filter("offset >= from_offset and offset < until_offset").groupBy("topic", "partition", "offset")
                 .agg(F.min(time_col).alias(time_col), F.min("batch").alias("batch")))
    # One row per micro-batch, so the running maximum needs no partitioning.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    newest = read.groupBy("batch").agg(F.max(time_col).alias("newest"))
    marks = newest.select("batch", (F.max("newest").over(earlier) - F.expr(f"interval {delay}")).alias("watermark"))
    late = read.join(marks, "batch").filter(F.window(time_col, window).end <= F.col("watermark"))
    return late.select("topic", "partition", "offset", time_col, "batch", "watermark")
