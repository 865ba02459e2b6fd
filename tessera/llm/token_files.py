"""Token counts of the documents in flat token files, which hold ids and nothing else.

The files of a folder are one stream of fixed-width ids in the order of their names; an end-of-document
id closes each document. Files are cut into blocks, each block is searched for that id in one vectorised
comparison, and a prefix scan over the blocks' sums carries the open document across block and file ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 19


def document_token_counts(spark: SparkSession, folder: str, end_id: int, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``file``, ``position`` and ``n_tokens`` of every document of the stream.

    ``position`` counts the documents that end in the same file. The end id is not counted. Tokens after the last end id are
    a document too, placed after the others of the last file. Ids are unsigned and little-endian. A file holds whole ids
    and at most 2 GB; longer streams are stored as several files, cut at any id.
    """
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")
    size = block_tokens * token_bytes
    starts = F.posexplode(F.sequence(F.lit(1), F.length("content"), F.lit(size))).alias("block", "start")
    blocks = files.select("path", "content", starts).select("path", "block", F.expr(f"substring(content, start, {size})").alias("data"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.frombuffer(d, f"<u{token_bytes}") for d in batch.column("data").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), batch.column("block"), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([np.flatnonzero(t == end_id).astype(np.int32) for t in tokens], pa.list_(pa.int32()))], names=["path", "block", "n", "ends"])

    found = blocks.mapInArrow(search, "path string, block int, n long, ends array<int>").checkpoint()
    last = F.try_element_at("ends", F.lit(-1))

    # Per file: tokens, and the place of its last end id. Over files: the tokens still open where each file begins.
    in_file = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select("path", "block", "n", last.alias("last"), F.size("ends").alias("docs")).withColumns(
        {"offset": F.coalesce(F.sum("n").over(in_file), F.lit(0)), "position": F.coalesce(F.sum("docs").over(in_file), F.lit(0))})
    scanned = placed.withColumn("closed", F.max(F.col("offset") + F.col("last") + 1).over(in_file))
    sums = placed.groupBy("path").agg(F.sum("n").alias("tokens"), F.max(F.col("offset") + F.col("last") + 1).alias("closed"), F.sum("docs").alias("docs"))
    over_files = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    totals = sums.withColumn("before", F.coalesce(F.sum("tokens").over(over_files), F.lit(0)))
    carried = totals.withColumn("open", F.col("before") - F.coalesce(F.max(F.col("before") + F.col("closed")).over(over_files), F.lit(0)))

    head = scanned.join(carried.select("path", "open"), "path").select(
        "path", "block", "position", F.when(F.col("closed").isNull(), F.col("open") + F.col("offset")).otherwise(F.col("offset") - F.col("closed")).alias("head"))
    ended = found.filter(F.size("ends") > 0).join(head, ["path", "block"])
    lengths = F.transform("ends", lambda end, i: F.when(i == 0, end.cast("long") + F.col("head")).otherwise((end - F.get("ends", i - 1) - 1).cast("long")))
    docs = ended.select("path", "position", F.posexplode(lengths).alias("i", "n_tokens")).select(
        F.col("path").alias("file"), (F.col("position") + F.col("i")).alias("position"), "n_tokens")
    tail = carried.agg(F.max_by(F.struct(F.col("path").alias("file"), F.col("docs").alias("position"), (
        F.when(F.col("closed").isNull(), F.col("open") + F.col("tokens")).otherwise(F.col("tokens") - F.col("closed"))).alias("n_tokens")), "path").alias("t"))
    return docs.unionByName(tail.select("t.*").filter("n_tokens > 0"))
