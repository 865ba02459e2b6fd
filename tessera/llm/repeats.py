"""Remove long byte strings that occur more than once in a corpus, as a suffix array would find them.

Sorting every suffix of a corpus is not needed to tell which strings of a fixed length repeat. Equal
strings hold the same least-hashed q-gram at the same offset, so only these anchors are entered into
buckets, one for each run of string starts that share an anchor. As in bucket-pointer refinement, the
first buckets are q-grams; buckets with more than one member are refined by identifiers of the text at
later offsets, over ever shorter ranges of starts, and what one refinement settles is not looked at again.
Identifiers are hashes of the text rather than ranks, so buckets refine independently on all machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tessera.llm.columns import identified, same_document, utf8, with_columns
from tessera.llm.words import byte_codes, mix, powers
from tessera.session import scratch_path

LENGTH = 400
QGRAM = 64
SEGMENT = 1 << 20
STEP = 16
_BASE = 0x9E3779B97F4A7C15
_NODE = "doc_id long, text_key long, anchor long, near int, far int"
_SCHEMA = f"{_NODE}, bucket long, content long"
_NAMES = ["doc_id", "text_key", "anchor", "near", "far"]


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code of each byte, powers of the base, and powers of its inverse modulo 2**64."""
    size = SEGMENT + LENGTH + 1
    return byte_codes(7), powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)


def anchored_runs(raw: np.ndarray, length: int = LENGTH, q: int = QGRAM) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: anchor, least and greatest distance to it, q-gram and run content."""
    codes, up, down = _tables()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(codes[raw] * up[:len(raw)], out=sums[1:])
    grams = mix((sums[q:] - sums[:-q]) * down[:len(raw) - q + 1])
    place = np.uint64((1 << 21) - 1)
    order = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    width = length - q + 1
    blocks = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(order) - width + 1
    anchors = (np.minimum(behind[:last], ahead[width - 1:len(order)]) & place).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    ends = np.append(starts[1:], last) - 1
    anchor = anchors[starts]
    near, far = anchor - ends, anchor - starts
    content = mix((sums[ends + length] - sums[starts]) * down[starts] + (near * 1024 + far).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    return anchor, near, far, grams[anchor].view(np.int64), content.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of every text of at least ``LENGTH`` bytes."""
    for batch in batches:
        owners, parts = [], []
        for i, text in enumerate(utf8(batch.column("text"))):
            for at in range(0, len(text) - LENGTH + 1, SEGMENT):
                anchor, *rest = anchored_runs(np.frombuffer(text, np.uint8, min(len(text) - at, SEGMENT + LENGTH - 1), at))
                parts.append((anchor + at, *rest))
                owners.append(np.full(len(anchor), i))
        if parts:
            index = pa.array(np.concatenate(owners))
            anchor, near, far, bucket, content = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(index), batch.column("text_key").take(index), pa.array(anchor), pa.array(near, pa.int32()),
                 pa.array(far, pa.int32()), pa.array(bucket), pa.array(content)], names=[*_NAMES, "bucket", "content"])


def _hash(data: bytes, seed: int) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(data, seed) - (1 << 63)


def _narrower(step: int):
    """Splits each row's range of distances into ranges of ``step``, with identifiers of the text these share and span."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, rows = [], []
            columns = (batch.column(c).to_pylist() for c in ("near", "far", "low", "high", "data"))
            for i, (near, far, low, high, data) in enumerate(zip(*columns)):
                for k in range(low // step, high // step + 1):
                    a, b = max(low, k * step), min(high, k * step + step - 1)
                    # Distances count back from the anchor; ``data`` starts ``far`` bytes before it.
                    common = data[far - k * step:far - (k * step + step - 1) + LENGTH]
                    whole = data[far - b:far - a + LENGTH]
                    owners.append(i)
                    rows.append((a, b, _hash(common, k), _hash(whole, b * 1024 + a)))
            index = pa.array(owners, pa.int64())
            near, far, bucket, content = ([r[j] for r in rows] for j in range(4))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(index) for c in _NAMES[:3]), pa.array(near, pa.int32()), pa.array(far, pa.int32()),
                 pa.array(bucket, pa.int64()), pa.array(content, pa.int64())], names=[*_NAMES, "bucket", "content"])

    return run


def _refine(nodes: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Settle what one set of buckets can tell: rows whose content repeats, and rows to refine further.

    A content found once in a bucket with others may still share part of its text with them. It goes on,
    with one row for each other content of the bucket.
    """
    contents = nodes.groupBy("bucket", "content").agg(F.count("*").alias("n"), F.min(F.struct(*_NAMES)).alias("row"))
    buckets = contents.groupBy("bucket").agg(F.count("*").alias("contents"), F.min("n").alias("least"))
    known = contents.join(buckets, "bucket").filter("n > 1 or contents > 1")
    known.select("bucket", "content", "n", "row", F.expr("contents > 1 and least = 1").alias("open")).write.parquet(path)
    found = nodes.sparkSession.read.parquet(path)
    repeated = nodes.join(found.filter("n > 1").select("bucket", "content"), ["bucket", "content"], "left_semi").select(*_NAMES)
    return repeated, found.filter("open").select("row.*")


def repeated_ranges(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ranges``, the byte ranges (start, end) covered by repeated strings, for each document that has any."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "repeats")
    docs = identified(df, id_col, text_col)
    docs.mapInArrow(_runs, _SCHEMA).write.parquet(f"{path}/runs")
    repeated, unsettled = _refine(spark.read.schema(_SCHEMA).parquet(f"{path}/runs"), f"{path}/run-buckets")

    wanted = unsettled.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("anchor", "near", "far")).alias("runs"))
    once = docs.join(wanted.hint("merge"), same_document(docs, wanted)).select(docs["doc_id"], docs["text_key"], docs["text"].cast("binary").alias("data"), F.explode("runs").alias("run"))
    cut = F.expr(f"substring(data, cast(run.anchor - run.far + 1 as int), run.far - run.near + {LENGTH})")
    (once.select("doc_id", "text_key", "run.anchor", "run.near", "run.far", cut.alias("data")).distinct().write.parquet(f"{path}/texts"))
    texts = spark.read.schema(f"{_NODE}, data binary").parquet(f"{path}/texts")

    texts.withColumns({"low": F.col("near"), "high": F.col("far")}).mapInArrow(_narrower(STEP), _SCHEMA).write.parquet(f"{path}/ranges")
    narrow, unsettled = _refine(spark.read.schema(_SCHEMA).parquet(f"{path}/ranges"), f"{path}/range-buckets")
    ranges = unsettled.toDF("d", "t", "at", "low", "high")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")) & (F.col("anchor") == F.col("at")) & F.col("low").between(F.col("near"), F.col("far"))
    texts.join(ranges, same).select(*_NAMES, "low", "high", "data").mapInArrow(_narrower(1), _SCHEMA).write.parquet(f"{path}/starts")
    single, _ = _refine(spark.read.schema(_SCHEMA).parquet(f"{path}/starts"), f"{path}/start-buckets")

    every = repeated.unionByName(narrow).unionByName(single)
    span = F.struct((F.col("anchor") - F.col("far")).alias("start"), (F.col("anchor") - F.col("near") + LENGTH).alias("end"))
    return every.groupBy("doc_id", "text_key").agg(F.collect_list(span).alias("ranges"))


def merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    """Ranges in order, joined where they touch or overlap."""
    out: list[list[int]] = []
    for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the bytes of ``spans``."""
    ends = [0, *(b for _, b in spans)]
    starts = [*(a for a, _ in spans), len(text)]
    return b"".join(text[a:b] for a, b in zip(ends, starts))


def repeat_removal_digests(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, those in repeated strings, their maximal runs, and a digest of the bytes left.

    A byte is removed if any string of ``LENGTH`` bytes that covers it starts anywhere else in the corpus, the same
    document included. Every row is a document, so repeated rows repeat their text; null texts are empty.
    """
    docs, found = identified(df, id_col, text_col), repeated_ranges(df, id_col, text_col)
    joined = docs.join(found.hint("merge"), same_document(docs, found), "left").select(docs["doc_id"], docs["text"], found["ranges"])

    def start():
        def step(column: pa.Array, ranges: pa.Array) -> list[pa.Array]:
            texts, spans = utf8(column), [merged(r) for r in ranges.to_pylist()]
            return [pa.array([len(t) for t in texts], pa.int64()), pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                    pa.array([len(s) for s in spans], pa.int64()),
                    pa.array([hashlib.sha256(without(t, s)).hexdigest() for t, s in zip(texts, spans)], pa.string())]

        return step

    fields = {"n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType(), "kept_sha256": StringType()}
    return with_columns(joined, ["text", "ranges"], start, fields, ["doc_id"])


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated 400-byte strings take from every document."""
    return repeat_removal_digests(spark.read.parquet(f"{root}/documents.parquet"))
