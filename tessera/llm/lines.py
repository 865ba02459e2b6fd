"""Drop lines that many documents share, except in the document with the greatest id.

Only hashes of lines are moved, never text. They are range-partitioned by hash and, within a hash,
by descending document, so a line found in a large share of all documents spreads over several
tasks. Each task streams its sorted rows: the first document of a hash keeps its lines, later ones
lose them. Hashes that may go on in a neighbouring task are settled from one summary row per task.
The outcome is a compressed keep bitmap for each document that loses lines.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType

from tessera.llm.columns import identified, numbered, same_document, with_columns
from tessera.session import scratch_path

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SPACES = " \t\n\x0b\x0c\r"


def line_rows(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Hash, document and position of every line whose key has at least ``min_chars`` characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            rows, keys, at = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for position, line in enumerate((text or "").split("\n")):
                    key = line.strip(SPACES)
                    if len(key) >= min_chars:
                        rows.append(i)
                        keys.append(xxhash.xxh3_128_digest(key.encode().lower()))
                        at.append(position)
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            index = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(index),
                 batch.column("text_key").take(index), pa.array(at, pa.int32())], names=["h1", "h2", "doc_id", "text_key", "position"])

    return docs.mapInArrow(run, "h1 long, h2 long, doc_id long, text_key long, position int")


def _first_occurrences(min_documents: int):
    """Streams one sorted partition; yields dropped lines, undecided lines and a summary per edge hash."""
    fields = ["kind", "h1", "h2", "doc_id", "text_key", "position", "documents"]

    def rows(kind: int, part: dict[str, np.ndarray], documents: np.ndarray | int = 0) -> pa.RecordBatch:
        n = len(part["h1"])
        full = part | {"kind": np.full(n, kind, np.int32), "documents": np.broadcast_to(np.int64(documents), n).copy()}
        return pa.RecordBatch.from_arrays([pa.array(full[c]) for c in fields], names=fields)

    def summary(seen: tuple[tuple[int, int], int], keeper: int) -> pa.RecordBatch:
        (h1, h2), documents = seen
        one = {"h1": h1, "h2": h2, "doc_id": keeper, "text_key": 0, "position": 0}
        return rows(2, {c: np.array([v], np.int32 if c == "position" else np.int64) for c, v in one.items()}, documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None
        edge: tuple[int, int] | None = None  # the first hash, which an earlier task may hold too
        seen = last = first = None  # documents of the hash still open, its latest and its greatest document
        for batch in batches:
            part = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in fields[1:-1]}
            if not len(part["h1"]):
                continue
            if held is not None:
                part = {c: np.concatenate([held[c], part[c]]) for c in part}
            key = np.stack([part["h1"], part["h2"]])
            new_run = np.ones(len(part["h1"]), bool)
            new_run[1:] = (key[:, 1:] != key[:, :-1]).any(0)
            new_doc = new_run.copy()
            new_doc[1:] |= part["doc_id"][1:] != part["doc_id"][:-1]
            run_of = np.cumsum(new_run) - 1
            starts = np.flatnonzero(new_run)
            carried = seen if seen and seen[0] == tuple(key[:, 0]) else None
            if seen and not carried and seen[0] == edge:
                yield summary(seen, first)
            if carried and last == part["doc_id"][0]:
                new_doc[0] = False
            before = np.cumsum(new_doc)
            rank = before - (before[starts] - new_doc[starts])[run_of]
            if carried:
                rank[run_of == 0] += carried[1]
            total = np.maximum.reduceat(rank, starts)
            if edge is None:
                edge = tuple(key[:, 0])
            at_edge = np.zeros(len(starts), bool)
            at_edge[0] = edge == tuple(key[:, 0])
            open_run = run_of == run_of[-1]
            enough = total >= min_documents
            greatest = first if carried else part["doc_id"][0]  # of the batch's first hash, before another takes its place
            if at_edge[-1] or enough[-1]:
                settled, held = np.ones(len(rank), bool), None
                if seen is None or seen[0] != tuple(key[:, -1]):
                    first = part["doc_id"][starts[-1]]
                seen, last = (tuple(key[:, -1]), int(total[-1])), part["doc_id"][-1]
            else:
                settled, held = ~open_run, {c: v[open_run] for c, v in part.items()}
                seen = None
            if at_edge[0]:
                pending = settled & (run_of == 0)
                yield rows(1, {c: v[pending] for c, v in part.items()})
                if len(starts) > 1:  # the first hash ends here
                    yield rows(2, {c: v[:1] for c, v in part.items()} | {"doc_id": np.array([greatest])}, total[0])
            dropped = settled & enough[run_of] & (rank > 1) & ~at_edge[run_of]
            yield rows(0, {c: v[dropped] for c, v in part.items()})
        if held is not None:
            yield rows(1, held)
            docs = len(np.unique(held["doc_id"]))
            yield rows(2, {c: v[:1] for c, v in held.items()}, docs)
        elif seen is not None:
            yield summary(seen, first)

    return run


def dropped_lines(lines: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text_key`` and ``position`` of each line to drop."""
    order = ["h1", "h2", F.desc("doc_id")]
    dealt = lines.filter("doc_id is not null").repartitionByRange(*order).sortWithinPartitions(*order, "text_key", "position")
    spark = lines.sparkSession
    path = scratch_path(spark, "line-decisions")
    schema = "kind int, h1 long, h2 long, doc_id long, text_key long, position int, documents long"
    dealt.mapInArrow(_first_occurrences(min_documents), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    # At most two hashes for each task, so their totals are small whatever the input.
    edges = (found.filter("kind = 2").groupBy("h1", "h2").agg(F.sum("documents").alias("total"), F.max("doc_id").alias("keeper"))
             .filter(F.col("total") >= min_documents))
    pending = found.filter("kind = 1").join(F.broadcast(edges), ["h1", "h2"]).filter("doc_id != keeper")
    cols = ["doc_id", "text_key", "position"]
    return found.filter("kind = 0").select(*cols).unionByName(pending.select(*cols))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """``keep``: per document, one bit a line (1 stays) up to the last dropped line, zlib-compressed."""

    def start():
        def step(positions: pa.Array) -> list[pa.Array]:
            maps = []
            for row in positions.to_pylist():
                bits = np.ones(max(row) // 8 * 8 + 8, np.uint8)  # whole bytes, since lines past the end stay
                bits[row] = 0
                maps.append(zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1))
            return [pa.array(maps, pa.binary())]

        return step

    grouped = dropped.groupBy("doc_id", "text_key").agg(F.collect_list("position").alias("positions"))
    return with_columns(grouped, ["positions"], start, {"keep": BinaryType()}, ["doc_id", "text_key"])


def shared_line_bitmaps(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keep bitmaps of the documents that lose lines (``doc_id``, ``text_key``, ``keep``).

    A line's key is the line without surrounding ASCII whitespace and with A-Z in lower case. Keys of at least
    ``min_chars`` characters found in ``min_documents`` documents lose their lines in all but the greatest
    id. Rows with equal ids count as one document; rows without an id keep all lines. Ids are integers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "lines")
    line_rows(identified(df, id_col, text_col), min_chars).write.parquet(path)
    lines = spark.read.schema("h1 long, h2 long, doc_id long, text_key long, position int").parquet(path)
    return keep_bitmaps(dropped_lines(lines, min_documents))


def kept_lines(text: str | None, keep: bytes | None) -> tuple[list[str], int]:
    """The lines of ``text`` that its bitmap keeps, and the number of all lines (null: one empty line)."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]], len(lines)


def drop_shared_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int) -> DataFrame:
    """``df`` with shared lines removed from its texts; every row and other column stays.

    Documents without a shared line keep their text as it is, null included.
    """
    rows = numbered(df, doc_id=id_col, text=text_col)
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    maps = shared_line_bitmaps(df, id_col, text_col, **limits).toDF("in_doc", "in_text", "keep")
    joined = keyed.join(maps.hint("merge"), (keyed["doc_id"] == maps["in_doc"]) & (keyed["text_key"] == maps["in_text"]), "left")

    def start():
        def step(texts: pa.Array, maps: pa.Array) -> list[pa.Array]:
            return [pa.array([t if k is None else "\n".join(kept_lines(t, k)[0])
                              for t, k in zip(texts.to_pylist(), maps.to_pylist())], pa.string())]

        return step

    return with_columns(joined, ["text", "keep"], start, {"text": StringType()}, rows.columns).select(*rows.columns).toDF(*df.columns)


def line_dedup_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many are dropped as shared, and a digest of what stays."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    docs, maps = identified(documents, "doc_id", "text"), shared_line_bitmaps(documents)
    joined = docs.join(maps.hint("merge"), same_document(docs, maps), "left").select(docs["doc_id"], docs["text"], maps["keep"])

    def start():
        def step(texts: pa.Array, maps: pa.Array) -> list[pa.Array]:
            kept = [kept_lines(t, k) for t, k in zip(texts.to_pylist(), maps.to_pylist())]
            return [pa.array([n for _, n in kept], pa.int64()), pa.array([n - len(lines) for lines, n in kept], pa.int64()),
                    pa.array([hashlib.sha256("\n".join(lines).encode()).hexdigest() for lines, _ in kept], pa.string())]

        return step

    fields = {"n_lines": LongType(), "n_dropped": LongType(), "kept_sha256": StringType()}
    return with_columns(joined, ["text", "keep"], start, fields, ["doc_id"])
