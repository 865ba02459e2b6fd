"""Remove passages that already stand in an earlier document, word for word.

Passages of ``WORDS`` words that are equal hold the same least-hashed phrase at the same place. So each run of passages that
share such a phrase is one row, entered under the phrase. Where a phrase recurs and all its runs read alike, runs in
later documents are repeats. Where they differ, runs may still share part of their passages: one piece of text for each
reading goes to the shard of its phrase. There, passages found in several pieces are confirmed, compiled into an Aho-Corasick
automaton, and every piece is streamed through it to locate each occurrence. Pieces equal in every word share their outcome.

A phrase with more readings than one automaton should hold is spread over all shards, passage by passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tessera.llm.columns import identified, same_document, utf8, with_columns
from tessera.llm.words import batches_of, mix, powers, windows, word_hashes
from tessera.session import scratch_path

WORDS = 20
PHRASE = 8
READINGS = 2048
SHARD_WORDS = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_OFFSET = np.uint64(0xD1342543DE82EF95)
_PLACE = np.uint64((1 << 30) - 1)
_RUN = "doc_id long, text_key long, start int, passages int"


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return powers(_BASE, size), powers(pow(_BASE, -1, 1 << 64), size)


def passage_runs(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passages that share their least phrase: text, first word, number of passages, phrase, and content.

    ``hashes`` are the words of several texts in turn, ``counts`` their numbers. A text's repeated runs are given once.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    last = len(hashes) - WORDS + 1
    if last <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    phrases = windows(hashes, PHRASE)
    width = WORDS - PHRASE + 1
    order = (phrases & ~_PLACE) | np.arange(len(phrases), dtype=np.uint64)
    blocks = np.concatenate([order, np.full(-len(order) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:last], ahead[width - 1:len(order)]) & _PLACE).astype(np.int64)
    anchor[owner[:last] != owner[WORDS - 1:]] = -1  # these reach into the next text
    starts = np.flatnonzero(np.diff(anchor, prepend=-2))
    passages = np.diff(starts, append=last)
    inside = anchor[starts] >= 0
    starts, passages = starts[inside], passages[inside]
    up, down = _powers(1 << int(len(hashes)).bit_length())
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    shape = ((anchor[starts] - starts) * 64 + passages).astype(np.uint64) * _OFFSET
    content = mix((sums[starts + passages + WORDS - 1] - sums[starts]) * down[starts] + shape)
    phrase = phrases[anchor[starts]]
    texts = owner[starts]
    _, first = np.unique(mix(content + phrase + texts.astype(np.uint64) * _OFFSET), return_index=True)
    first.sort()
    begins = np.cumsum(counts) - counts
    return texts[first], (starts - begins[texts])[first], passages[first], phrase[first].view(np.int64), content[first].view(np.int64)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column("text"))
        for i, j in batches_of(texts):
            owner, start, passages, phrase, content = passage_runs(*word_hashes(texts[i:j]))
            index = pa.array(owner + i)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(index), batch.column("text_key").take(index), pa.array(start, pa.int32()), pa.array(passages, pa.int32()),
                 pa.array(phrase), pa.array(content)], names=["doc_id", "text_key", "start", "passages", "phrase", "content"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each run as hashes; of runs to be spread, each passage on its own under its hash."""
    names = ["doc_id", "text_key", "start", "passages", "phrase", "words"]
    for batch in batches:
        rows: list[tuple] = []
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "text_key", "runs"))
        for text, doc, key, runs in zip(utf8(batch.column("text")), *columns):
            hashes, _ = word_hashes([text])
            for run in runs:
                words = hashes[run["start"]:run["start"] + run["passages"] + WORDS - 1]
                if run["spread"]:
                    rows += [(doc, key, run["start"] + i, 1, h, None) for i, h in enumerate(windows(words, WORDS).view(np.int64).tolist())]
                else:
                    rows.append((doc, key, run["start"], run["passages"], run["phrase"], words.tobytes()))
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)


def located(pieces: list[np.ndarray], order: list[int]) -> Iterator[tuple[int, int, int]]:
    """Piece, first passage and number of passages of each run that also stands in a piece of lesser ``order``."""
    import ahocorasick

    words = np.concatenate(pieces)
    ends = np.cumsum([len(p) for p in pieces])
    names, ids = np.unique(words, return_inverse=True)
    signs = (ids + 0x10000).astype("<u4").tobytes().decode("utf-32-le")  # one character for each different word
    starts = np.concatenate([np.arange(e - len(p), e - WORDS + 1) for p, e in zip(pieces, ends)])
    _, which, found = np.unique(windows(words, WORDS)[starts], return_inverse=True, return_counts=True)
    automaton = ahocorasick.Automaton()
    owner = np.searchsorted(ends, starts, side="right")
    for at, piece in zip(starts[found[which] > 1].tolist(), owner[found[which] > 1].tolist()):
        passage = signs[at:at + WORDS]
        automaton.add_word(passage, min(order[piece], automaton.get(passage, order[piece])))
    if not len(automaton):
        return
    automaton.make_automaton()
    for piece, end in enumerate(ends.tolist()):
        begin, run = end - len(pieces[piece]), None
        for at, first in automaton.iter(signs, begin, end):
            start = at - begin - WORDS + 1
            if first < order[piece]:
                if run and run[0] + run[1] == start:
                    run[1] += 1
                else:
                    if run:
                        yield piece, *run
                    run = [start, 1]
        if run:
            yield piece, *run


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams pieces sorted by phrase; an automaton serves the phrases of about ``SHARD_WORDS`` words."""
    rows: list[tuple] = []
    size, phrase = 0, None

    def flush() -> pa.RecordBatch:
        found = located([np.frombuffer(r[4], np.uint64) for r in rows], [r[3] for r in rows]) if len(rows) > 1 else ()
        made = [(rows[i][0], rows[i][1], rows[i][2] + start, n) for i, start, n in found]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([m[k] for m in made], t) for k, t in enumerate(types)], names=["doc_id", "text_key", "start", "passages"])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("phrase", "doc_id", "text_key", "start", "place", "words"))
        for name, *row in zip(*columns):
            if name != phrase and size > SHARD_WORDS:
                yield flush()
                rows, size = [], 0
            phrase = name
            rows.append(tuple(row))
            size += len(row[-1]) // 8
    if rows:
        yield flush()


def _place(doc_id: Column) -> Column:
    """Order of a document; those without an id come last, together."""
    return F.coalesce(doc_id, F.lit((1 << 63) - 1))


def repeated_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of passages (``start``, ``passages``, in words) that also stand in a document of lesser id.

    Ids are integers. Documents without an id come after all others; rows that share an id are not earlier than each other.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "passages")
    docs = identified(df, id_col, text_col)
    docs.mapInArrow(_run_rows, f"{_RUN}, phrase long, content long").write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs").withColumn("place", _place(F.col("doc_id")))
    phrases = runs.groupBy("phrase").agg(F.count("*").alias("n"), F.min("place").alias("first"), (F.min("content") != F.max("content")).alias("differ")).filter("n > 1")
    recurring = runs.join(phrases.drop("n"), "phrase").filter("differ or place > first")
    recurring.write.parquet(f"{path}/recurring")
    recurring = spark.read.parquet(f"{path}/recurring")
    columns = [c.split()[0] for c in _RUN.split(", ")]
    alike = recurring.filter("not differ").select(*columns)

    varied = recurring.filter("differ").drop("first", "differ")
    readings = varied.groupBy("phrase", "content").agg(F.min("place").alias("first"))
    many = readings.groupBy("phrase").agg((F.count("*") > READINGS).alias("spread"))
    varied.join(readings.join(many, "phrase"), ["phrase", "content"]).drop("content").write.parquet(f"{path}/varied")
    varied = spark.read.parquet(f"{path}/varied")
    later = varied.filter("place > first").select(*columns)

    asked = varied.filter("place = first").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "passages", "phrase", "spread")).alias("runs"))
    texts = docs.join(asked.hint("merge"), same_document(docs, asked)).select(docs["doc_id"], docs["text_key"], docs["text"], asked["runs"])
    texts.mapInArrow(_pieces, f"{_RUN}, phrase long, words binary").write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces").withColumn("place", _place(F.col("doc_id")))
    sharded = pieces.filter("words is not null").repartition("phrase").sortWithinPartitions("phrase")
    sharded.mapInArrow(_locate, _RUN).write.parquet(f"{path}/located")
    spread = pieces.filter("words is null")
    earliest = spread.groupBy("phrase").agg(F.min("place").alias("first"))
    single = spread.join(earliest, "phrase").filter("place > first").select(*columns)
    return alike.unionByName(later).unionByName(spark.read.schema(_RUN).parquet(f"{path}/located")).unionByName(single)


def repeated_words(text: bytes, runs: list[dict] | None) -> np.ndarray:
    """For each word of ``text``, whether it lies in a passage of ``runs`` or in one that the text itself holds earlier."""
    hashes, _ = word_hashes([text])
    edges = np.zeros(len(hashes) + 1, np.int64)
    ids = windows(hashes, WORDS)
    again = np.ones(len(ids), bool)
    again[np.unique(ids, return_index=True)[1]] = False
    edges[:len(ids)] += again
    edges[WORDS:WORDS + len(ids)] -= again[:max(0, len(edges) - WORDS)]
    for run in runs or []:
        edges[run["start"]] += 1
        edges[run["start"] + run["passages"] + WORDS - 1] -= 1
    return np.cumsum(edges[:-1]) > 0


def _with_kept(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    docs, runs = identified(df, id_col, text_col), repeated_runs(df, id_col, text_col)
    found = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "passages")).alias("runs"))
    return docs.join(found.hint("merge"), same_document(docs, found), "left").select(docs["doc_id"], docs["text"], found["runs"])


def first_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its words outside repeated passages, joined by blanks.

    A word goes if any ``WORDS`` words in a row that cover it already stand in a document of lesser id, or earlier in the same one.
    A null or empty text has no words. Every row is a document; rows that share an id count as equally early.
    """
    def start():
        def step(column: pa.Array, runs: pa.Array) -> list[pa.Array]:
            counts, removed, kept = [], [], []
            for text, found in zip(utf8(column), runs.to_pylist()):
                words, gone = text.split(), repeated_words(text, found)
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words))
            return [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]

        return step

    fields = {"n_words": LongType(), "n_removed": LongType(), "kept": StringType()}
    return with_columns(_with_kept(df, id_col, text_col), ["text", "runs"], start, fields, ["doc_id"])


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What passages of earlier documents take from every document, and a digest of what stays."""
    kept = first_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
