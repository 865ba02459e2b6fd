"""Near-duplicate documents by improved consistent weighted sampling.

A document is the set of its five-word shingles, each weighted by how often it stands in the text and by
how rare it is among documents. Weighted samples agree between two documents with a chance equal to
their weighted Jaccard similarity. Samples are banded to find documents worth comparing; within a band's
bucket every document is linked to the one its samples resemble most, so links grow with the
documents, not with their pairs. Every link is verified on the full shingle weights, and linked
documents form classes.

Where a link fails, its documents may be similar to others of their buckets. They meet the nearest ones of other classes
once more. So a few links can be missed in large families of texts that are barely alike. An exact search
finds these too: after the first links, all pairs of a bucket that are in different classes are compared by their samples,
and all that look alike on their full weights. Large buckets are dealt in blocks, each pair of blocks to a task of its own,
where each text is split into shingles once for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import identified, utf8
from tessera.llm.components import connected_components
from tessera.llm.words import batches_of, byte_codes, mix, windows, word_hashes
from tessera.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SAMPLES = 60
BAND_ROWS = 3
CELLS = 1 << 17
RARE = 0.005
DAMPING = 0.2
CHUNK = 2048
NEAREST = 4
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 21
_TABLE = 1 << 15


def shingle_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text's words, and how often each occurs; short texts are one shingle."""
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    return np.unique(windows(hashes, min(SHINGLE_WORDS, len(hashes))), return_counts=True)


def shingled(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """Position, word hashes and shingle counts of each text; case does not matter."""
    for i, j in batches_of(texts):
        hashes, counts = word_hashes([t.decode().lower().encode() for t in texts[i:j]])
        for k, end, n in zip(range(i, j), np.cumsum(counts), counts):
            own = hashes[end - n:end]
            yield k, own, shingle_counts(own)


class Rarity:
    """Weight of a shingle by the share of documents that hold it, from hashed counts of a fixed size.

    Two cells count each shingle and the lower count is used, so that error is a fixed share of the documents,
    whatever their number. Weights fall from 1 for shingles in at most ``RARE`` of the documents by at most
    ``DAMPING``, so wording common to many documents counts less and one changed word no more than before.
    """

    def __init__(self, cells: np.ndarray, documents: int):
        share = np.clip(cells / max(1, documents), RARE, 1.0)
        self.weights = (1 - DAMPING * (1 - np.log(share) / np.log(RARE))).astype(np.float32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        return np.maximum(*(self.weights[c] for c in cells_of(shingles)))


def cells_of(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two counting cells of each shingle."""
    low = (shingles & np.uint64(CELLS - 1)).astype(np.int64)
    return low, CELLS + ((shingles >> np.uint64(32)) & np.uint64(CELLS - 1)).astype(np.int64)


class WeightedSampler:
    """Improved consistent weighted sampling; random numbers come from tables indexed by shingle and sample."""

    def __init__(self, samples: int = SAMPLES):
        rng = np.random.default_rng(23)
        self.r = rng.gamma(2, 1, _TABLE).astype(np.float32)
        self.beta = rng.random(_TABLE).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, _TABLE)).astype(np.float32)
        self.factors = byte_codes(29)[:samples, None]

    def __call__(self, shingles: np.ndarray, weights: np.ndarray, step: int = 4096) -> np.ndarray:
        """One hash for each sample: of the shingle drawn and its quantised weight."""
        best = np.full(len(self.factors), np.inf, np.float32)
        drawn = np.zeros(len(self.factors), np.uint64)
        every = np.arange(len(self.factors))
        logs = np.log(weights)
        for i in range(0, len(shingles), step):
            at = ((shingles[None, i:i + step] * self.factors) >> np.uint64(49)).astype(np.int32)
            r, beta = self.r[at], self.beta[at]
            level = np.floor(logs[None, i:i + step] / r + beta)
            cost = self.log_c[at] - r * (level - beta + 1)
            least = cost.argmin(1)
            value = cost[every, least]
            better = value < best
            best[better] = value[better]
            drawn[better] = (shingles[i + least] * np.uint64(3) + level[every, least].astype(np.int64).astype(np.uint64))[better]
        return mix(drawn)


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A content hash for each document, and the task's counts of shingles by cell."""
    cells, documents, waiting = np.zeros(2 * CELLS, np.int64), 0, []
    names = ["doc_id", "text_key", "content", "part", "cells"]
    for batch in batches:
        texts = utf8(batch.column("text"))
        content = np.zeros(len(texts), np.int64)
        for k, words, (shingles, _) in shingled(texts):
            if len(words):
                documents += 1
                content[k] = mix(np.array([windows(words, len(words))[0] if len(words) < 9 else
                                           (mix(words + np.arange(len(words), dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))).sum()], np.uint64)).view(np.int64)[0]
                waiting += cells_of(shingles)
                if len(waiting) >= 1000:
                    cells += np.bincount(np.concatenate(waiting), minlength=2 * CELLS)
                    waiting = []
        empty = pa.nulls(len(texts))
        some = np.array([len(t.split()) > 0 for t in texts], bool)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(content, mask=~some),
                                          empty.cast(pa.int32()), empty.cast(pa.binary())], names=names)
    if waiting:
        cells += np.bincount(np.concatenate(waiting), minlength=2 * CELLS)
    parts = 64
    none = pa.nulls(parts + 1, pa.int64())
    blocks = [b.astype("<i8").tobytes() for b in np.split(cells, parts)] + [np.array([documents], "<i8").tobytes()]
    yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(parts + 1), pa.int32()), pa.array(blocks, pa.binary())], names=names)


def _sum_cells(key: tuple, rows: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b, "<i8") for b in rows.column("cells").to_pylist())
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([total.tobytes()], pa.binary())})


def _forest(ids: np.ndarray, signs: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links of the best spanning forest by share of equal samples, and no link below ``least``."""
    n = len(ids)
    best, parent = np.full(n, -1.0), np.zeros(n, np.int64)
    left = np.arange(1, n)
    now = 0
    while len(left):
        share = (signs[left] == signs[now]).mean(1)
        closer = share > best[left]
        best[left[closer]], parent[left[closer]] = share[closer], now
        at = best[left].argmax()
        now = left[at]
        left = np.delete(left, at)
        if best[now] >= least:
            yield int(ids[parent[now]]), int(ids[now])


def _nearest_others(ids: np.ndarray, signs: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Links of rows that are asked for to the ``NEAREST`` rows of other classes; class and request follow each signature."""
    samples, classes, asked = signs[:, :-9], np.ascontiguousarray(signs[:, -9:-1]).view(np.int64)[:, 0], signs[:, -1] > 0
    for k in np.flatnonzero(asked):
        share = np.where(classes == classes[k], -1.0, (samples == samples[k]).mean(1))
        for other in np.argsort(-share, kind="stable")[:NEAREST]:
            if share[other] >= least:
                yield int(min(ids[k], ids[other])), int(max(ids[k], ids[other]))


def _runs(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of each run of rows that are equal in the first column, whatever parts they come in."""
    held = None
    for part in parts:
        if held is not None:
            part = tuple(np.concatenate(c) for c in zip(held, part))
        if len(part[0]):
            cuts = [0, *(np.flatnonzero(part[0][1:] != part[0][:-1]) + 1)]
            for i, j in zip(cuts, cuts[1:]):
                yield tuple(c[i:j] for c in part)
            held = tuple(c[cuts[-1]:] for c in part)
    if held is not None:
        yield held


def _alike(least: float):
    """For each cell, its nodes with a pair of different classes whose share of equal samples is at least ``least``.

    ``partners`` has a bit for each of these nodes, in order, that is such a partner and comes later. A pair that
    shares several buckets counts in the first. Rows of side 0 meet all others, those of sides -1 and 1 each other.
    """

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            if batch.num_rows:
                wide = (np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8), batch.column("bands").flatten().to_numpy())
                yield (*(batch.column(c).to_numpy() for c in ("cell", "node", "class", "band", "side")), *(w.reshape(batch.num_rows, -1) for w in wide))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, nodes, classes, band, side, signatures, bands in _runs(columns(batches)):
            samples = np.ascontiguousarray(signatures.T)
            enough = np.ceil(least * len(samples) - 1e-9)
            pairs = np.zeros((len(nodes), len(nodes)), bool)
            for k in range(len(nodes) - 1):
                later = slice(k + 1, None)
                near = (samples[:, later] == samples[:, k, None]).sum(0, dtype=np.int16) >= enough
                near &= (classes[later] != classes[k]) & ((side[k] == 0) | (side[later] != side[k]))
                at = np.flatnonzero(near) + k + 1
                pairs[k, at[(bands[at] == bands[k]).argmax(1) == band[k]]] = True
            some = np.flatnonzero(pairs.any(0) | pairs.any(1))
            if len(some):
                bits = np.packbits(pairs[np.ix_(some, some)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell[some]), pa.array(nodes[some]), pa.array(classes[some]), pa.array([b.tobytes() for b in bits], pa.binary())],
                                                 names=["cell", "node", "class", "partners"])

    return run


def similar_partners(partners: np.ndarray, texts: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's place and those of its partners that are similar to it; texts are shingles with their weights."""
    lengths = np.array([len(shingles) for shingles, _ in texts])
    starts = np.cumsum(lengths) - lengths
    names, at = np.unique(np.concatenate([shingles for shingles, _ in texts]), return_inverse=True)
    weights = np.concatenate([w for _, w in texts])
    totals, own = np.add.reduceat(weights, starts), np.zeros(len(names))
    for k, bits in enumerate(partners):
        others = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
        if len(others):
            mine = slice(starts[k], starts[k] + lengths[k])
            own[at[mine]] = weights[mine]
            first = np.cumsum(lengths[others]) - lengths[others]
            theirs = np.arange(lengths[others].sum()) + np.repeat(starts[others] - first, lengths[others])
            shared = np.add.reduceat(np.minimum(own[at[theirs]], weights[theirs]), first)
            own[at[mine]] = 0
            yield k, others[shared >= similarity * np.maximum(1e-9, totals[k] + totals[others] - shared)]


def _bucket_links(least: float, linked=_forest, chunk: float = CHUNK):
    """Links within each run of rows of one bucket; the first rows of a chunk also link to the next chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, ids, signs = None, [], []

        def flush() -> list[tuple[int, int]]:
            return list(linked(np.array(ids), np.frombuffer(b"".join(signs), np.uint8).reshape(len(ids), -1), least)) if len(ids) > 1 else []

        for batch in batches:
            links = []
            for key, i, sign in zip(*(batch.column(c).to_pylist() for c in ("bucket", "node", "signature"))):
                if key != bucket or len(ids) >= chunk:
                    links += flush()
                    stay = len(ids) // 8 if key == bucket else 0  # a share of each chunk meets the next
                    ids, signs, bucket = ids[:stay], signs[:stay], key
                ids.append(i)
                signs.append(sign)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
        links = flush()
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of lesser over sum of greater weights; each side has sorted shingles and their weights."""
    _, at, bt = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at], b[1][bt]).sum(dtype=np.float64)
    return shared / max(1e-9, a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared)


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY, exact: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its class of near duplicates, for every row.

    Texts with the same words in any case and spacing are copies. Texts without a word, null included,
    and rows without an id are classes of their own. Ids are integers; rows that share an id share its class.
    ``exact`` verifies all pairs that share a bucket and could be similar, at a cost that grows with large families.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "near-duplicates")
    docs = identified(df, id_col, text_col)
    docs.mapInArrow(_digest_rows, "doc_id long, text_key long, content long, part int, cells binary").write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    summed = digests.filter("part is not null").groupBy("part").applyInArrow(_sum_cells, "part int, cells binary").collect()
    blocks = {r[0]: np.frombuffer(r[1], "<i8") for r in summed}  # 2 MB, whatever the input
    documents = int(blocks.pop(max(blocks))[0]) if blocks else 0
    cells = np.concatenate([blocks[k] for k in sorted(blocks)]) if blocks else np.zeros(2 * CELLS, np.int64)
    rarity = spark.sparkContext.broadcast(Rarity(cells, documents))

    members = digests.filter("doc_id is not null and content is not null").select("doc_id", "content")
    leaders = members.groupBy("content").agg(F.min("doc_id").alias("node"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, weigh = WeightedSampler(), rarity.value
        for batch in batches:
            texts = utf8(batch.column("text"))
            signatures, bands, weights = [None] * len(texts), [None] * len(texts), [None] * len(texts)
            for k, words, (shingles, counts) in shingled(texts):
                if len(words):
                    weighted = weigh(shingles) * counts
                    drawn, weights[k] = sampler(shingles, weighted), float(weighted.sum(dtype=np.float64))
                    signatures[k] = (drawn >> np.uint64(56)).astype(np.uint8).tobytes()
                    rows = drawn.reshape(-1, BAND_ROWS)
                    bands[k] = mix(rows[:, 0] + np.uint64(5) * mix(rows[:, 1] + np.uint64(7) * mix(rows[:, 2])) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(signatures, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(weights, pa.float64())],
                                             names=["node", "text_key", "signature", "bands", "weight"])

    docs.filter("doc_id is not null").mapInArrow(sample, "node long, text_key long, signature binary, bands array<long>, weight double").write.parquet(f"{path}/samples")
    samples = spark.read.parquet(f"{path}/samples").filter("signature is not null").join(leaders.select("node"), "node", "left_semi").dropDuplicates(["node"])
    buckets = samples.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    # Each band sorts its buckets by another order of the samples, so documents that no chunk holds together in one are neighbours in the next.
    after = F.expr(f"concat(substring(signature, band * {BAND_ROWS} + {BAND_ROWS + 1}), substring(signature, 1, band * {BAND_ROWS}))")
    rows = buckets.join(shared, "bucket").select("bucket", "band", "node").join(samples.select("node", "signature"), "node").withColumn("order", after)
    spread = rows.repartitionByRange("bucket", "order").sortWithinPartitions("bucket", "order", "node").select("bucket", "node", "signature")
    spread.mapInArrow(_bucket_links(similarity - 0.2), "a long, b long").distinct().write.parquet(f"{path}/links")
    links = spark.read.schema("a long, b long").parquet(f"{path}/links")

    def texts_of(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs with both texts, which meet them by a shuffle at every size, so that cost grows with the input alone."""
        ends = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
        docs.select("doc_id", "text").join(ends.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).write.parquet(f"{path}/{name}")
        texts = spark.read.schema("doc_id long, text string").parquet(f"{path}/{name}")
        return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = rarity.value
        for batch in batches:
            sides = []
            for column in ("text_a", "text_b"):
                sides.append([(s, weigh(s) * n) for _, _, (s, n) in shingled(utf8(batch.column(column)))])
            good = pa.array([weighted_jaccard(a, b) >= similarity for a, b in zip(*sides)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), good], names=["a", "b", "good"])

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = rarity.value

        def columns() -> Iterator[tuple[np.ndarray, ...]]:
            for batch in batches:
                texts = np.empty(batch.num_rows, object)
                for k, _, (shingles, counts) in shingled(utf8(batch.column("text"))):
                    texts[k] = shingles, weigh(shingles) * counts
                yield batch.column("cell").to_numpy(), batch.column("class").to_numpy(), batch.column("partners").to_numpy(zero_copy_only=False), texts

        for _, classes, partners, texts in _runs(columns()):
            for k, others in similar_partners(partners, texts, similarity):
                linked = np.unique(classes[others])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), classes[k])), pa.array(linked)], names=["a", "b"])

    texts_of(links, "compared").mapInArrow(verify, "a long, b long, good boolean").write.parquet(f"{path}/verified/0")
    verified = spark.read.parquet(f"{path}/verified/0")
    classes = connected_components(verified.filter("good").select("a", "b"))

    def named(classes: DataFrame) -> DataFrame:
        """Every row with the class of its text, given the classes of linked texts."""
        known = leaders.join(classes, "node", "left").select("content", F.coalesce("component", "node").alias("class_id"))
        rows = digests.filter("text_key is not null").select("doc_id", "content").join(known, "content", "left")
        return rows.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))

    if exact:
        labelled = samples.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
        places = labelled.select("node", "class", "weight", F.posexplode("bands").alias("band", "bucket"))
        blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("weight") / BLOCK_SHINGLES))
        several = places.groupBy("bucket").agg((F.min("class") != F.max("class")).alias("several"), blocks.alias("blocks")).filter("several")
        dealt = places.join(several, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        dealt = dealt.select("node", "class", "band", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
                             F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
        cells = dealt.join(samples.select("node", "signature", "bands"), "node").repartition("cell").sortWithinPartitions("cell", "node")
        cells.mapInArrow(_alike(similarity - 0.2), "cell long, node long, class long, partners binary").write.parquet(f"{path}/alike")
        alike = spark.read.schema("cell long, node long, class long, partners binary").parquet(f"{path}/alike")
        texts = docs.select(F.col("doc_id").alias("node"), "text").join(alike.select("node").distinct().hint("merge"), "node", "left_semi").dropDuplicates(["node"])
        met = alike.join(texts, "node").repartition("cell").sortWithinPartitions("cell", "node")
        joined = connected_components(met.mapInArrow(agree, "a long, b long")).toDF("class", "whole")  # classes that belong together, named by the least
        return named(labelled.join(joined, "class", "left").select("node", F.coalesce("whole", "class").alias("component")))

    # A document whose link fails may have a better one: it meets the nearest of other classes once more.
    failed = verified.filter("not good").select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("asked", F.lit(True))
    labelled = rows.join(classes, "node", "left").join(failed, "node", "left").withColumn("class", F.coalesce("component", "node"))
    open_buckets = labelled.groupBy("bucket").agg(F.bool_or("asked").alias("asked"), (F.min("class") != F.max("class")).alias("several")).filter("asked and several")
    marked = F.concat("signature", F.unhex(F.lpad(F.hex("class"), 16, "0")), F.unhex(F.when(F.col("asked"), "01").otherwise("00")))
    again = labelled.join(open_buckets.select("bucket"), "bucket").select("bucket", "order", "node", marked.alias("signature"))
    again = again.repartitionByRange("bucket", "order").sortWithinPartitions("bucket", "order", "node").select("bucket", "node", "signature")
    again.mapInArrow(_bucket_links(similarity - 0.2, _nearest_others), "a long, b long").distinct().write.parquet(f"{path}/others")
    others = spark.read.schema("a long, b long").parquet(f"{path}/others")
    unseen = others.join(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    texts_of(unseen, "compared-again").mapInArrow(verify, "a long, b long, good boolean").write.parquet(f"{path}/verified/others")
    verified = verified.union(spark.read.parquet(f"{path}/verified/others"))

    return named(connected_components(verified.filter("good").select("a", "b")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates of every document; no link is missed in large families."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), exact=True)
