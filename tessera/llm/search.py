"""Exact search for the vectors with the highest inner products.

Vectors are packed into blocks, and every block of queries meets every block of candidates in a
matrix product. A task holds a bounded number of query blocks with the best candidates found so far,
and streams its share of the candidates past them, so its memory does not grow with the input. The
best of all shares are ranked at the end. Ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

BLOCK_ROWS = 2048
HELD_BLOCKS = 16
_BLOCK = "ids binary, dims int, most double, data binary"


def _kind(most: float) -> str:
    """The smallest type that holds a block's components."""
    return "<i1" if most < 128 else "<i2" if most < 32768 else "<f8"


def pack(vectors: DataFrame, scale: float = 64.0) -> DataFrame:
    """Blocks of ids and of components as ``floor(scale * x)``, from columns ``id`` and ``vector``.

    Rows without an id, and vectors that are null, empty or have a null or non-finite component, are left out.
    A block holds vectors of one length, as only these have an inner product, by ascending id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("id").is_valid())
            column = batch.column("vector")
            rows = [np.array(v.values.to_numpy(zero_copy_only=False), np.float64) if v.is_valid else np.zeros(0) for v in column]
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            good = np.array([len(r) > 0 and np.isfinite(r).all() for r in rows], bool)
            lengths = np.array([len(r) for r in rows])
            made = []
            for dims in np.unique(lengths[good]) if good.any() else []:
                own = np.flatnonzero(good & (lengths == dims))
                own = own[np.argsort(ids[own], kind="stable")]
                for i in range(0, len(own), BLOCK_ROWS):
                    part = own[i:i + BLOCK_ROWS]
                    data = np.floor(np.stack([rows[j] for j in part]) * scale)
                    most = float(np.abs(data).max())
                    made.append((ids[part].astype("<i8").tobytes(), int(dims), most, data.astype(_kind(most)).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([m[k] for m in made], t) for k, t in enumerate((pa.binary(), pa.int32(), pa.float64(), pa.binary()))],
                                             names=["ids", "dims", "most", "data"])

    return vectors.mapInArrow(run, _BLOCK)


def _matrix(dims: int, most: float, data: bytes, small: bool) -> np.ndarray:
    return np.frombuffer(data, _kind(most)).reshape(-1, dims).astype(np.float32 if small else np.float64)


def _leading(scores: np.ndarray, limit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of scores above each row's limit: the ``k`` highest of a row at most, of equal ones the first."""
    good = scores > limit.astype(scores.dtype)[:, None]
    many = np.flatnonzero(np.count_nonzero(good, axis=1) > k)
    if len(many):
        some = scores[many]
        least = np.partition(some, -k, axis=1)[:, -k, None]
        above, tied = some > least, some == least
        good[many] = above | (tied & (tied.cumsum(1) <= k - above.sum(1, keepdims=True)))
    return np.nonzero(good)


class Best:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a block of candidates by ascending id; scores are whole numbers."""
        ties = ids[0] < self.ids[:, -1]  # only then can a score equal to the last one count
        at, which = _leading(scores, self.scores[:, -1] - ties, self.k)
        if not len(at):
            return
        rows, row, counts = np.unique(at, return_inverse=True, return_counts=True)
        place = self.k + np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts)
        more = ((0, 0), (0, int(counts.max())))
        all_scores = np.pad(self.scores[rows], more, constant_values=-np.inf)
        all_ids = np.pad(self.ids[rows], more, constant_values=np.iinfo(np.int64).max)
        all_scores[row, place], all_ids[row, place] = scores[at, which], ids[which]
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :self.k]
        self.scores[rows], self.ids[rows] = (np.take_along_axis(x, order, 1) for x in (all_scores, all_ids))

    def rows(self) -> pa.RecordBatch:
        """The candidates found, and whether each is the query's own row."""
        at, which = np.nonzero(np.isfinite(self.scores))
        queries, ids, scores = self.queries[at], self.ids[at, which], self.scores[at, which].astype(np.int64)
        own = (queries == ids) & (scores == self.own[at])
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (queries, ids, scores, own)], names=["query_id", "vec_id", "score", "own"])


def _best(k: int):
    """The ``k`` best candidates of each query among the pairs of blocks of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["dims"] != row["q_dims"]:
                    continue
                small = row["dims"] * row["most"] * row["q_most"] < 1 << 24  # so far single precision is exact
                a, b = (_matrix(row[p + "dims"], row[p + "most"], row[p + "data"], small) for p in ("q_", ""))
                if row["block"] not in held:
                    own = np.einsum("ij,ij->i", a, a, dtype=np.float64).astype(np.int64)
                    held[row["block"]] = Best(np.frombuffer(row["q_ids"], "<i8"), own, k)
                held[row["block"]].add(np.frombuffer(row["ids"], "<i8"), a @ b.T)
        for best in held.values():
            yield best.rows()

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: float = 64.0) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best candidates of each query.

    Every vector but the query's own is a candidate; a query with fewer than ``k`` gets all. Ids are
    integers; rows that repeat an id are candidates of their own, and their queries are asked once.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "vector-blocks")
    plain = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asked"))
    pack(plain.select("id", "vector"), scale).write.parquet(f"{path}/all")
    asked = plain.filter("asked").dropDuplicates(["id"]).select("id", "vector")
    pack(asked, scale).withColumn("block", F.monotonically_increasing_id()).write.parquet(f"{path}/asked")
    candidates = spark.read.schema(_BLOCK).parquet(f"{path}/all")
    queries = spark.read.schema(_BLOCK + ", block long").parquet(f"{path}/asked").select(
        "block", *(F.col(c).alias(f"q_{c}") for c in ("ids", "dims", "most", "data")))

    # Each part of the queries meets each part of the candidates in one task; neither side is copied for it.
    blocks, q_blocks = candidates.count(), queries.count()
    q_parts = max(1, -(-q_blocks // HELD_BLOCKS))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * spark.sparkContext.defaultParallelism)
    parts = max(1, min(blocks, -(-tasks // q_parts)))
    pairs = candidates.repartition(parts).crossJoin(queries.repartition(q_parts).hint("shuffle_replicate_nl"))
    # One more than asked for, as the query's own row may be among them; exactly that row is taken out.
    found = pairs.mapInArrow(_best(k + 1), "query_id long, vec_id long, score long, own boolean")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id", F.desc("own")))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k + 1)
    own = F.min(F.when(F.col("own"), F.col("rank"))).over(Window.partitionBy("query_id"))
    others = best.withColumn("own", F.coalesce(own, F.lit(k + 2))).filter(F.col("rank") != F.col("own"))
    return others.withColumn("rank", F.when(F.col("rank") > F.col("own"), F.col("rank") - 1).otherwise(F.col("rank"))).filter(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth embedding."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
