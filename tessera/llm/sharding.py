"""Deal rows out to shards of a bounded size by extendible hashing.

A directory is indexed by the leading bits of a hash. It starts as one shard; a shard over the size
limit is split on the next bit, and only such shards are. Rows are first summed by hash prefix, so the
directory is worked out on these sums alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path

SHARD_BYTES = 64 << 20
STEP_BITS = 12
HASH_BITS = 60


def _prefix(bits: int) -> str:
    return f"substring(bits, 1, {bits})"


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """``shard`` (hash prefix as 0 and 1), its ``depth``, ``shard_bytes`` and ``shard_rows``.

    ``sizes`` has ``bits`` and ``n_bytes`` a row. Prefixes grow by a dozen bits a round; only shards still over
    the limit go on. Rows equal in all bits cannot be parted and stay in one shard, however large.
    """
    leaves, full, depth = None, None, 0
    while depth < HASH_BITS:
        rows = sizes if full is None else sizes.join(full, F.expr(_prefix(depth)) == full["shard"], "left_semi")
        cells = rows.groupBy(F.expr(_prefix(depth + STEP_BITS)).alias("bits")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP_BITS))).alias("depth")
        nodes = (cells.select("bits", "b", "n", levels).groupBy(F.expr("substring(bits, 1, depth)").alias("shard"), "depth")
                 .agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows")).checkpoint())
        over = nodes.filter(F.col("shard_bytes") > max_bytes).select(F.col("shard").alias("parent"), F.col("depth").alias("above"))
        split = (F.col("depth") - 1 == F.col("above")) & (F.expr("substring(shard, 1, depth - 1)") == F.col("parent"))
        below = nodes.filter(F.col("depth") > depth).join(over, split, "left_semi")
        reached = below if depth else below.unionByName(nodes.filter("depth = 0"))
        last = depth + STEP_BITS >= HASH_BITS
        done = reached.filter((F.col("shard_bytes") <= max_bytes) | (F.lit(last) & (F.col("depth") == depth + STEP_BITS)))
        leaves = done if leaves is None else leaves.unionByName(done)
        full = nodes.filter((F.col("depth") == depth + STEP_BITS) & (F.col("shard_bytes") > max_bytes)).select("shard")
        depth += STEP_BITS
        if last or full.isEmpty():
            break
    return leaves


def _hash_bits(id_col: str, text_col: str) -> Column:
    """Hash of id and text as 0 and 1."""
    hashed = F.xxhash64(F.lit(3), F.col(id_col), F.xxhash64(text_col))
    return F.lpad(F.bin(F.shiftrightunsigned(hashed, 64 - HASH_BITS)), HASH_BITS, "0")


def assign_shards(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard``, ``shard_bytes``, ``shard_rows`` and the row's hash ``bits`` for every row.

    Sizes are UTF-8 bytes of the text (null: 0). The hash covers id and text, so rows that share an id can be
    parted. A row larger than the limit ends up alone, or with rows equal to it.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "shard-sizes")
    df.select(F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
              _hash_bits(id_col, text_col).alias("bits")).write.parquet(path)
    sizes = spark.read.parquet(path)
    directory = shard_directory(sizes, max_bytes).checkpoint()
    depths = [r[0] for r in directory.select("depth").distinct().orderBy("depth").collect()]  # at most one for each bit
    if not depths:
        return sizes.select("doc_id", "n_bytes", F.lit("").alias("shard"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(0).cast("long").alias("shard_rows"), "bits")
    prefixes = F.explode(F.array(*(F.expr(_prefix(d)) for d in depths))).alias("shard")
    return (sizes.select("doc_id", "n_bytes", "bits", prefixes).join(directory, "shard")
            .select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows", "bits"))


def write_shards(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> None:
    """Write all rows and columns as Parquet to the new folder ``path``, with one folder and file for each shard.

    Folders are named ``shard=s<bits>``, so the column ``shard`` reads back as text; an input column of that name is
    written as ``shard_`` (with more underscores if that is taken too). ``max_bytes`` bounds the text of a shard before
    compression; take it large for large corpora, as each shard is a file of its own.
    """
    taken, free = {c.lower() for c in df.columns}, "shard_"
    while free in taken:
        free += "_"
    names = [free if c.lower() == "shard" else c for c in df.columns]
    places = assign_shards(df, id_col, text_col, max_bytes).select("bits", "shard").distinct()
    rows = df.select(_hash_bits(id_col, text_col).alias("bits"), F.struct(*(F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names))).alias("row"))
    placed = rows.join(places, "bits").select("row.*", F.concat(F.lit("s"), "shard").alias("shard"))
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of every document, none above 64 MiB of text."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet")).drop("bits")
