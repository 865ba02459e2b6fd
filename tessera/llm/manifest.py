"""A Merkle manifest of a dataset: one root hash that vouches for every row, and a proof for each.

Rows are hashed into leaves. The leaves of each part of the dataset are put in order and hashed together eight at
a time, level by level, up to a subroot; subroots are hashed alike up to the root. Every level is stored as node
rows that hold their siblings' hashes and name their parent. A recursive query climbs from the leaves: at each node
it adds the siblings to the proof and folds the leaf, as it is now, into the parent's hash. A row that has changed
since ends in another root.

Leaves of one run meet the same siblings above it, so they climb in one row. Nodes near the root, which every
climb passes, are stored in copies, so that no task has to meet all climbs.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

FAN_OUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MOST_COPIES = 4096
LEAVES_PER_COPY = 512
ROOT_TREE = -1

CLIMB = """
WITH RECURSIVE climb(tree, members, salt, siblings, node, copies) AS (
  SELECT tree, members, salt, CAST('' AS binary), node, copies FROM {runs}
  UNION ALL
  SELECT c.tree, transform(c.members, m -> named_struct('id', m.id, 'leaf', m.leaf, 'folded',
           unhex(sha2(concat(lower(hex(n.before)), lower(hex(m.folded)), lower(hex(n.after))), 256)))),
         c.salt, concat(c.siblings, n.before, n.after), n.up, n.up_copies
  FROM climb c JOIN {nodes} n ON n.id = c.node AND n.copy = pmod(c.salt, c.copies))
SELECT tree, members, siblings FROM climb WHERE node = '{root}'
"""


@dataclass(frozen=True)
class Manifest:
    """Runs of leaves to climb from, parent-linked nodes above them, the subroot of each part, and the root."""

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root_id: str
    root: str


def hash_of(text: Column) -> Column:
    """SHA-256 as 32 bytes; hashes enter other hashes as lowercase hexadecimal text."""
    return F.unhex(F.sha2(text, 256))


def hex_of(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_hash(values: Sequence[Column]) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return hash_of(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)))


def height(leaves: int) -> int:
    """Levels of nodes above so many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def _placed(leaves: DataFrame, path: str) -> DataFrame:
    """``leaves`` with ``tree``, the rank of their part, their place ``at`` in it, and ``size``, the leaves it has.

    Rows are sorted over all tasks. A place follows from the row's place in its task and the part's rows in earlier tasks.
    """
    order = [F.col("part").asc_nulls_first(), F.col("id").asc_nulls_first(), F.col("hash")]
    (leaves.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    rows = leaves.sparkSession.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    # A part is shared only by tasks where one ends and the next begins, so there are no more rows here than tasks and parts.
    tasks = rows.groupBy("part", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("part").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    known = tasks.select(
        F.col("part").alias("p"), F.col("task").alias("t"), "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
        F.sum("n").over(Window.partitionBy("part")).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.col("part").asc_nulls_first())) - 1).cast("long").alias("tree"))
    same = F.col("part").eqNullSafe(F.col("p")) & (F.col("task") == F.col("t"))
    return rows.join(F.broadcast(known), same).select(
        "tree", (F.col("row") - F.col("first") + F.col("offset")).alias("at"), "size", "id", "hash", "now", F.lit(1).cast("long").alias("leaves"))


def _address(level: int, at: Column) -> Column:
    """Name of the node that holds a run of ``level``; the top of a part's tree is a leaf of the root tree."""
    top = (F.col("tree") != ROOT_TREE) & (F.col("size") <= FAN_OUT ** level)
    return F.when(top, F.concat_ws(":", F.lit(str(ROOT_TREE)), F.lit("0"), F.col("tree").cast("string"))).otherwise(
        F.concat_ws(":", F.col("tree").cast("string"), F.lit(str(level)), at.cast("string")))


def _copies(leaves: Column) -> Column:
    """Copies of a node by the leaves below it, whose climbs all meet it."""
    return F.greatest(F.lit(1), F.least(F.lit(MOST_COPIES), F.floor(leaves / LEAVES_PER_COPY))).cast("int")


def _runs(nodes: DataFrame, *more: str) -> DataFrame:
    """Runs of ``FAN_OUT`` neighbours (the last one with fewer), with the hash of each and the leaves below it."""
    run = F.array_sort(F.collect_list(F.struct("at", "hash", "leaves", *more)))
    runs = nodes.groupBy("tree", "size", F.floor(F.col("at") / FAN_OUT).alias("at")).agg(run.alias("run"), F.sum("leaves").alias("leaves"))
    return runs.withColumn("hash", hash_of(F.array_join(F.transform("run.hash", hex_of), "")))


def _linked(runs: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level`` that ``runs`` are made of: name, siblings' hashes before and after, and parent."""
    def joined(nodes: Column) -> Column:
        return F.aggregate(nodes, F.unhex(F.lit("")), lambda before, node: F.concat(before, node["hash"]))

    nodes = runs.select("tree", "at", "run", _address(level + 1, F.col("at")).alias("up"), _copies(F.col("leaves")).alias("up_copies"),
                        F.posexplode("run").alias("i", "node"))
    return nodes.select(
        F.concat_ws(":", F.col("tree").cast("string"), F.lit(str(level)), F.col("node.at").cast("string")).alias("id"),
        F.explode(F.sequence(F.lit(0), _copies(F.col("node.leaves")) - 1)).alias("copy"),
        joined(F.slice("run", F.lit(1), F.col("i"))).alias("before"),
        joined(F.slice("run", F.col("i") + 2, F.lit(FAN_OUT))).alias("after"), "up", "up_copies")


def build_manifest(df: DataFrame, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", part_col: str = "lang",
                   now: Mapping[str, Column] | None = None) -> Manifest:
    """Hash the ``fields`` of every row into one tree per value of ``part_col``, and these trees into one.

    Leaves are ordered by id (null first; rows of equal id by hash), parts by their value in UTF-8 (null first).
    ``now`` gives fields as they read today, where they may differ from what the manifest vouches for.
    An empty dataset has no root.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "manifest")
    today = row_hash([(now or {}).get(f, F.col(f)) for f in fields])
    original = row_hash([F.col(f) for f in fields])
    df.select(F.col(id_col).alias("id"), F.col(part_col).cast("string").alias("part"), original.alias("hash"), today.alias("now")).write.parquet(f"{path}/leaves")
    _runs(_placed(spark.read.parquet(f"{path}/leaves"), f"{path}/sorted"), "id", "now").write.parquet(f"{path}/runs/1")
    lowest = spark.read.parquet(f"{path}/runs/1")
    most, parts = lowest.agg(F.max("size"), F.max("tree") + 1).first()
    links = []

    def grow(nodes: DataFrame, level: int, until: int, name: str) -> list[DataFrame]:
        """``nodes`` of ``level`` and those of each level above them, every level written before the next."""
        every = [nodes]
        for at_level in range(level, until):
            _runs(every[-1].filter(F.col("size") > FAN_OUT ** at_level)).write.parquet(f"{path}/{name}/{at_level + 1}")
            runs = spark.read.parquet(f"{path}/{name}/{at_level + 1}")
            links.append(_linked(runs, at_level))
            every.append(runs.select("tree", "size", "at", "hash", "leaves"))
        return every

    # A leaf without neighbours is the top of its part, not hashed again.
    alone, only = F.col("size") == 1, F.col("run")[0]
    first = lowest.select("tree", "size", "at", F.when(alone, only["hash"]).otherwise(F.col("hash")).alias("hash"), "leaves")
    levels = grow(first, 1, height(most or 0), "runs")
    tops = [nodes.filter(F.col("size").between(FAN_OUT ** i + 1 if i else 1, FAN_OUT ** (i + 1))) for i, nodes in enumerate(levels)]
    reduce(DataFrame.unionByName, tops).select("tree", "hash", "leaves").write.parquet(f"{path}/subroots")
    subroots = spark.read.parquet(f"{path}/subroots")
    as_leaves = subroots.select(F.lit(ROOT_TREE).cast("long").alias("tree"), F.lit(parts or 0).cast("long").alias("size"), F.col("tree").alias("at"), "hash", "leaves")
    root = grow(as_leaves, 0, height(parts or 0), "root")[-1].first()
    none = spark.createDataFrame([], "id string, copy int, before binary, after binary, up string, up_copies int")
    reduce(DataFrame.unionByName, links, none).write.parquet(f"{path}/nodes")

    folded = F.transform("run", lambda leaf, i: hash_of(F.array_join(F.transform(
        "run", lambda other, j: hex_of(F.when(i == j, leaf["now"]).otherwise(other["hash"]))), "")))
    members = F.zip_with("run", F.when(alone, F.array(only["now"])).otherwise(folded), lambda leaf, fold: F.struct(
        leaf["id"].alias("id"), leaf["hash"].alias("leaf"), fold.alias("folded")))
    runs = lowest.select("tree", members.alias("members"), F.xxhash64("tree", "at").alias("salt"), _address(1, F.col("at")).alias("node"),
                         _copies(F.col("leaves")).alias("copies"))
    return Manifest(runs, spark.read.parquet(f"{path}/nodes"), subroots.select("tree", "hash"), f"{ROOT_TREE}:{height(parts or 0)}:0",
                    root and bytes(root["hash"]).hex())


def climb(manifest: Manifest) -> DataFrame:
    """``id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``folded_root``, the root that the row leads to today, per row.

    ``proof_sha256`` covers the hashes of all siblings on the way up, level by level and from left to right.
    """
    spark, path = manifest.nodes.sparkSession, scratch_path(manifest.nodes.sparkSession, "manifest-climbs")
    names = {"runs": f"runs_{uuid.uuid4().hex}", "nodes": f"nodes_{uuid.uuid4().hex}"}
    manifest.runs.createOrReplaceTempView(names["runs"])
    manifest.nodes.createOrReplaceTempView(names["nodes"])
    setting = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(setting, None)
    spark.conf.set(setting, "-1")  # rows grow with the dataset; the height of the tree ends the recursion
    try:
        spark.sql(CLIMB.format(root=manifest.root_id, **names)).write.parquet(path)
    finally:
        spark.conf.unset(setting) if limit is None else spark.conf.set(setting, limit)
        for name in names.values():
            spark.catalog.dropTempView(name)
    done = spark.read.parquet(path).join(manifest.subroots, "tree")
    others = F.filter("members", lambda _, i: i != F.col("i"))
    proof = F.concat(F.array_join(F.transform(others, lambda leaf: hex_of(leaf["leaf"])), ""), hex_of(F.col("siblings")))
    rows = done.select("members", "siblings", "hash", F.posexplode("members").alias("i", "row"))
    return rows.select("row.id", hex_of(F.col("row.leaf")).alias("leaf"), hex_of(F.col("hash")).alias("subroot"), F.lit(manifest.root).alias("root"),
                       F.sha2(proof, 256).alias("proof_sha256"), hex_of(F.col("row.folded")).alias("folded_root"))
