"""Prepare a document corpus for training: language filter, line and near-duplicate removal, mixing, encoding.

Each stage takes the documents that the one before kept and returns documents again; the last returns
token ids. Stages are written as Parquet in between, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import numbered
from tessera.llm.encoding import encode, read_tokenizer
from tessera.llm.languages import fit, identify
from tessera.llm.lines import drop_shared_lines
from tessera.llm.mixing import pareto_mix
from tessera.llm.similar import near_duplicates
from tessera.session import scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in; texts without a letter go too."""
    rows = numbered(docs, doc_id="doc_id", text="text")
    return identify(rows, fit(docs)).filter("accepted").select(*rows.columns).toDF(*docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many of them share; their character counts follow the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the least id; documents without an id come last.

    Rows are told apart by id and text: a document delivered twice is taken once, and two texts under one id are two documents.
    """
    rows = numbered(docs, doc_id="doc_id", text="text")
    keyed = rows.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    classes = near_duplicates(keyed, "_row", exact=True).distinct()
    ids = keyed.select(F.col("_row").alias("doc_id"), F.struct(F.col("doc_id").isNull(), "doc_id", "_row").alias("rank")).distinct()
    leaders = classes.join(ids, "doc_id").groupBy("class_id").agg(F.min("rank")["_row"].alias("_row")).select("_row")
    return keyed.join(leaders.hint("merge"), "_row", "left_semi").dropDuplicates(["_row"]).select(*rows.columns).toDF(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; copies are rows of their own.

    Rows are told apart by all that the mix looks at, so rows without an id, or with a shared one, are drawn one by one.
    """
    rows = numbered(docs, doc_id="doc_id", text="text", source="source")
    keyed = rows.withColumn("_row", F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("source").isNull(), "source", "text"))
    copies = pareto_mix(keyed, "_row").filter("copies > 0").select(F.col("doc_id").alias("_row"), F.col("copies").alias("_copies")).distinct()
    taken = keyed.join(copies.hint("merge"), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*rows.columns).toDF(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode(docs, read_tokenizer(), keep=["doc_id", "source"])


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", unshared_lines),
    ("near-duplicate removal", distinct_documents),
    ("source mixing", weighted_mix),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stages in turn over ``documents``, each written to the session's shared folder and read back."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
