"""The corpus pipeline keeps clean documents, one of each group of copies, and returns token ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd).checkpoint()
        assert kept.columns == docs.columns, name
        if name == "near-duplicate removal":
            texts = kept.filter(F.col("text").rlike(r"\S")).select("text")
            assert texts.count() == texts.distinct().count() > 0.85 * docs.count()
    assert corpus_pipeline.STAGES[-1][1](spark, kept, odd).filter("size(ids) > 0").count() > 0


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0


def test_one_document_of_each_group_stays(spark):
    # Made-up documents: one delivered twice, copies without an id, and two texts under one id.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r.text) == [(1, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])]


def test_pairs_in_a_family_of_like_documents_are_thinned(spark):
    # Made-up documents: 600 on one template, just under the limit alike, and among them 40 pairs just above it.
    def words(name, n):
        return " ".join(f"{name}x{j}" for j in range(n))

    texts = [f"{words('t', 200)} {words(f'a{i}', 26)}" for i in range(560)]
    texts += [f"{words('t', 200)} {words(f'a{i}', 11)} {words(f'b{i}', 15)}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").select("doc_id").collect()
    assert sorted(r.doc_id for r in kept) == list(range(560))


def test_thinning_a_family_with_scattered_changes_takes_few_jobs(spark):
    # Made-up documents: copies of a text with five words changed anywhere, too many to be alike, and 20 copies of these with one more.
    texts = []
    for i in range(380):
        words = [f"t{j}" for j in range(200)]
        for j in range(5):
            words[20 + 35 * j + i * (2 * j + 3) // (j + 1) % 20] = f"new{i}x{j}"
        texts.append(" ".join(words))
    texts += [f"{texts[i]} more{i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.sparkContext.setJobGroup("thinning", "near duplicates")
    kept = corpus_pipeline.distinct_documents(spark, docs, "").collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("thinning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.doc_id for r in kept) == list(range(380))
    assert len(jobs) < 100


def test_documents_without_an_id_of_their_own_are_mixed_one_by_one(spark):
    # Made-up documents of one source: half without an id, half with two texts under each id. All are taken 1.5 times on average.
    texts = [" ".join(f"w{i}x{j}" for j in range(20)) for i in range(400)]
    docs = spark.createDataFrame([(None if i < 200 else i // 2, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    taken = corpus_pipeline.weighted_mix(spark, docs, "")
    assert abs(taken.count() - 600) <= 3 and taken.select("text").distinct().count() == 400


def test_other_columns_keep_their_values_whatever_their_names(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    # Made-up columns, named like those that the stages add on their way, and a text of over a megabyte.
    names = ["_row", "_copies", "_copy", "accepted", "score", "text_key", "keep", "class_id", "column0", "a.b"]
    long_text = F.expr("repeat(text || '\\n', cast(1200000 / length(text) as int))")
    one = docs.filter("lang = 'en' and length(text) > 500").limit(1).withColumn("text", long_text).withColumn("doc_id", F.lit(-5).cast(docs.schema["doc_id"].dataType))
    kept = docs.unionByName(one)
    kept = kept.select("*", *[F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias(n) for n in names]).checkpoint()
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, odd).checkpoint()
        same = " and ".join(f"`{n}` = coalesce(string(doc_id), 'none')" for n in names)
        assert kept.columns == columns and kept.filter(same).count() == kept.count() > 0, name
        if name == "source mixing":  # it may leave out any document
            break
        long = kept.filter("doc_id = -5 and length(text) > 1000000").checkpoint()
        assert long.count() == 1, name
    assert corpus_pipeline.token_ids(spark, long, odd).filter("size(ids) > 100000").count() == 1
