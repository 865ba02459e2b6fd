"""Operators on documents against plain Python over small made-up texts, odd rows included."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest

from tessera.llm import encoding, languages, lines, mixing, quality, repeats, search, sharding, similar, token_files, words
from tessera.llm.components import connected_components
from tessera.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 900) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared lines, blank, null and very long texts, a repeated row, no id."""
    base, shared = prose(1, 300), "This line stands in a good many documents, word for word."
    changed = base.split()
    changed[40], changed[200] = "other", "words"
    out = [(1, base), (2, base), (3, " ".join(changed)), (4, None), (5, ""), (6, " \n\t "), (7, "a" * 3000), (8, prose(2, 60_000)),
           (9, "Ünïcode ß\x85 é 'tis <|endoftext|>, don't."), (9, "Ünïcode ß\x85 é 'tis <|endoftext|>, don't."), (None, prose(3, 50))]
    out += [(20 + i, f"{prose(50 + i, 30)}\n {shared.upper() if i % 2 else shared}\n{shared}") for i in range(7)]
    return [(i, t, "en", None if i == 5 else f"s{(i or 0) % 3}", None) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_whole_text_and_decodes(docs, no_docs):
    tokenizer = encoding.read_tokenizer()
    plain = encoding.FragmentEncoder(tokenizer)
    for row in encoding.decode(encoding.encode(docs, tokenizer), tokenizer).collect():
        assert list(row.ids) == plain.encode_whole(row.text or "")
        assert row.decoded == plain.tokenizer.decode(list(row.ids), skip_special_tokens=False)
    for row in encoding.round_trip_digests(docs, tokenizer, keep=["text"]).collect():
        ids = plain.encode_whole(row.text or "")
        decoded = plain.tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert encoding.round_trip_digests(no_docs, tokenizer).count() == 0


def test_fragments_equal_whole_texts_in_any_script():
    # Made-up texts with accents apart from their letter, special tokens in other cases, and unusual blanks.
    texts = ["Á ÀB İstanbul ΣΑΣ, x.", "<|EndOfText|> a, <|endoftext|>. B", "\x85a,\tb. c\r\nd.e, 1,2. don't DON'T.", "a | b| |, |.", "a,. b.,c,, . ,", "a😀. \u0301a b\u0301"]
    encoder = encoding.FragmentEncoder(encoding.read_tokenizer())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [encoder.encode_whole(t) for t in texts]


def test_hashing_words_needs_little_memory_besides_its_result():
    texts = [prose(i, 400).encode() for i in range(1500)]
    tracemalloc.start()
    hashes, counts = words.word_hashes(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [400] * 1500 and len(hashes) == 600_000
    assert most < 3 * hashes.nbytes + 16 * 2**20


def test_quality_counts_equal_plain_counting(docs, no_docs):
    for row in quality.quality_rules(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == \
            (len(words), sum(map(len, words)), len(again), len(full) - len(set(full)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert row.kept == (not row.base_failed and quality.CompressionBands().judge(text.encode())[3])
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert quality.quality_rules(no_docs).count() == 0


def test_compression_finds_repetitive_and_random_text():
    # Made-up texts: one word over and over, random letters, and prose with a repetitive stretch.
    rng = random.Random(4)
    noise = "".join(chr(rng.randrange(33, 127)) for _ in range(6000))
    judge = quality.CompressionBands().judge
    assert judge(prose(5, 800).encode())[3]
    assert not judge(b"spam " * 900)[3] and not judge(noise.encode())[3]
    assert not judge((prose(6, 3000) + " spam" * 1700 + prose(7, 3000)).encode())[3]


def test_compression_finds_an_encoded_stretch_inside_prose():
    # Made-up text: long prose around random bytes written as base64.
    encoded = base64.b64encode(random.Random(8).randbytes(9000))
    judge = quality.CompressionBands().judge
    around = prose(6, 3000).encode(), prose(7, 3000).encode()
    assert judge(b" ".join(around))[3]
    assert not judge(b" ".join([around[0], encoded, around[1]]))[3]


def test_shared_lines_stay_in_the_greatest_document_only(docs, rows, no_docs):
    def key(line):
        return line.strip(lines.SPACES).encode().lower()

    holders = collections.defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(line.strip(lines.SPACES)) >= 40 and i is not None:
                holders[key(line)].add(i)
    shared = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert shared
    want = [(i, t if t is None else "\n".join(x for x in t.split("\n") if shared.get(key(x), i) == i)) for i, t, *_ in rows]
    got = lines.drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in got.collect()) == collections.Counter(want)
    assert lines.drop_shared_lines(no_docs).count() == 0


def test_lines_go_from_tables_with_columns_of_any_name(docs):
    # Made-up columns, named like those that the operator adds on its way.
    names = ["text_key", "keep", "in_doc", "in_text", "column0", "a.b"]
    wide = docs.select(*docs.columns[2:], *[docs["doc_id"].alias(n) for n in names], docs["doc_id"].alias("id"), docs["text"].alias("body"))
    kept = lines.drop_shared_lines(wide, "id", "body")
    assert kept.columns == wide.columns
    plain = collections.Counter((r.doc_id, r.text) for r in lines.drop_shared_lines(docs).collect())
    assert plain == collections.Counter((r.id, r.body) for r in kept.collect() if all(r[n] == r.id for n in names))


def test_a_line_in_most_documents_spreads_over_tasks(spark):
    # Made-up table: one line is in every document, so its rows fill several ranges.
    line = "the very same line of text, found in each and every document"
    many = spark.range(4000).selectExpr("id as doc_id", f"concat('own ', id, '\n{line}') as text")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = [r.doc_id for r in lines.drop_shared_lines(many).filter("text like '%every document'").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert left == [3999]


def test_lines_longer_than_a_batch_stay_in_their_own_greatest_document(spark):
    # Made-up hashes: two lines, each in 12,000 documents of its own, read by one task in batches of 10,000 rows.
    found = spark.range(24_000).selectExpr("id div 12000 as h1", "0L as h2", "id as doc_id", "0L as text_key", "0 as position")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        dropped = {r.doc_id for r in lines.dropped_lines(found).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", width)
    assert set(range(24_000)) - dropped == {11_999, 23_999}


def test_repeats_equal_a_search_at_every_position(docs, rows, no_docs):
    def strings(text):
        return [text[p:p + repeats.LENGTH] for p in range(len(text) - repeats.LENGTH + 1)]

    texts = [(i, (t or "").encode()) for i, t, *_ in rows if i != 8]
    seen = collections.Counter(s for _, t in texts for s in strings(t))
    want = collections.Counter()
    for i, text in texts:
        covered = np.zeros(len(text), bool)
        for p, s in enumerate(strings(text)):
            if seen[s] > 1:
                covered[p:p + repeats.LENGTH] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered])
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        want[(i, len(text), int(covered.sum()), spans, hashlib.sha256(kept).hexdigest())] += 1
    got = repeats.repeat_removal_digests(docs.filter("doc_id is null or doc_id != 8"))
    assert collections.Counter(map(tuple, got.collect())) == want
    assert repeats.repeat_removal_digests(no_docs).count() == 0


def test_near_duplicates_share_a_class(docs, no_docs):
    found = collections.defaultdict(set)
    for row in similar.near_duplicates(docs).collect():
        found[row.class_id].add(row.doc_id)
    assert found.pop(None) == {None}
    assert found[1] == {1, 2, 3} and all(len(v) == 1 for k, v in found.items() if k != 1)
    assert similar.near_duplicates(no_docs).count() == 0


def test_pairs_in_a_large_family_are_found(spark):
    # Made-up documents: 1,500 on one template, just under the limit alike, and among them 40 pairs that share more.
    template = prose(9, 200, 10**6)
    texts = [f"{template} {prose(1000 + i, 26, 10**6)}" for i in range(1500)]
    for i in range(40):
        texts[1400 + i] = f"{texts[i].rsplit(' ', 15)[0]} {prose(9000 + i, 15, 10**6)}"
    found = similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), exact=True)
    class_of = {r.doc_id: r.class_id for r in found.collect()}
    assert [class_of[1400 + i] for i in range(40)] == list(range(40))
    assert len(set(class_of.values())) == 1460


def test_document_classes_hold_pairs_with_many_nearer_looking_neighbours(spark, tmp_path):
    # Made-up documents: 600 on one template, just under the limit alike, and among them 40 pairs just above it.
    template = prose(9, 200, 10**6)
    texts = [f"{template} {prose(1000 + i, 26, 10**6)}" for i in range(600)]
    for i in range(40):
        texts[500 + i] = f"{texts[i].rsplit(' ', 15)[0]} {prose(9000 + i, 15, 10**6)}"
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    class_of = dict(map(tuple, similar.document_classes(spark, str(tmp_path)).collect()))
    assert [class_of[500 + i] for i in range(40)] == list(range(40))
    assert len(set(class_of.values())) == 560


def test_a_family_with_scattered_changes_takes_few_jobs(spark, monkeypatch):
    # Made-up documents: 380 copies of a text with five words changed anywhere, too many to be alike, and 20 copies of these with one more.
    monkeypatch.setattr(similar, "BLOCK_ROWS", 64)
    rng, template, texts = random.Random(5), prose(9, 200, 10**6).split(), []
    for i in range(380):
        words = list(template)
        for j in range(5):
            words[20 + 35 * j + rng.randrange(20)] = f"new{i}x{j}"
        texts.append(" ".join(words))
    texts += [f"{texts[i]} more{i}" for i in range(20)]
    spark.sparkContext.setJobGroup("scattered", "near duplicates")
    found = dict(similar.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), exact=True).collect())
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("scattered")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [found[i] for i in range(400)] == [*range(380), *range(20)]
    assert len(jobs) < 100


def test_classes_equal_comparing_all_pairs(spark):
    # Made-up families of 1 to 60 texts, each text with 0 to 12 of its 200 words changed.
    rng, texts = random.Random(12), []
    for family, size in enumerate([60, 25, 12, 6, 5, 4, 3, 3, 2, 2, 1, 1, 1]):
        base = prose(700 + family, 200, 10**6).split()
        for _ in range(size):
            words = list(base)
            for at in rng.sample(range(200), rng.randrange(13)):
                words[at] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    links = 0
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and root(a) != root(b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
                links += 1
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for exact in (False, True):
        classes = dict(map(tuple, similar.near_duplicates(frame, exact=exact).collect()))
        split = len({(root(i), classes[i]) for i in classes}) - len({root(i) for i in classes})
        assert split <= 0.1 * links
        assert len({(root(i), classes[i]) for i in classes}) - len(set(classes.values())) <= 0.1 * links  # few joined by weights alone


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert all(got.get(x, x) == root(x) for link in links for x in link)


def test_languages_of_unseen_texts(spark, sf001, docs, no_docs):
    made = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = made.filter("held_out and lang is not null and text is not null").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held) > 0
    models = languages.fit(docs)
    for row in languages.identify(docs, models).collect():
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in row.text or "")) and 0 <= row.score <= 1
    assert languages.fit(no_docs) is None
    assert {r.lang_pred for r in languages.identify(docs, None).collect()} == {"und"}


def test_probabilities_of_a_model_add_up():
    texts = [prose(i, 200, 40) for i in range(3)]
    chars, _ = languages.normalised(texts)
    model = languages.KneserNey(languages.grams(chars, 3), len(np.unique(chars)))
    ends = []
    for c in np.unique(chars):  # every way to go on after the same two characters
        ngrams = languages.grams(np.append(chars[:2], c), 3)
        ends.append(model.probability(ngrams, np.array([2]), 2)[0])
    assert abs(sum(ends) - 1) < 1e-6


def test_documents_are_taken_as_often_as_their_odds_say(spark):
    """60 sources of 240 documents, 20 of each length; the share taken of a length is held against its chance."""
    lengths, share = [2, 5, 10, 20, 40, 80, 160, 320, 640, 900, 1200, 1600], 0.4
    shape = spark.createDataFrame([(n,) for n in lengths], "n int").join(spark.range(1200).withColumnRenamed("id", "s"))
    docs = shape.selectExpr("s * 10000 + n AS doc_id", "concat('s', s % 60) AS source", "repeat('w ', n) AS text")
    mix = mixing.pareto_mix(docs, weights=(1,), share=share).toPandas()
    pull = {n: 1000 * n // (n + mixing.MIDDLE_WORDS) for n in lengths}
    mean_pull = sum(n * pull[n] for n in lengths) / sum(lengths)
    chance = {n: share + share * (1 - share) * (pull[n] - mean_pull) / 1000 for n in lengths}
    assert sum(n * chance[n] for n in lengths) == pytest.approx(share * sum(lengths))
    found = mix.groupby("size").copies.mean()
    assert max(chance.values()) - min(chance.values()) > 0.15
    assert found.to_dict() == pytest.approx(chance, abs=0.05)


def test_mix_meets_its_targets(docs, no_docs, spark, sf001):
    mix = mixing.pareto_mix(spark.read.parquet(f"{sf001}/documents.parquet")).toPandas()
    by = mix.groupby("source").agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (by.taken - by.target).abs().max() <= 0.05 * by.target.max() and (mix.taken <= 2 * mix["size"]).all()
    assert abs(by.target.sum() - 1.5 * by["size"].sum()) < 1
    assert mixing.pareto_mix(docs).count() == docs.count() and mixing.pareto_mix(no_docs).count() == 0
    assert mixing.pareto_mix(docs).exceptAll(mixing.pareto_mix(docs)).isEmpty()


def test_targets_equal_sharing_out_step_by_step(spark):
    sizes = {"a": 100, "b": 4000, "c": 10, "d": 900, "e": 0, None: 700}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [3, 1, 2] * 2))
    want, left, over = {}, 1.5 * sum(sizes.values()), dict(weights)
    while True:
        part = {s: left * w / sum(over.values()) for s, w in over.items()}
        full = [s for s in part if part[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            want[s] = 2.0 * sizes[s]
            left -= want[s]
            del over[s]
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: round(r.target, 6) for r in got} == {s: round(t, 6) for s, t in (want | part).items()}


def test_shards_fit_their_limit(docs, no_docs):
    rows = sharding.assign_shards(docs, max_bytes=4000).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == docs.count() and all(sizes[r.shard] == r.shard_bytes for r in rows)
    assert all(r.shard_bytes <= 4000 or r.n_bytes > 4000 for r in rows)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert sharding.assign_shards(no_docs).count() == 0


def test_written_shards_hold_every_row_within_their_limit(spark, docs, no_docs):
    path = scratch_path(spark, "shards")
    named = docs.withColumnsRenamed({"lang": "shard", "source": "shard_"})
    sharding.write_shards(named, path, max_bytes=4000)
    back = spark.read.parquet(path)
    assert back.select("doc_id", "text", "shard__", "shard_", "n_chars").exceptAll(named).isEmpty() and back.count() == named.count()
    files = back.selectExpr("shard", "input_file_name() AS file", "coalesce(octet_length(text), 0) AS n").toPandas()
    assert files.groupby("shard").file.nunique().max() == 1 and files.shard.nunique() > 3
    sizes = files.groupby("shard").n.agg(["sum", "max"])
    assert ((sizes["sum"] <= 4000) | (sizes["max"] > 4000)).all()
    sharding.write_shards(docs, f"{path}-whole")
    assert spark.read.parquet(f"{path}-whole").select("shard").distinct().collect()[0][0] == "s"
    sharding.write_shards(no_docs, f"{path}-none")


def test_best_vectors_equal_full_scoring(spark):
    # Made-up vectors with ties, repeats, and some that are null, broken or of another length.
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.integers(-3, 4, 5) / 7] for i in range(400)}
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [float("nan")] * 5), (903, []), (None, [9.0] * 5), (920, [1.0, 2.0])]
    frame = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(5)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = set()
    for q in range(0, 400, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert {tuple(r) for r in search.top_k(frame, frame.vec_id % 20 == 0, 7).collect()} == want
    # A row that repeats a query's id and vector is a candidate like any other; only the query's own row is not.
    again = frame.union(spark.createDataFrame([(40, vectors[40])], frame.schema))
    own = int(whole[40] @ whole[40])
    assert (40, own) in {(r.vec_id, r.score) for r in search.top_k(again, again.vec_id == 40, 400).collect()}
    assert search.top_k(again, again.vec_id == 40, 500).count() == 400
    assert search.top_k(frame.filter("vec_id < 0"), frame.vec_id % 20 == 0, 7).count() == 0


def test_vectors_are_never_broadcast(spark, capsys):
    # Made-up vectors. Copies of their blocks, sent to every machine at once, would grow with the square of the table.
    frame = spark.createDataFrame([(i, [i / 7, 1.0]) for i in range(100)], "vec_id long, embedding array<double>")
    search.top_k(frame, frame.vec_id % 20 == 0, 7).explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Broadcast" not in plan


def test_token_counts_stitch_blocks_and_files(spark):
    # Made-up stream of ids, cut into files in the middle of documents; 9 ends a document.
    rng = random.Random(8)
    stream = [9 if rng.random() < 0.08 else rng.randrange(9) for _ in range(3000)] + [1, 2]
    folder = scratch_path(spark, "stream")
    separator = bytes([255, 255]).decode("latin-1")
    cuts = [0, 700, 701, 1500, 3002]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        row = [(np.array(stream[a:b], "<u2").tobytes(),)]
        (spark.createDataFrame(row, "ids binary").selectExpr("cast(ids as string)").coalesce(1).write
         .option("encoding", "ISO-8859-1").option("lineSep", separator).text(f"{folder}/{k}"))
    stream = [x for a, b in zip(cuts, cuts[1:]) for x in [*stream[a:b], 65535]]  # the writer ends each file with its separator
    want, n = [], 0
    for x in stream:
        if x == 9:
            want.append(n)
        n = 0 if x == 9 else n + 1
    got = token_files.document_token_counts(spark, f"{folder}/*", 9, block_tokens=64).orderBy("file", "position").collect()
    assert [r.n_tokens for r in got] == want + [n]
