"""Spelling variants against a comparison of all pairs, over made-up words."""

from __future__ import annotations

import random

import pytest

from tessera.llm import spelling

SCHEMA = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain(words: dict[str, int]) -> set[tuple]:
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        if best and words[best] >= 10 * words[a]:
            form[a] = best

    def root(a):
        while a in form:
            a = form[a]
        return a

    return {(a, form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}


@pytest.fixture(scope="module")
def words():
    """Made-up words over few letters, some of them very long, with repeated letters and with counts that form chains."""
    rng = random.Random(6)
    found = {"".join(rng.choice("abé") for _ in range(rng.randrange(7, 11))) for _ in range(400)}
    for length in (47, 48, 49, 90, 600):
        word = "".join(rng.choice("abc") for _ in range(length))
        for _ in range(6):
            at = rng.randrange(length)
            found |= {word, word[:at] + word[at + 1:], word[:at] + "é" + word[at + 1:], word[:at] + "a" + word[at:]}
    found |= {"a" * 7, "a" * 8, "a" * 9, "a" * 49, "a" * 48}
    return {w: 10 ** rng.randrange(5) * 2 for w in sorted(found)}


def test_variants_equal_comparing_all_pairs(spark, words):
    got = spelling.variant_groups(spark.createDataFrame(list(words.items()), SCHEMA).repartition(4))
    rows = [tuple(r) for r in got.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(words) and set(rows) == plain(words)


def test_words_are_counted_from_runs_of_letters(spark):
    texts = spark.createDataFrame([("ärgernis ÄRGERNIS, short straßen3straßen",), (None,), ("",)], "text string")
    runs = texts.select(spelling.letter_runs(texts["text"], 7).alias("runs")).selectExpr("explode(runs) as word")
    assert {tuple(r) for r in spelling.counted(runs).collect()} == {("straßen", 2)}
    assert runs.filter("word = 'Ärgernis'").count() == 1  # only A-Z are put in lower case


def test_no_words(spark):
    assert spelling.variant_groups(spark.createDataFrame([], SCHEMA)).count() == 0
