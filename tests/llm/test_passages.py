"""Removal of repeated passages against a plain search in document order, over small made-up texts."""

from __future__ import annotations

import collections
import random

import pytest

from tessera.llm import passages

SCHEMA = "doc_id long, text string, runs string, phrase long"


def prose(seed: int, words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


def plain(rows: list[tuple]) -> collections.Counter:
    """Words, removed words and kept text by checking every passage against all earlier documents and its own text."""
    def of(text):
        words = (text or "").encode().split()
        return words, [tuple(words[i:i + passages.WORDS]) for i in range(len(words) - passages.WORDS + 1)]

    first = {}
    for doc, text, *_ in rows:
        for passage in of(text)[1]:
            place = float("inf") if doc is None else doc
            first[passage] = min(first.get(passage, place), place)
    out = collections.Counter()
    for doc, text, *_ in rows:
        (words, found), own = of(text), set()
        gone = [False] * len(words)
        for i, passage in enumerate(found):
            if passage in own or first[passage] < (float("inf") if doc is None else doc):
                gone[i:i + passages.WORDS] = [True] * passages.WORDS
            own.add(passage)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out[(doc, len(words), sum(gone), kept)] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, passages cut anywhere, repeats within a text, null, empty and long texts, equal and missing ids."""
    shared = prose(1, 90)
    out = [(1, None), (2, ""), (3, "\t \n"), (4, "spam " * 300), (5, " ".join(prose(2, 19))), (6, " ".join(prose(3, 200_000, 10**6)))]
    for i in range(60):
        a = random.Random(i).randrange(60)
        out.append((10 + i, " \n".join(prose(100 + i, 40) + shared[a:a + 15 + i % 30] + prose(200 + i, 30))))
    out += [(80, out[10][1]), (81, " ".join(prose(3, 200_000, 10**6)[70_000:70_100])), (82, " ".join(shared)), (82, " ".join(shared)), (82, " ".join(shared[5:]))]
    out += [(None, " ".join(shared)), (None, " ".join(prose(9, 40))), (None, " ".join(prose(9, 40)))]
    return [(i, t, "x", None) for i, t in out]


@pytest.mark.parametrize("readings", [passages.READINGS, 2])
def test_passages_stay_where_they_first_stand(spark, rows, readings, monkeypatch):
    # With two readings to a phrase at most, the shared passage is spread over all shards instead.
    monkeypatch.setattr(passages, "READINGS", readings)
    got = passages.first_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert collections.Counter(map(tuple, got)) == plain(rows)


def test_no_documents(spark):
    assert passages.first_passages(spark.createDataFrame([], SCHEMA)).count() == 0
