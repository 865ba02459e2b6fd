"""The manifest's hashes and proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, tree string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values: list) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(hashes: list[str]) -> list[list[str]]:
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def plain(rows: list[tuple], now) -> list[tuple]:
    parts: dict = {}
    for doc, text, lang, source, n_chars, *_ in rows:
        parts.setdefault(lang, []).append((doc, leaf([doc, source, lang, n_chars, text]), leaf([doc, source, lang, n_chars, now(text)])))
    order = sorted(parts, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        parts[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = [levels([r[1] for r in parts[lang]]) for lang in order]
    top = levels([t[-1][0] for t in trees]) if trees else []
    out = []
    for rank, lang in enumerate(order):
        for at, (doc, own, folded) in enumerate(parts[lang]):
            proof = ""
            for tree, i in ((trees[rank], at), (top, rank)):
                for level in tree[:-1]:
                    run, k = level[i // 8 * 8:i // 8 * 8 + 8], i % 8
                    proof += "".join(run[:k] + run[k + 1:])
                    folded, i = sha("".join([*run[:k], folded, *run[k + 1:]])), i // 8
            out.append((doc, own, trees[rank][-1][0], top[-1][0], sha(proof), folded))
    return sorted(out, key=repr)


CASES = {
    "one row": [(5, "Only", "en")],
    "one part": [(i, f"Text {i}", "en") for i in range(70)],
    "many parts": [(i, f"Text {i}", f"l{i % 75}") for i in range(400)],
    # Made-up rows: null fields, a missing id, repeated ids and rows, a part of one row, and a long text.
    "odd rows": [(i, f"Text Ä{i}" if i % 5 else None, ["en", "Zz", "é", None][i % 4]) for i in range(150)]
                + [(7, "other", "Zz"), (8, "Again", "en"), (8, "Again", "en"), (None, "x", "en"), (900, "", "alone"), (901, "Y" * 100_000, "é")],
    "none": [],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_a_plain_tree(spark, case):
    rows = [(i, text, lang, "src", None, "h", "t") for i, text, lang in CASES[case]]
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4), now={"text": F.replace("text", F.lit("T"), F.lit("t"))})
    got = [tuple(r) for r in manifest.climb(made).select("id", "leaf", "subroot", "root", "proof_sha256", "folded_root").collect()]
    assert sorted(got, key=repr) == plain(rows, lambda text: text and text.replace("T", "t"))


def test_climbs_meet_copies_of_busy_nodes(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEAVES_PER_COPY", 16)
    rows = [(i, f"Text {i}", "en", "src", None, "h", "t") for i in range(600)]
    made = manifest.build_manifest(spark.createDataFrame(rows, SCHEMA))
    assert made.nodes.filter("copy > 0").count() > 0
    found = manifest.climb(made)
    assert found.count() == 600 and found.filter("folded_root != root").isEmpty()
