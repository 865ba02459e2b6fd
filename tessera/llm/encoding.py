"""Byte-pair encoding and decoding of documents, split where no vocabulary token can reach across.

Merges only ever join bytes that stand side by side inside some vocabulary token. A byte pair found
in no token is therefore a certain token boundary. Cutting texts at blanks and line feeds, once
every pair with them is proven absent from the vocabulary, leaves short fragments that repeat a lot:
each is encoded once per task and its ids are reused.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

CACHED_FRAGMENTS = 200_000
BATCH_CHARS = 1 << 20
CUTS = " \n"
MARKS = ",."
BETWEEN = b"|"
TOGETHER = 256
CALLS = 16
PLAIN = "abcdefghijklmnopqrstuvwxyz0123456789"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def pairs_inside_tokens(spec: dict) -> np.ndarray:
    """For bytes a and b, whether ``[a, b]`` stands side by side inside any token of the vocabulary."""
    inside, alphabet = np.zeros((256, 256), bool), byte_alphabet()
    suffix = spec["model"].get("end_of_word_suffix") or ""
    special = {t["content"] for t in spec.get("added_tokens", [])}
    for token in spec["model"]["vocab"]:
        if token not in special:
            raw = [alphabet[c] for c in token.removesuffix(suffix) if c in alphabet]
            inside[raw[:-1], raw[1:]] = True
    return inside


class FragmentEncoder:
    """Encodes texts fragment by fragment; equal to encoding each whole text at once.

    Blank and line feed must be certain boundaries: bytes next to them in no token, and dropped by
    the tokenizer's own word splitting. Other tokenizers are refused, as are those that tell A from a.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # there is a task for each core already
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        inside = pairs_inside_tokens(spec)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        for cut in CUTS:
            if inside[ord(cut)].any() or inside[:, ord(cut)].any() or self.encode_whole(f"a{cut}a") != 2 * self.encode_whole("a"):
                raise ValueError(f"{cut!r} is no certain token boundary of this tokenizer")
        if self.encode_whole(PLAIN.upper()) != self.encode_whole(PLAIN):
            raise ValueError("this tokenizer tells upper from lower case")
        marks = "".join(m for m in MARKS if not inside[[ord(c) for c in PLAIN], ord(m)].any()
                        and self.encode_whole(f"a{m}") == self.encode_whole("a") + self.encode_whole(m))
        self.before_mark = re.compile(f"(?<=[{PLAIN}])(?=[{re.escape(marks)}](?: |$))".encode()) if marks else None
        between = self.encode_whole(BETWEEN.decode())
        self.between = between[0] if len(between) == 1 else None
        self.known: dict[bytes, bytes] = {b"": b""}

    def __setstate__(self, state: dict):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.__dict__.update(state)

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def split(self, text: str) -> list[bytes]:
        """Fragments of a text in UTF-8, with A-Z in lower case so that more of them are alike."""
        raw = text.encode()
        if b"<|" not in raw:  # special tokens are told by their case
            raw = raw.lower()
        raw = raw.replace(b"\n", b" ")
        return (self.before_mark.sub(b" ", raw) if self.before_mark else raw).split(b" ")

    def encode_fragments(self, fragments: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each fragment with its ids. Many are encoded in one call, with a token between them that none of them holds."""
        alone = [w for w in fragments if self.between is None or BETWEEN in w or b"<|" in w]
        for fragment in alone:
            yield fragment, np.array(self.encode_whole(fragment.decode()), "<u4").tobytes()
        left = list(set(fragments).difference(alone)) if alone else fragments
        for at in range(0, len(left), TOGETHER * CALLS):
            groups = [left[i:i + TOGETHER] for i in range(at, min(len(left), at + TOGETHER * CALLS), TOGETHER)]
            found = self.tokenizer.encode_batch_fast([(b" " + BETWEEN + b" ").join(g).decode() for g in groups], add_special_tokens=False)
            for group, encoded in zip(groups, found):
                ids = np.array(encoded.ids, "<u4")
                ends = np.append(np.flatnonzero(ids == self.between), len(ids)) * 4
                data = ids.tobytes()
                yield from zip(group, (data[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; every fragment new to the task is encoded once."""
        split = [self.split(t) for t in texts]
        known = self.known
        fresh = list(set().union(*split) - known.keys())
        known.update(self.encode_fragments(fresh))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        if len(known) > CACHED_FRAGMENTS:  # later fragments are rarer than those seen first
            for w in fresh:
                del known[w]
        return ids


def read_tokenizer(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default the word-level vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _groups(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts in turn, about ``limit`` characters at a time; null is empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > limit:
            yield group
            group, size = [], 0
    yield group


def encode(df: DataFrame, tokenizer_json: str, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``ids``, the token ids of each text (null or empty: none).

    Rows keep their order and number; an existing column ``ids`` is replaced.
    """
    from tessera.llm.columns import with_columns

    encoder = FragmentEncoder(tokenizer_json)  # sent to the tasks ready for use: reading the vocabulary takes each more time and memory

    def start():
        def step(texts: pa.Array) -> list[pa.Array]:
            rows = [np.frombuffer(ids, "<i4") for group in _groups(texts) for ids in encoder.encode(group)]
            return [pa.array(rows, pa.list_(pa.int32()))]

        return step

    return with_columns(df, [text_col], start, {"ids": ArrayType(IntegerType())}, keep)


def decode(df: DataFrame, tokenizer_json: str, ids_col: str = "ids", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``decoded``, the text that each list of token ids stands for (null: empty)."""
    from tessera.llm.columns import with_columns

    def start():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)

        def step(ids: pa.Array) -> list[pa.Array]:
            return [pa.array([tokenizer.decode(row or [], skip_special_tokens=False) for row in ids.to_pylist()], pa.string())]

        return step

    return with_columns(df, [ids_col], start, {"decoded": StringType()}, keep)


def round_trip_digests(df: DataFrame, tokenizer_json: str, text_col: str = "text",
                       keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with token count and digests of the ids and of the text they decode to.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` the
    decoded text in UTF-8. A null or empty text has no tokens and decodes to an empty text.
    """
    from tessera.llm.columns import with_columns

    def start():
        encoder = FragmentEncoder(tokenizer_json)
        tokenizer = encoder.tokenizer
        # Without a decoder of its own, a tokenizer decodes to its tokens' texts joined by blanks.
        plain = tokenizer.decoder is None
        names = [(tokenizer.id_to_token(i) or "").encode() for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]

        def decoded(ids: list[int]) -> bytes:
            return b" ".join(map(names.__getitem__, ids)) if plain else tokenizer.decode(ids, skip_special_tokens=False).encode()

        def step(texts: pa.Array) -> list[pa.Array]:
            counts, ids_sha, decoded_sha = [], [], []
            for group in _groups(texts):
                for ids in encoder.encode(group):
                    counts.append(len(ids) // 4)
                    ids_sha.append(hashlib.sha256(ids).hexdigest())
                    decoded_sha.append(hashlib.sha256(decoded(np.frombuffer(ids, "<u4").tolist())).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())]

        return step

    fields = {"n_tokens": LongType(), "ids_sha256": StringType(), "decoded_sha256": StringType()}
    return with_columns(df, [text_col], start, fields, keep)


def token_round_trips(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return round_trip_digests(docs, read_tokenizer(tokenizer_path), keep=["doc_id"])
