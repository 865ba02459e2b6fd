"""Quality rules: counts that describe a text's wording, and limits on how well it compresses.

Text that repeats itself compresses far better than prose, and random characters far worse. The
ratio of compressed to plain size is compared with a band that depends on the length, since short
texts give the compressor little to learn from. It is taken over the whole text and over chunks of a
fixed size, so that a repetitive or random stretch is found inside an otherwise ordinary document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType

from tessera.llm.columns import utf8, with_columns
from tessera.llm.words import WHITESPACE, batches_of, mix, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

CHUNK_BYTES = 4096
#: Smallest byte length of each class, with the least and greatest ratio of compressed to plain size allowed.
BANDS: Sequence[tuple[int, float, float]] = ((0, 0.0, 9.0), (200, 0.30, 0.95), (1000, 0.25, 0.80), (4096, 0.22, 0.70))


def repeated_words(hashes: np.ndarray, counts: np.ndarray, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per text, the words that lie in a window of ``width`` words found at least twice in that text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    ids = windows(hashes, width)
    if not len(ids):
        return np.zeros(len(counts), np.int64)
    inside = np.flatnonzero(owner[:len(ids)] == owner[width - 1:])
    ids = mix(ids[inside] + owner[inside].astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(ids, kind="stable")
    same = ids[order][1:] == ids[order][:-1]
    twice = np.zeros(len(ids), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[inside[twice]] += 1
    edges[inside[twice] + width] -= 1
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=len(counts))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class CompressionBands:
    """Ratios of compressed to plain size, and whether they lie in the band for the length."""

    def __init__(self, bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES, level: int = 3):
        import zstandard

        self.compressor = zstandard.ZstdCompressor(level=level, write_content_size=False)
        self.bands, self.chunk_bytes = sorted(bands), chunk_bytes

    def ratio(self, data: bytes) -> float:
        return len(self.compressor.compress(data)) / len(data)

    def allows(self, size: int, least: float, most: float) -> bool:
        _, low, high = max(b for b in self.bands if b[0] <= size)
        return low <= least and most <= high

    def judge(self, text: bytes) -> tuple[float | None, float | None, float | None, bool]:
        """Ratio of the whole text, least and greatest ratio of its full chunks, and the verdict."""
        if not text:
            return None, None, None, True
        whole = self.ratio(text)
        if len(text) <= self.chunk_bytes:
            return whole, whole, whole, self.allows(len(text), whole, whole)
        chunks = [self.ratio(text[i:i + self.chunk_bytes])
                  for i in range(0, len(text) - self.chunk_bytes + 1, self.chunk_bytes)]
        chunks.append(self.ratio(text[-self.chunk_bytes:]))
        # A full chunk ends one size class and opens the next; it must lie in both of their bands.
        good = self.allows(len(text), whole, whole) and all(
            self.allows(size, min(chunks), max(chunks)) for size in (self.chunk_bytes - 1, self.chunk_bytes))
        return whole, min(chunks), max(chunks), good


def quality_rules(df: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None,
                  bands: Sequence[tuple[int, float, float]] = BANDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with the counts, compression ratios and verdict of every text.

    ``base_failed`` marks texts under 20 words or with over 30 % of their words in repeated 8-word
    windows. ``kept`` needs a text that passes this and whose compression ratios lie in the band for
    its length. A null or empty text has no words, so it fails; its ratios are null.
    """
    fields = {"n_words": LongType(), "word_chars": LongType(), "n_symbols": LongType(), "n_dup_lines": LongType(),
              "n_repeat_words": LongType(), "base_failed": BooleanType(), "kept": BooleanType(), "ratio": DoubleType(),
              "least_chunk_ratio": DoubleType(), "most_chunk_ratio": DoubleType()}

    def start():
        compression = CompressionBands(bands, chunk_bytes)

        def step(column: pa.Array) -> list[pa.Array]:
            texts = utf8(column)
            n_words, repeats = [], []
            for i, j in batches_of(texts):
                hashes, counts = word_hashes(texts[i:j])
                n_words.append(counts)
                repeats.append(repeated_words(hashes, counts))
            n_words, repeats = np.concatenate(n_words), np.concatenate(repeats)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
            ratios = [compression.judge(t) for t in texts]
            return [
                pa.array(n_words), pa.array([len(t.translate(None, WHITESPACE + CONTINUATION)) for t in texts], pa.int64()),
                pa.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], pa.int64()),
                pa.array([repeated_lines(t) for t in texts], pa.int64()), pa.array(repeats, pa.int64()),
                pa.array(failed), pa.array(~failed & np.array([r[3] for r in ratios], bool)),
                *(pa.array([r[k] for r in ratios], pa.float64()) for k in range(3)),
            ]

        return step

    return with_columns(df, [text_col], start, fields, keep)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Wording counts, compression ratios and verdict for every document."""
    return quality_rules(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
