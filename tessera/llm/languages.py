"""Language identification by interpolated Kneser-Ney character models, one for each language.

The models of all languages share sorted arrays of n-gram hashes, so one binary search finds the
probability of a character under every language. A text gets the language under which it costs the
fewest nats a character. Whether that cost is normal for the language is judged by texts the models
have not seen, which gives the limit for rejection.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType

from tessera.llm.columns import with_columns
from tessera.llm.words import mix, windows, word_hashes

ORDER = 4
DOCUMENTS_PER_LANGUAGE = 250
MAX_TRAINING_CHARS = 20_000
UNKNOWN = "und"
BLANK = 32
SHARED_WORDS = 8
GROUP_CHARS = 1 << 19
_STEP = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def normalised(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, other runs as one blank, and the characters of each text.

    Every text starts with a blank; a text without letters has no characters.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(" ".join(["", *lowered]).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letter_table()[codes]
    stays = letter.copy()
    stays[:-1] |= letter[1:]  # the character before a word stands for all that separates it
    ends = np.cumsum([len(t) + 1 for t in lowered])
    counts = np.diff(np.concatenate([[0], np.cumsum(stays)])[ends], prepend=0)
    return np.where(letter, codes, BLANK)[stays].astype(np.uint64), counts


def grams(chars: np.ndarray, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, the hash of the n-gram that ends at each character."""
    out, whole = [], np.zeros(len(chars), np.uint64)
    for k in range(order):
        whole = whole.copy()
        whole[k:] += (chars[:len(chars) - k] + np.uint64(7)) * _STEP ** np.uint64(2 * k + 1)
        out.append(mix(whole + np.uint64(k)))
    return out


class _Counts:
    """Counts by hash in a sorted array; absent hashes count 0."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray | None = None):
        self.hashes, at, plain = np.unique(hashes, return_inverse=True, return_counts=True)
        self.counts = (plain if counts is None else np.bincount(at, counts, len(self.hashes))).astype(np.float64)

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, self.counts[at], 0.0)


class KneserNey:
    """Probabilities of one language, from its characters."""

    def __init__(self, ngrams: list[np.ndarray], alphabet: int):
        self.order, self.alphabet = len(ngrams), alphabet
        self.counts, self.totals, self.types, self.discounts = [], [], [], []
        for k in range(self.order):
            if k == self.order - 1:
                _, first, number = np.unique(ngrams[k], return_index=True, return_counts=True)
            else:  # in how many ways an n-gram is preceded, not how often it occurs
                _, one = np.unique(ngrams[k + 1], return_index=True)
                _, at, number = np.unique(ngrams[k][one], return_index=True, return_counts=True)
                first = one[at]
            once, twice = (number == 1).sum(), (number == 2).sum()
            self.discounts.append(min(0.95, max(0.05, once / max(1, once + 2 * twice))))
            context = self.context(ngrams, k, first)
            self.counts.append(_Counts(ngrams[k][first], number))
            self.totals.append(_Counts(context, number))
            self.types.append(_Counts(context))

    @staticmethod
    def context(ngrams: list[np.ndarray], k: int, at: np.ndarray) -> np.ndarray:
        """Hash of what precedes the last character of each n-gram of length ``k + 1``."""
        return np.zeros(len(at), np.uint64) if k == 0 else np.where(at > 0, ngrams[k - 1][np.maximum(at - 1, 0)], np.uint64(0))

    def backoff(self, context: np.ndarray, k: int) -> np.ndarray:
        """Share of probability that a context leaves to shorter n-grams."""
        total = self.totals[k](context)
        return np.where(total > 0, self.discounts[k] * self.types[k](context) / np.maximum(total, 1), 1.0)

    def probability(self, ngrams: list[np.ndarray], at: np.ndarray, k: int) -> np.ndarray:
        """Probability of the characters at ``at``, given the ``k`` before each."""
        lower = np.full(len(at), 1.0 / self.alphabet) if k == 0 else self.probability(ngrams, at, k - 1)
        context = self.context(ngrams, k, at)
        seen = np.maximum(self.counts[k](ngrams[k][at]) - self.discounts[k], 0.0)
        return seen / np.maximum(self.totals[k](context), 1) + self.backoff(context, k) * lower


class LanguageModels:
    """Sorted n-gram hashes with the log probability and backoff of each under every language."""

    def __init__(self, texts: Sequence[str], labels: Sequence[str], order: int = ORDER):
        self.languages, self.order = sorted(set(labels)), order
        chars, counts = normalised(texts)
        alphabet = len(np.unique(chars)) + 1
        of = np.repeat(np.array([self.languages.index(x) for x in labels]), counts)
        models = [KneserNey(grams(chars[of == i], order), alphabet) for i in range(len(self.languages))]
        every = grams(chars, order)
        self.grams, self.costs, self.contexts, self.backoffs = [], [], [], []
        for k in range(order):
            hashes, at = np.unique(every[k], return_index=True)
            self.grams.append(hashes)
            self.costs.append(-np.log(np.stack([m.probability(every, at, k) for m in models], 1)).astype(np.float32))
            context, _ = np.unique(KneserNey.context(every, k, np.arange(len(chars))), return_index=True)
            self.contexts.append(context)
            self.backoffs.append(-np.log(np.stack([m.backoff(context, k) for m in models], 1)).astype(np.float32))
        self.unseen = np.float32(np.log(alphabet))
        self.limits = np.full(len(self.languages), np.inf)

    def character_costs(self, ngrams: list[np.ndarray], at: np.ndarray, k: int) -> np.ndarray:
        """Nats of the characters at ``at`` under every language, by the longest n-gram known."""
        wanted = ngrams[k][at]
        place = np.minimum(np.searchsorted(self.grams[k], wanted), len(self.grams[k]) - 1)
        out = self.costs[k][place]
        missing = np.flatnonzero(self.grams[k][place] != wanted)
        if len(missing):
            context = KneserNey.context(ngrams, k, at[missing])
            place = np.minimum(np.searchsorted(self.contexts[k], context), len(self.contexts[k]) - 1)
            left = np.where((self.contexts[k][place] == context)[:, None], self.backoffs[k][place], np.float32(0))
            out[missing] = left + (self.character_costs(ngrams, at[missing], k - 1) if k else self.unseen)
        return out

    def text_costs(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean nats a character of each text under every language, and the number of characters."""
        means, lengths, i = [], [], 0
        while i < len(texts):
            j, size = i + 1, len(texts[i])
            while j < len(texts) and size + len(texts[j]) <= GROUP_CHARS:
                size += len(texts[j])
                j += 1
            totals, counts = np.zeros((j - i, len(self.languages))), np.zeros(j - i, np.int64)
            for part in range(0, max(1, len(texts[i])), GROUP_CHARS) if j == i + 1 else [None]:
                chars, n = normalised(texts[i:j] if part is None else [texts[i][part:part + GROUP_CHARS]])
                if len(chars):
                    costs = self.character_costs(grams(chars, self.order), np.arange(len(chars)), self.order - 1)
                    some = np.flatnonzero(n)
                    starts = (np.cumsum(n) - n)[some]
                    totals[some] += np.add.reduceat(costs, starts, axis=0, dtype=np.float64)
                counts += n
            means.append(totals / np.maximum(counts, 1)[:, None])
            lengths.append(counts)
            i = j
        return np.concatenate(means), np.concatenate(lengths)

    def calibrate(self, texts: Sequence[str], labels: Sequence[str], slack: float = 1.5) -> None:
        """Reject texts that cost ``slack`` times what unseen texts of the language cost at most, by the 99th percentile."""
        costs, counts = self.text_costs(texts)
        for i, language in enumerate(self.languages):
            own = costs[(np.array(labels) == language) & (counts >= 100), i]
            if len(own):
                self.limits[i] = slack * np.quantile(own, 0.99)

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Language, score, mean cost and acceptance of each text.

        Texts under 100 characters vary too much to be rejected by cost. The score is the chance of the
        language against the others, counting at most 20 characters, since neighbours are not independent.
        """
        costs, counts = self.text_costs(texts)
        best = costs.argmin(1)
        least = costs[np.arange(len(best)), best]
        score = 1 / np.exp(-(costs - least[:, None]) * np.minimum(counts, 20)[:, None]).sum(1)
        known = counts > 0
        accepted = known & ((counts < 100) | (least <= self.limits[best]))
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0), least, accepted


def first_wordings(texts: Sequence[str]) -> list[str]:
    """The texts without runs of words that an earlier text holds too.

    Copies and passages shared across languages would otherwise be learned as typical of a language.
    """
    hashes, counts = word_hashes([t.encode() for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    ids = windows(hashes, SHARED_WORDS)
    inside = np.flatnonzero(owner[:len(ids)] == owner[SHARED_WORDS - 1:]) if len(ids) else np.zeros(0, np.int64)
    _, first, at = np.unique(ids[inside], return_index=True, return_inverse=True)
    again = inside[owner[inside] != owner[inside[first[at]]]] if len(inside) else inside
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + SHARED_WORDS, -1)
    fresh, ends = np.cumsum(edges)[:-1] == 0, np.cumsum(counts)
    return [b" ".join(w for w, keep in zip(t.encode().split(), fresh[end - n:end]) if keep).decode()
            for t, n, end in zip(texts, counts, ends)]


def fold(id_col: str = "doc_id", folds: int = 4) -> Column:
    """Fixed fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        documents: int = DOCUMENTS_PER_LANGUAGE, max_chars: int = MAX_TRAINING_CHARS) -> LanguageModels | None:
    """Models from at most ``documents`` texts of up to ``max_chars`` characters a language, drawn by hash of the id.

    One in five of them is not learned from but sets the limits of rejection. None without labelled texts.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & (F.length(text_col) <= max_chars))
    draw = Window.partitionBy("label").orderBy("draw", "id")
    chosen = (usable.select(F.col(id_col).alias("id"), F.col(lang_col).alias("label"), F.xxhash64(F.lit(5), id_col).alias("draw"))
              .withColumn("place", F.row_number().over(draw)).filter(F.col("place") <= documents).select("id", "place"))
    rows = usable.join(F.broadcast(chosen), usable[id_col] == chosen["id"]).select(F.col(text_col), F.col(lang_col), "place").collect()
    rows = sorted(rows, key=lambda r: (r[2], r[1]))
    rows = [(t, lang, place) for t, (_, lang, place) in zip(first_wordings([r[0] for r in rows]), rows)]
    rows = [r for r in rows if normalised([r[0]])[1][0]]
    learned = [r for r in rows if r[2] % 5] or rows
    if not learned:
        return None
    models = LanguageModels([r[0] for r in learned], [r[1] for r in learned])
    models.calibrate([r[0] for r in rows if not r[2] % 5], [r[1] for r in rows if not r[2] % 5])
    return models


def identify(df: DataFrame, models: LanguageModels | None, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``lang_pred``, ``score``, ``cost`` (nats a character) and ``accepted``.

    Texts that are null or have no letter get ``und``, score 0 and are not accepted. Without models every text does.
    """
    shared = df.sparkSession.sparkContext.broadcast(models)  # its size is bounded by that of the training texts

    def start():
        known = shared.value

        def step(column: pa.Array) -> list[pa.Array]:
            texts = [t or "" for t in column.to_pylist()]
            n = len(texts)
            langs, score, cost, accepted = known.predict(texts) if known else ([UNKNOWN] * n, np.zeros(n), np.zeros(n), np.zeros(n, bool))
            return [pa.array(langs, pa.string()), pa.array(score), pa.array(cost), pa.array(accepted)]

        return step

    fields = {"lang_pred": StringType(), "score": DoubleType(), "cost": DoubleType(), "accepted": BooleanType()}
    return with_columns(df, [text_col], start, fields, keep)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("held_out", fold() == 2)
    return identify(docs, fit(docs.filter(~F.col("held_out"))), keep=["doc_id", "held_out"])
