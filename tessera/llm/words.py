"""Words of UTF-8 texts as 64-bit hashes, whole batches at a time.

A word is a maximal run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Hashes depend on the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 18  # some 50 bytes of working memory are needed for each
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWER_COUNT = 1 << 16

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    out = np.full(count, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_codes(seed: int) -> np.ndarray:
    """A random odd 64-bit number for each byte value."""
    return np.random.default_rng(seed).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


_POWERS = powers(int(_MULTIPLIER), _POWER_COUNT)
_CODES = np.where(_IS_SPACE, np.uint64(0), byte_codes(11))


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    space = _IS_SPACE[raw]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    raw = raw[starts[0]:]
    within = np.arange(len(raw)) - np.repeat(starts - starts[0], np.diff(starts, append=len(data)))
    terms = _CODES[raw] * _POWERS[within & (_POWER_COUNT - 1)]
    return starts, mix(np.add.reduceat(terms, starts - starts[0]))


def _pieces(text: bytes) -> Iterator[bytes]:
    """``text`` cut at whitespace into pieces of about ``PIECE_BYTES``."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        cut = max(text.rfind(c, at, at + PIECE_BYTES) for c in (b" ", b"\n"))
        if cut <= at:
            found = [i for c in WHITESPACE if (i := text.find(c, at + 1)) > 0]
            if not found:
                break
            cut = min(found)
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in order, and the number of words of each text."""
    counts = np.zeros(len(texts), np.int64)
    hashes: list[np.ndarray] = []
    i = 0
    while i < len(texts):
        if len(texts[i]) > PIECE_BYTES:
            for piece in _pieces(texts[i]):
                hashes.append(_hash_piece(piece)[1])
                counts[i] += len(hashes[-1])
            i += 1
            continue
        j, size = i, 0
        while j < len(texts) and size + len(texts[j]) <= PIECE_BYTES:
            size += len(texts[j]) + 1
            j += 1
        starts, found = _hash_piece(b"\n".join(texts[i:j]))
        ends = np.cumsum([len(t) + 1 for t in texts[i:j]])
        counts[i:j] = np.diff(np.searchsorted(starts, ends), prepend=0)
        hashes.append(found)
        i = j
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = out * _MULTIPLIER + hashes[j:j + n]
    return mix(out)


def batches_of(texts: Sequence[bytes], limit: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``limit`` bytes, to bound what is in memory at once."""
    i = size = 0
    for j, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield i, j
            i, size = j, 0
        size += len(text)
    if i < len(texts):
        yield i, len(texts)
