"""Hashes of the words and word shingles of many texts at once, as NumPy arrays.

A word is a run of bytes without ASCII white space, with A-Z lower-cased. Its
hash is a polynomial of its bytes modulo 2**64, so running sums over a whole
batch give the hash of every word without a loop over words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(2024)
LETTERS = _random.integers(1, 2**64, 256, np.uint64)[LOWER]
FACTORS = _random.integers(1, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    size = 1 << log_size
    return tuple(np.cumprod(np.full(size, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64)))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts and the last ends. Nulls count as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def running_hash(data: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``inverse``: ``(sums[e] - sums[s]) * inverse[s]`` depends on the bytes ``s:e`` alone."""
    powers, inverse = _powers(max(22, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers[: len(data)], out=sums[1:])
    return sums, inverse


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text's start and the last end."""
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = False
    edge[ends] = True
    word = ~GAP[data]
    after_gap, before_gap = edge[:-1].copy(), edge[1:].copy()
    after_gap[1:] |= ~word[:-1]
    before_gap[:-1] |= ~word[1:]
    starts = np.flatnonzero(word & after_gap)
    return starts, np.flatnonzero(word & before_gap) + 1, np.searchsorted(starts, ends)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every word's hash, and the number of words before each text (and after the last)."""
    data, ends = text_bytes(texts)
    starts, stops, first = word_spans(data, ends)
    sums, inverse = running_hash(data, LETTERS)
    return mixed((sums[stops] - sums[starts]) * inverse[starts]), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and how many come before each text.

    A text of fewer words, but some, has one shingle: all its words.
    """
    counts = np.diff(first)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    before = np.concatenate([[0], np.cumsum(each)])
    at = np.arange(before[-1]) + np.repeat(first[:-1] - before[:-1], each)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    last = np.repeat(first[1:], each)
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        found += np.where(at + k < last, padded[at + k], np.uint64(k + 1)) * FACTORS[k % SHINGLE_WORDS]
    return mixed(found), before


def distinct_per_text(hashes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashes`` without repetitions inside a text, ascending within each, and how many come before each text."""
    hashes, new = hashes.copy(), np.ones(len(hashes), bool)
    for start, stop in zip(before[:-1].tolist(), before[1:].tolist()):
        hashes[start:stop].sort()
    new[1:] = hashes[1:] != hashes[:-1]
    new[before[:-1][before[:-1] < len(new)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[before]
