"""Suffix arrays by induced sorting, with whole buckets handled as NumPy arrays."""

from __future__ import annotations

import numpy as np

from tideline.llm.shingles import running_hash

SEPARATOR, LETTERS = 257, 258
HASHES = np.random.default_rng(7).integers(1, 2**64, LETTERS, np.uint64)


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a place later. The last one is."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)  # of runs of one letter
    smaller = np.append(text[ends[:-1]] < text[ends[:-1] + 1], True)
    return np.repeat(smaller, np.diff(ends, prepend=-1))


def _spread(places: np.ndarray, text: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append places to the buckets of their letters, in the order they have."""
    letters = text[places]
    order = np.argsort(letters, kind="stable")
    found, starts = np.unique(letters[order], return_index=True)
    for letter, part in zip(found.tolist(), np.split(places[order], starts[1:])):
        into[letter].append(part)


def _sweep(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], letters: range) -> list[list[np.ndarray]]:
    """Suffixes of the ``wanted`` type per letter, in the order in which their successors come up."""
    found: list[list[np.ndarray]] = [[] for _ in range(LETTERS)]
    for letter in letters:
        done = 0
        while done < len(found[letter]):  # a wave may add to its own bucket
            wave = np.concatenate(found[letter][done:])
            found[letter][done:] = [wave]
            done += 1
            before = wave[wave > 0] - 1
            _spread(before[wanted[before]], text, found)
        before = seeds[letter][seeds[letter] > 0] - 1
        _spread(before[wanted[before]], text, found)
    return found


def induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    seeds = [[] for _ in range(LETTERS)]
    _spread(leftmost, text, seeds)
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    larger = [joined(parts) for parts in _sweep(text, ~smaller, [joined(s) for s in seeds], range(LETTERS))]
    rising = _sweep(text, smaller, [part[::-1] for part in larger], range(LETTERS - 1, -1, -1))
    # Nothing precedes the end mark, which is the only letter 0.
    rising[0] = [np.array([len(text) - 1])]
    return np.concatenate([part for letter in range(LETTERS) for part in (larger[letter], joined(rising[letter])[::-1])])


def _ordered_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a string of numbers in order, by their first ``depth`` numbers at least."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[: len(rank) - step] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank[order] = new
        step *= 2
        if step >= min(depth, len(rank)) or new[-1] == len(rank) - 1:
            return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` letters at least.

    ``text`` has letters from 1 to ``SEPARATOR`` and a closing 0.
    """
    smaller = smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Unsorted suffixes at the right letters still induce the order of the substrings between them.
        order = induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        order = order[is_leftmost[order]]
        sums, inverse = running_hash(text, HASHES)
        ends = np.append(leftmost[1:] + 1, len(text))[np.searchsorted(leftmost, order)]
        content = (sums[ends] - sums[order]) * inverse[order]
        new = (content[1:] != content[:-1]) | (np.diff(ends - order) != 0)
        names = np.zeros(len(text), np.int64)
        names[order] = np.concatenate([[0], np.cumsum(new)])
        leftmost = leftmost[_ordered_names(names[leftmost], depth)]
    return induce(text, smaller, leftmost)


def _advance(sums: np.ndarray, inverse: np.ndarray, x: np.ndarray, y: np.ndarray, shared: np.ndarray, some: np.ndarray, step: int) -> np.ndarray:
    """Lengthen ``shared`` by ``step`` for those of ``some`` whose next letters agree, and return them."""
    a, b = x[some] + shared[some], y[some] + shared[some]
    fits = np.maximum(a, b) + step < len(sums)
    some, a, b = some[fits], a[fits], b[fits]
    some = some[(sums[a + step] - sums[a]) * inverse[a] == (sums[b + step] - sums[b]) * inverse[b]]
    shared[some] += step
    return some


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of ``text``: the suffix before it in ``order``, and how many letters they share.

    From one place to the next, a pair that moves along loses one letter. Only
    where it does not move along are letters compared.
    """
    before = np.empty(len(text), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], len(text) - 1
    places = np.arange(len(text))
    fresh = np.ones(len(text), bool)
    fresh[1:] = (before[1:] != before[:-1] + 1) | (text[:-1] != text[before[:-1]])
    x, y = places[fresh], before[fresh]
    sums, inverse = running_hash(text, HASHES)
    shared = np.zeros(len(x), np.int64)
    some = np.arange(len(x))  # where the next stretch may still be shared
    # Few pairs share much, so lengths double first and are halved afterwards.
    step, steps = 8, []
    while len(some) and step <= len(text):
        some = _advance(sums, inverse, x, y, shared, some, step)
        steps.append((step, some))
        step *= 2
    everywhere = np.arange(len(x))
    for step, some in [*reversed(steps), (4, everywhere), (2, everywhere), (1, everywhere)]:
        _advance(sums, inverse, x, y, shared, some, step)
    run = np.cumsum(fresh) - 1
    return before, np.maximum(0, (shared + x)[run] - places)
