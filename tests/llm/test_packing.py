import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tideline.llm.common import tokenizer_file
from tideline.llm.packing import pack, packed_documents, plan_packing, sequences
from tideline.llm.word_ids import WordCodec

VOCABULARY = open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8").read() if "TOKENIZER_DIR" in os.environ else ""
needs_vocabulary = pytest.mark.skipif(not VOCABULARY, reason="needs TOKENIZER_DIR")
ODD = ["", " ", "It's we'LL. 12½²Ⅷ", "ΟΔΟΣ Σ. İI ẞ", "éà ́x", "a\x1cb\x85c d᠎e​f　g_h", "<|endoftext|> x<|startoftext|>y", "😀😀 \x00\x7f", "word " * 9000]


@pytest.fixture(scope="module")
def codecs():
    return Tokenizer.from_str(VOCABULARY), WordCodec(VOCABULARY)


def check_places(places, counts, capacity):
    """Each piece once, each sequence filled from 0 without gaps or overlaps."""
    ranks, filled = defaultdict(list), defaultdict(list)
    for length, rank, sequence, offset in places:
        ranks[length].append(rank)
        filled[sequence].append((offset, length))
    assert {length: sorted(found) for length, found in ranks.items()} == {length: list(range(n)) for length, n in counts.items() if n}
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


@settings(max_examples=200, deadline=None)
@given(st.integers(3, 40).flatmap(lambda c: st.tuples(st.just(c), st.dictionaries(st.integers(1, c), st.integers(0, 30), max_size=12))))
def test_plan_places_every_piece_tightly(case):
    capacity, counts = case
    places = [(p.length, p.rank + k, p.sequence + k, p.offset) for p in plan_packing(counts, capacity) for k in range(p.count)]
    used = check_places(places, counts, capacity)
    # Pieces over a third fit at most twice, so pairing the longest with the shortest needs the fewest sequences.
    long = sorted(length for length, n in counts.items() if 3 * length > capacity for _ in range(n))
    paired = 0
    while long:
        if long.pop() + (long or [capacity])[0] <= capacity:
            long.pop(0)
        paired += 1
    # Another sequence is opened for a shorter piece only when all others are over two thirds full.
    total = sum(length * n for length, n in counts.items())
    assert paired <= used <= max(paired, 1.5 * total / capacity + 1)


def test_plan_size_does_not_follow_the_number_of_pieces():
    lengths = np.random.default_rng(0).lognormal(6, 1, 200_000).astype(int).clip(1, 4096)
    counts = {int(length): int(n) for length, n in zip(*np.unique(lengths, return_counts=True))}
    once, often = plan_packing(counts), plan_packing({length: 1000 * n for length, n in counts.items()})
    assert len(often) < 2 * len(once)
    assert max(p.sequence + p.count for p in often) <= 1.001 * sum(1000 * n * length for length, n in counts.items()) / 4096 + 1


@needs_vocabulary
@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n'aedsth.,Σσ́"), st.characters(exclude_categories=["Cs"]))))
def test_ids_are_those_of_whole_texts(codecs, text):
    whole, by_word = codecs
    assert np.frombuffer(by_word.encode(text), np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


@needs_vocabulary
def test_documents(spark):
    texts = [None, *ODD, ODD[2], ODD[2]]
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b", 7)], "doc_id long, text string, length int")
    packed = packed_documents(documents, VOCABULARY, keep_ids=True)
    rows = packed.collect()
    whole, expected = Tokenizer.from_str(VOCABULARY), []
    for doc_id, text in [*enumerate(texts), (None, "a b")]:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, k, s, len(part := ids[s : s + 4096]), crc32(np.array(part, "<u4").tobytes()), part) for k, s in enumerate(range(0, len(ids), 4096))]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:6]) for r in rows)
    content = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert all(content[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in rows)
    assert sum(map(len, content.values())) == sum(r.length for r in rows) and max(map(len, content.values())) <= 4096
    assert packed_documents(documents.limit(0), VOCABULARY).collect() == []


def test_repeated_pieces_have_places_of_their_own(spark):
    pieces = spark.createDataFrame([(1, 0, 0, 5, 9)] * 7 + [(None, 0, 0, 3, 9)] * 2, "doc_id long, piece int, start long, length long, ids_crc32 long")
    places = {(r.sequence_id, r.offset) for r in pack(pieces, capacity=12).collect()}
    assert len(places) == 9 and len({s for s, _ in places}) == 4
