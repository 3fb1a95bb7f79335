import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.llm.common import steps_removed, stored
from tideline.llm.jaccard import jaccard_components, outline, outlines_differ, shared_entries
from tideline.llm.neighbours import nearest
from tideline.llm.paragraphs import grown, outlines, without_repeated_passages
from tideline.llm.repeats import document_repeats, without_repeats
from tideline.llm.shingles import shingle_hashes, word_hashes
from tideline.llm.suffixes import SEPARATOR, common_prefixes, suffix_array
from tideline.session import checkpoint_root


def made_up_text(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def folder_of(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: a group of near copies, exact copies, short and odd ones."""
    rng = random.Random(5)
    base = made_up_text(rng, 120).split()
    near = []
    for _ in range(30):
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = made_up_text(rng, 1)
        near.append(" ".join(words))
    return [None, "", " \n\t", "a b", "A  b", "a b c", *near, near[3], near[3], *(made_up_text(rng, 80) for _ in range(10)), "é " * 3000]


def test_components_are_those_of_all_pairs(spark, texts):
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(documents).collect()}
    assert found == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}
    assert jaccard_components(documents.limit(0)).collect() == []


def test_components_with_repeated_and_null_ids(spark):
    rng = random.Random(8)
    one, other = (made_up_text(rng, 60) for _ in range(2))
    rows = [(1, one), (2, one + " end"), (3, other), (4, other + " end"), (1, other), (None, one), (None, "alone in the world it is"), (7, one), (7, one)]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).drop("n_shingles").collect()
    # The row (1, other) belongs to the texts like its own, and so names their component.
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 1), (2, 1), (3, 1), (4, 1), (1, 1), (None, 1), (None, None), (7, 1), (7, 1)], key=repr)
    apart = [(5, one), (6, one + " end"), (8, other), (5, made_up_text(rng, 60))]
    found = jaccard_components(spark.createDataFrame(apart, "doc_id long, text string")).drop("n_shingles").collect()
    assert sorted(map(tuple, found)) == [(5, 5), (5, 5), (6, 5), (8, 8)]


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_shared_entries_in_batches_of_any_size(spark, size):
    rng = random.Random(size)
    rows = [(rng.randrange(40), rng.randrange(4), 9, 1, 0, rng.random() < 0.1) for _ in range(120)]
    rows = [(key, kind, size_, place, part, key % 10 == 0) for key, kind, size_, place, part, _ in rows]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    found = shared_entries(spark.createDataFrame(rows, "key bigint, kind bigint, size int, place int, part int, frequent boolean")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kinds = {(key, kind) for key, kind, *_ in rows}
    want = [(key, kind) for key, kind in kinds if key % 10 == 0 or sum(k == key for k, _ in kinds) > 1]
    assert sorted((r.key, r.kind) for r in found) == sorted(want)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([1, 2, 3, SEPARATOR]), max_size=50))
def test_suffixes_and_their_common_prefixes(letters):
    letters = [*letters, 0]
    text = np.array(letters)
    order = suffix_array(text, len(letters))
    assert order.tolist() == sorted(range(len(letters)), key=lambda i: letters[i:])
    before, shared = common_prefixes(text, order)
    for y, x in zip(order.tolist(), order.tolist()[1:]):
        n = next(n for n, (a, b) in enumerate(zip(letters[x:], letters[y:])) if a != b)
        assert (before[x], shared[x]) == (y, n)


def test_bytes_of_long_strings_that_occur_twice(spark, texts):
    shared = texts[8][:450]
    cases = [*texts, "x" + shared + "y", "é" + shared, "z" * 401, shared[:399]]
    data = [(t or "").encode() for t in cases]
    seen = {}
    for i, d in enumerate(data):
        for k in range(len(d) - 399):
            seen.setdefault(d[k : k + 400], []).append((i, k))
    marked = [bytearray(len(d)) for d in data]
    for places in seen.values():
        for i, k in places if len(places) > 1 else ():
            marked[i][k : k + 400] = b"\1" * 400
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(cases)], "doc_id long, text string, row int")
    found = {r.doc_id: r for r in without_repeats(documents).collect()}
    for i, (d, m) in enumerate(zip(data, marked)):
        assert bytes(found[i].kept) == bytes(x for x, gone in zip(d, m) if not gone), i
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(d), sum(m), len([p for p in bytes(m).split(b"\0") if p]))
    assert without_repeats(documents.limit(0)).collect() == []


def test_a_passage_stays_once(spark):
    rng = random.Random(6)
    passage = made_up_text(rng, 60)
    own = [made_up_text(rng, 70) for _ in range(6)]
    rows = [(i, f"{a} {passage} {b}") for i, (a, b) in enumerate(zip(own[:3], own[3:]))] + [(7, own[0][::-1]), (8, None), (9, ""), (None, "a b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in without_repeated_passages(documents).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        if i in (1, 2):
            assert found[i].text.split() == f"{own[i]} {own[i + 3]}".split() and {r.first_id for r in found[i].repeats} == {0}
        else:
            assert found[i].text == text and found[i].repeats is None
    assert without_repeated_passages(documents.limit(0)).collect() == []


def test_similar_paragraphs_meet_without_their_leader(spark):
    rng = random.Random(8)
    # Invented: a beginning with a very small hash starts a paragraph in every text.
    starts = [made_up_text(rng, 5) for _ in range(5000)]
    start = starts[int(np.argmin(shingle_hashes(*word_hashes(pa.array(starts)))[0]))]
    stem, rows = f"{start} {made_up_text(rng, 17)}", []
    for i in range(12):  # groups that share 22 words of 27, too few to be similar
        own = made_up_text(rng, 4)
        rows += [(i + 100 * copy, f"{made_up_text(rng, 40)} {stem} {own} {made_up_text(rng, 40)}") for copy in range(2)]
    found = {r.doc_id: r.repeats for r in without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] is None and {r.first_id for r in found[100 + i]} == {i} for i in range(12))


def test_nearest_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[50:90] = vectors[40]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(400, None, 0), (420, [0.0] * 16, 0), (440, [float("nan")] * 16, 0), (460, [None] * 16, 0), (480, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    found = nearest(table, F.col("vec_id") % 20 == 0).collect()
    hits = 0
    for query in range(0, 300, 20):
        scores = np.round(vectors @ vectors[query], 12)
        expected = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:20]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 21))
        hits += len({i for _, i in own} & set(expected))
        if query in (40, 60, 80):
            assert [i for _, i in own] == expected
    assert hits >= 0.9 * 15 * 20
    assert {r.query_id for r in found} == set(range(0, 300, 20))


@pytest.mark.parametrize("n", [0, 1, 2, 25, 60])
def test_queries_in_small_tables_find_all_they_can(spark, n):
    vectors = np.random.default_rng(n).normal(size=(n, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>")  # a row may be repeated
    found = nearest(table, F.col("vec_id") % 20 == 0).collect()
    for query in range(0, n, 20):
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, min(20, n - 1) + 1))
        if n <= 21:
            assert [i for _, i in own] == [i for i in np.argsort(-(vectors @ vectors[query])) if i != query]
    assert {r.query_id for r in found} == (set(range(0, n, 20)) if n > 1 else set())


def test_passages_grow_by_the_words_around_the_first():
    data = b"x One two  three four Five y"
    assert grown(data, 11, 16, 0, b"one two", b"four five") == (2, 26)
    assert grown(data, 17, 21, 0, b"two three", b"five") == (6, 26)
    assert grown(b"a b c d", 4, 5, 2, b"a b", b"d") == (2, 7)
    assert grown(b"aa b c dd", 5, 6, 0, b"a b", b"d") == (3, 6)


def test_stored_rows_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = blocks.getAllFiles()
        names = (files.apply(k).getName() for k in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffle_files()
    stored(spark.range(1000).repartition(4, "id"), "numbers")
    end = time.time() + 20
    while shuffle_files() - before and time.time() < end:
        time.sleep(0.2)
    assert not shuffle_files() - before


@pytest.mark.parametrize("common, own, other", [(0, 1, 1), (90, 10, 12), (400, 0, 0), (60, 5, 200), (0, 300, 300), (1000, 24, 1100)])
def test_outlines_never_differ_in_more_than_the_sets_do(common, own, other):
    hashes = np.random.default_rng(common + other).integers(0, 2**64, common + own + other, np.uint64)
    one, two = np.sort(hashes[: common + own]), np.sort(np.concatenate([hashes[:common], hashes[common + own :]]))
    assert outlines_differ(outline(one), outline(two)) == outlines_differ(outline(two), outline(one)) <= own + other
    if not common and own > 1:  # sets without a common shingle are told apart
        assert 180 * outlines_differ(outline(one), outline(two)) > 20 * (own + other)


def test_outlines_of_paragraphs_count_a_repeated_shingle_once():
    rows = np.array([[5, 9, 5, 70], [9, 70, 9, 5], [5, 9, 70, 71]], np.uint64)
    one, same, more = outlines(rows).tolist()
    assert one == same and (one ^ more).bit_count() == 1


def test_steps_are_removed_but_for_lasting_ones(spark):
    with steps_removed(spark):
        with steps_removed(spark):
            step, longer, result = (stored(spark.range(3), "step", outlives=n) for n in range(3))
            folders = [folder_of(df) for df in (step, longer, result)]
        assert [os.path.exists(folder) for folder in folders] == [False, True, True]
    assert [os.path.exists(folder) for folder in folders] == [False, False, True]


def test_documents_with_repeated_strings_are_marked(spark, scratch):
    shared = made_up_text(random.Random(8), 120)[:400]
    rows = [(1, "a" + shared), (2, shared + "b"), (3, "c" + shared[:399]), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert {r.doc_id: r.has_repeats for r in document_repeats(spark, scratch).collect()} == {1: True, 2: True, 3: False, 4: False}


@pytest.mark.parametrize("job, left", [(jaccard_components, {"digests", "kinds"}), (without_repeated_passages, {"banded-paragraphs", "repeated-members"})])
def test_only_steps_that_the_result_reads_stay(spark, texts, job, left):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    found = job(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    new = set(os.listdir(root)) - before
    assert {name.rsplit("-", 1)[0] for name in new} == left
    assert found.count() == len(texts)


def test_search_for_repeats_leaves_only_the_spans(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    text = " ".join(f"word{n}" for n in range(100))
    found = without_repeats(spark.createDataFrame([(1, text), (2, text), (3, "other")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(1, len(text)), (2, len(text)), (3, 0)]
    assert {name.split("-")[0] for name in set(os.listdir(root)) - before} == {"spans"}
