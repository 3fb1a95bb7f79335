"""Exact similarity join of documents on their sets of word shingles.

Two documents are linked when their sets have a Jaccard similarity of at least
``threshold`` percent. Equal sets are one kind from the start. Every kind
writes its rarest shingles into index lists, with the shingle's position in the
set; shingles that no other kind has are dropped before anything is stored.
Similar sets share a list. Lists are cut into blocks of like size, and sizes and
positions tell which blocks and entries cannot be similar, so they are skipped.
Whole sets travel only for pairs whose outlines, about a bit per shingle, leave
room for enough shared ones.

Large groups of near copies would still meet in every combination. So answers
are derived from those of similar sets: each list has a leader, and a set that
proves similar to a leader takes over all of the leader's answers. Only pairs
whose answers still differ after that are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import arrow_slices, steps_removed, stored, table
from tideline.llm.components import at_roots, merged
from tideline.llm.shingles import distinct_per_text, mixed, shingle_hashes, word_hashes

THRESHOLD = 80
#: Bytes of text whose hashes are in memory at a time.
SLICE = 1 << 19
#: Shingles are ordered by how often their hash bucket occurs. More buckets tell rarer shingles apart; the order decides speed alone.
BUCKETS = 1 << 18
CHUNKS = 64
EARLIER_KEYS = 32
#: Entries of a bucket above this are spread over tasks when lists are looked through for shared shingles.
LIST_ROWS = 1_000_000
#: Kinds whose sets a task has already written; it forgets them beyond this number and may write one again.
KNOWN_KINDS = 1_000_000
#: Bits of the filter that tells which texts may be needed again.
FILTER_BITS = 1 << 24


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return distinct_per_text(*shingle_hashes(*word_hashes(texts)))


def _sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])[before]).view(np.int64)


def outline(hashes: np.ndarray) -> bytes:
    """Bits that tell whether an odd number of the hashes falls on them: a power of two of them, at least as many as hashes.

    Two sets differ in at least as many shingles as their outlines in bits.
    """
    size = max(64, 1 << (len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def outlines_differ(one: bytes, other: bytes) -> int:
    """In how many bits two outlines differ; the longer one is folded to the length of the other."""
    short, long = sorted((one, other), key=len)
    bits, folded = 8 * len(long), int.from_bytes(long, "little")
    while bits > 8 * len(short):
        bits //= 2
        folded = (folded >> bits) ^ (folded & ((1 << bits) - 1))
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def set_digests(documents: DataFrame) -> DataFrame:
    """Per row of (id, text): ``n_shingles``, two numbers that equal sets share and the set's outline; ``counts`` holds, in rows of their own, parts of the bucket counts."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
        row = lambda *columns: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["item", "n_shingles", "d1", "d2", "outline", "chunk", "counts"])
        for batch in arrow_slices(batches, SLICE):
            hashes, before = _sets(batch.columns[1])
            counts += np.bincount((hashes % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
            none = [None] * len(batch)
            outlines = [outline(hashes[start:stop]) if stop > start else None for start, stop in zip(before[:-1], before[1:])]
            yield row(batch.columns[0], np.diff(before), _sums(hashes, before), _sums(mixed(hashes ^ np.uint64(77)), before), outlines, none, none)
        parts = [part.tobytes() for part in np.split(counts, CHUNKS)]
        none = [None] * CHUNKS
        yield row(none, none, none, none, none, range(CHUNKS), parts)

    return documents.mapInArrow(digest, "item bigint, n_shingles bigint, d1 bigint, d2 bigint, outline binary, chunk int, counts binary")


def bucket_counts(digests: DataFrame) -> np.ndarray:
    """The sum of all parts of the bucket counts: ``BUCKETS`` numbers, whatever the corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(*(c.to_pylist() for c in batch.columns)):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(part, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["chunk", "counts"])

    parts = digests.filter("chunk is not null").select("chunk", "counts")
    rows = parts.mapInArrow(add, parts.schema).repartition("chunk").mapInArrow(add, parts.schema).collect()
    return np.concatenate([np.frombuffer(row.counts, np.int64) for row in sorted(rows, key=lambda row: row.chunk)] or [np.zeros(BUCKETS, np.int64)])


class _New:
    """Tells which kinds a task meets for the first time, so that copies are written once."""

    def __init__(self):
        self.known: set[int] = set()

    def __call__(self, kinds: np.ndarray) -> np.ndarray:
        if len(self.known) > KNOWN_KINDS:
            self.known = set()
        new = np.zeros(len(kinds), bool)
        for at, kind in enumerate(kinds.tolist()):
            if kind not in self.known:
                self.known.add(kind)
                new[at] = True
        return new


def rarest_shingles(texts: DataFrame, counts: np.ndarray, threshold: int) -> DataFrame:
    """The index entries of every kind of set: (key, kind, size, place) of shingles of which similar sets share at least one, rarest first.

    ``part`` spreads entries whose bucket is so frequent that its lists may not fit a task.
    """
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_new = _New()
        for batch in arrow_slices(batches, SLICE):
            hashes, before = _sets(batch.columns[0])
            kinds, sizes = _sums(hashes, before), np.diff(before)
            buckets = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            often, chosen = shared.value[buckets], []
            for at in np.flatnonzero(is_new(kinds) & (sizes > 0)).tolist():
                start, stop = before[at], before[at + 1]
                needed = -(-int(stop - start) * threshold // 100)
                order = start + np.argsort(often[start:stop], kind="stable")[: stop - start - needed + 1]
                chosen.append((np.full(len(order), at), np.arange(len(order)), order))
            if chosen:
                own, places, order = map(np.concatenate, zip(*chosen))
                parts = np.where(often[order] > LIST_ROWS, kinds[own] % (1 + often[order] // LIST_ROWS), 0)
                columns = hashes[order].view(np.int64), kinds[own], sizes[own].astype(np.int32), places.astype(np.int32), parts.astype(np.int32), often[order] > LIST_ROWS
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "kind", "size", "place", "part", "frequent"])

    return texts.select("text").mapInArrow(pick, "key bigint, kind bigint, size int, place int, part int, frequent boolean")


def shared_entries(entries: DataFrame) -> DataFrame:
    """Entries whose shingle more than one kind has, each once. Those of frequent buckets all stay."""
    names = ["key", "kind", "size", "place", "frequent"]

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, paired = None, False  # the last entry, which the next one may belong to
        for batch in batches:
            rows = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            if held is not None:
                rows = [np.concatenate([one, column]) for one, column in zip(held, rows)]
            key, kind = rows[0], rows[1]
            once = np.append(True, (key[1:] != key[:-1]) | (kind[1:] != kind[:-1]))
            rows = [column[once] for column in rows]
            same = rows[0][1:] == rows[0][:-1]
            keep = np.append(paired, same) | np.append(same, False) | rows[4]
            yield pa.RecordBatch.from_arrays([pa.array(column[:-1][keep[:-1]]) for column in rows[:4]], names=names[:4])
            held, paired = [column[-1:] for column in rows], bool(keep[-1])
        if held is not None and paired:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in held[:4]], names=names[:4])

    in_order = entries.repartition("key", "part").sortWithinPartitions("key", "kind").select(names)
    return in_order.mapInArrow(shared, "key bigint, kind bigint, size int, place int")


def number_filter(numbers: DataFrame) -> np.ndarray:
    """Bits that are set for all of a column ``number`` and, the more there are, for others too: ``FILTER_BITS`` of them, whatever the corpus."""
    slot = F.col("number").bitwiseAND(FILTER_BITS - 1)
    words = numbers.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(number & 63))")).alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


def packed_set(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of ascending hashes: two different shingles of a pair of sets practically never share them."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 5, 8), np.uint8)
    whole[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return whole.view(">u8").ravel().astype(np.uint64)


def set_contents(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """(item, hashes): the kind and the whole set of the texts whose row number ``wanted`` admits.

    Each wanted kind has one such row. The filter may admit a few more, so a
    kind can come more than once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def dump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_new, admitted = _New(), np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            numbers = pc.fill_null(batch.columns[0], 0).to_numpy(zero_copy_only=False)
            # The kind of a row without an id is unknown before its text is read.
            some = batch.filter(pa.array(admitted[numbers & (FILTER_BITS - 1)] | batch.columns[0].is_null().to_numpy(zero_copy_only=False)))
            for part in arrow_slices([some], SLICE):
                hashes, before = _sets(part.columns[1])
                kinds = _sums(hashes, before)
                unnamed = part.columns[0].is_null().to_numpy(zero_copy_only=False)
                at = np.flatnonzero((np.diff(before) > 0) & (~unnamed | admitted[kinds & (FILTER_BITS - 1)]))
                at = at[is_new(kinds[at])]
                sets = [packed_set(hashes[start:stop]) for start, stop in zip(before[at], before[at + 1])]
                yield pa.RecordBatch.from_arrays([pa.array(kinds[at]), pa.array(sets, pa.binary())], names=["item", "hashes"])

    return texts.select("item", "text").mapInArrow(dump, "item bigint, hashes binary")


def _possible(pairs: DataFrame, kinds: DataFrame, threshold: int) -> DataFrame:
    """Those ``pairs`` whose outlines do not rule out that their sets are similar."""

    @F.pandas_udf("boolean")
    def possible(left, right, total):
        differ = left.combine(right, outlines_differ)
        return differ * (100 + threshold) <= (100 - threshold) * total

    side = lambda name: kinds.select(F.col("d1").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.filter(possible("outline_a", "outline_b", F.col("n_a") + F.col("n_b"))).select(pairs.columns)


def _contents_of(pairs: DataFrame, kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """The sets of all kinds in ``pairs``. Of equal sets, the text with the smallest id is read again."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("d1")).distinct()
    return stored(set_contents(texts, number_filter(kinds.join(named, "d1").select(F.coalesce("first", "d1").alias("number")))), "sets")


def _similar(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Those pairs (a, b) whose sets are similar."""

    @F.pandas_udf("boolean")
    def similar(left, right):
        def one(x: bytes, y: bytes) -> bool:
            both = np.concatenate([unpacked_set(x), unpacked_set(y)])
            both.sort(kind="stable")  # two ascending runs
            shared = int((both[1:] == both[:-1]).sum())
            return 100 * shared >= threshold * (len(both) - shared)

        return left.combine(right, one).astype(bool)

    # Few pairs are broadcast, as Spark knows their size once they are stored; then only the sets they name are shuffled.
    pairs = stored(pairs.select("a", "b"), "pairs")
    side = lambda name: sets.select(F.col("item").alias(name), F.col("hashes").alias(f"set_{name}"))
    named = side("b").join(pairs.select("b").distinct(), "b", "left_semi")
    return side("a").join(pairs, "a").join(named, "b").filter(similar("set_a", "set_b")).select("a", "b").distinct()


def _may_be_similar(threshold: int) -> Column:
    """Whether two entries of one list leave room for enough shared shingles, judged by their sizes and positions."""
    left = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    return left * (100 + threshold) >= threshold * (F.col("size") + F.col("size_b"))


def jaccard_components(documents: DataFrame, *, threshold: int = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Words are runs without ASCII white space, A-Z lower-cased. A document of
    fewer than five words is one shingle. One without words has none and is
    linked with nothing, not even with another like it. Rows with one id keep a
    row each and are judged by their own texts. A row with a null id reports the
    component of its text but never names one. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text"))
    digests = stored(set_digests(texts), "digests")
    rows = digests.filter("chunk is null").drop("chunk", "counts")
    with steps_removed(documents.sparkSession):
        kinds = rows.filter("n_shingles > 0").groupBy("n_shingles", "d1", "d2").agg(F.min("item").alias("first"), F.first("outline").alias("outline"))
        kinds = stored(kinds, "outlines")
        entries = stored(shared_entries(rarest_shingles(texts, bucket_counts(digests), threshold)), "entries")
        roots = _roots(entries, kinds, texts, threshold)
        labelled = kinds.drop("outline").withColumn("root", F.col("d1"))
        if roots is not None:
            labelled = labelled.drop("root").join(roots.select(F.col("item").alias("d1"), "root"), "d1", "left").withColumn("root", F.coalesce("root", "d1"))
        labelled = stored(labelled, "kinds", outlives=1)
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    answer = labelled.join(smallest, "root").select("n_shingles", "d1", "d2", "component_id")
    found = rows.drop("outline").join(answer, ["n_shingles", "d1", "d2"], "left")
    return found.select(F.col("item").cast(documents.schema[id_col].dataType).alias(id_col), "n_shingles", F.coalesce("component_id", "item").alias("component_id"))


def _roots(entries: DataFrame, kinds: DataFrame, texts: DataFrame, threshold: int) -> DataFrame | None:
    """(item, root) for all kinds that are linked with another; None without links."""
    entries = entries.withColumnRenamed("kind", "item")
    entry = lambda *salt: F.min(F.struct(F.xxhash64("item", *salt).alias("h"), F.col("item").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b")))
    # One leader that many lists have in common, and one of the list's own.
    leaders = entries.groupBy("key").agg(F.count("*").alias("n"), F.array(entry(), entry("key")).alias("leaders")).filter("n > 1").drop("n")
    led = entries.join(leaders, "key").select("item", "size", "place", F.inline("leaders")).filter((F.col("item") != F.col("b")) & _may_be_similar(threshold))
    led = stored(_possible(led.groupBy(F.col("item").alias("a"), "b").count(), kinds, threshold), "led")
    sets = _contents_of(led, kinds, texts)
    closest = led.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    roots = merged(_similar(closest, sets, threshold))
    roots = merged(_similar(at_roots(led, roots), sets, threshold), roots)
    outside = stored(_possible(_outside(entries, roots, threshold), kinds, threshold), "outside")
    return merged(_similar(outside, _contents_of(outside, kinds, texts), threshold), roots)


def _outside(entries: DataFrame, roots: DataFrame | None, threshold: int) -> DataFrame:
    """All pairs of a list that may be similar and have different roots.

    The entries of the list's most frequent root are never compared with each
    other, only with the entries outside it.
    """
    entries = (entries.join(roots, "item", "left") if roots else entries.withColumn("root", F.lit(None))).withColumn("root", F.coalesce("root", "item"))
    by_root = entries.groupBy("key", "root").count()
    main = by_root.groupBy("key").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n_roots")).filter("n_roots > 1").drop("n_roots")
    # A pair is taken at the first key it shares, not again soon after.
    earlier = Window.partitionBy("item").orderBy("place").rowsBetween(-EARLIER_KEYS, -1)
    mixed_lists = stored(entries.join(main, "key").withColumn("earlier", F.collect_list("key").over(earlier)), "mixed")
    # Similar sets lie in the same block of sizes or in neighbouring ones.
    block = F.floor(F.log("size") / float(np.log(101 / threshold))).cast("int")
    near_blocks = F.explode(F.sequence(block - 1, block + 1)).alias("block")
    others = mixed_lists.filter("root != main").select("key", near_blocks, F.col("item").alias("b"), F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"), F.col("earlier").alias("earlier_b"))
    pairs = mixed_lists.withColumn("block", block).join(others, ["key", "block"]).filter((F.col("root") != F.col("root_b")) & ((F.col("root") == F.col("main")) | (F.col("item") < F.col("b"))) & _may_be_similar(threshold) & ~F.arrays_overlap("earlier", "earlier_b"))
    return pairs.select(F.least("item", "b").alias("a"), F.greatest("item", "b").alias("b")).distinct()


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy component of every document."""
    return jaccard_components(table(spark, folder, "documents"))
