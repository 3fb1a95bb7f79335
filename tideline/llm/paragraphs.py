"""Removal of passages that repeat, exactly or nearly, inside and across documents.

Copied passages rarely keep to line breaks, so a paragraph here is a run of
words that starts where a shingle has the smallest hash of its neighbourhood.
Such places are the same in every copy, and any passage of fifty words holds a
whole paragraph. Equal paragraphs are one class; MinHash bands, tuned for high
recall since each passage has several paragraphs, bring similar classes
together; exact Jaccard similarity settles each pair; and of each connected
component the first occurrence stays. From the others, all words around the
paragraph go that also stand around the first, so a passage is cut whole. Each band holds the paragraph's first
shingle, so neighbours that overlap inside one text never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import arrow_slices, steps_removed, stored, table
from tideline.llm.components import merged
from tideline.llm.repeats import window_minima
from tideline.llm.shingles import BASE, LETTERS, SHINGLE_WORDS, distinct_per_text, mixed, running_hash, shingle_hashes, text_bytes, word_hashes, word_spans

THRESHOLD = 80
#: Words of a paragraph, and shingles of which one starts a paragraph: together the shortest passage that is always found.
PARAGRAPH_WORDS = 27
NEIGHBOURHOOD = 50 - PARAGRAPH_WORDS
#: Each band is the first shingle and one MinHash: at a similarity of 0.8, two of them find 96 of 100 paragraphs that start alike.
BANDS = 2
SHINGLES = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
SLICE = 1 << 19
GAPS = b" \t\n\x0b\f\r"


def _windows(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The shingles of the paragraphs that start at ``starts``, a row each."""
    return hashes[starts[:, None] + np.arange(SHINGLES)]


def outlines(shingles: np.ndarray) -> np.ndarray:
    """Per row of shingles, 64 bits that tell whether an odd number of its distinct ones falls on them."""
    shingles = np.sort(shingles, axis=1)
    bits = np.uint64(1) << (shingles & np.uint64(63))
    bits[:, 1:][shingles[:, 1:] == shingles[:, :-1]] = 0
    return np.bitwise_xor.reduce(bits, axis=1)


def may_be_similar(one: str, other: str) -> Column:
    """Whether two columns of outlines leave room for similar paragraphs: these differ in at least as many shingles as their outlines in bits."""
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other))) * (100 + THRESHOLD) <= (100 - THRESHOLD) * 2 * SHINGLES


def paragraphs(texts: DataFrame) -> DataFrame:
    """Per paragraph of (id, row, text): id, row, its bytes ``start`` to ``end``, a digest of its words, their outline, and its ``bands``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches, SLICE):
            data, ends = text_bytes(batch.columns[2])
            firsts, stops, before = word_spans(data, ends)
            sums, inverse = running_hash(data, LETTERS)
            words = mixed((sums[stops] - sums[firsts]) * inverse[firsts])
            # Shingles at every word, those across two texts included.
            hashes, _ = shingle_hashes(words, np.array([0, len(words)]))
            owner = np.searchsorted(before, np.arange(len(words)), side="right") - 1
            at = np.zeros(0, np.int64)
            if len(hashes) >= NEIGHBOURHOOD + PARAGRAPH_WORDS:
                places = np.uint64((1 << len(hashes).bit_length()) - 1)
                least = (window_minima((hashes & ~places) | np.arange(len(hashes), dtype=np.uint64), NEIGHBOURHOOD) & places).astype(np.int64)
                whole = np.arange(len(least)) + NEIGHBOURHOOD + SHINGLE_WORDS - 1 <= before[owner[: len(least)] + 1]
                at = np.unique(least[whole])
                at = at[at + PARAGRAPH_WORDS <= before[owner[at] + 1]]
            shingles = _windows(hashes, at)
            digest = np.zeros(len(at), np.uint64)
            for column in shingles.T:
                digest = digest * np.uint64(BASE) + column
            lows = [mixed(shingles ^ np.uint64(b + 1)).min(axis=1, initial=2**64 - 1) for b in range(BANDS)]
            bands = [mixed((low * np.uint64(3) + shingles[:, 0]) ^ np.uint64(b)) for b, low in enumerate(lows)]
            text = owner[at]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(bands, axis=1).ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            own = [column.take(pa.array(text)) for column in batch.columns[:2]]
            yield pa.RecordBatch.from_arrays([*own, pa.array(firsts[at] - ends[text]), pa.array(stops[at + PARAGRAPH_WORDS - 1] - ends[text]), pa.array(mixed(digest).view(np.int64)), pa.array(outlines(shingles).view(np.int64)), lists], names=["id", "row", "start", "end", "digest", "outline", "bands"])

    return texts.mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, row bigint, start bigint, end bigint, digest bigint, outline bigint, bands array<bigint>")


def _similar(pairs: DataFrame, kinds: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of digests whose paragraphs have a Jaccard similarity of the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    places = kinds.join(wanted, "digest").groupBy("at.row").agg(F.collect_list(F.struct("digest", "at.start", "at.end")).alias("places"))

    def dump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            digests, pieces = [], []
            for own, text in zip(batch.columns[0].to_pylist(), batch.columns[1].to_pylist()):
                data = text.encode()
                digests += [place["digest"] for place in own]
                pieces += [data[place["start"] : place["end"]] for place in own]
            hashes, before = distinct_per_text(*shingle_hashes(*word_hashes(pa.array(pieces, pa.binary()).cast(pa.string()))))
            sets = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.int64()), sets], names=["digest", "set"])

    there = texts.dropDuplicates(["row"]).join(places, "row").select("places", "text")
    sets = stored(there.mapInArrow(dump, "digest bigint, set array<bigint>"), "paragraph-sets")
    both = pairs.join(sets.select(F.col("digest").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("digest").alias("b"), F.col("set").alias("y")), "b")
    return both.filter(100 * F.size(F.array_intersect("x", "y")) >= THRESHOLD * F.size(F.array_union("x", "y"))).select("a", "b")


def _apart(entries: DataFrame, roots: DataFrame | None) -> DataFrame:
    """All pairs of a band in (band, digest, outline) that may be similar and whose roots differ. Those of the band's most frequent root are never compared with each other."""
    entries = (entries.join(roots.withColumnRenamed("item", "digest"), "digest", "left") if roots else entries.withColumn("root", F.lit(None))).withColumn("root", F.coalesce("root", "digest"))
    by_root = entries.groupBy("band", "root").count()
    main = by_root.groupBy("band").agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("n_roots")).filter("n_roots > 1").drop("n_roots")
    mixed_bands = stored(entries.join(main, "band"), "mixed-bands")
    others = mixed_bands.filter("root != main").select("band", F.col("digest").alias("b"), F.col("root").alias("root_b"), F.col("outline").alias("outline_b"))
    pairs = mixed_bands.join(others, "band").filter((F.col("root") != F.col("root_b")) & may_be_similar("outline", "outline_b") & ((F.col("root") == F.col("main")) | (F.col("digest") < F.col("b"))))
    return pairs.select(F.least("digest", "b").alias("a"), F.greatest("digest", "b").alias("b")).distinct()


def _surroundings(firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """``firsts`` (root, first) with the words ``before`` and ``after`` each first paragraph.

    A passage that goes on for longer holds another paragraph there.
    """
    places = firsts.groupBy("first.row").agg(F.collect_list(F.struct("root", "first.start", "first.end")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            found = []
            for own, text in zip(batch.columns[0].to_pylist(), batch.columns[1].to_pylist()):
                data = text.encode()
                for place in own:
                    before, after = data[: place["start"]].rsplit(None, NEIGHBOURHOOD)[-NEIGHBOURHOOD:], data[place["end"] :].split(None, NEIGHBOURHOOD)[:NEIGHBOURHOOD]
                    found.append((place["root"], b" ".join(before).lower(), b" ".join(after).lower()))
            roots, before, after = zip(*found)
            yield pa.RecordBatch.from_arrays([pa.array(roots, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=["root", "before", "after"])

    there = texts.dropDuplicates(["row"]).join(places, "row").select("places", "text")
    return firsts.join(there.mapInArrow(read, "root bigint, before binary, after binary"), "root")


def grown(data: bytes, start: int, end: int, floor: int, before: bytes, after: bytes) -> tuple[int, int]:
    """The span with all words next to it that are also the nearest of ``before`` and ``after``; it never starts before ``floor``."""
    # Inside a copied passage all of them are there, mostly one space apart: two comparisons instead of a step per word.
    whole = start - len(before) - 1
    if before and whole >= floor and data[whole:start].lower() == before + b" " and (not whole or data[whole - 1] in GAPS):
        start, before = whole, b""
    whole = end + len(after) + 1
    if after and data[end:whole].lower() == b" " + after and (whole == len(data) or data[whole] in GAPS):
        end, after = whole, b""
    for word in reversed(before.split()):
        stop = start
        while stop > floor and data[stop - 1] in GAPS:
            stop -= 1
        at = stop - len(word)
        if at < floor or data[at:stop].lower() != word or (at and data[at - 1] not in GAPS):
            break
        start = at
    for word in after.split():
        at = end
        while at < len(data) and data[at] in GAPS:
            at += 1
        stop = at + len(word)
        if data[at:stop].lower() != word or (stop < len(data) and data[stop] not in GAPS):
            break
        end = stop
    return start, end


def repeated_paragraphs(texts: DataFrame) -> DataFrame:
    """(row, start, end, first_id) of all paragraphs of (id, row, text) but the first of each component; ``first_id`` is the document that keeps it.

    ``before`` and ``after`` are the words around the first, and ``floor`` is where it ends if it stands in the same text.
    """
    spark = texts.sparkSession
    with steps_removed(spark):
        with steps_removed(spark):
            everything = stored(paragraphs(texts), "paragraphs")
            banded = everything.select("digest", "outline", F.explode("bands").alias("band"))
            # Stored, so that the joins below read plain tables: only then can Spark split a band or a paragraph that many rows have.
            shared = stored(banded.groupBy("band").count().filter("count > 1").select("band"), "shared-bands")
            entries = banded.join(shared, "band").groupBy("band", "digest", "outline").agg(F.count("*").alias("n"))
            entries = stored(entries, "band-entries", outlives=1)
            # From here on only paragraphs that share a band with another; exact copies share all.
            found = stored(everything.drop("bands", "outline").join(entries.select("digest").distinct(), "digest"), "banded-paragraphs", outlives=2)
        kinds = stored(found.groupBy("digest").agg(F.min(F.struct("id", "row", "start", "end")).alias("at"), F.count("*").alias("n")), "paragraph-kinds")
        # Copies with a change are similar to the original, which is the most frequent, more often than to each other.
        leaders = entries.groupBy("band").agg(F.max_by(F.struct(F.col("digest").alias("b"), F.col("outline").alias("outline_b")), F.struct("n", "digest")).alias("leader"), F.count("*").alias("kinds"))
        followers = entries.join(leaders.filter("kinds > 1").select("band", "leader.*"), "band").filter("digest != b")
        followers = stored(followers.select("band", "digest", "outline", "b", may_be_similar("outline", "outline_b").alias("near")), "followers")
        roots = merged(_similar(followers.filter("near").select(F.col("digest").alias("a"), "b").distinct(), kinds, texts))
        # The leader has met all others of its band; these may still be similar to each other.
        apart = stored(_apart(followers.select("band", "digest", "outline"), roots), "apart")
        if not apart.isEmpty():
            roots = merged(_similar(apart, kinds, texts), roots)
        again = kinds.filter("n > 1").select("digest", "at", F.col("digest").alias("root"))
        if roots:
            again = kinds.join(roots.withColumnRenamed("item", "digest"), "digest", "left").filter("n > 1 or root is not null").select("digest", "at", F.coalesce("root", "digest").alias("root"))
        again = stored(again, "repeated-kinds")
        first = _surroundings(again.groupBy("root").agg(F.min("at").alias("first")), texts)
        member = stored(again.join(first, "root").select("digest", "first", "before", "after"), "repeated-members", outlives=1)
    # Paragraphs that overlap the first one are similar to it and hold the same passage.
    stays = (F.col("row") == F.col("first.row")) & (F.col("start") < F.col("first.end")) & (F.col("end") > F.col("first.start"))
    return found.join(member, "digest").filter(~stays).select("row", "start", "end", F.col("first.id").alias("first_id"), F.when(F.col("row") == F.col("first.row"), F.col("first.end")).otherwise(0).alias("floor"), "before", "after")


def without_repeated_passages(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with repeated passages cut from the text, and ``repeats``: the byte spans cut, each with the document that keeps the passage.

    The first occurrence, by id, stays. Documents with equal id and text count
    as one. Null, empty and short texts have no paragraphs and stay as they are,
    and so do rows whose text repeats nothing. ``repeats`` replaces a column of that name.
    """
    keyed = documents.withColumn("_row", F.xxhash64(id_col, text_col))
    texts = keyed.select(F.col(id_col).alias("id"), F.col("_row").alias("row"), F.col(text_col).alias("text"))
    spans = repeated_paragraphs(texts).groupBy("row").agg(F.collect_set(F.struct("start", "end", "first_id", "floor", "before", "after")).alias("_found"))

    repeat = f"struct<start: bigint, end: bigint, first_id: {documents.schema[id_col].dataType.simpleString()}>"

    @F.arrow_udf(f"struct<text: string, repeats: array<{repeat}>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        places = found.flatten()
        columns = [places.field(name).to_pylist() for name in ("start", "end", "floor", "before", "after", "first_id")]
        rows, done_places, sizes = [], 0, pc.list_value_length(found).to_pylist()
        for text, size in zip(texts, sizes):
            if size is None:
                rows.append((None, None))
                continue
            own = [column[done_places : done_places + size] for column in columns]
            done_places += size
            data, kept, done = text.as_py().encode(), [], 0
            spans = {(*grown(data, *place), first) for *place, first in zip(*own)}
            spans = sorted(spans, key=lambda span: (*span[:2], span[2] is not None, span[2]))
            for start, end, _ in spans:
                if start > done:
                    kept.append(data[done:start])
                done = max(done, end)
            rows.append((b"".join([*kept, data[done:]]).decode(), [dict(zip(("start", "end", "first_id"), span)) for span in spans]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("first_id", places.type.field("first_id").type)]))
        return pa.StructArray.from_arrays([pa.array([row[0] for row in rows], pa.string()), pa.array([row[1] for row in rows], kind)], names=["text", "repeats"])

    joined = keyed.drop("repeats").join(spans, F.col("_row") == F.col("row"), "left")
    joined = joined.withColumn("_cut", cut(F.when(F.col("_found").isNotNull(), F.col(text_col)), "_found"))
    cleaned = F.when(F.col("_found").isNull(), F.col(text_col)).otherwise(F.col("_cut.text"))
    return joined.withColumn("repeats", F.col("_cut.repeats")).withColumn(text_col, cleaned).drop("_row", "row", "_found", "_cut")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one has: id, text, whether it lost any, and the documents that keep them."""
    found = without_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "text", F.col("repeats").isNotNull().alias("has_repeats"), F.array_distinct("repeats.first_id").alias("kept_in"))
