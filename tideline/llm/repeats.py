"""Removal of every byte that lies in a long string which occurs more than once.

A suffix array over a whole corpus would be one sorted list of all its bytes.
Here each place that could take part in a repetition is found first: of every
window as long as the wanted strings, the gram with the smallest hash is an
anchor, and equal windows have equal anchors. What surrounds an anchor holds all
windows that it stands for. Surroundings that occur twice are repeated as they
are, counted by a digest. The others matter only if half of a window is found
elsewhere; those are gathered in shards, and a suffix array of each shard,
built by induced sorting, tells which of its strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import arrow_slices, steps_removed, stored, table
from tideline.llm.shingles import mixed, running_hash, text_bytes
from tideline.llm.suffixes import SEPARATOR, common_prefixes, suffix_array

LENGTH = 400
GRAM = 32
SLICE = 1 << 19
#: Bytes of a shard that are sorted at a time, unless one group has more.
SHARD_BYTES = 1 << 21
BYTE_HASHES = np.random.default_rng(400).integers(1, 2**64, 256, np.uint64)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[: len(values) - width + 1], from_start[width - 1 : len(values)])


def anchors(data: np.ndarray, sums: np.ndarray, inverse: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Places whose gram has the smallest hash of some window of ``length`` letters."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    hashes = mixed((sums[gram:] - sums[:-gram]) * inverse[: len(sums) - gram])
    places = np.uint64((1 << len(data).bit_length()) - 1)
    smallest = window_minima((hashes & ~places) | np.arange(len(hashes), dtype=np.uint64), length - gram + 1) & places
    return smallest.astype(np.int64)


def _surroundings(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Per anchor of (row, text): where its surroundings start and end, their digest, and digests of two parts of which each window holds one."""
    reach, half = length - gram, (length - gram) // 2

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches, SLICE):
            data, ends = text_bytes(batch.columns[1])
            sums, inverse = running_hash(data, BYTE_HASHES)
            at = anchors(data, sums, inverse, length, gram)
            # Windows that reach into the next text do not count.
            owner = np.searchsorted(ends, np.arange(len(at)), side="right") - 1
            inside = np.arange(len(at)) + length <= ends[owner + 1]
            at, owner = at[inside], owner[inside]
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1]
            at, owner = at[new], owner[new]
            first, last = ends[owner], ends[owner + 1]
            start, end = np.maximum(first, at - reach), np.minimum(last, at + length)
            digest = lambda s, e, salt: mixed(((sums[e] - sums[s]) * inverse[s]) ^ mixed((e - s).astype(np.uint64) + np.uint64(salt << 40))).view(np.int64)
            whole = digest(start, end, 1) ^ mixed((at - start).astype(np.uint64)).view(np.int64)
            left, right = at - half >= first, at + gram + half <= last
            columns = [batch.columns[0].take(pa.array(owner)), pa.array(start - first), pa.array(end - first), pa.array(whole),
                       pa.array(digest(np.where(left, at - half, at), at + gram, 2), mask=~left), pa.array(digest(at, np.where(right, at + gram + half, at), 3), mask=~right)]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "start", "end", "digest", "left", "right"])

    return texts.mapInArrow(find, "row bigint, start bigint, end bigint, digest bigint, left bigint, right bigint")


def repeated_starts(segments: list[bytes], length: int) -> np.ndarray:
    """Where the segments, joined with a separator after each, have strings of ``length`` bytes that start elsewhere too."""
    text = np.frombuffer(b"\xff".join(segments) + b"\xff\xff", np.uint8).astype(np.int64) + 1
    text[text == 256] = SEPARATOR  # no byte of UTF-8 text is 255
    text[-1] = 0
    order = suffix_array(text, length)
    before, shared = common_prefixes(text, order)
    long = np.flatnonzero(shared >= length)
    found = np.unique(np.concatenate([long, before[long]]))
    breaks = np.flatnonzero(text == SEPARATOR)
    return found[found + length <= np.append(breaks, len(text))[np.searchsorted(breaks, found)]]


def _shard_repeats(shard: list[tuple[int, int, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """(row, start, end) of repeated strings among pieces (row, start, bytes), which may overlap."""
    joined: list[list] = []
    for row, start, piece in sorted(shard):
        if joined and joined[-1][0] == row and start <= joined[-1][1] + len(joined[-1][2]):
            known = joined[-1]
            known[2] += piece[known[1] + len(known[2]) - start :] if start + len(piece) > known[1] + len(known[2]) else b""
        else:
            joined.append([row, start, bytearray(piece)])
    if sum(len(piece) - length + 1 for _, _, piece in joined) < 2:
        return
    firsts = np.cumsum([0, *(len(piece) + 1 for _, _, piece in joined)])
    starts = repeated_starts([bytes(piece) for _, _, piece in joined], length)
    if len(starts):
        new = np.append(0, np.flatnonzero((np.diff(starts) > length) | (np.diff(np.searchsorted(firsts, starts, side="right")) > 0)) + 1)
        for a, b in zip(starts[new].tolist(), starts[np.append(new[1:], len(starts)) - 1].tolist()):
            k = int(np.searchsorted(firsts, a, side="right")) - 1
            row, start, _ = joined[k]
            yield row, start + a - int(firsts[k]), start + b - int(firsts[k]) + length


def repeated_spans(texts: DataFrame, *, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(row, start, end) of byte spans of (row, text) that strings of ``length`` bytes occurring more than once cover. Spans may overlap."""
    places = stored(_surroundings(texts, length, gram), "surroundings")
    kinds = places.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct("row", "start", "end")).alias("at"), F.first("left").alias("left"), F.first("right").alias("right"))
    kinds = stored(kinds, "kinds")
    repeated = places.join(kinds.filter("n > 1").select("digest"), "digest").select("row", "start", "end")

    parts = kinds.select("at", F.explode(F.array("left", "right")).alias("part")).filter("part is not null")
    shared = parts.groupBy("part").count().filter("count > 1").select("part")
    wanted = parts.join(shared, "part").groupBy("at.row").agg(F.collect_list(F.struct("part", "at.start", "at.end")).alias("pieces"))
    pieces = texts.dropDuplicates(["row"]).join(wanted, "row").select("row", F.encode("text", "UTF-8").alias("bytes"), F.explode("pieces").alias("piece"))
    cut = F.substring(F.col("bytes"), (F.col("piece.start") + 1).cast("int"), (F.col("piece.end") - F.col("piece.start")).cast("int"))
    groups = pieces.select(F.col("piece.part").alias("part"), "row", F.col("piece.start").alias("start"), cut.alias("bytes"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, last = [], 0, None

        def found() -> pa.RecordBatch:
            spans = list(_shard_repeats(shard, length))
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*spans) if spans else ([], [], []))], names=["row", "start", "end"])

        for batch in batches:
            for part, *piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and part != last:
                    yield found()
                    shard, size = [], 0
                shard.append(tuple(piece))
                size, last = size + len(piece[2]), part
        yield found()

    spans = groups.repartition("part").sortWithinPartitions("part").mapInArrow(sort, "row bigint, start bigint, end bigint")
    return repeated.unionByName(spans)


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def without_repeats(documents: DataFrame, *, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    Texts are UTF-8 bytes, a null text has none, and matches never cross
    documents. Repeated rows are documents of their own and so repeat each
    other. What is left may break a character. Other columns are ignored.
    """
    texts = documents.select(F.col(id_col), _row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    # Stored by themselves, so that what the search wrote and shuffled is gone before whole texts are shuffled again.
    with steps_removed(documents.sparkSession):
        spans = repeated_spans(texts.select("row", "text"), length=length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        spans = stored(spans, "spans", outlives=1)
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_slices(batches):
            rows = []
            for spans, text in zip(batch.columns[1].to_pylist(), batch.columns[2].to_pylist()):
                data, kept, n, done = (text or "").encode(), [], 0, -1
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > done:
                        kept.append(data[max(done, 0) : span[0]])
                        n += 1
                    done = max(done, span[1])
                kept = b"".join([*kept, data[max(done, 0) :]])
                rows.append((len(data), len(data) - len(kept), n, kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.columns[0], *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "row", "left").select(id_col, "spans", "text").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as counts and a digest, and whether anything was removed."""
    left = without_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_removed") > 0).alias("has_repeats"))
