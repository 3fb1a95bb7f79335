"""Packing of tokenised documents into as few fixed-length sequences as possible.

Only the lengths matter for the packing, and there are no more of them than a
sequence has places. So the plan is made from the number of pieces of each
length, for all pieces of a length at once, and its size and cost depend on the
capacity alone, not on the corpus. Pieces longer than a third of a sequence fit
at most twice into one: from the longest down, each is matched with the longest
that still fits beside it. Shorter pieces then go, longest first, where the
least room is left over.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import in_slices, stored, table, tokenizer_file
from tideline.llm.word_ids import codec_of

CAPACITY = 4096
END_ID = 1
#: Pieces of one length are numbered in groups of about this many.
GROUP_ROWS = 500_000
LEAST_GROUPS = 32


class Placing(NamedTuple):
    """The pieces ``rank`` .. ``rank + count - 1`` of a length lie at ``offset`` of ``count`` consecutive sequences."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {length: n for length, n in counts.items() if n}
        self.rank = dict.fromkeys(counts, 0)
        self.capacity, self.opened = capacity, 0
        self.placings: list[Placing] = []
        self.gaps: list[tuple[int, int, int]] = []  # (room left, first sequence, number of sequences)

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.placings.append(Placing(length, self.rank[length], count, sequence, offset))
        self.rank[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.opened += count
        return self.opened - count

    def keep(self, room: int, sequence: int, count: int) -> None:
        if room and count:
            insort(self.gaps, (room, sequence, count))

    def match_long(self, longest_first: list[int]) -> None:
        for length in longest_first:
            while n := self.left[length]:
                partner = next((p for p in longest_first if p <= self.capacity - length and self.left[p] > (p == length)), None)
                count = n if partner is None else n // 2 if partner == length else min(n, self.left[partner])
                first, room = self.open(count), self.capacity - length
                self.put(length, count, first, 0)
                if partner is not None:
                    self.put(partner, count, first, length)
                    room -= partner
                self.keep(room, first, count)

    def fill_short(self, length: int) -> None:
        while n := self.left[length]:
            at = bisect_left(self.gaps, (length, 0, 0))
            if at == len(self.gaps):
                count = -(-n // (self.capacity // length))
                self.keep(self.capacity, self.open(count), count)
            room, first, count = self.gaps.pop(at)
            each = min(room // length, n)
            used = min(count, n // each)
            for k in range(each):
                self.put(length, used, first, self.capacity - room + k * length)
            self.keep(room - each * length, first, used)
            self.keep(room, first + used, count - used)


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> list[Placing]:
    """Places for ``counts[length]`` pieces of each length."""
    plan = _Plan(counts, capacity)
    lengths = sorted(plan.left, reverse=True)
    plan.match_long([length for length in lengths if 3 * length > capacity])
    for length in lengths:
        if 3 * length <= capacity:
            plan.fill_short(length)
    return plan.placings


def token_pieces(documents: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each document's ids, closed by an end id, cut into pieces of at most ``capacity``.

    Columns: id, ``piece`` (from 0), ``start`` (ids before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, with
    ``keep_ids``, the ``ids``. A null or empty text is one piece of the end id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    end = np.array([END_ID], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for doc_ids, texts in in_slices(batches):
            rows, source = [], []
            for k, text in enumerate(texts):
                ids = np.frombuffer(codec.encode(text) + end, np.uint32)
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity].astype("<u4", copy=False)
                    rows.append((piece, start, len(part), crc32(part)) + (part.astype(np.int32),) * keep_ids)
                    source.append(k)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(source)), *columns], names=[id_col, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    return documents.select(id_col, text_col).mapInArrow(cut, schema)


def numbered(pieces: DataFrame, id_col: str) -> DataFrame:
    """``pieces`` with ``rank``, numbers from 0 without gaps within each length.

    A length may hold most pieces, so its pieces are numbered in groups and the
    groups' sizes are summed up.
    """
    groups = max(LEAST_GROUPS, pieces.count() // GROUP_ROWS)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("length", "_group").count().select("length", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_group").orderBy(id_col, "piece", "ids_crc32")
    return dealt.withColumn("_row", F.row_number().over(inside)).join(before, ["length", "_group"]).withColumn("rank", F.col("_before") + F.col("_row") - 1).drop("_group", "_row", "_before")


def pack(pieces: DataFrame, *, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` of their place.

    ``pieces`` must be stored or cheap to compute, since it is read three times.
    Sequences have no gaps before their end. Repeated pieces get a place each.
    """
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    placings = np.array(sorted(plan_packing(counts, capacity)) or np.zeros((0, 5)), np.int64)
    plan = pieces.sparkSession.sparkContext.broadcast(placings)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks, _, sequences, offsets = plan.value.T
        key = lambda a, b: (np.asarray(a, np.int64) << 48) + np.asarray(b, np.int64)
        at = np.searchsorted(key(lengths, ranks), key(length, rank), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    found = numbered(pieces, id_col).withColumn("_place", place("length", "rank"))
    return found.select(*pieces.columns, "_place.*")


def packed_documents(documents: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's pieces and their places in as few sequences as found.

    Columns as :func:`token_pieces` plus ``sequence_id`` and ``offset``. Null
    ids stay null; repeated documents are packed once each; other columns are
    ignored; no documents give no rows.
    """
    return pack(stored(token_pieces(documents, vocabulary, capacity=capacity, id_col=id_col, text_col=text_col, keep_ids=keep_ids), "pieces"), capacity=capacity, id_col=id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, from pieces packed with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def document_sequences(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Places of every document's pieces in sequences of :data:`CAPACITY` ids."""
    with open(vocabulary_path or tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packed_documents(table(spark, folder, "documents"), file.read())
