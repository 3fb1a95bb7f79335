"""Fill-in-the-middle training texts.

A text is cut at two places into prefix, middle and suffix, which are written
in another order between markers, so that a model learns to fill gaps. The
places are ranks among the text's units (code points by default, or whatever a
pattern matches). A skip list over the units finds them: every link of a lane
carries how many units and how many code points it passes, so adding up widths
on the way down leads from a rank to its code point without looking at the
units in between.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import in_slices, table

PLAIN, PSM, SPM = "plain", "psm", "spm"


class Markers(NamedTuple):
    """What stands before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class Shares(NamedTuple):
    """Percentages of texts that stay plain, and of the others that put the suffix first."""

    plain: int = 10
    suffix_first: int = 20


class UnitList:
    """An indexable skip list over the units of a text.

    The links of lane 0 pass one unit each, those of every further lane up to
    ``FAN`` links of the lane below.
    """

    FAN = 64

    def __init__(self, widths: np.ndarray):
        """``widths``: the number of code points in each unit."""
        lane = (np.ones(len(widths), np.int64), widths.astype(np.int64))
        self.lanes = [lane]
        while len(lane[0]) > self.FAN:
            starts = np.arange(0, len(lane[0]), self.FAN)
            lane = tuple(np.add.reduceat(passed, starts) for passed in lane)
            self.lanes.append(lane)

    def code_points_before(self, rank: int) -> int:
        """The number of code points in the first ``rank`` units."""
        link = units = points = 0
        for passed_units, passed_points in reversed(self.lanes):
            while link < len(passed_units) and units + passed_units[link] <= rank:
                units += int(passed_units[link])
                points += int(passed_points[link])
                link += 1
            link *= self.FAN
        return points


def unit_widths(text: str, unit: re.Pattern | None) -> np.ndarray:
    """Code points per unit: one each without a pattern. What the pattern leaves out belongs to the unit before it."""
    if unit is None:
        return np.ones(len(text), np.int64)
    starts = [found.start() for found in unit.finditer(text)]
    return np.diff([0, *starts[1:], len(text)]) if text else np.zeros(0, np.int64)


def _draws(doc_id, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on the id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def infilled(text: str, draws: list[int], markers: Markers, shares: Shares, unit: re.Pattern | None) -> tuple:
    """(units, form, code points in the prefix, code points in the middle, output) of one text."""
    widths = unit_widths(text, unit)
    n = len(widths)
    if not text or any(marker in text for marker in markers) or draws[2] % 100 >= 100 - shares.plain:
        return n, PLAIN, None, None, text
    units = UnitList(widths)
    start, stop = map(units.code_points_before, sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    prefix, middle, suffix = markers.prefix + text[:start], markers.middle + text[start:stop], markers.suffix + text[stop:]
    if draws[3] % 100 < shares.suffix_first:
        return n, SPM, start, stop - start, suffix + prefix + middle
    return n, PSM, start, stop - start, prefix + suffix + middle


def infill_documents(
    documents: DataFrame, *, seed: int = 1, markers: Markers = Markers(), shares: Shares = Shares(), unit: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``n`` (its units), ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.

    The cuts depend on the id and ``seed`` alone. A null text counts as empty;
    empty texts and texts that hold a marker stay plain. Rows with a null id
    are all cut by the same draws. Repeated rows keep one row each, and other
    columns are ignored. ``unit`` is a regular expression of the units to cut
    between, code points by default.
    """
    overlapping = any(b.startswith(a[i:]) for a, b in product(markers, repeat=2) for i in range(1, len(a)))
    if overlapping or any(a in b for a, b in permutations(markers, 2)) or not all(markers):
        raise ValueError(f"the parts could not be told apart between {markers}")
    pattern = re.compile(unit) if unit else None
    schema = f"`{id_col}` {documents.schema[id_col].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
    names = [id_col, "n", "form", "prefix_chars", "middle_chars", "output"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in in_slices(batches):
            rows = [infilled(text, _draws(doc_id, seed), markers, shares, pattern) for doc_id, text in zip(ids.to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))], names=names)

    return documents.select(id_col, text_col).mapInArrow(cut, schema)


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an ``output`` of :func:`infill_documents` was made from."""
    parts = F.split(output, "|".join(re.escape(marker) for marker in markers))
    part = lambda n: F.get(parts, F.lit(n))
    return F.when(form == PLAIN, output).when(form == PSM, F.concat(part(1), part(3), part(2))).otherwise(F.concat(part(2), part(3), part(1)))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document is cut, with digests of its output and of the text rebuilt from it."""
    cut = infill_documents(table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"), digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
