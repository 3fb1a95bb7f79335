"""Helpers that several corpus operators share."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import new_work_dir

#: Characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run to their end in here leave no shuffle files.

    Otherwise the files of every step stay on disk until the JVM happens to
    collect its plan, so a job of many steps would need room for all of them.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


#: For each open :func:`steps_removed`, outermost first, the folders that it removes.
_open_blocks: ContextVar[tuple[list[str], ...]] = ContextVar("open_blocks", default=())


@contextmanager
def steps_removed(spark: SparkSession) -> Iterator[None]:
    """What is :func:`stored` in here is removed at the end, so that a long job needs room for few steps at a time."""
    made: list[str] = []
    before = _open_blocks.set((*_open_blocks.get(), made))
    try:
        yield
    finally:
        _open_blocks.reset(before)
        path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
        for folder in map(path, made):
            folder.getFileSystem(conf).delete(folder, True)


def stored(df: DataFrame, name: str, outlives: int = 0) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later passes read the files instead of computing the rows again, and a
    lost executor costs no more than the tasks it was running. What the rows
    were shuffled through is removed once they are written. The files stay when
    the innermost ``outlives`` blocks of :func:`steps_removed` end.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    blocks = _open_blocks.get()
    if len(blocks) > outlives:
        blocks[-1 - outlives].append(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_residue(doc_id: Column, modulus: int) -> Column:
    """``crc32`` of the id's decimal text modulo ``modulus``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z lower-cased; none for a null text.

    ``bytes.lower`` and ``bytes.split`` treat ASCII only, which is exactly
    the alphabet and the gaps of :data:`WORD_GAP`.
    """
    return text.encode().lower().split() if text else []


def arrow_slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batches again, cut to about ``size`` bytes of the last column at a time.

    Work on a slice needs memory for its words, so it must not depend on how
    many long texts Spark puts into one batch. A longer text is a slice alone.
    """
    for batch in batches:
        ends = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy(zero_copy_only=False).cumsum(dtype="int64") // size
        start = 0
        while start < len(ends):
            stop = max(start + 1, int(ends.searchsorted(ends[start], side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def in_slices(batches: Iterator[pa.RecordBatch], size: int = 1 << 21) -> Iterator[tuple[pa.Array, list[str]]]:
    """(ids, texts) of (id, text) batches, sliced by :func:`arrow_slices`. A null text comes as ""."""
    for batch in arrow_slices(batches, size):
        ids, texts = batch.columns
        yield ids, [text or "" for text in texts.to_pylist()]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
