"""Raw text folders as line tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _without_return() -> Column:
    return F.regexp_replace("value", "\r\\z", "").alias("value")


def read_text_lines(spark: SparkSession, path: str, *, recursive: bool = True) -> DataFrame:
    """Every line of every file under ``path`` as ``(file, block, line_id, value)``.

    Lines end at ``\\n``; a ``\\r`` before it is dropped, and a lone ``\\r``
    stays inside the line.

    ``line_id`` increases with the position inside one file split, so
    ``(file, block, line_id)`` sorts lines in file order. It is not a dense
    line number; order-dependent operators take tables that carry their own
    ``seq``.
    """
    lines = (
        spark.read.option("recursiveFileLookup", str(recursive).lower())
        .option("lineSep", "\n")
        .text(path)
    )
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        _without_return(),
    )


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that arrive under ``path``, shaped like a line table: ``seq, file, value``.

    Lines end as in :func:`read_text_lines`. Raw files carry no arrival number,
    so ``seq`` is null; jobs that number lines or keep the first need a table.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.lit(None).cast("bigint").alias("seq"), F.col("_metadata.file_path").alias("file"), _without_return())
