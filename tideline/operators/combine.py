"""Merging text line streams: union, tagged merge and fan-out.

Every function works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST, SECOND = "first", "second"
TAG_SEPARATOR = "----"


def union_lines(first: DataFrame, second: DataFrame) -> DataFrame:
    """All lines of both inputs, duplicates kept: ``value``."""
    return first.select("value").unionByName(second.select("value"))


def tagged(lines: DataFrame, side: str) -> DataFrame:
    """Lines with their side: ``side, value``."""
    return lines.select(F.lit(side).alias("side"), "value")


def tag_value(side_col: str = "side", value_col: str = "value") -> F.Column:
    """``value----<side>``."""
    return F.concat(F.col(value_col), F.lit(TAG_SEPARATOR), F.col(side_col))


def tagged_merge(first: DataFrame, second: DataFrame) -> DataFrame:
    """Lines of both inputs, each suffixed with the input it came from: ``value``."""
    both = tagged(first, FIRST).unionByName(tagged(second, SECOND))
    return both.select(tag_value().alias("value"))


def fan_out_rows(sided: DataFrame) -> DataFrame:
    """Every output row of the fan-out for ``side, value`` input: ``output, value``.

    Each line yields one ``merged`` row (tagged value) and one row for its own
    side (value unchanged).
    """
    merged = sided.select(F.lit("merged").alias("output"), tag_value().alias("value"))
    unchanged = sided.select(F.col("side").alias("output"), "value")
    return merged.unionByName(unchanged)
