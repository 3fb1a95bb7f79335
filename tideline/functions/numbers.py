"""Strict parsing of integers and trimming of fields.

A number is an optional sign followed by ASCII digits only, within the range
of the target type. Anything else, white space included, is malformed and
parses to null. ``try_cast`` alone would accept padded text, so the text is
matched first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then one or more ASCII digits, and nothing else.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# Characters U+0000 .. U+0020: what a JVM String.trim() removes.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def _parse(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_long(text: Column) -> Column:
    """64-bit integer from strict decimal text, else null."""
    return _parse(text, "bigint")


def parse_int(text: Column) -> Column:
    """32-bit integer from strict decimal text, else null."""
    return _parse(text, "int")


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, ...)."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))
