"""Word tokens, word counts and first occurrences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.fields import split_tokens
from tideline.operators.running import ROWS_PER_BUCKET, running_count


def tokens(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``.

    Lines are split at U+0020 only, trailing empty pieces dropped; an empty
    line is one empty token, a line of only spaces has none, and a null line
    has none.
    """
    return lines.select(*keep, F.posexplode(split_tokens(F.col(value))).alias("pos", "word"))


def word_count(words: DataFrame) -> DataFrame:
    """``word, n`` over a token table; partial counts combine hot words map-side."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


PER_LINE = 1 << 31


def place() -> Column:
    """``seq`` and ``pos`` of a token as one decimal, in arrival order.

    Its least value per word is a hash aggregate with a fixed-width buffer, so
    the repeats of a word are combined before the one shuffle, without a sort.
    """
    per_line = F.lit(PER_LINE).cast("decimal(10,0)")
    return (F.col("seq").cast("decimal(19,0)") * per_line + F.col("pos")).cast("decimal(38,0)")


def place_columns(seq: str = "seq") -> list[Column]:
    """The arrival number, named ``seq``, and ``pos`` of a column ``place``."""
    pos = F.pmod("place", F.lit(PER_LINE).cast("decimal(10,0)"))
    return [F.expr(f"(place - pmod(place, {PER_LINE})) div {PER_LINE}").alias(seq), pos.cast("int").alias("pos")]


def first_seen_words(words: DataFrame) -> DataFrame:
    """Each distinct word with ``seq, pos`` of its first occurrence."""
    return words.groupBy("word").agg(F.min(place()).alias("place")).select("word", *place_columns())


def word_count_running(words: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each token in arrival order ``(seq, pos)``: how often its word occurred so far."""
    return running_count(words, ["word"], ["seq", "pos"], out="n", rows_per_bucket=rows_per_bucket).select(
        "seq", "pos", "word", "n"
    )
