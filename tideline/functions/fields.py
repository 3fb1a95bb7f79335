"""Splitting delimited lines into fields and tokens.

Log lines are split the way ``String.split`` does it on the JVM: at every
separator, with trailing empty pieces removed. An empty line therefore has one
empty field, and a non-empty line made only of separators has none. Interior
and leading empty pieces are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    """A Java regular expression matching ``sep`` literally."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _split_pattern(sep: str) -> str:
    """Pattern for ``split`` matching ``sep`` literally.

    A single plain character, or a backslash and one punctuation character,
    takes the JVM's split fast path; anything longer is quoted and compiled
    on every call, which is far slower.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return _quoted(sep)


def _strip_trailing(value: Column, sep: str) -> Column:
    if sep == " ":
        return F.rtrim(value)  # rtrim removes U+0020 only
    # Most lines do not end with a separator; skip the regular expression for them.
    return F.when(value.endswith(sep), F.regexp_replace(value, "(?:" + _quoted(sep) + ")+\\z", "")).otherwise(value)


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """``array<string>`` of the fields of ``value`` split at every ``sep``.

    Trailing empty fields are dropped; ``''`` gives ``['']``; a non-empty value
    of separators only gives ``[]``; null gives null.
    """
    value = F.col(value) if isinstance(value, str) else value
    stripped = _strip_trailing(value, sep)
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, _split_pattern(sep), -1))
    )


def split_tokens(value: Column | str) -> Column:
    """Word tokens of a text line: :func:`split_fields` at U+0020 only.

    Tabs and non-breaking spaces stay inside tokens; no case folding,
    trimming or Unicode normalisation happens.
    """
    return split_fields(value, " ")


def field(fields: Column, n: int) -> Column:
    """The ``n``-th field, 1-based; null when the line has fewer fields."""
    return F.get(fields, n - 1)
