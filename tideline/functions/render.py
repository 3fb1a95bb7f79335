"""Rendering records as JSON and as text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def reading_json(id_: Column, ts: Column, vc: Column) -> Column:
    """``{"id":"<id>","ts":<ts>,"vc":<vc>}``: keys in that order, no spaces, nulls kept."""
    return F.to_json(
        F.struct(id_.alias("id"), ts.alias("ts"), vc.alias("vc")),
        {"ignoreNullFields": "false"},
    )


def reading_text(id_: Column, ts: Column, vc: Column) -> Column:
    """``id ts vc`` separated by single spaces; a null is written as ``null``."""
    as_text = [F.coalesce(c.cast("string"), F.lit("null")) for c in (id_, ts, vc)]
    return F.concat_ws(" ", *as_text)


def count_line(key: Column, sub_key: Column, n: Column) -> Column:
    """``(key:sub_key,n)``, the text form of a keyed count."""
    return F.concat(
        F.lit("("),
        F.coalesce(key.cast("string"), F.lit("null")),
        F.lit(":"),
        F.coalesce(sub_key, F.lit("null")),
        F.lit(","),
        n.cast("string"),
        F.lit(")"),
    )
