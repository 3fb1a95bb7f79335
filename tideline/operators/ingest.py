"""Typing raw log lines, with a quarantine for the lines that fail.

Each log has a classifier that parses every line once and attaches a
``reason`` (null when the line is valid). Ingestion keeps the valid rows and
the quarantine keeps the others, so together they account for every input
line exactly once. All work is column expressions inside one projection: no
shuffle, and whole-stage code generation covers it.

``on_malformed`` chooses what ingestion does with invalid lines: ``"drop"``
(default) leaves them out, ``"keep"`` keeps them with null typed columns and
``"fail"`` stops the job at the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tideline.functions.fields import field, split_fields
from tideline.functions.numbers import parse_int, parse_long, trim_control

ON_MALFORMED = ("drop", "keep", "fail")

BEHAVIOR_COLUMNS = ["seq", "user_id", "item_id", "category_id", "behavior", "ts"]
AD_CLICK_COLUMNS = ["seq", "user_id", "ad_id", "province", "city", "ts"]
READING_COLUMNS = ["seq", "id", "ts", "vc"]
QUARANTINE_COLUMNS = ["seq", "file", "value", "reason"]


def rows_where(parsed: DataFrame, keep: Column, columns: list[str]) -> DataFrame:
    """``columns`` of the rows of ``parsed`` for which ``keep`` holds.

    Equivalent to ``parsed.where(keep).select(*columns)``, but written as a
    generator over a zero- or one-element array. Catalyst pushes a plain
    filter below the projection that parses each line and copies the whole
    parse into the predicate: every line is then parsed twice, and the
    generated code grows past the size at which whole-stage code generation
    gives up, which made ingestion about ten times slower. A generator is
    not a filter, so the parse stays in one projection and runs once.
    """
    row = F.struct(*columns)
    none = F.array().cast(ArrayType(parsed.select(row.alias("r")).schema["r"].dataType))
    return parsed.select(F.inline(F.when(keep, F.array(row)).otherwise(none)))


def _finish(classified: DataFrame, columns: list[str], on_malformed: str, what: str) -> DataFrame:
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}")
    if on_malformed == "drop":
        return rows_where(classified, F.col("reason").isNull(), columns)
    if on_malformed == "keep":
        return classified.select(*columns)
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit(f"malformed {what} line, seq "), F.col("seq").cast("string"),
                               F.lit(": "), F.col("reason"))),
    )
    return rows_where(classified, check.isNull(), columns)


# --- user behaviour: user_id,item_id,category_id,behavior,ts ---------------------------


def classify_behavior(lines: DataFrame) -> DataFrame:
    """Behaviour lines with typed columns and a rejection ``reason``.

    Valid: at least five fields; fields 1, 2 and 5 are 64-bit numbers and
    field 3 a 32-bit number. Extra fields are ignored. ``reason`` is
    ``'fields'`` for fewer than five fields, ``'number'`` for a bad number.
    """
    f = split_fields(F.col("value"))
    parsed = lines.select(
        "seq",
        "file",
        "value",
        F.size(f).alias("n_fields"),
        parse_long(field(f, 1)).alias("user_id"),
        parse_long(field(f, 2)).alias("item_id"),
        parse_int(field(f, 3)).alias("category_id"),
        field(f, 4).alias("behavior"),
        parse_long(field(f, 5)).alias("ts"),
    )
    numbers_ok = (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("ts").isNotNull()
    )
    reason = F.when(F.col("n_fields") < 5, F.lit("fields")).when(~numbers_ok, F.lit("number"))
    return parsed.withColumn("reason", reason)


def ingest_behavior(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed behaviour rows: every behaviour, not only page views."""
    return _finish(classify_behavior(lines), BEHAVIOR_COLUMNS, on_malformed, "behaviour")


def behavior_quarantine(lines: DataFrame) -> DataFrame:
    """Behaviour lines that ingestion rejects, with the reason."""
    return rows_where(classify_behavior(lines), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


# --- ad clicks: user_id,ad_id,province,city,ts ------------------------------------------


def classify_ad_clicks(lines: DataFrame) -> DataFrame:
    """Ad-click lines with typed columns and a rejection ``reason``.

    Counted: exactly five fields and field 2 (the ad id) a 64-bit number.
    Junk in the user or time field does not reject the line; those columns are
    then null. ``reason`` is ``'fields'`` or ``'ad_id'``.
    """
    f = split_fields(F.col("value"))
    parsed = lines.select(
        "seq",
        "file",
        "value",
        F.size(f).alias("n_fields"),
        parse_long(field(f, 1)).alias("user_id"),
        parse_long(field(f, 2)).alias("ad_id"),
        field(f, 3).alias("province"),
        field(f, 4).alias("city"),
        parse_long(field(f, 5)).alias("ts"),
    )
    reason = F.when(F.col("n_fields") != 5, F.lit("fields")).when(F.col("ad_id").isNull(), F.lit("ad_id"))
    return parsed.withColumn("reason", reason)


def ingest_ad_clicks(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed ad clicks; province and city exactly as written."""
    return _finish(classify_ad_clicks(lines), AD_CLICK_COLUMNS, on_malformed, "ad click")


def ad_click_quarantine(lines: DataFrame) -> DataFrame:
    """Ad-click lines that ingestion rejects, with the reason."""
    return rows_where(classify_ad_clicks(lines), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


# --- sensor log: id, ts, vc --------------------------------------------------------------


def _strip_long_suffix(text: Column) -> Column:
    """Drop one trailing upper-case ``L`` (a Java long literal suffix)."""
    return F.regexp_replace(text, "L\\z", "")


def classify_sensor_lines(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Sensor lines with typed columns and a rejection ``reason``.

    Readable: exactly three fields, ``ts`` (trimmed, one trailing ``L``
    removed) a 64-bit number and ``vc`` (trimmed) a 32-bit number. A line with
    the wrong field count has null ``id``, ``ts`` and ``vc``. ``reason`` is
    ``'fields'``, ``'ts'`` or ``'vc'``, in that order of precedence.
    """
    f = split_fields(F.col("value"), sep)
    three = F.size(f) == 3
    parsed = lines.select(
        "seq",
        "file",
        "value",
        three.alias("three_fields"),
        F.when(three, trim_control(field(f, 1))).alias("id"),
        F.when(three, parse_long(_strip_long_suffix(trim_control(field(f, 2))))).alias("ts"),
        F.when(three, parse_int(trim_control(field(f, 3)))).alias("vc"),
    )
    reason = (
        F.when(~F.col("three_fields"), F.lit("fields"))
        .when(F.col("ts").isNull(), F.lit("ts"))
        .when(F.col("vc").isNull(), F.lit("vc"))
    )
    return parsed.withColumn("reason", reason)


def ingest_sensor_keep(lines: DataFrame, sep: str = ",") -> DataFrame:
    """One reading per line; a line with the wrong field count gives nulls."""
    return classify_sensor_lines(lines, sep).select(*READING_COLUMNS)


def ingest_sensor_drop(lines: DataFrame, sep: str = ",", on_malformed: str = "drop") -> DataFrame:
    """Readings of the readable lines only."""
    return _finish(classify_sensor_lines(lines, sep), READING_COLUMNS, on_malformed, "sensor")


def sensor_line_quarantine(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Sensor lines that cannot be read, with the reason."""
    return rows_where(classify_sensor_lines(lines, sep), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)
