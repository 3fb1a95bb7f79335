import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions import (
    count_line,
    day_of,
    parse_int,
    parse_long,
    reading_json,
    reading_text,
    split_fields,
    split_tokens,
    to_epoch_seconds,
    trim_control,
)


def java_split(value: str, sep: str) -> list[str]:
    """Brute force: split at every separator, drop trailing empties."""
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SPLIT_CASES = ["", ",,,", ",a", "a,,b,,", "a,b", "a", " , ", "a,,", ",", "x,y,z,", "é,中,😫"]


def test_split_fields_matches_brute_force(spark):
    df = spark.createDataFrame([(v,) for v in SPLIT_CASES], "value STRING")
    got = {r["value"]: list(r["f"]) for r in df.select("value", split_fields(F.col("value")).alias("f")).collect()}
    assert got == {v: java_split(v, ",") for v in SPLIT_CASES}


@pytest.mark.parametrize("sep", ["|", ".", "\t", "::"])
def test_split_fields_other_separators(spark, sep):
    values = ["a{0}b", "{0}{0}", "a{0}{0}b{0}", ""]
    values = [v.format(sep) for v in values]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = {r["value"]: list(r["f"]) for r in df.select("value", split_fields(F.col("value"), sep).alias("f")).collect()}
    assert got == {v: java_split(v, sep) for v in values}


def test_split_tokens_only_spaces(spark):
    values = ["red blue red", "Red  blue ", "", "green,", "   ", "a\tb\u00a0c", " lead"]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = {r["value"]: list(r["t"]) for r in df.select("value", split_tokens("value").alias("t")).collect()}
    assert got == {v: java_split(v, " ") for v in values}
    assert got["   "] == [] and got[""] == [""]


def test_parse_numbers_strictly(spark):
    cases = {
        "7": 7, "007": 7, "+5": 5, "-0": 0, "-12": -12, " 7": None, "7 ": None, "1.0": None, "12.0": None,
        "": None, "null": None, "u123": None, "-": None, "1e3": None, "٣": None, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "-9223372036854775808": -9223372036854775808, "7\n": None, "0x10": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r["t"]: r["v"] for r in df.select("t", parse_long(F.col("t")).alias("v")).collect()}
    assert got == cases
    ints = {r["t"]: r["v"] for r in df.select("t", parse_int(F.col("t")).alias("v")).collect()}
    assert ints["9223372036854775807"] is None and ints["-12"] == -12 and ints["007"] == 7


def test_parse_int_range(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("-2147483648",)], "t STRING")
    got = [r[0] for r in df.select(parse_int(F.col("t"))).collect()]
    assert got == [2147483647, None, -2147483648]


def test_trim_control_removes_tabs_and_spaces_only(spark):
    df = spark.createDataFrame([(" \t a b \t\r\n",), ("\u00a0x\u00a0",), ("",)], "t STRING")
    got = [r[0] for r in df.select(trim_control(F.col("t"))).collect()]
    assert got == ["a b", "\u00a0x\u00a0", ""]


def test_day_of_utc_and_other_zones(spark):
    secs = [0, 1704067199, 1704067200, 1704153599, 253402300799]
    df = spark.createDataFrame([(s,) for s in secs], "s BIGINT")
    got = [r[0] for r in df.select(day_of(F.col("s"))).collect()]
    want = [dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y-%m-%d") for s in secs]
    assert got == want
    tokyo = [r[0] for r in df.select(day_of(F.col("s"), "Asia/Tokyo")).collect()]
    assert tokyo[1] == "2024-01-01" and tokyo[0] == "1970-01-01"
    ny = [r[0] for r in df.select(day_of(F.col("s"), "America/New_York")).collect()]
    assert ny[2] == "2023-12-31"


def test_day_of_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(1704067200,)], "s BIGINT")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(day_of(F.col("s"))).first()[0] == "2024-01-01"
        assert df.select(day_of(F.col("s"), "Asia/Tokyo")).first()[0] == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_epoch_units(spark):
    df = spark.createDataFrame([(1704067200123,)], "ms BIGINT")
    assert df.select(to_epoch_seconds(F.col("ms"), "milliseconds")).first()[0] == 1704067200
    with pytest.raises(ValueError):
        to_epoch_seconds(F.col("ms"), "hours")


def test_render_reading(spark):
    df = spark.createDataFrame([("a", 170, 3), ('q"\\x\u0001 ', 5, None)], "id STRING, ts BIGINT, vc INT")
    got = [tuple(r) for r in df.select(reading_json(F.col("id"), F.col("ts"), F.col("vc")),
                                        reading_text(F.col("id"), F.col("ts"), F.col("vc"))).collect()]
    assert got[0] == ('{"id":"a","ts":170,"vc":3}', "a 170 3")
    assert got[1] == ('{"id":"q\\"\\\\x\\u0001 ","ts":5,"vc":null}', 'q"\\x\u0001  5 null')


def test_count_line(spark):
    df = spark.createDataFrame([(7, "north", 3), (8, "", 1)], "a BIGINT, p STRING, n BIGINT")
    got = [r[0] for r in df.select(count_line(F.col("a"), F.col("p"), F.col("n"))).collect()]
    assert got == ["(7:north,3)", "(8:,1)"]
