"""Property checks of the line functions against plain-Python definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import lines_df
from tideline.functions import parse_long, split_fields, split_tokens, trim_control
from tideline.operators import clickstream

# Short made-up lines drawn from separators, digits, signs, letters, spaces and a few non-ASCII characters.
ALPHABET = st.sampled_from(list(",, 0123456789+-pPvVx\t é中") + ["L"])
LINES = st.lists(st.text(ALPHABET, max_size=14), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def py_split(value, sep):
    if value == "":
        return [""]
    parts = value.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_long(text):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(c in "0123456789" for c in body):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


@SETTINGS
@given(LINES)
def test_fields_tokens_and_numbers(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = df.select(
        "value",
        split_fields(F.col("value")).alias("f"),
        split_tokens("value").alias("t"),
        parse_long(F.col("value")).alias("n"),
        trim_control(F.col("value")).alias("trimmed"),
    ).collect()
    for r in got:
        v = r["value"]
        assert list(r["f"]) == py_split(v, ",")
        assert list(r["t"]) == py_split(v, " ")
        assert r["n"] == py_long(v)
        assert r["trimmed"] == v.strip("".join(chr(c) for c in range(0x21)))


# Made-up behaviour lines built field by field so that page views are common.
FIELDS = st.sampled_from(["", "pv", "PV", "pV", " pv", "pv ", "1", "007", "x", "buy", "\n"])
FIELD_LINES = st.lists(st.lists(FIELDS, max_size=7).map(",".join), min_size=1, max_size=40)


@SETTINGS
@given(FIELD_LINES)
def test_page_view_lines_follow_the_field_rule(spark, values):
    lines = lines_df(spark, values)
    got = sorted(r["seq"] for r in clickstream.page_view_lines(lines).collect())
    want = [i + 1 for i, v in enumerate(values) if len(f := py_split(v, ",")) >= 5 and f[3].lower() == "pv"]
    assert got == want
