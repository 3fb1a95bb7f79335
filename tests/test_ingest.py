import pytest
from pyspark.errors import PySparkException

from tests.conftest import lines_df, rows
from tideline.operators import adclicks, clickstream, ingest

# Small logs made up for these tests; each line exercises one parsing rule.
BEHAVIOR = [
    "1,10,100,pv,1704067200",  # first second of 2024-01-01
    "1,11,100,PV,1704153599",  # upper case, last second of that day
    "1,12,100,pv,1704153600",  # the next day
    "2,10,100,pv,1704067300,extra",  # six fields: kept
    "3,10,100,buy,1704067400",  # not a page view
    "4,10,100,pv,",  # four fields once the trailing empty one goes
    "5,10,100, pv,1704067500",  # not trimmed, so not a page view
]

AD_CLICKS = [
    "1,7,north,a,1704067200",
    "1,7,north,a,1704067200",  # a repeat: counted again
    "2,007,north,b,1704067100",  # leading zeros: ad 7
    "x,7,south,c,y",  # junk outside the ad id still counts
    "3,8,north,a,1704067202,",  # trailing comma: still five fields
    "3,8,north,a,1704067203,z",  # six fields: rejected
    "3,bad,north,a,1704067204",  # non-numeric ad id: rejected
]

SENSOR = ["s1, 1000L, 5", "s1,2000,7", "s1 3000 9", "\tS2 ,12LL,3", "s3,1l,4", "s4,5, x", "", "s5,+9L,-1"]


def test_behavior_ingest_and_quarantine_partition_the_input(spark):
    lines = lines_df(spark, BEHAVIOR + ["user_id,item_id,category_id,behavior,timestamp", "", "1,2,3"])
    typed = rows(ingest.ingest_behavior(lines))
    assert [r[0] for r in typed] == [1, 2, 3, 4, 5, 7]
    assert typed[3] == (4, 2, 10, 100, "pv", 1704067300)
    assert typed[5] == (7, 5, 10, 100, " pv", 1704067500)
    rejected = rows(ingest.behavior_quarantine(lines))
    assert [(r[0], r[3]) for r in rejected] == [(6, "fields"), (8, "number"), (9, "fields"), (10, "fields")]


def test_behavior_on_malformed(spark):
    lines = lines_df(spark, ["1,2,3,pv,4", "x,2,3,pv,4"])
    kept = rows(ingest.ingest_behavior(lines, on_malformed="keep"))
    assert kept == [(1, 1, 2, 3, "pv", 4), (2, None, 2, 3, "pv", 4)]
    with pytest.raises(PySparkException, match="malformed behaviour line, seq 2"):
        ingest.ingest_behavior(lines, on_malformed="fail").collect()
    with pytest.raises(ValueError):
        ingest.ingest_behavior(lines, on_malformed="ignore")


def test_page_view_counts(spark):
    lines = lines_df(spark, BEHAVIOR)
    assert [r[0] for r in rows(clickstream.page_view_lines(lines))] == [1, 2, 3, 4]
    assert clickstream.pv_total(lines).first()["pv"] == 4
    assert clickstream.pv_total_salted(lines).first()["pv"] == 4
    assert rows(clickstream.pv_running(lines, rows_per_bucket=1)) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert rows(clickstream.pv_per_user(lines)) == [(1, 3), (2, 1)]
    assert rows(clickstream.uv_daily(lines)) == [("2024-01-01", 2), ("2024-01-02", 1)]
    assert rows(clickstream.uv_daily(lines, unit="milliseconds")) == [("1970-01-20", 2)]
    assert rows(clickstream.pv_uv_daily_report(lines)) == [("2024-01-01", 3, 2), ("2024-01-02", 1, 1)]
    assert rows(clickstream.first_visits(lines)) == [
        (1, "2024-01-01", 1, 1704067200), (1, "2024-01-02", 3, 1704153600), (2, "2024-01-01", 4, 1704067300)
    ]


def test_page_view_pattern_agrees_with_field_rule(spark):
    # Made-up lines probing the edges of the page-view rule.
    values = ["a,b,c,pv,x", "a,b,c,pv,", "a,b,c,pv,,", "a,b,c,pv,,x", "a,b,c,Pv,1,2", ",,,pv,1", "a,b,pv,1",
              "a,b,c,d,pv,1", "a,b,c,pvx,1", "a,b,c,pv", "a,b,c,pV,\n", "a,b,c,pv,é", ""]
    lines = lines_df(spark, values)
    got = {r["value"] for r in clickstream.page_view_lines(lines).collect()}

    def by_fields(v):
        parts = v.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        return len(parts) >= 5 and parts[3].lower() == "pv"

    assert got == {v for v in values if by_fields(v)}


def test_empty_log_gives_zero_page_views(spark):
    lines = lines_df(spark, [])
    assert clickstream.pv_total(lines).collect()[0]["pv"] == 0
    assert clickstream.pv_total_salted(lines).collect()[0]["pv"] == 0
    assert clickstream.pv_running(lines).count() == 0


def test_ad_clicks(spark):
    lines = lines_df(spark, AD_CLICKS)
    assert rows(adclicks.ad_clicks_by_province(lines)) == [(7, "north", 3), (7, "south", 1), (8, "north", 1)]
    typed = rows(ingest.ingest_ad_clicks(lines))
    assert typed[3] == (4, None, 7, "south", "c", None)
    assert [(r[0], r[3]) for r in rows(ingest.ad_click_quarantine(lines))] == [(6, "fields"), (7, "ad_id")]
    lines_out = sorted(r[0] for r in adclicks.click_count_lines(adclicks.ad_clicks_by_province(lines)).collect())
    assert lines_out == ["(7:north,3)", "(7:south,1)", "(8:north,1)"]
    bounded = rows(adclicks.ad_clicks_by_province(lines, start=1704067100, end=1704067201))
    assert bounded == [(7, "north", 3)]


def test_sensor_lines(spark):
    lines = lines_df(spark, SENSOR)
    keep = rows(ingest.ingest_sensor_keep(lines))
    assert keep == [
        (1, "s1", 1000, 5), (2, "s1", 2000, 7), (3, None, None, None), (4, "S2", None, 3),
        (5, "s3", None, 4), (6, "s4", 5, None), (7, None, None, None), (8, "s5", 9, -1),
    ]
    assert rows(ingest.ingest_sensor_drop(lines)) == [(1, "s1", 1000, 5), (2, "s1", 2000, 7), (8, "s5", 9, -1)]
    reasons = [(r[0], r[3]) for r in rows(ingest.sensor_line_quarantine(lines))]
    assert reasons == [(3, "fields"), (4, "ts"), (5, "ts"), (6, "vc"), (7, "fields")]
    spaced = rows(ingest.ingest_sensor_drop(lines, sep=" "))
    assert spaced == [(3, "s1", 3000, 9)]
