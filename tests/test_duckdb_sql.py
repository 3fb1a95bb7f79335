"""Batch queries against their DuckDB statements over the stored tables."""

import os

import duckdb
import pytest

from tests.conftest import tables
from tideline.plans import batch, streams
from tideline.plans import duckdb_sql as sql
from tideline.sources.tables import read_table

TABLES = ["behavior_lines", "ad_click_lines", "sensor_lines", "sensor_readings", "sensor_store", "sensor_store_large", "text_lines", "messages"]

PAIRS = {
    "ingest_ad_clicks": sql.INGEST_AD_CLICKS,
    "ad_click_quarantine": sql.AD_CLICK_QUARANTINE,
    "ad_clicks_by_province": sql.AD_CLICKS_BY_PROVINCE,
    "ad_click_count_lines": sql.AD_CLICK_COUNT_LINES,
    "ad_clicks_time_bounded": sql.AD_CLICKS_TIME_BOUNDED,
    "ingest_behavior": sql.INGEST_BEHAVIOR,
    "behavior_quarantine": sql.BEHAVIOR_QUARANTINE,
    "page_view_lines": sql.PAGE_VIEW_LINES,
    "pv_total": sql.PV_TOTAL,
    "pv_total_salted": sql.PV_TOTAL,
    "pv_running": sql.PV_RUNNING,
    "pv_per_user": sql.PV_PER_USER,
    "pv_running_per_user": sql.PV_RUNNING_PER_USER,
    "first_visits": sql.FIRST_VISITS,
    "uv_daily": sql.UV_DAILY,
    "pv_uv_daily_report": sql.PV_UV_DAILY_REPORT,
    "user_visits": sql.USER_VISITS,
    "hot_items": sql.HOT_ITEMS,
    "ad_purchase_report": sql.AD_PURCHASE_REPORT,
    "ad_clicks_late_lines": sql.AD_CLICKS_IN_TIME,
    "ingest_sensor_keep": sql.INGEST_SENSOR_KEEP,
    "ingest_sensor_drop": sql.INGEST_SENSOR_DROP,
    "sensor_line_quarantine": sql.SENSOR_LINE_QUARANTINE,
    "sensor_file_peak": sql.SENSOR_FILE_PEAK,
    "sensor_peak_running": sql.SENSOR_PEAK_RUNNING,
    "sensor_peak": sql.SENSOR_PEAK,
    "sensor_latest": sql.SENSOR_LATEST,
    "sensor_json": sql.SENSOR_JSON,
    "sensor_text_lines": sql.SENSOR_TEXT_LINES,
    "sensor_topic_messages": sql.SENSOR_TOPIC_MESSAGES,
    "sensor_hash_entries": sql.SENSOR_HASH_ENTRIES,
    "sensor_store_upsert": sql.SENSOR_STORE_UPSERT,
    "tokens": sql.TOKENS,
    "word_count": sql.WORD_COUNT,
    "word_count_running": sql.WORD_COUNT_RUNNING,
    "first_seen_words": sql.FIRST_SEEN_WORDS,
    "union_lines": sql.UNION_LINES,
    "tagged_merge": sql.TAGGED_MERGE,
    "topic_values": sql.TOPIC_VALUES,
    "topic_word_count": sql.TOPIC_WORD_COUNT,
    "union_word_count": sql.UNION_WORD_COUNT,
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canonical(values):
    out = []
    for row in values:
        cells = []
        for v in row:
            if isinstance(v, (bytearray, memoryview)):
                v = bytes(v)
            cells.append(repr(v))
        out.append(tuple(cells))
    return sorted(out)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables(request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_duckdb_sql(spark, folder, name):
    df = getattr(batch, name)(spark, folder)
    got = canonical(tuple(r) for r in df.collect())
    con = duck(folder)
    result = con.execute(PAIRS[name])
    assert [d[0] for d in result.description] == df.columns
    want = canonical(result.fetchall())
    assert got == want


def test_approximate_uv_is_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = dict(tuple(r) for r in batch.uv_daily(spark, folder).collect())
    approx = dict(tuple(r) for r in batch.uv_daily_approx(spark, folder).collect())
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def folder_of(scratch, path):
    """A stream reads folders; a stored table is one file."""
    arrivals = os.path.join(scratch, os.path.basename(path))
    os.makedirs(arrivals)
    os.symlink(path, os.path.join(arrivals, "0.parquet"))
    return arrivals


def test_live_merge_of_messages_matches_duckdb_sql(spark, scratch, folder):
    store = read_table(spark, folder, "sensor_store_large")
    df = streams.stream_sensor_topic_to_store(spark, folder_of(scratch, f"{folder}/messages.parquet"), store, os.path.join(scratch, "work"))
    assert canonical(df.collect()) == canonical(duck(folder).execute(sql.SENSOR_TOPIC_TO_STORE).fetchall())


def test_log_intake_matches_duckdb_sql(spark, scratch, folder):
    logs = [folder_of(scratch, f"{folder}/{log}_lines.parquet") for log in ("behavior", "ad_click")]
    df = streams.stream_log_intake(spark, *logs, os.path.join(scratch, "work"))
    assert canonical(df.collect()) == canonical(duck(folder).execute(sql.LOG_INTAKE).fetchall())
