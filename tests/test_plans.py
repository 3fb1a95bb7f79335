"""Physical plans: no Python in batch queries, pruned scans, split hot keys."""

import pytest

from tests.conftest import tables
from tideline.plans import batch

BATCH_QUERIES = [
    "ingest_ad_clicks", "ad_click_quarantine", "ad_clicks_by_province", "ad_click_count_lines", "ad_clicks_time_bounded",
    "ingest_behavior", "behavior_quarantine", "page_view_lines", "pv_total", "pv_total_salted", "pv_running",
    "pv_running_per_user", "pv_per_user", "first_visits", "uv_daily", "pv_uv_daily_report", "uv_daily_approx", "ingest_sensor_keep",
    "ingest_sensor_drop", "sensor_line_quarantine", "sensor_file_peak", "sensor_peak_running", "sensor_peak",
    "sensor_latest", "sensor_json", "sensor_text_lines", "sensor_topic_messages", "sensor_hash_entries",
    "sensor_store_upsert", "tokens", "word_count", "word_count_running", "first_seen_words", "union_lines",
    "tagged_merge", "topic_values", "topic_word_count", "union_word_count",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_plans_stay_in_the_jvm(spark, name):
    plan = plan_text(getattr(batch, name)(spark, tables("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert python_node not in plan


def test_page_view_total_reads_one_column(spark):
    plan = plan_text(batch.pv_total(spark, tables("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan


def test_topic_filter_reaches_the_scan(spark):
    plan = plan_text(batch.topic_values(spark, tables("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "lines-first" in pushed and "IsNotNull(value)" in pushed


def test_running_count_windows_are_partitioned_by_bucket(spark):
    plan = plan_text(batch.word_count_running(spark, tables("sf0.001")))
    assert "hashpartitioning(word#" in plan and "_bucket" in plan
    pv_plan = plan_text(batch.pv_running(spark, tables("sf0.001")))
    # The only unpartitioned window runs over the per-bucket counts, which are broadcast back.
    assert "BroadcastHashJoin" in pv_plan or "BroadcastExchange" in pv_plan
