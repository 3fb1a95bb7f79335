"""Relations that must hold between query results over the stored tables."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows, tables
from tideline.plans import batch


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.01")


def one(df):
    return df.first()[0]


def test_page_view_totals_agree(spark, folder):
    total = one(batch.pv_total(spark, folder))
    assert one(batch.pv_total_salted(spark, folder)) == total
    assert one(batch.pv_running(spark, folder).agg(F.max("pv"))) == total
    assert batch.page_view_lines(spark, folder).count() == total
    valid_views = batch.ingest_behavior(spark, folder).where(F.lower("behavior") == "pv").count()
    assert one(batch.pv_per_user(spark, folder).agg(F.sum("pv"))) == valid_views
    per_user_last = batch.pv_running_per_user(spark, folder).groupBy("user_id").agg(F.max("pv").alias("pv"))
    assert rows(per_user_last) == rows(batch.pv_per_user(spark, folder))


def test_daily_report_is_consistent(spark, folder):
    report = {r["day"]: (r["pv"], r["uv"]) for r in batch.pv_uv_daily_report(spark, folder).collect()}
    uv = dict(rows(batch.uv_daily(spark, folder)))
    assert {d: v[1] for d, v in report.items()} == uv
    assert all(pv >= u >= 1 for pv, u in report.values())
    firsts = batch.first_visits(spark, folder).groupBy("day").count()
    assert dict(rows(firsts)) == uv


def test_ingestion_and_quarantine_cover_every_line(spark, folder):
    for table, typed, rejected in [
        ("behavior_lines", batch.ingest_behavior, batch.behavior_quarantine),
        ("ad_click_lines", batch.ingest_ad_clicks, batch.ad_click_quarantine),
        ("sensor_lines", batch.ingest_sensor_drop, batch.sensor_line_quarantine),
    ]:
        all_seq = spark.read.parquet(f"{folder}/{table}.parquet").select("seq")
        kept = typed(spark, folder).select("seq")
        dropped = rejected(spark, folder).select("seq")
        assert kept.join(dropped, "seq").count() == 0
        assert rows(kept.unionByName(dropped)) == rows(all_seq)


def test_running_values_end_at_the_totals(spark, folder):
    last = batch.word_count_running(spark, folder).groupBy("word").agg(F.max("n").alias("n"))
    assert rows(last) == rows(batch.word_count(spark, folder))
    assert one(batch.word_count(spark, folder).agg(F.sum("n"))) == batch.tokens(spark, folder).count()
    running = batch.sensor_peak_running(spark, folder)
    final = running.groupBy("id").agg(F.max_by(F.struct("peak_seq", "ts", "vc"), "seq").alias("p"))
    assert rows(final.select("id", "p.peak_seq", "p.ts", "p.vc")) == rows(batch.sensor_peak(spark, folder))


def test_clicks_sum_to_counted_lines(spark, folder):
    clicks = one(batch.ad_clicks_by_province(spark, folder).agg(F.sum("clicks")))
    assert clicks == batch.ingest_ad_clicks(spark, folder).count()


def test_results_do_not_depend_on_partition_count(spark, folder):
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set(key, n)
            results.append((rows(batch.pv_running(spark, folder)), rows(batch.word_count_running(spark, folder)),
                            rows(batch.first_seen_words(spark, folder))))
    finally:
        spark.conf.set(key, previous)
    assert results[0] == results[1]
