"""Batch queries over a folder of tables.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` and returns the result as a lazy DataFrame. Nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.operators import adclicks, clickstream, combine, ingest, sensors, text, visits
from tideline.sources.tables import read_table
from tideline.sources.topics import topic_values as select_topics

FIRST_TOPIC = "lines-first"
SECOND_TOPIC = "lines-second"
# The one day of clicks that the time-bounded count looks at: [start, end) in epoch seconds.
BOUNDED_CLICKS_START = 1717545600  # 2024-06-05 00:00:00 UTC
BOUNDED_CLICKS_END = 1717632000  # 2024-06-06 00:00:00 UTC


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# --- ad clicks ---------------------------------------------------------------------------


def ingest_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad clicks: lines with exactly five fields and a numeric ad id; junk user ids or times become null."""
    return ingest.ingest_ad_clicks(_lines(spark, tables_dir, "ad_click_lines"))


def ad_click_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad-click lines that ingestion rejects, with the reason ('fields' or 'ad_id')."""
    return ingest.ad_click_quarantine(_lines(spark, tables_dir, "ad_click_lines"))


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad and province over every counted line, repeats included."""
    return adclicks.ad_clicks_by_province(_lines(spark, tables_dir, "ad_click_lines"))


def ad_click_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per ad-and-province counts rendered as '(ad_id:province,clicks)' lines."""
    return adclicks.click_count_lines(ad_clicks_by_province(spark, tables_dir))


def ad_clicks_time_bounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad and province for clicks with a valid time on 2024-06-05 UTC only."""
    return adclicks.ad_clicks_by_province(
        _lines(spark, tables_dir, "ad_click_lines"), start=BOUNDED_CLICKS_START, end=BOUNDED_CLICKS_END
    )


def ad_clicks_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad and province without lines over an hour behind the newest one before them."""
    return adclicks.ad_clicks_in_time(_lines(spark, tables_dir, "ad_click_lines"))


def ad_purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per ad, with the purchases and buyers that followed within a day."""
    return visits.ad_purchase_report(_lines(spark, tables_dir, "ad_click_lines"), _lines(spark, tables_dir, "behavior_lines"))


# --- user behaviour ----------------------------------------------------------------------


def ingest_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed behaviour rows of every well-formed line, all behaviours kept."""
    return ingest.ingest_behavior(_lines(spark, tables_dir, "behavior_lines"))


def behavior_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour lines that ingestion rejects, with the reason ('fields' or 'number')."""
    return ingest.behavior_quarantine(_lines(spark, tables_dir, "behavior_lines"))


def page_view_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines that record a page view, unchanged."""
    return clickstream.page_view_lines(_lines(spark, tables_dir, "behavior_lines"))


def pv_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total page views as one row; 0 when there are none."""
    return clickstream.pv_total(_lines(spark, tables_dir, "behavior_lines"))


def pv_total_salted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total page views counted over salted partial counters; always equals pv_total."""
    return clickstream.pv_total_salted(_lines(spark, tables_dir, "behavior_lines"))


def pv_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page view in arrival order, the number of page views so far."""
    return clickstream.pv_running(_lines(spark, tables_dir, "behavior_lines"))


def pv_running_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each valid page view in arrival order, the user's page views so far."""
    return clickstream.pv_running_per_user(_lines(spark, tables_dir, "behavior_lines"))


def pv_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per user over lines whose numbers are valid."""
    return clickstream.pv_per_user(_lines(spark, tables_dir, "behavior_lines"))


def first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's first page view of each UTC day: its arrival number and time."""
    return clickstream.first_visits(_lines(spark, tables_dir, "behavior_lines"))


def uv_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users with a page view on each UTC day."""
    return clickstream.uv_daily(_lines(spark, tables_dir, "behavior_lines"))


def pv_uv_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, valid page views and distinct users side by side."""
    return clickstream.pv_uv_daily_report(_lines(spark, tables_dir, "behavior_lines"))


def uv_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of daily distinct users, for logs too large for exact counts."""
    return clickstream.uv_daily_approx(_lines(spark, tables_dir, "behavior_lines"))


def user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits, which half an hour without an action ends."""
    return visits.user_visits(_lines(spark, tables_dir, "behavior_lines"))


def hot_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most viewed items of the past hour, every five minutes."""
    return visits.hot_items(_lines(spark, tables_dir, "behavior_lines"))


# --- sensors -----------------------------------------------------------------------------


def ingest_sensor_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per sensor log line; lines with the wrong field count give nulls."""
    return ingest.ingest_sensor_keep(_lines(spark, tables_dir, "sensor_lines"))


def ingest_sensor_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the sensor log lines that can be read; the others are dropped."""
    return ingest.ingest_sensor_drop(_lines(spark, tables_dir, "sensor_lines"))


def sensor_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor log lines that cannot be read, with the reason ('fields', 'ts' or 'vc')."""
    return ingest.sensor_line_quarantine(_lines(spark, tables_dir, "sensor_lines"))


def sensor_file_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak reading per sensor from the raw sensor log, later arrival winning ties."""
    return sensors.sensor_peak(ingest.ingest_sensor_drop(_lines(spark, tables_dir, "sensor_lines")))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def sensor_peak_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading in arrival order, the reading holding its sensor's peak so far."""
    return sensors.sensor_peak_running(_readings(spark, tables_dir))


def sensor_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading with the highest level per sensor, later arrival winning ties."""
    return sensors.sensor_peak(_readings(spark, tables_dir))


def sensor_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-arrived reading per sensor: what a last-write-wins keyed store ends with."""
    return sensors.sensor_latest(_readings(spark, tables_dir))


def sensor_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as one JSON text."""
    return sensors.sensor_json(_readings(spark, tables_dir))


def sensor_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as an 'id ts vc' text line."""
    return sensors.sensor_text_lines(_readings(spark, tables_dir))


def sensor_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as a keyless JSON message, ready to publish."""
    return sensors.topic_messages(_readings(spark, tables_dir))


def sensor_hash_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One hash field per sensor holding its last-arrived reading as JSON."""
    return sensors.hash_entries(_readings(spark, tables_dir))


def sensor_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed sensor store after upserting each sensor's latest reading."""
    store = read_table(spark, tables_dir, "sensor_store")
    return sensors.sensor_store_upsert(store, _readings(spark, tables_dir))


# --- text --------------------------------------------------------------------------------


def _tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokens(_lines(spark, tables_dir, "text_lines"))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of every text line with their position."""
    return _tokens(spark, tables_dir)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    return text.word_count(_tokens(spark, tables_dir))


def word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token in arrival order, how often its word has occurred so far."""
    return text.word_count_running(_tokens(spark, tables_dir))


def first_seen_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word once, at its first occurrence."""
    return text.first_seen_words(_tokens(spark, tables_dir))


# --- message topics ----------------------------------------------------------------------


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return select_topics(read_table(spark, tables_dir, "messages"), topic)


def union_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both line topics merged, duplicates kept."""
    return combine.union_lines(_topic(spark, tables_dir, FIRST_TOPIC), _topic(spark, tables_dir, SECOND_TOPIC))


def tagged_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of both line topics, each suffixed with the topic it came from."""
    return combine.tagged_merge(_topic(spark, tables_dir, FIRST_TOPIC), _topic(spark, tables_dir, SECOND_TOPIC))


def topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the first topic with their partition and offset."""
    return _topic(spark, tables_dir, FIRST_TOPIC).select("kafka_partition", "kafka_offset", "value")


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the messages of the first line topic."""
    return text.word_count(text.tokens(_topic(spark, tables_dir, FIRST_TOPIC), keep=()))


def union_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over both line topics merged."""
    merged = combine.union_lines(_topic(spark, tables_dir, FIRST_TOPIC), _topic(spark, tables_dir, SECOND_TOPIC))
    return text.word_count(text.tokens(merged, keep=()))
