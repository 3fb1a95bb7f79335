"""Streaming jobs run to completion over the files that have arrived.

Every function starts one streaming query over the given folders, waits
until the data available at start has been processed (``availableNow`` by
default, cut into micro-batches of at most ``max_files`` files), and returns
the final result read back from the sink. In place of a folder of Parquet files
they take any streaming DataFrame of the same rows, such as the text files of
:func:`tideline.sources.text_files.stream_text_lines`. ``work_dir`` holds the checkpoint
and the outputs; running the same function again with the same ``work_dir``
resumes from the checkpoint and processes only files that arrived since.
Pass ``trigger={"processingTime": "30 seconds"}`` to keep a job running, and
``state_partitions`` to fix the partition count of its state before the first
start (it cannot change afterwards). The ``start_*`` functions of
:mod:`tideline.streaming.launch` start the same queries without waiting.
"""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import adclicks, clickstream, combine, ingest, sensors, text
from tideline.plans.targets import add_target_options, hash_clients, jdbc_target, kafka_target
from tideline.session import session_value
from tideline.sinks.jdbc import JdbcTarget, upsert_jdbc
from tideline.sinks.keyvalue import write_hash_entries
from tideline.sinks.topics import KafkaTarget, start_publishing
from tideline.sinks.tables import KeyedTable
from tideline.sources.tables import STORE_SCHEMA
from tideline.sources.text_files import stream_text_lines
from tideline.sources.topics import KafkaSource
from tideline.sources.topics import topic_values as select_topics
from tideline.streaming import launch as P
from tideline.streaming.epochs import latest_epoch_rows, read_current, read_epochs, write_epoch
from tideline.streaming.intake import AD_CLICK, BEHAVIOR, accounts_of, start_intake
from tideline.streaming.sources import line_stream, message_stream, reading_stream

FIRST_TOPIC = "lines-first"
SECOND_TOPIC = "lines-second"
READING_TOPIC = "sensor-readings"

BEHAVIOR_ROW = "seq BIGINT, user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"
AD_CLICK_ROW = "seq BIGINT, user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT"
READING_ROW = "seq BIGINT, id STRING, ts BIGINT, vc INT"


@contextlib.contextmanager
def _shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` state partitions.

    A stateful query fixes its partition count at its first start (it is kept
    in the checkpoint), and adaptive execution does not coalesce streaming
    shuffles, so the count is worth choosing. Queries copy the session
    settings when they start; the session's own value is restored after.
    """
    if partitions is None:
        yield
        return
    with session_value(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield


def _stream_job(job):
    """Give a streaming job a ``state_partitions`` keyword (default: the session's setting)."""

    @functools.wraps(job)
    def run(spark, *args, state_partitions: int | None = None, **kwargs):
        with _shuffle_partitions(spark, state_partitions):
            return job(spark, *args, **kwargs)

    return run


def _paths(work_dir: str) -> tuple[str, str]:
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink's table, or an empty one when no micro-batch has written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def _append_job(spark, rows: DataFrame, work_dir: str, schema: str, trigger) -> DataFrame:
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_append(rows, output, checkpoint, trigger))
    return _read(spark, output, schema)


# Epochs between compacted snapshots of the live aggregates.
COMPACT_EVERY = 50


def _changelog_job(spark, updates: DataFrame, work_dir: str, schema: str, keys: list[str], trigger) -> DataFrame:
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_changelog(updates, output, checkpoint, trigger, keys=keys, compact_every=COMPACT_EVERY))
    return read_current(spark, output, schema, keys)


# --- ingestion ---------------------------------------------------------------------------


@_stream_job
def stream_ingest_behavior(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Typed behaviour rows appended per micro-batch; equals batch ingestion."""
    rows = ingest.ingest_behavior(line_stream(spark, lines_path, max_files))
    return _append_job(spark, rows, work_dir, BEHAVIOR_ROW, trigger)


@_stream_job
def stream_ingest_ad_clicks(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Typed ad clicks appended per micro-batch."""
    rows = ingest.ingest_ad_clicks(line_stream(spark, lines_path, max_files))
    return _append_job(spark, rows, work_dir, AD_CLICK_ROW, trigger)


@_stream_job
def stream_ingest_sensor_lines(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Readable sensor lines appended per micro-batch as typed readings."""
    rows = ingest.ingest_sensor_drop(line_stream(spark, lines_path, max_files))
    return _append_job(spark, rows, work_dir, READING_ROW, trigger)


@_stream_job
def stream_log_intake(spark, behavior, ad_clicks, work_dir: str, max_files: int | None = None, trigger=None):
    """Take in both logs as their files arrive; returns the account of every file.

    ``<work_dir>/behavior`` and ``<work_dir>/ad_click`` get the typed rows,
    ``<work_dir>/quarantine`` the rejected lines, one folder per micro-batch.
    """
    logs = {BEHAVIOR: line_stream(spark, behavior, max_files), AD_CLICK: line_stream(spark, ad_clicks, max_files)}
    P.await_done(start_intake(logs, work_dir, trigger, compact_every=COMPACT_EVERY))
    return accounts_of(spark, work_dir).current()


# --- clickstream -------------------------------------------------------------------------


@_stream_job
def stream_pv_total(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live page-view total; the final row equals the batch total (0 when none)."""
    updates = clickstream.page_view_lines(line_stream(spark, lines_path, max_files)).agg(
        F.count(F.lit(1)).alias("pv")
    )
    latest = _changelog_job(spark, updates, work_dir, "pv BIGINT", [], trigger)
    return latest.agg(F.coalesce(F.max("pv"), F.lit(0)).cast("bigint").alias("pv"))


@_stream_job
def stream_pv_running(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """One ``seq, pv`` row per page view with the count so far."""
    views = clickstream.page_view_lines(line_stream(spark, lines_path, max_files)).select("seq")
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_running_count(views, output, f"{work_dir}/state", checkpoint, out="pv", trigger=trigger))
    return read_epochs(spark, output, "seq BIGINT, pv BIGINT").select("seq", "pv")


@_stream_job
def stream_pv_per_user(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live page views per user over valid page-view lines."""
    updates = clickstream.pv_per_user(line_stream(spark, lines_path, max_files))
    return _changelog_job(spark, updates, work_dir, "user_id BIGINT, pv BIGINT", ["user_id"], trigger)


@_stream_job
def stream_first_visits(
    spark,
    lines_path: str,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    expire_after: str | None = None,
):
    """Each user's first page view of each day, emitted once.

    With ``expire_after`` (for example ``"2 days"``) a day's state is dropped
    once the event-time watermark passes the end of that day plus the delay;
    lines arriving later than that are then ignored.
    """
    views = clickstream.dated_page_views(line_stream(spark, lines_path, max_files))
    keys = [F.col("user_id"), F.col("day")]
    if expire_after:
        views = views.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", expire_after)
        keys.append(F.window("event_time", "1 day").alias("day_window"))
    firsts = views.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("ts"), F.max("seq").alias("last_seq")
    ).select("user_id", "day", "first_seq", "ts", "last_seq")
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_first_occurrences(firsts, output, f"{work_dir}/state", checkpoint, trigger))
    schema = "user_id BIGINT, day STRING, first_seq BIGINT, ts BIGINT"
    return read_epochs(spark, output, schema).drop("epoch")


@_stream_job
def stream_uv_daily(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live daily unique visitors; state is kept for every day."""
    views = clickstream.dated_page_views(line_stream(spark, lines_path, max_files))
    return _visitors_job(spark, P.keys_by_batch(views, ["user_id", "day"]), work_dir, trigger)


def _visitors_job(spark, visitors: DataFrame, work_dir: str, trigger) -> DataFrame:
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_distinct_counts(visitors, ["day"], "uv", output, checkpoint, trigger, compact_every=COMPACT_EVERY))
    return P.distinct_counts(spark, visitors, ["day"], "uv", output).current()


@_stream_job
def stream_uv_daily_expiring(
    spark,
    lines_path: str,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    allowed_lateness: str = "2 days",
):
    """Live daily unique visitors with per-day state dropped once the day closes.

    The watermark trails the latest event time by ``allowed_lateness``; when
    it passes the end of a day, that day's visitors are evicted and later lines
    for it are ignored; its count stays in the result.
    """
    views = clickstream.dated_page_views(line_stream(spark, lines_path, max_files))
    views = views.withColumn("event_time", F.timestamp_seconds("ts")).withWatermark("event_time", allowed_lateness)
    visitors = P.keys_by_batch(views, ["user_id", "day", F.window("event_time", "1 day").alias("day_window")])
    return _visitors_job(spark, visitors.drop("day_window"), work_dir, trigger)


@_stream_job
def stream_ad_clicks_by_province(
    spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None
):
    """Clicks per ad and province, rewritten completely after each micro-batch.

    ``<work_dir>/text/epoch=N`` holds the ``(ad_id:province,clicks)`` lines
    after batch N; the highest complete epoch is the current output.
    """
    counts = adclicks.clicks_by_province(ingest.ingest_ad_clicks(line_stream(spark, lines_path, max_files)))
    output, checkpoint = _paths(work_dir)
    P.await_done(
        P.start_snapshots(
            counts, output, checkpoint, render=adclicks.click_count_lines, text_output=f"{work_dir}/text",
            trigger=trigger,
        )
    )
    return latest_epoch_rows(read_epochs(spark, output, "ad_id BIGINT, province STRING, clicks BIGINT"))


# --- sensors -----------------------------------------------------------------------------


@_stream_job
def stream_sensor_latest(spark, readings_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live last-arrived reading per sensor; each micro-batch updates the sensors it touched."""
    updates = sensors.sensor_latest(reading_stream(spark, readings_path, max_files))
    return _changelog_job(spark, updates, work_dir, "id STRING, seq BIGINT, ts BIGINT, vc INT", ["id"], trigger)


@_stream_job
def stream_sensor_peak(spark, readings_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live peak reading per sensor; each micro-batch updates the sensors it touched."""
    updates = sensors.sensor_peak(reading_stream(spark, readings_path, max_files))
    return _changelog_job(spark, updates, work_dir, "id STRING, seq BIGINT, ts BIGINT, vc INT", ["id"], trigger)


@_stream_job
def stream_sensor_peak_running(
    spark, readings_path: str, work_dir: str, max_files: int | None = None, trigger=None
):
    """One row per reading with its sensor's peak so far, appended as readings arrive.

    The peak of each sensor is carried in a keyed table; hot sensors are split
    over arrival ranges.
    """
    readings = reading_stream(spark, readings_path, max_files)
    output, checkpoint = _paths(work_dir)
    readings = readings.where(F.col("vc").isNotNull())
    P.await_done(
        P.start_keyed_running(
            readings, ["id"], ["seq"], output, f"{work_dir}/state", checkpoint,
            value=F.struct("vc", "seq", "ts"), out="peak", trigger=trigger, compact_every=COMPACT_EVERY,
        )
    )
    rows = read_epochs(spark, output, "seq BIGINT, id STRING, ts BIGINT, vc INT, peak STRUCT<vc: INT, seq: BIGINT, ts: BIGINT>")
    return rows.select("seq", "id", F.col("peak.seq").alias("peak_seq"), F.col("peak.ts").alias("ts"),
                       F.col("peak.vc").alias("vc"))


@_stream_job
def stream_sensor_to_topic(
    spark,
    readings_path: str,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    kafka: KafkaTarget | None = None,
):
    """Keyless JSON messages, one per reading.

    With ``kafka`` they are published to that topic (at least once) and the
    function returns after the available readings were sent; without it they
    are appended to a file-backed topic under ``work_dir``, which is returned.
    """
    rows = sensors.topic_messages(reading_stream(spark, readings_path, max_files))
    if kafka is not None:
        P.await_done(
            start_publishing(rows, kafka.bootstrap_servers, kafka.topic, f"{work_dir}/checkpoint", kafka.acks, trigger)
        )
        return rows.sparkSession.createDataFrame([], "seq BIGINT, key BINARY, value STRING")
    return _append_job(spark, rows, work_dir, "seq BIGINT, key BINARY, value STRING", trigger)


def _keyed_store_job(
    spark,
    stream: DataFrame,
    changes_of: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    work_dir: str,
    trigger,
    write_external: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    def handle(batch: DataFrame, epoch_id: int) -> None:
        changes = changes_of(batch).persist()
        try:
            if write_external is not None:
                write_external(changes, epoch_id)
            table.upsert(changes, epoch_id)
        finally:
            changes.unpersist()

    P.await_done(P.start_foreach_batch(stream, handle, f"{work_dir}/checkpoint", "append", trigger))
    return table.current()


@_stream_job
def stream_sensor_store_upsert(
    spark,
    readings_path: str,
    store: DataFrame,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    jdbc: JdbcTarget | None = None,
):
    """Keep the keyed store current with each sensor's latest reading.

    Every micro-batch is reduced to one row per id and merged by key: into
    the SQL table through ``jdbc`` when given, and into a changelog of the
    table under ``work_dir`` (this function returns the table).
    """
    table = KeyedTable(spark, f"{work_dir}/table", ["id"], STORE_SCHEMA, initial=store, compact_every=COMPACT_EVERY)
    external = None if jdbc is None else (lambda changes, epoch: upsert_jdbc(changes, jdbc, epoch))
    stream = reading_stream(spark, readings_path, max_files)
    return _keyed_store_job(spark, stream, sensors.latest_for_store, table, work_dir, trigger, external)


@_stream_job
def stream_sensor_hash(
    spark,
    readings_path: str,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    hash_name: str = sensors.DEFAULT_HASH,
    client_factory=None,
):
    """Keep one hash current with each sensor's last-arrived reading as JSON.

    With ``client_factory`` the fields are also set in the key-value store.
    """
    table = KeyedTable(spark, f"{work_dir}/hash", ["field"], "hash STRING, field STRING, value STRING", compact_every=COMPACT_EVERY)
    external = None if client_factory is None else (lambda entries, epoch: write_hash_entries(entries, client_factory))
    stream = reading_stream(spark, readings_path, max_files)
    entries = _keyed_store_job(
        spark, stream, lambda batch: sensors.hash_entries(batch, hash_name), table, work_dir, trigger, external
    )
    return entries.select("hash", "field", "value")


# --- text --------------------------------------------------------------------------------


@_stream_job
def stream_word_count(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live word count; state never expires."""
    updates = text.word_count(text.tokens(line_stream(spark, lines_path, max_files)))
    return _changelog_job(spark, updates, work_dir, "word STRING, n BIGINT", ["word"], trigger)


@_stream_job
def stream_word_count_running(
    spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None
):
    """One row per token with the count of its word so far.

    The total of each word is carried in a keyed table; hot words are split
    over arrival ranges.
    """
    words = text.tokens(line_stream(spark, lines_path, max_files))
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_keyed_running(words, ["word"], ["seq", "pos"], output, f"{work_dir}/state", checkpoint,
                                       out="n", trigger=trigger, compact_every=COMPACT_EVERY))
    return read_epochs(spark, output, "seq BIGINT, pos INT, word STRING, n BIGINT").select("seq", "pos", "word", "n")


@_stream_job
def stream_first_seen_words(spark, lines_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Each word once, at its first occurrence, also when it repeats in its first micro-batch."""
    words = text.tokens(line_stream(spark, lines_path, max_files))
    firsts = (
        words.groupBy("word")
        .agg(F.min(text.place()).alias("place"), F.max("seq").alias("last_seq"))
        .select("word", *text.place_columns("first_seq"), "last_seq")
    )
    output, checkpoint = _paths(work_dir)
    P.await_done(P.start_first_occurrences(firsts, output, f"{work_dir}/state", checkpoint, trigger))
    rows = read_epochs(spark, output, "word STRING, first_seq BIGINT, pos INT")
    return rows.select("word", F.col("first_seq").alias("seq"), "pos")


# --- message topics ----------------------------------------------------------------------
# ``messages_path`` is a folder receiving captured messages as files, or a
# :class:`KafkaSource` to subscribe to the topics of a live cluster.


def _topic_stream(spark, messages: str | KafkaSource, topics, max_files: int | None) -> DataFrame:
    """Messages of ``topics``: from a live cluster, or a folder of captured messages."""
    if isinstance(messages, KafkaSource):
        return select_topics(messages.read(spark, topics), topics)
    return select_topics(message_stream(spark, messages, max_files), topics)


@_stream_job
def topic_values(
    spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None, topic: str = FIRST_TOPIC
):
    """Message values of one topic as text lines, with partition and offset."""
    rows = _topic_stream(spark, messages_path, topic, max_files).select("kafka_partition", "kafka_offset", "value")
    return _append_job(spark, rows, work_dir, "kafka_partition INT, kafka_offset BIGINT, value STRING", trigger)


@_stream_job
def topic_word_count(
    spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None, topic: str = FIRST_TOPIC
):
    """Live word count over the messages of one topic."""
    words = text.tokens(_topic_stream(spark, messages_path, topic, max_files), keep=())
    return _changelog_job(spark, text.word_count(words), work_dir, "word STRING, n BIGINT", ["word"], trigger)


def _two_topics(spark, messages_path: str, max_files: int | None) -> tuple[DataFrame, DataFrame]:
    return (
        _topic_stream(spark, messages_path, FIRST_TOPIC, max_files),
        _topic_stream(spark, messages_path, SECOND_TOPIC, max_files),
    )


@_stream_job
def union_word_count(spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Live word count over two topics merged into one stream."""
    first, second = _two_topics(spark, messages_path, max_files)
    words = text.tokens(combine.union_lines(first, second), keep=())
    return _changelog_job(spark, text.word_count(words), work_dir, "word STRING, n BIGINT", ["word"], trigger)


@_stream_job
def stream_union_lines(spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Lines of both topics merged into one appended table."""
    first, second = _two_topics(spark, messages_path, max_files)
    return _append_job(spark, combine.union_lines(first, second), work_dir, "value STRING", trigger)


@_stream_job
def stream_tagged_merge(spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Lines of both topics, suffixed with their topic, appended as they arrive."""
    first, second = _two_topics(spark, messages_path, max_files)
    return _append_job(spark, combine.tagged_merge(first, second), work_dir, "value STRING", trigger)


@_stream_job
def stream_sensor_topic_to_store(
    spark,
    messages: str | KafkaSource,
    store: DataFrame,
    work_dir: str,
    max_files: int | None = None,
    trigger=None,
    topic: str = READING_TOPIC,
    jdbc: JdbcTarget | None = None,
):
    """Keep the keyed store current from readings that arrive as JSON messages.

    A reading's own time decides, since a topic keeps order only within a
    partition. Each micro-batch is reduced to one row per id and compared with
    the stored rows of those ids; newer ones are merged into the SQL table
    through ``jdbc`` when given, and into a changelog under ``work_dir`` (this
    function returns the table). Unreadable messages go to
    ``<work_dir>/quarantine``.
    """
    table = KeyedTable(spark, f"{work_dir}/table", ["id"], STORE_SCHEMA, initial=store, compact_every=COMPACT_EVERY)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            unreadable = batch.where(~F.col("readable")).select("kafka_partition", "kafka_offset", "value")
            write_epoch(unreadable, f"{work_dir}/quarantine", epoch_id)
            newest = sensors.newest_for_store(batch).persist()
            changes = sensors.changed_by_newer(table.rows_of(newest, epoch_id), newest).persist()
            if jdbc is not None:
                upsert_jdbc(changes, jdbc, epoch_id)
            table.upsert(changes, epoch_id)
            changes.unpersist()
            newest.unpersist()
        finally:
            batch.unpersist()

    parsed = sensors.parse_reading_messages(_topic_stream(spark, messages, topic, max_files))
    P.await_done(P.start_foreach_batch(parsed, handle, f"{work_dir}/checkpoint", "append", trigger))
    return table.current()


FAN_OUT_OUTPUTS = ("merged", combine.FIRST, combine.SECOND)


@_stream_job
def fan_out(spark, messages_path: str, work_dir: str, max_files: int | None = None, trigger=None):
    """Write the tagged merge and both unchanged inputs to three separate sinks.

    Each micro-batch is persisted once and written to ``<work_dir>/merged``,
    ``<work_dir>/first`` and ``<work_dir>/second``. Returns all three outputs
    as ``output, value`` rows.
    """
    first, second = _two_topics(spark, messages_path, max_files)
    sided = combine.tagged(first, combine.FIRST).unionByName(combine.tagged(second, combine.SECOND))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            rows = combine.fan_out_rows(batch)
            for name in FAN_OUT_OUTPUTS:
                write_epoch(rows.where(F.col("output") == name).select("value"), f"{work_dir}/{name}", epoch_id)
        finally:
            batch.unpersist()

    P.await_done(P.start_foreach_batch(sided, handle, f"{work_dir}/checkpoint", "append", trigger))
    outputs = [
        read_epochs(spark, f"{work_dir}/{name}", "value STRING").select(F.lit(name).alias("output"), "value")
        for name in FAN_OUT_OUTPUTS
    ]
    return outputs[0].unionByName(outputs[1]).unionByName(outputs[2])


# Jobs runnable from the command line, by name.
COMMANDS = {
    "ingest-behavior": stream_ingest_behavior,
    "ingest-ad-clicks": stream_ingest_ad_clicks,
    "ingest-sensor-lines": stream_ingest_sensor_lines,
    "pv-total": stream_pv_total,
    "pv-running": stream_pv_running,
    "pv-per-user": stream_pv_per_user,
    "first-visits": stream_first_visits,
    "uv-daily": stream_uv_daily,
    "uv-daily-expiring": stream_uv_daily_expiring,
    "ad-clicks-by-province": stream_ad_clicks_by_province,
    "sensor-latest": stream_sensor_latest,
    "sensor-peak": stream_sensor_peak,
    "sensor-peak-running": stream_sensor_peak_running,
    "sensor-to-topic": stream_sensor_to_topic,
    "sensor-hash": stream_sensor_hash,
    "word-count": stream_word_count,
    "word-count-running": stream_word_count_running,
    "first-seen-words": stream_first_seen_words,
    "topic-values": topic_values,
    "topic-word-count": topic_word_count,
    "union-word-count": union_word_count,
    "union-lines": stream_union_lines,
    "tagged-merge": stream_tagged_merge,
    "fan-out": fan_out,
}

#: Jobs that also take the keyed store as it is before the run.
STORE_JOBS = {"sensor-store-upsert": stream_sensor_store_upsert, "sensor-topic-to-store": stream_sensor_topic_to_store}


def main(argv: list[str] | None = None) -> None:
    """Command line: run one streaming job over a landing folder.

    Without ``--every`` the job processes what has arrived and stops; with
    ``--every "10 seconds"`` it keeps running until stopped. Running it again
    with the same ``--work`` folder resumes from the checkpoint.
    """
    import argparse

    from tideline.session import get_session
    from tideline.sources.tables import read_table

    parser = argparse.ArgumentParser(prog="tideline.plans.streams")
    parser.add_argument("job", choices=sorted([*COMMANDS, *STORE_JOBS, "log-intake"]))
    parser.add_argument("--input", required=True, help="folder receiving the arriving files")
    parser.add_argument("--work", required=True, help="checkpoint and output folder on shared storage")
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet", help="of the arriving files; text files have no arrival numbers")
    parser.add_argument("--ad-clicks", help="folder receiving the ad-click log, for log-intake")
    parser.add_argument("--store", help="folder holding sensor_store.parquet, for " + " and ".join(STORE_JOBS))
    parser.add_argument("--max-files", type=int)
    parser.add_argument("--every", help="processing-time trigger interval; omit to stop when caught up")
    parser.add_argument("--state-partitions", type=int)
    parser.add_argument("--master")
    add_target_options(parser)
    args = parser.parse_args(argv)
    spark = get_session("tideline-stream-" + args.job, master=args.master)
    trigger = {"processingTime": args.every} if args.every else None
    options = {"max_files": args.max_files, "trigger": trigger, "state_partitions": args.state_partitions}
    targets = {
        "sensor-to-topic": {"kafka": kafka_target(args)},
        "sensor-hash": {"client_factory": hash_clients(args)},
        **dict.fromkeys(STORE_JOBS, {"jdbc": jdbc_target(args)}),
    }
    options |= targets.get(args.job, {})
    arriving = lambda folder: stream_text_lines(spark, folder, args.max_files) if args.format == "text" else folder
    if args.job == "log-intake":
        result = stream_log_intake(spark, arriving(args.input), arriving(args.ad_clicks), args.work, **options)
    elif args.job in STORE_JOBS:
        result = STORE_JOBS[args.job](spark, args.input, read_table(spark, args.store, "sensor_store"), args.work, **options)
    else:
        result = COMMANDS[args.job](spark, arriving(args.input), args.work, **options)
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
