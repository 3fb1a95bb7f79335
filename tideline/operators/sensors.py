"""Peak, latest and exported sensor readings.

Readings carry an arrival number ``seq``; "latest" means highest ``seq``
(last write wins), never highest ``ts``. Ids are compared exactly as written.
Per-sensor results are grouped aggregates of ``max(struct(...))``, which Spark
computes partially on the map side, so a sensor sending a large share of all
readings is not shipped whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.numbers import parse_int, parse_long
from tideline.functions.render import reading_json, reading_text
from tideline.operators.running import ROWS_PER_BUCKET, running_max

DEFAULT_HASH = "watersensor"

#: A reading as JSON: keys in this order, no white space between tokens, whole numbers.
READING_MESSAGE = r"""(?s)\A\{"id":"(.*)","ts":(-?(?:0|[1-9][0-9]*)),"vc":(null|-?(?:0|[1-9][0-9]*))\}\z"""
JSON_ESCAPE = r"""\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})"""
#: What a JSON string may only hold as part of an escape.
NEVER_BARE = r"""["\\\x00-\x1F]"""


def sensor_peak(readings: DataFrame) -> DataFrame:
    """Reading with the highest ``vc`` per id, the later arrival winning ties.

    Readings without ``vc`` are skipped. Columns ``id, seq, ts, vc``. The last
    arrival per id and level comes first, then the highest level per id: both
    have no ties and keep fixed-width buffers, so they run as hash aggregates.
    A stream can have one aggregate only and takes the maximum of a struct.
    """
    valid = readings.where(F.col("vc").isNotNull())
    if readings.isStreaming:
        best = F.max(F.struct("vc", "seq", "ts")).alias("best")
        return valid.groupBy("id").agg(best).select("id", "best.seq", "best.ts", "best.vc")
    levels = valid.groupBy("id", "vc").agg(F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"))
    peak = levels.groupBy("id").agg(F.max_by("seq", "vc").alias("seq"), F.max_by("ts", "vc").alias("ts"), F.max("vc").alias("vc"))
    return peak.select("id", "seq", "ts", "vc")


def sensor_latest(readings: DataFrame) -> DataFrame:
    """Last-arrived reading per id (``vc`` may be null): ``id, seq, ts, vc``.

    ``seq`` is unique, so ``max_by(..., seq)`` names one reading; unlike a
    maximum over a struct it keeps a fixed-width buffer and runs as a hash
    aggregate (several times faster than the sort-based plan a struct needs).
    """
    return readings.groupBy("id").agg(
        F.max("seq").alias("seq"), F.max_by("ts", "seq").alias("ts"), F.max_by("vc", "seq").alias("vc")
    )


def sensor_peak_running(readings: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each reading in arrival order, the peak of its id so far.

    Columns ``seq, id, peak_seq, ts, vc``; an unchanged peak is emitted again.
    """
    with_peak = running_max(
        readings.where(F.col("vc").isNotNull()),
        ["id"],
        ["seq"],
        F.struct("vc", "seq", "ts"),
        out="peak",
        rows_per_bucket=rows_per_bucket,
    )
    return with_peak.select(
        "seq", "id", F.col("peak.seq").alias("peak_seq"), F.col("peak.ts").alias("ts"), F.col("peak.vc").alias("vc")
    )


def sensor_json(readings: DataFrame) -> DataFrame:
    """``seq, json`` with ``{"id":...,"ts":...,"vc":...}`` per reading."""
    return readings.select("seq", reading_json(F.col("id"), F.col("ts"), F.col("vc")).alias("json"))


def sensor_text_lines(readings: DataFrame) -> DataFrame:
    """``seq, line`` with ``id ts vc`` per reading."""
    return readings.select("seq", reading_text(F.col("id"), F.col("ts"), F.col("vc")).alias("line"))


def topic_messages(readings: DataFrame) -> DataFrame:
    """Keyless JSON messages, one per reading: ``seq, key, value``."""
    return readings.select(
        "seq",
        F.lit(None).cast("binary").alias("key"),
        reading_json(F.col("id"), F.col("ts"), F.col("vc")).alias("value"),
    )


def hash_entries(readings: DataFrame, hash_name: str = DEFAULT_HASH) -> DataFrame:
    """One hash field per sensor: its last-arrived reading as JSON.

    Columns ``hash, field, value``; writing them is idempotent.
    """
    latest = sensor_latest(readings)
    return latest.select(
        F.lit(hash_name).alias("hash"),
        F.col("id").alias("field"),
        reading_json(F.col("id"), F.col("ts"), F.col("vc")).alias("value"),
    )


def latest_for_store(readings: DataFrame) -> DataFrame:
    """Rows to upsert into the keyed store: ``id, vc, ts`` of each id's latest
    reading that has a ``vc``, with ``ts`` as decimal text."""
    return (
        readings.where(F.col("vc").isNotNull())
        .groupBy("id")
        .agg(F.max_by("vc", "seq").cast("bigint").alias("vc"), F.max_by("ts", "seq").cast("string").alias("ts"))
    )


def upsert(store: DataFrame, changes: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """The keyed table after merging ``changes`` into ``store`` by ``key``.

    Changed keys take the new row (insert or replace); other rows stay as
    they are. ``changes`` holds one row per key, so applying it twice gives
    the same table. One outer join reads each side once.
    """
    keys = [key] if isinstance(key, str) else key
    both = store.withColumn("_old", F.struct(*store.columns)).select(*keys, "_old").join(
        changes.withColumn("_new", F.struct(*store.columns)).select(*keys, "_new"), on=keys, how="full_outer"
    )
    return both.select(F.coalesce("_new", "_old").alias("_row")).select("_row.*")


def sensor_store_upsert(store: DataFrame, readings: DataFrame) -> DataFrame:
    """The sensor store after upserting each sensor's latest reading."""
    return upsert(store, latest_for_store(readings))


def parse_reading_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``readable`` and the reading in ``value``: ``id, reading_ts, vc``.

    A value is readable when it is, as a whole, the JSON text that
    :func:`topic_messages` writes, with a 64-bit ``ts`` and a 32-bit ``vc`` or
    null. Everything else, a null value included, has null columns.
    """
    part = lambda k: F.regexp_extract("value", READING_MESSAGE, k)
    text = part(1)
    proper = F.col("value").rlike(READING_MESSAGE) & ~F.regexp_replace(text, JSON_ESCAPE, "").rlike(NEVER_BARE)
    unescaped = F.when(text.contains("\\"), F.get(F.from_json(F.concat(F.lit('["'), text, F.lit('"]')), "array<string>"), F.lit(0))).otherwise(text)
    ts, vc = parse_long(part(2)), parse_int(part(3))
    readable = F.coalesce(proper & ts.isNotNull() & (vc.isNotNull() | (part(3) == "null")), F.lit(False))
    parsed = messages.withColumn("readable", readable)
    known = lambda column: F.when(F.col("readable"), column)
    return parsed.withColumn("id", known(unescaped)).withColumn("reading_ts", known(ts)).withColumn("vc", known(vc))


def newest_for_store(readings: DataFrame) -> DataFrame:
    """``id, vc, ts`` of each id's newest reading by its own time, the higher level winning ties. Readings without a level are skipped."""
    valid = readings.where(F.col("vc").isNotNull())
    best = valid.groupBy("id", "reading_ts").agg(F.max("vc").alias("vc")).groupBy("id").agg(F.max_by("vc", "reading_ts").cast("bigint").alias("vc"), F.max("reading_ts").alias("ts"))
    return best.select("id", "vc", F.col("ts").cast("string").alias("ts"))


def changed_by_newer(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """The rows of ``newest`` that are newer than the ``stored`` row of their id, or have none.

    At equal times the higher level is newer; equal rows change nothing. A
    stored time that is no 64-bit number is older than any reading. The result
    does not depend on the order in which readings come, nor on repeats.
    """
    stored_ts = parse_long(F.col("s.ts"))
    newer = F.struct(F.col("n.ts").cast("bigint"), F.col("n.vc")) > F.struct(stored_ts, F.coalesce("s.vc", F.lit(-(2**63))))
    wins = F.col("s.id").isNull() | stored_ts.isNull() | newer
    return newest.alias("n").join(stored.alias("s"), F.col("n.id") == F.col("s.id"), "left").where(wins).select("n.*")
