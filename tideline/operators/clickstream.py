"""Page views and unique visitors from the user-behaviour log.

A page view is a line with at least five fields whose fourth field equals
``pv`` ignoring case, without trimming (``' pv'`` is not one). Totals count
page-view lines without parsing any number, so junk in a user id or time
does not hide a view; per-user and per-day figures need the numeric fields
to be valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.time import MAX_EPOCH_SECONDS, day_of, to_epoch_seconds
from tideline.operators.ingest import classify_behavior, rows_where
from tideline.operators.running import ROWS_PER_BUCKET, running_count

PAGE_VIEW = "pv"

# A page-view line in one pattern: three fields, 'pv' in any case as the fourth,
# and at least one more non-empty field after it (trailing empty fields do not
# count towards the five).
PAGE_VIEW_LINE = r"(?s)\A(?:[^,]*,){3}[pP][vV],.*[^,]"


def _is_page_view(behavior) -> F.Column:
    return F.lower(behavior) == PAGE_VIEW


def page_view_lines(lines: DataFrame) -> DataFrame:
    """Raw lines recording a page view: ``seq, file, value`` unchanged.

    One anchored pattern per line, evaluated in the scan's filter: no
    splitting and no array per line.
    """
    return lines.where(F.col("value").rlike(PAGE_VIEW_LINE)).select("seq", "file", "value")


def pv_total(lines: DataFrame) -> DataFrame:
    """One row: ``pv``, the number of page-view lines (0 when there are none)."""
    return page_view_lines(lines).agg(F.count(F.lit(1)).alias("pv"))


def pv_total_salted(lines: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """``pv_total`` computed as explicit partial counts over salted buckets.

    Rows are spread over ``salt_buckets`` counters by a hash of ``seq`` and the
    counters are summed, so no single key serialises the count. The result is
    identical to :func:`pv_total` for any partitioning.
    """
    salt = F.pmod(F.xxhash64("seq"), F.lit(salt_buckets))
    partial = page_view_lines(lines).groupBy(salt.alias("salt")).agg(F.count(F.lit(1)).alias("n"))
    return partial.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("pv"))


def pv_running(lines: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each page-view line in arrival order: ``seq`` and ``pv`` so far."""
    views = page_view_lines(lines).select("seq")
    return running_count(views, [], ["seq"], out="pv", rows_per_bucket=rows_per_bucket).select("seq", "pv")


def pv_running_per_user(lines: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """For each valid page view in arrival order: ``seq, user_id`` and the
    user's page views so far, ``pv``.

    A crawler holding a large share of all lines is split over arrival ranges
    like any other hot key (see :mod:`tideline.operators.running`).
    """
    views = valid_page_views(lines).select("seq", "user_id")
    return running_count(views, ["user_id"], ["seq"], out="pv", rows_per_bucket=rows_per_bucket).select(
        "seq", "user_id", "pv"
    )


def valid_page_views(lines: DataFrame) -> DataFrame:
    """Page views whose numeric fields are valid: ``seq, user_id, ts``."""
    typed = classify_behavior(lines)
    keep = F.col("reason").isNull() & _is_page_view(F.col("behavior"))
    return rows_where(typed, keep, ["seq", "user_id", "ts"])


def dated_page_views(lines: DataFrame, unit: str = "seconds", zone: str = "UTC") -> DataFrame:
    """Valid page views with their calendar ``day``; times outside year 1970..9999 are dropped."""
    views = valid_page_views(lines)
    seconds = to_epoch_seconds(F.col("ts"), unit)
    in_range = (seconds >= 0) & (seconds <= MAX_EPOCH_SECONDS)
    return views.where(in_range).withColumn("day", day_of(seconds, zone))


def pv_per_user(lines: DataFrame) -> DataFrame:
    """Page views per user among valid page-view lines: ``user_id, pv``."""
    return valid_page_views(lines).groupBy("user_id").agg(F.count(F.lit(1)).alias("pv"))


def first_visits(lines: DataFrame, unit: str = "seconds", zone: str = "UTC") -> DataFrame:
    """First page view of each user on each day: ``user_id, day, first_seq, ts``."""
    return (
        dated_page_views(lines, unit, zone)
        .groupBy("user_id", "day")
        .agg(F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("ts"))
    )


def uv_daily(lines: DataFrame, unit: str = "seconds", zone: str = "UTC") -> DataFrame:
    """Distinct users with a page view on each day: ``day, uv``.

    Spark plans the distinct count as a dedup on ``(day, user_id)`` with
    partial aggregation before each exchange, so neither a hot user nor a
    busy day is moved whole into one task.
    """
    return dated_page_views(lines, unit, zone).groupBy("day").agg(F.countDistinct("user_id").alias("uv"))


def pv_uv_daily_report(lines: DataFrame, unit: str = "seconds", zone: str = "UTC") -> DataFrame:
    """Per day: valid page views ``pv`` and unique visitors ``uv``."""
    return (
        dated_page_views(lines, unit, zone)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("user_id").alias("uv"))
    )


def uv_daily_approx(
    lines: DataFrame, unit: str = "seconds", zone: str = "UTC", relative_sd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of daily unique visitors: ``day, uv_approx``.

    Each task keeps one fixed-size sketch per day, so memory does not grow
    with the number of users. ``relative_sd=0.01`` puts a 5% error at five
    standard deviations.
    """
    return (
        dated_page_views(lines, unit, zone)
        .groupBy("day")
        .agg(F.approx_count_distinct("user_id", rsd=relative_sd).cast("bigint").alias("uv_approx"))
    )
