"""Clicks per ad and province from the ad-click log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.render import count_line
from tideline.functions.time import MAX_EPOCH_SECONDS
from tideline.operators.ingest import classify_ad_clicks, ingest_ad_clicks, rows_where
from tideline.operators.running import ROWS_PER_BUCKET, running_max

#: Seconds that a click may lie behind the newest one before it.
ALLOWED_LATENESS = 3600


def clicks_by_province(clicks: DataFrame) -> DataFrame:
    """``ad_id, province, clicks`` from typed clicks, repeated lines counted.

    A plain grouped count: partial counts are combined map-side, so an ad
    that draws a third of all clicks is not moved whole to one task.
    """
    return clicks.groupBy("ad_id", "province").agg(F.count(F.lit(1)).alias("clicks"))


def ad_clicks_by_province(lines: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Clicks per ad and province from raw lines.

    With ``start`` and ``end`` (epoch seconds, ``start <= ts < end``) only
    clicks with a valid time in that interval count.
    """
    clicks = ingest_ad_clicks(lines)
    if start is not None or end is not None:
        bounded = F.col("ts").isNotNull()
        if start is not None:
            bounded &= F.col("ts") >= F.lit(start)
        if end is not None:
            bounded &= F.col("ts") < F.lit(end)
        clicks = clicks.where(bounded)
    return clicks_by_province(clicks)


def click_count_lines(counts: DataFrame) -> DataFrame:
    """``(ad_id:province,clicks)`` text lines, one per row of the counts."""
    return counts.select(count_line(F.col("ad_id"), F.col("province"), F.col("clicks")).alias("line"))


def ad_clicks_in_time(lines: DataFrame, lateness: int = ALLOWED_LATENESS, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Clicks per ad and province without those that arrive too late: ``ad_id, province, clicks``.

    A click counts when its time is at most ``lateness`` seconds behind the
    newest time among all clicks that arrived up to it. Lines without a valid
    time in 1970..9999 are ignored throughout.
    """
    dated = F.col("reason").isNull() & F.col("ts").isNotNull() & F.col("ts").between(0, MAX_EPOCH_SECONDS)
    clicks = rows_where(classify_ad_clicks(lines), dated, ["seq", "ad_id", "province", "ts"])
    with_newest = running_max(clicks, [], ["seq"], F.col("ts"), out="newest", rows_per_bucket=rows_per_bucket)
    return clicks_by_province(with_newest.where(F.col("ts") >= F.col("newest") - lateness))
