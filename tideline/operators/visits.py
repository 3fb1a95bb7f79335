"""What users do over time: visits, the items of the hour, purchases after ad clicks.

Every job first adds up what happens in one second or slot, then works on
time ranges of one key. A user who makes a large share of the log is thereby
spread over as many tasks as there are ranges, and what a task holds of them is
bounded by the seconds in a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import MAX_EPOCH_SECONDS
from tideline.operators.clickstream import PAGE_VIEW
from tideline.operators.ingest import classify_ad_clicks, classify_behavior, rows_where
from tideline.operators.running import spread

PURCHASE = "buy"
#: Seconds without an action that end a visit, at most this many being still inside it.
VISIT_GAP = 1800
#: Length of a ranked window and the time between two of them, in seconds.
HOUR, RENEWAL = 3600, 300
#: Seconds for which a click can be credited with a purchase.
CREDIT_SECONDS = 86_400
DAY = 86_400


def _dated(ts: Column) -> Column:
    return ts.between(0, MAX_EPOCH_SECONDS)


def user_actions(lines: DataFrame, columns: list[str], behavior: str | None = None) -> DataFrame:
    """``columns`` of the valid behaviour lines with a time in 1970..9999, of all behaviours or one (any case, untrimmed)."""
    keep = F.col("reason").isNull() & _dated(F.col("ts"))
    if behavior is not None:
        keep &= F.lower("behavior") == behavior
    return rows_where(classify_behavior(lines), keep, columns)


def user_visits(lines: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """Visits of each user: ``user_id, start_ts, end_ts, actions, page_views, purchases``.

    An action belongs to the visit of the one before it when it is at most
    ``gap`` seconds later. Visits are first made within each day, then those
    that go on over midnight are joined.
    """
    is_a = lambda behavior: F.count_if(F.lower("behavior") == behavior)
    n = lines.count()
    actions = spread(user_actions(lines, ["user_id", "ts", "behavior"]), ["user_id", "ts"], n)
    seconds = actions.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("actions"), is_a(PAGE_VIEW).alias("page_views"), is_a(PURCHASE).alias("purchases"))
    seconds = seconds.select("user_id", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"), "actions", "page_views", "purchases", F.floor(F.col("ts") / DAY).alias("day"))
    within_days = _joined(spread(seconds, ["user_id", "day"], n), ["user_id", "day"], gap)
    return _joined(spread(within_days, ["user_id"], n), ["user_id"], gap)


def _joined(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Parts of visits with the same keys, joined where at most ``gap`` seconds lie between them."""
    in_order = Window.partitionBy(*keys).orderBy("start_ts")
    starts = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(in_order) > gap, F.lit(True))
    numbered = parts.withColumn("_starts", starts).withColumn("_visit", F.count_if("_starts").over(in_order))
    sums = [F.sum(column).alias(column) for column in ("actions", "page_views", "purchases")]
    return numbered.groupBy(*keys, "_visit").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), *sums).drop("_visit")


def hot_items(lines: DataFrame, top: int = 5, length: int = HOUR, every: int = RENEWAL) -> DataFrame:
    """The ``top`` most viewed items of each window: ``window_end, rank, item_id, views``.

    A window ends at every multiple of ``every`` seconds and holds the
    ``length`` seconds before; items with equal views rank by id. Views are
    counted per slot of ``every`` seconds once, and windows add up slots.
    """
    if length % every:
        raise ValueError("a window must consist of whole slots")
    views = user_actions(lines, ["item_id", "ts"], PAGE_VIEW)
    slots = views.groupBy("item_id", F.floor(F.col("ts") / every).alias("slot")).agg(F.count(F.lit(1)).alias("views"))
    ends = F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + length // every))
    windows = slots.select("item_id", "views", ends.alias("end")).groupBy("end", "item_id").agg(F.sum("views").alias("views"))
    # Only the first rows of each window leave a task: Spark limits the ranking before its shuffle.
    rank = F.row_number().over(Window.partitionBy("end").orderBy(F.desc("views"), "item_id"))
    ranked = windows.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select((F.col("end") * every).alias("window_end"), "rank", "item_id", "views")


def ad_purchase_report(click_lines: DataFrame, behavior_lines: DataFrame, within: int = CREDIT_SECONDS) -> DataFrame:
    """Per ad: ``ad_id, clicks, purchases, buyers``.

    A purchase is credited to the buyer's latest click (by time, then arrival)
    of the ``within`` seconds before it. Time is cut into ranges of that
    length, so the click lies in the purchase's own range or is the last one of
    the range before, which is handed on. Each purchase then looks back one
    row, and clicks and purchases are never paired up.
    """
    named = F.col("user_id").isNotNull() & F.col("reason").isNull() & F.col("ts").isNotNull() & _dated(F.col("ts"))
    clicks = rows_where(classify_ad_clicks(click_lines), named, ["user_id", "ad_id", "ts", "seq"])
    span = F.floor(F.col("ts") / within).alias("span")
    last = clicks.groupBy("user_id", span, "ts").agg(F.max_by("ad_id", "seq").alias("ad_id"))
    handed_on = last.groupBy("user_id", (F.col("span") + 1).alias("span")).agg(F.max("ts").alias("ts"), F.max_by("ad_id", "ts").alias("ad_id"))
    bought = user_actions(behavior_lines, ["user_id", "ts"], PURCHASE).groupBy("user_id", span, "ts").agg(F.count(F.lit(1)).alias("purchases"))

    rows = last.unionByName(handed_on).unionByName(bought, allowMissingColumns=True)
    # At equal times a click, which has no purchases, comes first.
    before = Window.partitionBy("user_id", "span").orderBy("ts", F.col("purchases").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    click = F.last(F.when(F.col("purchases").isNull(), F.struct("ts", "ad_id")), ignorenulls=True).over(before)
    credited = rows.withColumn("click", click).where(F.col("purchases").isNotNull() & (F.col("click.ts") >= F.col("ts") - within))
    buyers = credited.groupBy(F.col("click.ad_id").alias("ad_id"), "user_id").agg(F.sum("purchases").alias("purchases"))
    per_ad = buyers.groupBy("ad_id").agg(F.sum("purchases").alias("purchases"), F.count(F.lit(1)).alias("buyers"))
    counts = clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(per_ad, "ad_id", "left")
    return counts.select("ad_id", "clicks", *(F.coalesce(column, F.lit(0)).cast("bigint").alias(column) for column in ("purchases", "buyers")))
