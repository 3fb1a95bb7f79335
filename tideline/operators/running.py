"""Running (cumulative) aggregates in arrival order that scale past one task.

A running aggregate over ``Window.partitionBy(keys).orderBy(seq)`` puts every
row of a key into one task, and with no key at all (a global running count)
every row of the table into one task. Here the arrival order is cut into
ranges of ``seq`` ("buckets"):

1. tag each row with its bucket;
2. aggregate each ``(keys, bucket)`` - a partial aggregate, so a hot key is
   combined map-side and the result has at most ``keys x buckets`` rows;
3. fold those per-bucket results in bucket order per key to get the value
   carried into each bucket (a window over the small per-bucket table);
4. number the rows by a window over ``(keys, bucket)`` and join the carry to them.

A hot key is thereby split into as many independent tasks as there are
buckets. Bucket boundaries are approximate quantiles of ``seq``, so buckets
stay balanced when arrival numbers have gaps. The bucket count follows the
row count and is capped, so the per-bucket table of a global aggregate has a
proven size bound and is broadcast.

The input is read by several jobs (sizing, per-bucket aggregate, final
pass), so it is first written once as Parquet under the session's checkpoint
folder; the later jobs read that narrow copy instead of parsing the log
again, and the copy cuts the lineage should an executor be lost.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.session import new_work_dir

# Target rows per bucket, and the cap on buckets (which bounds the carry table).
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1 << 16
# A global running count also wants a few buckets per core, but none smaller than this.
MIN_ROWS_PER_BUCKET = 50_000
# Rows that one task sorts, about. A session's fixed number of shuffle partitions would let this grow with the input.
ROWS_PER_TASK = 1_000_000
# Sampled rows per bucket used to place the bucket boundaries.
SAMPLE_ROWS_PER_BUCKET = 100

_BUCKET = "_bucket"


def spread(df: DataFrame, keys: list[str], n: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` of ``n`` rows, dealt by ``keys`` over enough tasks that each has about ``rows_per_task`` at most.

    Where the session's shuffle partitions are enough, Spark is left to deal the rows.
    """
    tasks = math.ceil(n / rows_per_task)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _bucketed(df: DataFrame, seq: str, rows_per_bucket: int, min_buckets: int = 1) -> tuple[DataFrame, int]:
    """``df`` with a bucket column over ranges of ``seq``, and the bucket count.

    The row count comes first, then approximate quantiles of ``seq`` over a
    sample, which become the bucket boundaries. Quantile boundaries give
    buckets of about equal size however ``seq`` is spread, including large
    gaps between files. There are at least ``min_buckets`` buckets (none
    smaller than ``MIN_ROWS_PER_BUCKET`` rows) and enough to keep them near
    ``rows_per_bucket`` rows. The bucket number never decreases as ``seq``
    grows.
    """
    n = df.count()
    wanted = max(math.ceil(n / rows_per_bucket), min(min_buckets, n // MIN_ROWS_PER_BUCKET))
    n_buckets = max(1, min(MAX_BUCKETS, wanted))
    if n_buckets == 1:
        return df.withColumn(_BUCKET, F.lit(0).cast("long")), 1
    # Boundaries from a sample of about SAMPLE_ROWS_PER_BUCKET rows per bucket; the
    # sample only places boundaries, every row is still bucketed and counted.
    fraction = min(1.0, SAMPLE_ROWS_PER_BUCKET * n_buckets / n)
    sample = df.select(seq) if fraction >= 1.0 else df.select(seq).sample(fraction=fraction, seed=17)
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    accuracy = min(max(10_000, 20 * n_buckets), 1 << 22)
    bounds = sample.agg(F.percentile_approx(seq, fractions, accuracy).alias("q")).first()["q"] or []
    splits = [-math.inf, *sorted({float(b) for b in bounds}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_seq_value", outputCol="_bucket_value")
    tagged = bucketizer.transform(df.withColumn("_seq_value", F.col(seq).cast("double")))
    tagged = tagged.withColumn(_BUCKET, F.col("_bucket_value").cast("long")).drop("_seq_value", "_bucket_value")
    return tagged, len(splits) - 1


def _materialized(df: DataFrame, materialize: bool) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Parquet rather than ``DataFrame.checkpoint``: later jobs read only the
    columns they need and the row count comes from file footers.
    """
    if not materialize:
        return df
    path = new_work_dir(df.sparkSession, "running-input")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _min_buckets(df: DataFrame, keys: list[str]) -> int:
    """Without keys the buckets are the only source of parallelism: ask for a
    few per core. With keys, hashing the keys spreads the work already, and
    more buckets would only multiply the per-bucket table."""
    if keys:
        return 1
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def _with_earlier(carry: DataFrame, earlier: DataFrame, keys: list[str], value: Column) -> DataFrame:
    """``carry`` with what went before all buckets. Only this small table is joined by
    ``keys`` alone, so the rows of a hot key stay spread over its buckets."""
    return carry.join(earlier, on=keys, how="left").select(*keys, _BUCKET, value.alias("_carry"))


def _join_carry(tagged: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    on = [*keys, _BUCKET]
    if not keys:
        # At most MAX_BUCKETS rows: broadcasting it is safe at any input size.
        carry = F.broadcast(carry)
    return tagged.join(carry, on=on, how="left")


def running_count(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    *,
    out: str = "n",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    materialize: bool = True,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus ``out``: rows with the same ``keys`` at or before this one.

    ``order`` lists the arrival-order columns, most significant first; the
    first must be an integer arrival number. Order values must be unique
    within a key. With ``keys=[]`` this is a global running count. Pass
    ``materialize=False`` when ``df`` is already cached or cheap to recompute.
    ``earlier`` has, per key, the count that went before ``df`` as ``_carried``.
    """
    seq = order[0]
    df = _materialized(df, materialize)
    tagged, _ = _bucketed(df, seq, rows_per_bucket, _min_buckets(df, keys))
    per_bucket = tagged.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_in_bucket"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys, _BUCKET, F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_carry")
    )
    if earlier is not None:
        carry = _with_earlier(carry, earlier, keys, F.col("_carry") + F.coalesce("_carried", F.lit(0)))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    # The window comes first: its order also serves the join, so the rows are sorted once.
    numbered = spread(tagged, [*keys, _BUCKET], df.count()).withColumn("_within", F.row_number().over(within))
    return _join_carry(numbered, carry, keys).withColumn(out, F.col("_carry") + F.col("_within")).drop("_carry", "_within", _BUCKET)


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: Column,
    *,
    out: str = "running_max",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    materialize: bool = True,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """``df`` plus ``out``: the largest ``value`` among rows of the same keys
    at or before this one in ``order``.

    ``value`` may be a struct: ``struct(vc, seq, ts)`` yields the whole row
    with the highest ``vc``, the later arrival winning ties. ``earlier`` has, per
    key, the largest value that went before ``df`` as ``_carried``.
    """
    seq = order[0]
    df = _materialized(df.withColumn("_value", value), materialize)
    tagged, _ = _bucketed(df, seq, rows_per_bucket, _min_buckets(df, keys))
    per_bucket = tagged.groupBy(*keys, _BUCKET).agg(F.max("_value").alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _BUCKET, F.max("_bucket_max").over(before).alias("_carry"))
    if earlier is not None:
        carry = _with_earlier(carry, earlier, keys, F.greatest("_carry", "_carried"))
    within = (
        Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    numbered = spread(tagged, [*keys, _BUCKET], df.count()).withColumn("_within", F.max("_value").over(within))
    return _join_carry(numbered, carry, keys).withColumn(out, F.greatest("_carry", "_within")).drop("_carry", "_within", "_value", _BUCKET)
