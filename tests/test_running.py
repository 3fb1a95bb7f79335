import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows
from tideline.operators.running import running_count, running_max


def make_rows(n, seed, hot_share=0.35, gaps=True):
    """Made-up keyed rows in arrival order; one key holds about a third of them."""
    rnd = random.Random(seed)
    seq, out = 0, []
    for _ in range(n):
        seq += rnd.choice([1, 1, 1, 7]) if gaps else 1
        key = "hot" if rnd.random() < hot_share else f"k{rnd.randrange(20)}"
        out.append((seq, key, rnd.randrange(40) if rnd.random() > 0.05 else None, rnd.randrange(10**6)))
    return out


def brute_running_count(data):
    seen, out = {}, []
    for seq, key, *_ in sorted(data):
        seen[key] = seen.get(key, 0) + 1
        out.append((seq, key, seen[key]))
    return sorted(out)


def brute_running_peak(data):
    peak, out = {}, []
    for seq, key, vc, ts in sorted(data):
        if vc is None:
            continue
        if key not in peak or vc >= peak[key][0]:
            peak[key] = (vc, seq, ts)
        out.append((seq, key, peak[key]))
    return sorted(out)


@pytest.mark.parametrize("rows_per_bucket", [1, 7, 50, 10**9])
def test_running_count_matches_brute_force(spark, rows_per_bucket):
    data = make_rows(400, seed=rows_per_bucket)
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, vc INT, ts BIGINT")
    got = rows(running_count(df, ["key"], ["seq"], rows_per_bucket=rows_per_bucket).select("seq", "key", "n"))
    assert got == brute_running_count(data)


def test_global_running_count_is_dense(spark):
    data = make_rows(300, seed=3)
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, vc INT, ts BIGINT")
    got = rows(running_count(df, [], ["seq"], rows_per_bucket=13).select("seq", "n"))
    assert [n for _, n in got] == list(range(1, 301))
    assert [s for s, _ in got] == sorted(s for s, *_ in data)


@pytest.mark.parametrize("rows_per_bucket", [1, 11, 10**9])
def test_running_max_matches_brute_force(spark, rows_per_bucket):
    data = make_rows(400, seed=10 + rows_per_bucket)
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, vc INT, ts BIGINT").where("vc IS NOT NULL")
    result = running_max(df, ["key"], ["seq"], F.struct("vc", "seq", "ts"), out="p", rows_per_bucket=rows_per_bucket)
    got = sorted((r["seq"], r["key"], tuple(r["p"])) for r in result.collect())
    assert got == brute_running_peak(data)


def test_what_went_before_is_added_without_dealing_rows_by_key_alone(spark):
    data = make_rows(400, seed=8)
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, vc INT, ts BIGINT")
    half = data[199][0]
    first, second = df.where(F.col("seq") <= half), df.where(F.col("seq") > half)
    counted = first.groupBy("key").agg(F.count("*").alias("_carried"))
    got = rows(running_count(second, ["key"], ["seq"], rows_per_bucket=9, earlier=counted).select("seq", "key", "n"))
    assert got == [row for row in brute_running_count(data) if row[0] > half]
    peaks = first.where("vc IS NOT NULL").groupBy("key").agg(F.max(F.struct("vc", "seq", "ts")).alias("_carried"))
    result = running_max(second.where("vc IS NOT NULL"), ["key"], ["seq"], F.struct("vc", "seq", "ts"), out="p", rows_per_bucket=9, earlier=peaks)
    assert sorted((r["seq"], r["key"], tuple(r["p"])) for r in result.collect()) == [row for row in brute_running_peak(data) if row[0] > half]


def test_running_count_with_composite_order(spark):
    # Tokens of made-up lines: (seq, pos) orders them.
    data = [(1, 0, "a"), (1, 1, "b"), (1, 2, "a"), (5, 0, "a"), (5, 1, "a"), (9, 0, "b")]
    df = spark.createDataFrame(data, "seq BIGINT, pos INT, word STRING")
    got = rows(running_count(df, ["word"], ["seq", "pos"], rows_per_bucket=2).select("seq", "pos", "word", "n"))
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (5, 0, "a", 3), (5, 1, "a", 4), (9, 0, "b", 2)]


def test_result_does_not_depend_on_partitioning(spark):
    data = make_rows(300, seed=5)
    df = spark.createDataFrame(data, "seq BIGINT, key STRING, vc INT, ts BIGINT")
    a = rows(running_count(df.repartition(1), ["key"], ["seq"], rows_per_bucket=9).select("seq", "n"))
    b = rows(running_count(df.repartition(17), ["key"], ["seq"], rows_per_bucket=9).select("seq", "n"))
    assert a == b


def test_buckets_stay_balanced_across_gaps(spark):
    # Made-up arrival numbers in two dense runs far apart, as after a gap between files.
    seqs = list(range(1, 601)) + list(range(10**15, 10**15 + 600))
    df = spark.createDataFrame([(s, "k") for s in seqs], "seq BIGINT, key STRING")
    from tideline.operators.running import _bucketed

    tagged, n_buckets = _bucketed(df, "seq", rows_per_bucket=100)
    sizes = sorted(r["count"] for r in tagged.groupBy("_bucket").count().collect())
    assert n_buckets >= 10 and max(sizes) <= 200
    got = rows(running_count(df, ["key"], ["seq"], rows_per_bucket=100).select("seq", "n"))
    assert [n for _, n in got] == list(range(1, 1201))


def test_more_rows_are_dealt_over_more_tasks(spark):
    from tideline.operators.running import spread

    numbers = spark.range(100)
    assert spread(numbers, ["id"], 100, rows_per_task=5).rdd.getNumPartitions() == 20
    assert spread(numbers, ["id"], 100, rows_per_task=50) is numbers
