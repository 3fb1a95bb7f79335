"""Visits, hot items and credited purchases against row-by-row versions. All lines are made up for the tests."""

import random

import pytest

from tests.conftest import lines_df, rows
from tideline.operators.adclicks import ad_clicks_in_time
from tideline.operators.visits import ad_purchase_report, hot_items, user_visits

MIDNIGHT = 1717459200
KINDS = ["pv", "PV", " pv", "buy", "Buy", "cart"]


def actions(n, seed, days=3, crawler=0.5):
    """(user, item, behavior, ts) with a crawler who acts all the time, repeats and times around midnight."""
    rnd = random.Random(seed)
    found = []
    for _ in range(n):
        user = 0 if rnd.random() < crawler else rnd.randrange(1, 9)
        ts = rnd.choice([MIDNIGHT + rnd.randrange(-2000, 2000), MIDNIGHT + rnd.randrange(-86400, days * 86400), MIDNIGHT + 300 * rnd.randrange(-9, 9)])
        found.append(rnd.choice(found) if found and rnd.random() < 0.1 else (user, rnd.randrange(12), rnd.choice(KINDS), ts))
    return found


def behavior_lines(spark, rows_):
    bad = ["", "1,2,3,pv", "x,2,3,pv,5", "1,2,3,pv,-1", "1,2,3,buy,253402300800"]
    return lines_df(spark, [*(f"{user},{item},3,{kind},{ts}" for user, item, kind, ts in rows_), *bad])


@pytest.mark.parametrize("gap", [1800, 0, 100_000])
def test_visits(spark, gap):
    log = actions(600, 1)
    want = []
    for user, _, kind, ts in sorted(log, key=lambda a: (a[0], a[3])):
        if not want or want[-1][0] != user or ts - want[-1][2] > gap:
            want.append([user, ts, ts, 0, 0, 0])
        want[-1][2] = ts
        want[-1][3] += 1
        want[-1][4] += kind.lower() == "pv"
        want[-1][5] += kind.lower() == "buy"
    assert rows(user_visits(behavior_lines(spark, log), gap)) == sorted(map(tuple, want))


def test_visits_at_the_limit_and_over_several_days(spark):
    log = [(1, 1, "pv", 0), (1, 1, "pv", 1800), (1, 1, "pv", 3601), (2, 1, "buy", 86399), (2, 1, "pv", 86400)]
    log += [(3, 1, "cart", ts) for ts in range(80_000, 280_000, 1500)]
    assert rows(user_visits(behavior_lines(spark, log))) == [(1, 0, 1800, 2, 2, 0), (1, 3601, 3601, 1, 1, 0), (2, 86399, 86400, 2, 1, 1), (3, 80_000, 279_500, 134, 0, 0)]


def test_hot_items(spark):
    log = actions(800, 2, days=1) + [(1, 5, "pv", 0), (1, 5, "pv", 299), (1, 4, "pv", 300)]
    views = [(item, ts) for _, item, kind, ts in log if kind.lower() == "pv"]
    want = []
    for end in sorted({ts // 300 * 300 + 300 * k for _, ts in views for k in range(1, 13)}):
        counts = {}
        for item, ts in views:
            if end - 3600 <= ts < end:
                counts[item] = counts.get(item, 0) + 1
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:5]
        want += [(end, rank, item, n) for rank, (item, n) in enumerate(best, 1)]
    assert rows(hot_items(behavior_lines(spark, log))) == want
    with pytest.raises(ValueError):
        hot_items(behavior_lines(spark, log), length=1000)


def test_purchases_are_credited_to_the_latest_click(spark):
    rnd = random.Random(4)
    log = actions(500, 3)
    clicks = [(user, rnd.randrange(6), ts + rnd.choice([0, 0, -86400, -86401, 1, -5])) for user, _, _, ts in rnd.choices(log, k=300)]
    bad = ["x,1,p,c,5", "1,x,p,c,5", "1,1,p,c,x", "1,1,p,c", "1,1,p,c,-1", ",1,p,c,9"]
    report = {ad: [0, 0, set()] for _, ad, _ in clicks}
    for _, ad, _ in clicks:
        report[ad][0] += 1
    for user, _, kind, ts in log:
        found = max(((c[2], seq, c[1]) for seq, c in enumerate(clicks) if c[0] == user and ts - 86400 <= c[2] <= ts), default=None)
        if kind.lower() == "buy" and found:
            report[found[2]][1] += 1
            report[found[2]][2].add(user)
    click_lines = lines_df(spark, [*(f"{user},{ad},p,c,{ts}" for user, ad, ts in clicks), *bad])
    got = ad_purchase_report(click_lines, behavior_lines(spark, log))
    assert rows(got) == sorted((ad, n, bought, len(buyers)) for ad, (n, bought, buyers) in report.items())


@pytest.mark.parametrize("rows_per_bucket", [7, 10**6])
def test_late_clicks_do_not_count(spark, rows_per_bucket):
    rnd = random.Random(6)
    clicks = [(rnd.randrange(4), rnd.choice(["p", "P", ""]), 10**6 + 60 * i - rnd.choice([0, 0, 3600, 3601, 9000])) for i in range(200)]
    newest, want = 0, {}
    for ad, province, ts in clicks:
        newest = max(newest, ts)
        if ts >= newest - 3600:
            want[ad, province] = want.get((ad, province), 0) + 1
    lines = [f"u,{ad},{province},c,{ts}" for ad, province, ts in clicks]
    lines.insert(50, "u,1,p,c,253402300800")  # out of range: ignored, also as the newest
    assert rows(ad_clicks_in_time(lines_df(spark, lines), rows_per_bucket=rows_per_bucket)) == sorted((*key, n) for key, n in want.items())


def test_empty_logs(spark):
    empty = lines_df(spark, ["x"]).limit(0)
    for result in (user_visits(empty), hot_items(empty), ad_purchase_report(empty, empty), ad_clicks_in_time(empty)):
        assert rows(result) == []
