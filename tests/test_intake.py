"""Intake of arriving log files. The lines are made up for the tests."""

import os
import random

import pytest

from tests.conftest import rows, tables
from tests.test_streaming import LINE_TYPES, arrive, behavior_log, cut, forget_last_commit
from tideline.operators import ingest, text
from tideline.plans import streams
from tideline.sources.text_files import stream_text_lines
from tideline.streaming import intake
from tideline.streaming.epochs import read_epochs

QUARANTINE_ROW = "log STRING, seq BIGINT, file STRING, value STRING, reason STRING"


def click_log(n=120, seed=2):
    rnd = random.Random(seed)
    kinds = ["{u},{a},p,c,{t}", "x,{a},p,c,{t}", "{u},{a},p,c,junk", "{u},ad{a},p,c,{t}", "{u},{a},p,c,{t},6", "", "{u},{a},p,c,{t},"]
    return [(seq, f"clicks-{seq % 3}", rnd.choice(kinds).format(u=rnd.randrange(9), a=rnd.randrange(5), t=rnd.randrange(-5, 10**6))) for seq in range(1, n + 1)]


def number(text, bits):
    bare = text[1:] if text[:1] in ("+", "-") else text
    return int(text) if bare.isascii() and bare.isdigit() and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def accounts(log, lines):
    """The account of each file, line by line."""
    found = {}
    for file, value in lines:
        fields = value.split(",")
        while len(fields) > 1 and not fields[-1]:
            fields.pop()
        if log == "behavior":
            good = len(fields) >= 5 and None not in (number(fields[0], 64), number(fields[1], 64), number(fields[2], 32), number(fields[4], 64))
        else:
            good = len(fields) == 5 and number(fields[1], 64) is not None
        account = found.setdefault(file, [0, 0, 0, []])
        account[0] += 1
        account[1 if good else 2] += 1
        if good and number(fields[4], 64) is not None:
            account[3].append(number(fields[4], 64))
    return [(log, file, n, good, bad, min(ts, default=None), max(ts, default=None)) for file, (n, good, bad, ts) in found.items()]


@pytest.mark.parametrize("parts", [2, 5])
def test_accounts_after_a_stop_and_a_replay(spark, scratch, parts, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    behavior, clicks, work = (os.path.join(scratch, name) for name in ("behavior", "clicks", "work"))
    logs = [(seq, f"file-{seq % 4}", value) for seq, _, value in behavior_log()], click_log()
    for folder, log in zip((behavior, clicks), logs):
        arrive(folder, cut(log, parts)[:-1], LINE_TYPES)
    streams.stream_log_intake(spark, behavior, clicks, work, max_files=1)
    forget_last_commit(os.path.join(work, "checkpoint"))
    for folder, log in zip((behavior, clicks), logs):
        arrive(folder, cut(log, parts)[-1:], LINE_TYPES, first_index=parts - 1)
    got = streams.stream_log_intake(spark, behavior, clicks, work, max_files=1)
    assert rows(got) == sorted(accounts("behavior", [r[1:] for r in logs[0]]) + accounts("ad_click", [r[1:] for r in logs[1]]))

    lines = [spark.createDataFrame(log, "seq BIGINT, file STRING, value STRING") for log in logs]
    assert rows(read_epochs(spark, f"{work}/behavior", streams.BEHAVIOR_ROW).drop("epoch")) == rows(ingest.ingest_behavior(lines[0]))
    assert rows(read_epochs(spark, f"{work}/ad_click", streams.AD_CLICK_ROW).drop("epoch")) == rows(ingest.ingest_ad_clicks(lines[1]))
    rejected = read_epochs(spark, f"{work}/quarantine", QUARANTINE_ROW).drop("epoch", "log")
    assert rows(rejected) == rows(ingest.behavior_quarantine(lines[0]).union(ingest.ad_click_quarantine(lines[1])))


def write_text(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as file:
        file.write("".join(lines))


def test_raw_text_files_as_they_arrive(spark, scratch):
    behavior, clicks, work = (os.path.join(scratch, name) for name in ("behavior", "clicks", "work"))
    write_text(behavior, "a b.csv", ["user,item,category,behavior,ts\n", "1,2,3,pv,10\r\n", "1,2,3,pv,12\n"])
    write_text(clicks, "ü.csv", ["1,2,p,c,7"])
    run = lambda: streams.stream_log_intake(spark, *(stream_text_lines(spark, folder, 1) for folder in (behavior, clicks)), work)
    run()
    write_text(behavior, "b.csv", ["\n", "5,6,7,buy,1\n"])
    found = {os.path.basename(row.file): tuple(row)[2:] for row in run().collect()}
    assert sorted(found.values(), key=repr) == sorted([(3, 2, 1, 10, 12), (2, 1, 1, 1, 1), (1, 1, 0, 7, 7)], key=repr)
    assert found["b.csv"] == (2, 1, 1, 1, 1)


@pytest.mark.parametrize("job", [streams.stream_word_count, streams.stream_pv_total])
def test_live_jobs_over_text_files(spark, scratch, job):
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    write_text(arrivals, "1.txt", ["a b a\n", "1,2,3,pv,10\n"])
    job(spark, stream_text_lines(spark, arrivals), work)
    write_text(arrivals, "2.txt", ["b\n", "1,2,3,PV,11\n"])
    got = rows(job(spark, stream_text_lines(spark, arrivals), work))
    assert got == ([(2,)] if job is streams.stream_pv_total else [("1,2,3,PV,11", 1), ("1,2,3,pv,10", 1), ("a", 2), ("b", 2)])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_accounts_of_whole_tables(spark, scratch, name):
    inputs = [f"{tables(name)}/{log}_lines.parquet" for log in ("behavior", "ad_click")]
    # A stream reads folders; each table is one file.
    for path in inputs:
        os.makedirs(os.path.join(scratch, os.path.basename(path)))
        os.symlink(path, os.path.join(scratch, os.path.basename(path), "0.parquet"))
    got = streams.stream_log_intake(spark, *(os.path.join(scratch, os.path.basename(path)) for path in inputs), os.path.join(scratch, "work"))
    want = [row for log, path in zip(("behavior", "ad_click"), inputs) for row in accounts(log, map(tuple, spark.read.parquet(path).select("file", "value").collect()))]
    assert rows(got) == sorted(want)


def test_tasks_take_little_input_at_a_time(spark, scratch, monkeypatch):
    key, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(key)
    monkeypatch.setattr(intake, "start_foreach_batch", lambda *args: seen.append(spark.conf.get(key)))
    intake.start_intake({"behavior": spark.createDataFrame([], "seq BIGINT, file STRING, value STRING")}, scratch)
    assert seen == [str(intake.TASK_BYTES)] and spark.conf.get(key) == before
