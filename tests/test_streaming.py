"""Streaming jobs fed in several micro-batches, stopped and resumed.

Input arrives as files in a folder, one file per micro-batch. Each job runs
over the first files, stops, and is started again with the same work folder
after more files arrived; the final result must equal the batch result.
"""

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import lines_df, rows
from tideline.operators import clickstream, ingest, sensors, text
from tideline.plans import streams
from tideline.streaming import launch
from tideline.streaming.epochs import read_epochs, unneeded_folders

LINE_TYPES = pa.schema([("seq", pa.int64()), ("file", pa.string()), ("value", pa.string())])
READING_TYPES = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])


def arrive(folder, batches, schema, first_index=0):
    """Write each batch as one Parquet file with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches, start=first_index):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in batch], schema=schema)
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def behavior_log(n=240, seed=1):
    """A made-up behaviour log with a hot user, repeats, late lines and junk."""
    rnd = random.Random(seed)
    out = []
    for seq in range(1, n + 1):
        kind = rnd.random()
        user = 0 if rnd.random() < 0.3 else rnd.randrange(12)
        ts = 1717372800 + rnd.randrange(4 * 86400)
        if kind < 0.05:
            value = "junk,line"
        elif kind < 0.1 and out:
            value = out[rnd.randrange(len(out))][2]  # a repeated earlier line
        else:
            value = f"{user},{rnd.randrange(99)},{rnd.randrange(9)},{rnd.choice(['pv', 'PV', 'buy', ' pv'])},{ts}"
        out.append((seq, "log.csv", value))
    return out


def cut(rows_, parts):
    size = -(-len(rows_) // parts)
    return [rows_[i:i + size] for i in range(0, len(rows_), size)]


def run_in_two_starts(job, spark, scratch, data, schema, parts=4, **kwargs):
    """Feed ``data`` as ``parts`` files: all but the last, stop, then the last."""
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    batches = cut(data, parts)
    arrive(arrivals, batches[:-1], schema)
    job(spark, arrivals, work, max_files=1, **kwargs)
    arrive(arrivals, batches[-1:], schema, first_index=len(batches) - 1)
    return job(spark, arrivals, work, max_files=1, **kwargs)


LINE_JOBS = [
    (streams.stream_ingest_behavior, ingest.ingest_behavior),
    (streams.stream_pv_total, clickstream.pv_total),
    (streams.stream_pv_running, clickstream.pv_running),
    (streams.stream_pv_per_user, clickstream.pv_per_user),
    (streams.stream_first_visits, clickstream.first_visits),
    (streams.stream_uv_daily, clickstream.uv_daily),
]


@pytest.mark.parametrize("job,batch_op", LINE_JOBS, ids=[j.__name__ for j, _ in LINE_JOBS])
def test_behavior_streams_equal_batch(spark, scratch, job, batch_op):
    data = behavior_log()
    got = run_in_two_starts(job, spark, scratch, data, LINE_TYPES)
    want = batch_op(lines_df(spark, [v for _, _, v in data]))
    assert rows(got) == rows(want.select(*got.columns))


def test_expiring_uv_drops_lines_for_closed_days(spark, scratch):
    day = 86400
    base = 1717372800
    batches = [
        [(1, "f", f"1,1,1,pv,{base + 10}"), (2, "f", f"2,1,1,pv,{base + 20}")],
        [(3, "f", f"3,1,1,pv,{base + 3 * day}")],  # moves the watermark past day one
        [(4, "f", f"1,1,1,pv,{base + 3 * day + 5}")],  # day one's state is evicted after this batch
        [(5, "f", f"4,1,1,pv,{base + 30}")],  # too late for day one: ignored
    ]
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, batches, LINE_TYPES)
    got = rows(streams.stream_uv_daily_expiring(spark, arrivals, work, max_files=1, allowed_lateness="1 day"))
    assert got == [("2024-06-03", 2), ("2024-06-06", 2)]


def test_visitors_are_combined_before_they_are_shuffled(spark, scratch, monkeypatch):
    """A crawler's views of a day must not all travel to one task."""
    started = []
    start = launch.start_foreach_batch
    monkeypatch.setattr(launch, "start_foreach_batch", lambda *args, **kwargs: started.append(start(*args, **kwargs)) or started[-1])
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, [behavior_log()], LINE_TYPES)
    streams.stream_uv_daily(spark, arrivals, work)
    plan = started[0]._jsq.explainInternal(False)
    scan_first = plan[plan.index("Physical Plan"):].splitlines()[::-1]
    kinds = [next(kind for kind in ("Aggregate", "Exchange") if kind in line) for line in scan_first if "Aggregate" in line or "Exchange" in line]
    assert kinds[:2] == ["Aggregate", "Exchange"]


# Made-up text lines; 'x' repeats inside its first micro-batch.
TEXT = ["x y x", "b x", "", "  ", "y  z ", "x,", "Z z", "x y"]


@pytest.mark.parametrize(
    "job,batch_op",
    [
        (streams.stream_word_count, lambda w: text.word_count(w)),
        (streams.stream_word_count_running, lambda w: text.word_count_running(w)),
        (streams.stream_first_seen_words, lambda w: text.first_seen_words(w)),
    ],
    ids=["word_count", "word_count_running", "first_seen_words"],
)
def test_text_streams_equal_batch(spark, scratch, job, batch_op):
    data = [(i + 1, "t.txt", v) for i, v in enumerate(TEXT * 3)]
    got = run_in_two_starts(job, spark, scratch, data, LINE_TYPES)
    want = batch_op(text.tokens(lines_df(spark, TEXT * 3)))
    assert rows(got) == rows(want.select(*got.columns))


def readings(n=200, seed=4):
    """Made-up readings: a hot sensor, ties, nulls, late and repeated readings."""
    rnd = random.Random(seed)
    out = []
    for seq in range(1, n + 1):
        sid = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", "B", "b "])
        vc = None if rnd.random() < 0.05 else rnd.randrange(6)
        out.append((seq, sid, 1_000_000 - rnd.randrange(10**5), vc))
    return out


SENSOR_JOBS = [
    (streams.stream_sensor_peak_running, lambda r: sensors.sensor_peak_running(r)),
    (streams.stream_sensor_peak, sensors.sensor_peak),
    (streams.stream_sensor_latest, sensors.sensor_latest),
    (streams.stream_sensor_hash, sensors.hash_entries),
    (streams.stream_sensor_to_topic, sensors.topic_messages),
]


@pytest.mark.parametrize("job,batch_op", SENSOR_JOBS, ids=[j.__name__ for j, _ in SENSOR_JOBS])
def test_sensor_streams_equal_batch(spark, scratch, job, batch_op):
    data = readings()
    got = run_in_two_starts(job, spark, scratch, data, READING_TYPES)
    want = batch_op(spark.createDataFrame(data, "seq BIGINT, id STRING, ts BIGINT, vc INT"))
    assert rows(got) == rows(want.select(*got.columns))


def test_store_upsert_stream(spark, scratch):
    data = readings()
    store = spark.createDataFrame([("a", 1, "1"), ("gone", 2, "2")], "id STRING, vc BIGINT, ts STRING")
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    batches = cut(data, 3)
    arrive(arrivals, batches[:2], READING_TYPES)
    streams.stream_sensor_store_upsert(spark, arrivals, store, work, max_files=1)
    arrive(arrivals, batches[2:], READING_TYPES, first_index=2)
    got = streams.stream_sensor_store_upsert(spark, arrivals, store, work, max_files=1)
    want = sensors.sensor_store_upsert(store, spark.createDataFrame(data, "seq BIGINT, id STRING, ts BIGINT, vc INT"))
    assert rows(got) == rows(want)


def test_ad_clicks_stream_rewrites_complete_output(spark, scratch):
    values = ["1,7,north,a,1", "1,7,north,a,1", "2,007,north,b,0", "x,7,south,c,y", "3,8,north,a,2,", "bad"]
    data = [(i + 1, "c.csv", v) for i, v in enumerate(values)]
    got = run_in_two_starts(streams.stream_ad_clicks_by_province, spark, scratch, data, LINE_TYPES, parts=3)
    assert rows(got) == [(7, "north", 3), (7, "south", 1), (8, "north", 1)]
    text_root = os.path.join(scratch, "work", "text")
    newest = max(os.listdir(text_root), key=lambda name: int(name.split("=")[1]))
    lines = spark.read.text(os.path.join(text_root, newest)).collect()
    assert sorted(r[0] for r in lines) == ["(7:north,3)", "(7:south,1)", "(8:north,1)"]


MESSAGE_TYPES = pa.schema([
    ("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
    ("ts", pa.timestamp("us", tz="UTC")), ("value", pa.string()),
])


def messages():
    """Made-up bus messages on two line topics and one other, with a null body and a redelivery."""
    import datetime as dt

    t = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    out = []
    for i, (topic, value) in enumerate([
        ("lines-first", "a b"), ("lines-second", "c"), ("lines-first", None), ("sensor-readings", "{}"),
        ("lines-first", ""), ("lines-second", "a  "), ("lines-first", "a b"),
    ]):
        out.append((topic, 0, i, t, value))
    return out


def test_message_streams(spark, scratch):
    data = messages()
    fan = run_in_two_starts(streams.fan_out, spark, os.path.join(scratch, "fan"), data, MESSAGE_TYPES, parts=3)
    assert rows(fan) == rows(spark.createDataFrame([
        ("merged", "a b----first"), ("merged", "c----second"), ("merged", "----first"), ("merged", "a  ----second"),
        ("merged", "a b----first"), ("first", "a b"), ("first", ""), ("first", "a b"), ("second", "c"),
        ("second", "a  "),
    ], "output STRING, value STRING"))
    union = run_in_two_starts(streams.stream_union_lines, spark, os.path.join(scratch, "u"), data, MESSAGE_TYPES)
    assert sorted(r[0] for r in union.collect()) == sorted(["a b", "c", "", "a  ", "a b"])
    words = run_in_two_starts(streams.union_word_count, spark, os.path.join(scratch, "w"), data, MESSAGE_TYPES)
    assert rows(words) == [("", 1), ("a", 3), ("b", 2), ("c", 1)]
    first = run_in_two_starts(streams.topic_values, spark, os.path.join(scratch, "t"), data, MESSAGE_TYPES)
    assert rows(first) == [(0, 0, "a b"), (0, 4, ""), (0, 6, "a b")]


def test_first_visits_with_expiry_ignore_lines_for_closed_days(spark, scratch):
    day = 86400
    base = 1717372800
    batches = [
        [(1, "f", f"1,1,1,pv,{base + 10}"), (2, "f", f"1,1,1,pv,{base + 5}")],  # same pair twice in one batch
        [(3, "f", f"2,1,1,pv,{base + 3 * day}")],  # moves the watermark past day one
        [(4, "f", f"3,1,1,pv,{base + 3 * day + 5}")],  # day one's state is evicted after this batch
        [(5, "f", f"4,1,1,pv,{base + 30}")],  # too late for day one: ignored
    ]
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, batches, LINE_TYPES)
    got = rows(streams.stream_first_visits(spark, arrivals, work, max_files=1, expire_after="1 day"))
    assert got == [(1, "2024-06-03", 1, base + 10), (2, "2024-06-06", 3, base + 3 * day), (3, "2024-06-06", 4, base + 3 * day + 5)]


def forget_last_commit(checkpoint):
    """Make the next start replay the last micro-batch, as after a crash before its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    return int(last)


@pytest.mark.parametrize(
    "job", [streams.stream_word_count, streams.stream_sensor_hash, streams.stream_pv_running,
            streams.stream_word_count_running],
    ids=["changelog", "keyed_table", "running_count", "keyed_running"],
)
def test_replayed_micro_batch_leaves_output_unchanged(spark, scratch, job):
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    if job is streams.stream_sensor_hash:
        arrive(arrivals, cut(readings(), 3), READING_TYPES)
    elif job in (streams.stream_word_count, streams.stream_word_count_running):
        arrive(arrivals, cut([(i + 1, "t.txt", v) for i, v in enumerate(TEXT * 3)], 3), LINE_TYPES)
    else:
        arrive(arrivals, cut(behavior_log(), 3), LINE_TYPES)
    before = rows(job(spark, arrivals, work, max_files=1))
    replayed = forget_last_commit(os.path.join(work, "checkpoint"))
    assert replayed == 2
    folder = "hash" if job is streams.stream_sensor_hash else "output"
    marker = os.path.join(work, folder, "epoch=2", "_SUCCESS")
    written = os.path.getmtime(marker)
    after = rows(job(spark, arrivals, work, max_files=1))
    assert os.path.getmtime(marker) > written  # micro-batch 2 really ran again
    assert after == before


def test_compacted_changelog_reads_the_same(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    data = [(i + 1, "t.txt", v) for i, v in enumerate(TEXT * 3)]
    got = run_in_two_starts(streams.stream_word_count, spark, scratch, data, LINE_TYPES, parts=6)
    snapshots = os.path.join(scratch, "work", "output", "_snapshots")
    assert sorted(os.listdir(snapshots)) == ["epoch=2", "epoch=4"]
    assert rows(got) == rows(text.word_count(text.tokens(lines_df(spark, TEXT * 3))))


def test_replayed_micro_batch_builds_its_snapshot_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, cut([(i + 1, "t.txt", v) for i, v in enumerate(TEXT * 3)], 3), LINE_TYPES)
    before = rows(streams.stream_word_count(spark, arrivals, work, max_files=1))
    assert os.listdir(os.path.join(work, "output", "_snapshots")) == ["epoch=2"]
    assert forget_last_commit(os.path.join(work, "checkpoint")) == 2
    assert rows(streams.stream_word_count(spark, arrivals, work, max_files=1)) == before


# Jobs that carry values per key, with the folder under the work folder that holds them.
KEYED_JOBS = [(streams.stream_word_count, "output"), (streams.stream_word_count_running, "state")]


@pytest.mark.parametrize("job,folder", KEYED_JOBS, ids=[f"{job.__name__}" for job, _ in KEYED_JOBS])
def test_old_folders_can_go(spark, scratch, monkeypatch, job, folder):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    batches = cut([(i + 1, "t.txt", v) for i, v in enumerate(TEXT * 3)], 8)
    arrive(arrivals, batches[:6], LINE_TYPES)
    job(spark, arrivals, work, max_files=1)
    changes = os.path.join(work, folder)
    half_written = os.path.join(changes, "_snapshots", "epoch=5")
    os.makedirs(half_written)  # as a crash leaves it
    old = unneeded_folders(spark, changes)
    assert sorted(os.path.relpath(path, changes) for path in old) == ["_snapshots/epoch=2", *(f"epoch={n}" for n in range(5))]
    for path in old:
        shutil.rmtree(path)  # made by this test's own job
    # A replay of the newest micro-batch still finds what it starts from.
    assert forget_last_commit(os.path.join(work, "checkpoint")) == 5
    arrive(arrivals, batches[6:], LINE_TYPES, first_index=6)
    want = {streams.stream_word_count: text.word_count, streams.stream_word_count_running: text.word_count_running}[job]
    got = job(spark, arrivals, work, max_files=1)
    assert rows(got) == rows(want(text.tokens(lines_df(spark, TEXT * 3))).select(*got.columns))


def test_a_micro_batch_writes_only_the_keys_it_touches(spark, scratch):
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, [[(1, "t", "a b c")], [(2, "t", "b d")]], LINE_TYPES)
    streams.stream_word_count_running(spark, arrivals, work, max_files=1)
    carried = read_epochs(spark, os.path.join(work, "state"), "word STRING, _carried BIGINT")
    assert rows(carried) == [("a", 1, 0), ("b", 1, 0), ("b", 2, 1), ("c", 1, 0), ("d", 1, 1)]


def test_first_occurrences_refuse_input_out_of_arrival_order(spark, scratch):
    # Made-up lines whose second file holds older arrival numbers than the first.
    batches = [[(10, "t", "a b")], [(3, "t", "c")]]
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, batches, LINE_TYPES)
    with pytest.raises(Exception, match="arrival order"):
        streams.stream_first_seen_words(spark, arrivals, work, max_files=1)


@pytest.mark.parametrize(
    "job",
    [streams.stream_pv_running, streams.stream_word_count_running],
    ids=["pv_running", "word_count_running"],
)
def test_running_outputs_refuse_input_out_of_arrival_order(spark, scratch, job):
    # Made-up lines whose second file holds older arrival numbers than the first.
    batches = [[(10, "t", "1,1,1,pv,1717372800 a")], [(3, "t", "1,1,1,pv,1717372801 a")]]
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    arrive(arrivals, batches, LINE_TYPES)
    with pytest.raises(Exception, match="arrival order"):
        job(spark, arrivals, work, max_files=1)



def test_console_sink_runs_with_a_label(spark, scratch):
    from tideline.streaming.sources import line_stream

    arrivals = os.path.join(scratch, "in")
    arrive(arrivals, [[(1, "t", "red blue")]], LINE_TYPES)
    counts = text.word_count(text.tokens(line_stream(spark, arrivals)))
    query = launch.start_console(
        counts, label="words", trigger={"availableNow": True}, checkpoint=os.path.join(scratch, "ckpt")
    )
    launch.await_done(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == 1
