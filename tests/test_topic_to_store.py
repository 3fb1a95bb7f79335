"""Readings from JSON messages into the keyed store. All messages are made up for the tests."""

import json
import os
import random
import re

import pyarrow as pa
import pytest

from tests.conftest import rows
from tests.test_streaming import arrive, cut, forget_last_commit
from tideline.operators.sensors import parse_reading_messages
from tideline.plans import streams
from tideline.sources.tables import STORE_SCHEMA
from tideline.streaming.epochs import read_epochs

MESSAGE_TYPES = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("value", pa.string())])

READABLE = {
    '{"id":"a","ts":1,"vc":2}': ("a", 1, 2),
    '{"id":"a","ts":-9223372036854775808,"vc":-0}': ("a", -(2**63), 0),
    '{"id":"","ts":0,"vc":null}': ("", 0, None),
    '{"id":"a \\"b\\" \\\\ \\u00e9\\n","ts":1,"vc":2}': ('a "b" \\ é\n', 1, 2),
    '{"id":"é🙂 ","ts":1,"vc":2}': ("é🙂 ", 1, 2),
    '{"id":"\\",\\"ts\\":1,\\"vc\\":2}","ts":5,"vc":6}': ('","ts":1,"vc":2}', 5, 6),
    '{"id":"' + "\\n" * 20_000 + '","ts":1,"vc":2}': ("\n" * 20_000, 1, 2),
}
UNREADABLE = [
    "", "null", "{}", '{"id":"a","ts":1,"vc":2', '{"id":"a","ts":1,"vc":2} ', ' {"id":"a","ts":1,"vc":2}', '{"id": "a","ts":1,"vc":2}', '{"id":"a","vc":2,"ts":1}',
    '{"id":"a","ts":1.0,"vc":2}', '{"id":"a","ts":1e3,"vc":2}', '{"id":"a","ts":01,"vc":2}', '{"id":"a","ts":+1,"vc":2}', '{"id":"a","ts":null,"vc":2}', '{"id":"a","ts":"1","vc":2}',
    '{"id":"a","ts":9223372036854775808,"vc":2}', '{"id":"a","ts":1,"vc":2147483648}', '{"id":1,"ts":1,"vc":2}', '{"id":null,"ts":1,"vc":2}', '{"id":"a"b","ts":1,"vc":2}',
    '{"id":"a\\","ts":1,"vc":2}', '{"id":"a\\x","ts":1,"vc":2}', '{"id":"a\\u12","ts":1,"vc":2}', '{"id":"a\tb","ts":1,"vc":2}', '{"id":"a","ts":1,"vc":2,"x":3}', '{"id":"a","ts":1,"vc":2}\n',
]


def test_strict_messages(spark):
    values = [*READABLE, *UNREADABLE, None]
    found = parse_reading_messages(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [tuple(row)[1:] for row in found] == [*((True, *reading) for reading in READABLE.values()), *[(False, None, None, None)] * (len(UNREADABLE) + 1)]


def merged(store, readings):
    """The table after every reading in turn."""
    table = {row[0]: row for row in store}
    for sensor, ts, vc in readings:
        old = table.get(sensor)
        number = int(old[2]) if old and re.fullmatch("[+-]?[0-9]+", old[2]) else None
        if vc is not None and (number is None or (ts, vc) > (number, old[1])):
            table[sensor] = (sensor, vc, str(ts))
    return sorted(table.values())


STORE = [("a", 5, "100"), ("b", 7, "+50"), ("gone", 1, "x"), ("B", 3, "soon"), ("old", 2, "7")]


@pytest.mark.parametrize("parts,seed", [(4, 1), (2, 2)])
def test_order_repeats_and_replays_do_not_matter(spark, scratch, monkeypatch, parts, seed):
    monkeypatch.setattr(streams, "COMPACT_EVERY", 2)
    rnd = random.Random(seed)
    readings = [(rnd.choice(["a", "b", "B", "b ", "new"]), rnd.choice([50, 99, 100, rnd.randrange(200)]), rnd.choice([None, 5, 7, rnd.randrange(40)])) for _ in range(60)]
    bodies = [json.dumps({"id": i, "ts": ts, "vc": vc}, separators=(",", ":")) for i, ts, vc in readings]
    bodies += rnd.choices(bodies, k=20) + ["cut {", None]
    rnd.shuffle(bodies)
    messages = [("sensor-readings", 0, k, 0, body) for k, body in enumerate(bodies)] + [("other", 0, 0, 0, '{"id":"a","ts":999,"vc":2}')]
    arrivals, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    store = spark.createDataFrame(STORE, STORE_SCHEMA)
    arrive(arrivals, cut(messages, parts)[:-1], MESSAGE_TYPES)
    streams.stream_sensor_topic_to_store(spark, arrivals, store, work, max_files=1)
    forget_last_commit(os.path.join(work, "checkpoint"))
    arrive(arrivals, cut(messages, parts)[-1:], MESSAGE_TYPES, first_index=parts - 1)
    got = streams.stream_sensor_topic_to_store(spark, arrivals, store, work, max_files=1)
    assert rows(got) == merged(STORE, readings)
    assert [row.value for row in read_epochs(spark, f"{work}/quarantine", "kafka_partition INT, kafka_offset BIGINT, value STRING").collect()] == ["cut {"]
