"""Topic readers and writers, and command-line targets, with stand-ins: no test may start a server."""

import datetime

import pytest

from tests.conftest import rows, tables
from tideline.plans import jobs, streams
from tideline.sinks.topics import publish, start_publishing
from tideline.sources.topics import KafkaSource, read_kafka_topic

KAFKA_ROW = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"


class Recorder:
    """Keeps what a reader or writer is told; any last call gives ``result``."""

    def __init__(self, result=None):
        self.told, self.result = {}, result

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def trigger(self, **how):
        self.told["trigger"] = how
        return self

    def load(self):
        return self.result

    def save(self):
        self.told["saved"] = True

    def start(self):
        return "started"


class StandIn:
    def __init__(self, **parts):
        self.__dict__.update(parts)

    def select(self, *columns):
        self.columns = columns
        return self


def test_topic_reader_options(spark):
    moment = datetime.datetime(2024, 6, 3)
    message = spark.createDataFrame([(None, b"\xc3\xa9", "t", 3, 9, moment, 0), (None, None, "t", 3, 10, moment, 0)], KAFKA_ROW)
    stream, batch = Recorder(message), Recorder(message)
    source = KafkaSource("one:1,two:2", starting_offsets="latest", max_offsets_per_trigger=50, options={"failOnDataLoss": "false"})
    got = source.read(StandIn(readStream=stream, read=batch), ["t", "u"])
    assert stream.told == {"format": "kafka", "kafka.bootstrap.servers": "one:1,two:2", "subscribe": "t,u", "startingOffsets": "latest", "maxOffsetsPerTrigger": "50", "failOnDataLoss": "false"}
    assert rows(got) == [("t", 3, 9, moment, "é"), ("t", 3, 10, moment, None)]
    read_kafka_topic(StandIn(readStream=stream, read=batch), "one:1", "t", streaming=False)
    assert batch.told == {"format": "kafka", "kafka.bootstrap.servers": "one:1", "subscribe": "t", "startingOffsets": "earliest"}


def test_topic_writer_options():
    writer = Recorder()
    messages = StandIn(write=writer, writeStream=Recorder())
    publish(messages, "one:1", "t", "all")
    assert messages.columns == ("key", "value")
    assert writer.told == {"format": "kafka", "kafka.bootstrap.servers": "one:1", "kafka.acks": "all", "topic": "t", "saved": True}
    assert start_publishing(messages, "one:1", "t", "/checkpoint") == "started"
    assert messages.writeStream.told == {"format": "kafka", "kafka.bootstrap.servers": "one:1", "kafka.acks": "0", "topic": "t", "checkpointLocation": "/checkpoint", "trigger": {"availableNow": True}}


@pytest.mark.parametrize("job,option", [("sensor-to-topic", "kafka"), ("sensor-hash", "client_factory"), ("sensor-store-upsert", "jdbc"), ("sensor-topic-to-store", "jdbc")])
def test_streaming_command_line_names_targets(spark, monkeypatch, job, option):
    """Addresses and the password are made up for the test."""
    told = {}

    def stand_in(*args, **kwargs):
        told.update(kwargs)
        return spark.range(0)

    monkeypatch.setattr(streams, "STORE_JOBS", dict.fromkeys(streams.STORE_JOBS, stand_in))
    monkeypatch.setattr(streams, "COMMANDS", dict.fromkeys(streams.COMMANDS, stand_in))
    monkeypatch.setenv("MADE_UP", "word")
    streams.main([job, "--input", "/in", "--work", "/work", "--store", tables("sf0.001"), "--kafka-servers", "k:1", "--topic", "t", "--jdbc-url", "jdbc:x", "--jdbc-user", "u", "--jdbc-password-env", "MADE_UP", "--hash-nodes", "a:1,b:2", "--hash-password-env", "MADE_UP"])
    target = told[option]
    if option == "kafka":
        assert (target.bootstrap_servers, target.topic, target.acks) == ("k:1", "t", "0")
    elif option == "jdbc":
        assert (target.url, target.table, target.properties) == ("jdbc:x", "sensor", {"user": "u", "password": "word"})
    else:
        assert (target.nodes, target.password) == ([("a", 1), ("b", 2)], "word")


def test_batch_command_line_names_targets(spark, monkeypatch):
    told = []
    for name in ("sensor_topic_job", "sensor_hash_job", "sensor_store_upsert_job"):
        monkeypatch.setattr(jobs, name, lambda spark, path, target: told.append(target))
    for job in ("sensor-topic", "sensor-hash", "sensor-store-upsert"):
        jobs.main([job, "--input", "/in", "--kafka-servers", "k:1", "--topic", "t", "--hash-nodes", "a:1", "--jdbc-url", "jdbc:x"])
    assert (told[0].topic, told[1].nodes, told[2].url) == ("t", [("a", 1)], "jdbc:x")
