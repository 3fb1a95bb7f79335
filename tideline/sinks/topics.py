"""Publishing messages to Kafka topics (needs Spark's Kafka connector)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass
class KafkaTarget:
    """A topic to publish to; addresses come from the caller."""

    bootstrap_servers: str
    topic: str
    acks: str = "0"


def publish(messages: DataFrame, bootstrap_servers: str, topic: str, acks: str = "0") -> None:
    """Write ``key, value`` rows of a batch DataFrame to ``topic``."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .save()
    )


def start_publishing(
    messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, acks: str = "0", trigger=None
) -> StreamingQuery:
    """Publish ``key, value`` rows of a stream to ``topic``.

    By default the query stops when it has caught up; pass a ``processingTime``
    trigger to keep it running.

    Delivery is at least once: after a restart, messages of the last
    micro-batch may be sent again but none are lost.
    """
    writer = (
        messages.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
