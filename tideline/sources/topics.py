"""Message topics: live Kafka subscriptions and captured message tables.

Both give rows shaped like Spark's Kafka source after the value is cast to
text: ``topic, kafka_partition, kafka_offset, ts, value``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    *,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to ``topics`` and return message values as text.

    Needs the Spark Kafka connector on the classpath. A streaming query
    resumes from its checkpoint, not from consumer-group offsets.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


@dataclass
class KafkaSource:
    """A live Kafka cluster to read topics from; addresses come from the caller.

    ``max_offsets_per_trigger`` bounds a micro-batch the way ``max_files``
    does for file input.
    """

    bootstrap_servers: str
    starting_offsets: str = "earliest"
    max_offsets_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, topics: str | Iterable[str], streaming: bool = True) -> DataFrame:
        options = dict(self.options)
        if self.max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        return read_kafka_topic(
            spark, self.bootstrap_servers, topics, starting_offsets=self.starting_offsets,
            streaming=streaming, options=options,
        )


def topic_values(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Non-null message values of ``topics``; redelivered messages stay.

    Works on batch and streaming input; the topic filter reaches the scan.
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    return messages.where(F.col("topic").isin(names) & F.col("value").isNotNull())
