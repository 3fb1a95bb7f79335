"""Streaming reads of stored tables.

A folder of Parquet files is read as a stream: each new file is new input,
files are taken in modification-time order, and ``max_files_per_trigger``
bounds the size of a micro-batch. Live message buses use
:func:`tideline.sources.topics.read_kafka_topic` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA, READING_SCHEMA


def table_stream(
    spark: SparkSession, path: str | DataFrame, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files under ``path`` as a stream with a fixed ``schema``.

    A streaming DataFrame in place of the path is taken as it is, so every job
    also runs over text files, a socket or any other source of such rows.
    """
    if isinstance(path, DataFrame):
        return path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw lines: ``seq, file, value``."""
    return table_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)


def reading_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving typed sensor readings: ``seq, id, ts, vc``."""
    return table_stream(spark, path, READING_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured bus messages as a stream, shaped like the Kafka source."""
    return table_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP text server, shaped like a line table without arrival numbers.

    A socket cannot replay data after a failure, so results are not
    fault-tolerant; production jobs read files or Kafka instead.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return lines.select(F.lit(None).cast("bigint").alias("seq"), F.lit(f"{host}:{port}").alias("file"), "value")
