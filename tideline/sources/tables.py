"""Fixed schemas of the stored tables and a reader that enforces them.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reading with a declared schema keeps types stable and skips inference; the
scan then prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Raw captured lines: arrival number, source file, the line itself.
LINE_SCHEMA = "seq BIGINT, file STRING, value STRING"
# Typed sensor readings in arrival order; ts in epoch milliseconds.
READING_SCHEMA = "seq BIGINT, id STRING, ts BIGINT, vc INT"
# The keyed SQL table that sensor jobs upsert into.
STORE_SCHEMA = "id STRING, vc BIGINT, ts STRING"
# Records captured from a message bus, one row per delivered message.
MESSAGE_SCHEMA = "topic STRING, kafka_partition INT, kafka_offset BIGINT, ts TIMESTAMP, value STRING"

SCHEMAS = {
    "behavior_lines": LINE_SCHEMA,
    "ad_click_lines": LINE_SCHEMA,
    "sensor_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
    "sensor_store": STORE_SCHEMA,
    "sensor_store_large": STORE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` under ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
