"""Readers: line tables, raw text folders, captured and live message topics."""

from tideline.sources.tables import (
    LINE_SCHEMA,
    READING_SCHEMA,
    STORE_SCHEMA,
    MESSAGE_SCHEMA,
    read_table,
    table_path,
)
from tideline.sources.text_files import read_text_lines
from tideline.sources.topics import topic_values, read_kafka_topic

__all__ = [
    "LINE_SCHEMA",
    "READING_SCHEMA",
    "STORE_SCHEMA",
    "MESSAGE_SCHEMA",
    "read_table",
    "table_path",
    "read_text_lines",
    "topic_values",
    "read_kafka_topic",
]
