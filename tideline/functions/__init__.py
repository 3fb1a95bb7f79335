"""Column expressions shared by the operators."""

from tideline.functions.fields import split_fields, field, split_tokens
from tideline.functions.numbers import parse_long, parse_int, trim_control
from tideline.functions.time import day_of, to_epoch_seconds, MAX_EPOCH_SECONDS
from tideline.functions.render import reading_json, reading_text, count_line

__all__ = [
    "split_fields",
    "field",
    "split_tokens",
    "parse_long",
    "parse_int",
    "trim_control",
    "day_of",
    "to_epoch_seconds",
    "MAX_EPOCH_SECONDS",
    "reading_json",
    "reading_text",
    "count_line",
]
