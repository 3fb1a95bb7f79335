"""Epoch times to calendar days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last second of 9999-12-31 UTC: the largest time a 'yyyy-MM-dd' day can name.
MAX_EPOCH_SECONDS = 253402300799

_UNITS = {"seconds": 1, "milliseconds": 1000, "microseconds": 1_000_000}


def to_epoch_seconds(ts: Column, unit: str = "seconds") -> Column:
    """Whole epoch seconds from an integer time in ``unit``."""
    try:
        per_second = _UNITS[unit]
    except KeyError:
        raise ValueError(f"unit must be one of {sorted(_UNITS)}") from None
    if per_second == 1:
        return ts
    return F.floor(ts / F.lit(per_second))


def day_of(seconds: Column, zone: str = "UTC") -> Column:
    """Calendar day ``'yyyy-MM-dd'`` of epoch ``seconds`` in time zone ``zone``.

    Independent of the session time zone. Callers keep ``seconds`` within
    ``0 .. MAX_EPOCH_SECONDS``.
    """
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")).cast("string")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")  # parsed without any time zone
    utc_wall = epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.date_format(local_wall, "yyyy-MM-dd")
