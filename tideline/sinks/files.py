"""Text-line folders.

Writes go through Spark's file commit protocol: tasks write under a hidden
``_temporary`` folder and files move into place only when the job commits,
followed by a ``_SUCCESS`` marker. Readers never see partial files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

# Folder names of hourly buckets: date and hour of the time of writing, yyyy-MM-dd--HH.
HOURLY_BUCKET_FORMAT = "%Y-%m-%d--%H"


def write_lines(lines: DataFrame, path: str, column: str = "line", mode: str = "overwrite") -> None:
    """One text line per row of ``column`` into ``path``."""
    lines.select(column).write.mode(mode).text(path)


def hourly_bucket(now: _dt.datetime | None = None) -> str:
    """Name of the hourly folder for the wall-clock time ``now`` (UTC by default)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return now.strftime(HOURLY_BUCKET_FORMAT)


def write_lines_hourly(lines: DataFrame, root: str, column: str = "line", now: _dt.datetime | None = None) -> str:
    """Append the lines into ``root/<yyyy-MM-dd--HH>`` named by the time of writing.

    Returns the folder written. Appending keeps lines of earlier writes in the
    same hour.
    """
    folder = f"{root}/{hourly_bucket(now)}"
    write_lines(lines, folder, column, mode="append")
    return folder
