"""Intake of arriving log files: typed tables, a quarantine and an account per file.

Every line is parsed once, in the streaming plan. Each micro-batch then has
several outputs, and all can be repeated: the rows go to folders of their epoch,
and the account of a file is its total before the epoch plus the lines in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.ingest import AD_CLICK_COLUMNS, BEHAVIOR_COLUMNS, classify_ad_clicks, classify_behavior
from tideline.session import session_value
from tideline.sinks.tables import KeyedTable
from tideline.streaming.epochs import write_epoch
from tideline.streaming.launch import start_foreach_batch

BEHAVIOR, AD_CLICK = "behavior", "ad_click"
ACCOUNT_ROW = "log STRING, file STRING, lines BIGINT, accepted BIGINT, rejected BIGINT, first_ts BIGINT, last_ts BIGINT"
#: Bytes of input files that a task takes at most, if they can be split. A task keeps its
#: parsed lines in memory, and they take several times the room of compressed files.
TASK_BYTES = 16 << 20
#: How each log is parsed, and the columns of its table.
LOGS = {BEHAVIOR: (classify_behavior, BEHAVIOR_COLUMNS), AD_CLICK: (classify_ad_clicks, AD_CLICK_COLUMNS)}


def parsed_lines(logs: dict[str, DataFrame]) -> DataFrame:
    """The lines of all ``logs`` (name -> ``seq, file, value``), parsed.

    Columns ``log, seq, file, value, reason, ts`` and one struct per log:
    accepted lines have the struct of their log and no ``value``, rejected ones
    the ``value`` and a ``reason``.
    """

    def parsed(name: str) -> DataFrame:
        classify, columns = LOGS[name]
        accepted = F.col("reason").isNull()
        row = F.when(accepted, F.struct(*columns)).alias(name)
        return classify(logs[name]).select(F.lit(name).alias("log"), "seq", "file", F.when(~accepted, F.col("value")).alias("value"), "reason", F.when(accepted, F.col("ts")).alias("ts"), row)

    first, *rest = map(parsed, logs)
    for lines in rest:
        first = first.unionByName(lines, allowMissingColumns=True)
    return first


def file_accounts(parsed: DataFrame) -> DataFrame:
    """Lines, accepted and rejected ones, and the first and last time of each file."""
    return parsed.groupBy("log", "file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count("reason").alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _added(before: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts of ``new`` with what was counted ``before``."""
    both = lambda column: F.coalesce(F.col(f"b.{column}"), F.lit(0)) + F.col(f"n.{column}")
    merged: list[Column] = [both(column).alias(column) for column in ("lines", "accepted", "rejected")]
    merged += [F.least("b.first_ts", "n.first_ts").alias("first_ts"), F.greatest("b.last_ts", "n.last_ts").alias("last_ts")]
    same = F.expr("n.log = b.log and n.file <=> b.file")
    return new.alias("n").join(before.alias("b"), same, "left").select("n.log", "n.file", *merged)


def accounts_of(spark, work_dir: str, compact_every: int = 50) -> KeyedTable:
    """The accounts that an intake under ``work_dir`` keeps."""
    return KeyedTable(spark, f"{work_dir}/accounts", ["log", "file"], ACCOUNT_ROW, compact_every=compact_every)


def start_intake(logs: dict[str, DataFrame], work_dir: str, trigger: dict | None = None, name: str | None = None, compact_every: int = 50) -> StreamingQuery:
    """Take in the streams of ``logs`` (``behavior`` and ``ad_click`` lines).

    Under ``work_dir``, ``<log>/epoch=N`` has the typed rows of micro-batch N,
    ``quarantine/epoch=N`` its rejected lines with the reason, and ``accounts``
    the account of every file.
    """
    parsed = parsed_lines(logs)
    accounts = accounts_of(parsed.sparkSession, work_dir, compact_every)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            for log in logs:
                write_epoch(batch.where(F.col(log).isNotNull()).select(f"{log}.*"), f"{work_dir}/{log}", epoch_id)
            rejected = batch.where(F.col("reason").isNotNull()).select("log", "seq", "file", "value", "reason")
            write_epoch(rejected, f"{work_dir}/quarantine", epoch_id)
            new = file_accounts(batch).persist()
            accounts.upsert(_added(accounts.rows_of(new, epoch_id), new), epoch_id)
            new.unpersist()
        finally:
            batch.unpersist()

    with session_value(parsed.sparkSession, "spark.sql.files.maxPartitionBytes", str(TASK_BYTES)):
        return start_foreach_batch(parsed, handle, f"{work_dir}/checkpoint", "append", trigger, name)
