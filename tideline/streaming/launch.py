"""Starting streaming queries and their sinks.

Each ``start_*`` function takes a streaming DataFrame, an output folder and a
checkpoint folder and returns the running :class:`StreamingQuery`. The
trigger is the caller's choice: ``{"availableNow": True}`` (the default)
processes what has arrived, in as many micro-batches as the source cuts, and
stops; ``{"processingTime": "10 seconds"}`` keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideline.operators.running import running_count, running_max
from tideline.sinks.tables import KeyedTable
from tideline.streaming.epochs import compact, row_before, write_epoch

AVAILABLE_NOW = {"availableNow": True}


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, name: str | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def start_append(
    df: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink commits each batch exactly once."""
    return _writer(df, checkpoint, "append", trigger, name).format("parquet").option("path", output).start()


def start_foreach_batch(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, epoch_id)`` for every micro-batch."""
    return _writer(df, checkpoint, mode, trigger, name).foreachBatch(handle).start()


def start_changelog(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    keys: list[str] | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Write the rows an update-mode aggregate emits, one folder per epoch.

    Read the current totals with :func:`tideline.streaming.epochs.read_current`.
    With ``keys`` and ``compact_every``, every that many epochs the current
    totals are also written as a snapshot, so readers of a long-running query
    read one snapshot and a few epochs instead of its whole history.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.schema.fields)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, output, epoch_id)
        if compact_every and keys is not None and epoch_id > 0 and epoch_id % compact_every == 0:
            compact(batch.sparkSession, output, schema, keys, epoch_id)

    return start_foreach_batch(updates, handle, checkpoint, "update", trigger, name)


def start_snapshots(
    totals: DataFrame,
    output: str,
    checkpoint: str,
    render: Callable[[DataFrame], DataFrame] | None = None,
    text_output: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write the complete result after every micro-batch (complete mode).

    Each epoch folder holds the whole current result; with ``render`` and
    ``text_output`` the result is also written as text lines per epoch.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            write_epoch(batch, output, epoch_id)
            if render is not None and text_output is not None:
                write_epoch(render(batch), text_output, epoch_id, fmt="text")
        finally:
            batch.unpersist()

    return start_foreach_batch(totals, handle, checkpoint, "complete", trigger, name)


def start_first_occurrences(
    firsts: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Emit each key once, with its first occurrence.

    ``firsts`` is an update-mode aggregate per key carrying ``first_seq`` (the
    smallest arrival number of the key) and ``last_seq`` (the largest). Input
    arrives in order, so a key is new in micro-batch ``N`` exactly when its
    ``first_seq`` lies above every arrival number of earlier batches. That
    bound is one number kept per epoch under ``state``. Unlike a streaming
    ``dropDuplicates``, which keeps an arbitrary row of a key that repeats
    within one micro-batch, this emits the true first occurrence; the per-key
    state stays in the JVM aggregate, combined map-side for hot keys. A
    micro-batch that visibly breaks arrival order stops the query rather than
    silently losing keys.
    """
    spark = firsts.sparkSession

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            previous = row_before(spark, state, epoch_id, "max_seq BIGINT")
            bound = previous and previous["max_seq"]
            if bound is not None and batch.where(F.col("last_seq") <= F.lit(bound)).limit(1).count():
                # A key whose every arrival precedes the bound came in out of arrival order;
                # deciding "new" by the bound could lose it, so stop instead.
                raise RuntimeError(
                    f"micro-batch {epoch_id} holds arrivals older than {bound}; "
                    "first occurrences need input in arrival order"
                )
            new = batch if bound is None else batch.where(F.col("first_seq") > F.lit(bound))
            write_epoch(new.drop("last_seq"), output, epoch_id)
            seen = batch.agg(F.max("last_seq").alias("max_seq")).first()["max_seq"]
            top = seen if bound is None or (seen is not None and seen > bound) else bound
            write_epoch(_one_number(spark, "max_seq", top), state, epoch_id)
        finally:
            batch.unpersist()

    return start_foreach_batch(firsts, handle, checkpoint, "update", trigger, name)


def _one_number(spark: SparkSession, column: str, value) -> DataFrame:
    return spark.createDataFrame([(value,)], f"{column} BIGINT")


def keys_by_batch(rows: DataFrame, keys: list[str | Column]) -> DataFrame:
    """The distinct ``keys`` of a stream, with the micro-batches in which each was first and last seen.

    ``since`` and ``until`` are times of micro-batches; they are equal exactly
    for keys that are new in this one. The time of a micro-batch is part of
    its checkpoint, so a replay finds the same.
    """
    timed = rows.withColumn("_batch_time", F.current_timestamp())
    return timed.groupBy(*keys).agg(F.min("_batch_time").alias("since"), F.max("_batch_time").alias("until"))


def start_distinct_counts(
    keys: DataFrame, by: list[str], out: str, output: str, checkpoint: str, trigger: dict | None = None, name: str | None = None, compact_every: int = 50
) -> StreamingQuery:
    """Count distinct keys per ``by``: a keyed table ``by, out`` under ``output``.

    ``keys`` comes from :func:`keys_by_batch`. A key's rows are combined before they are
    shuffled, however many there are, and only new keys reach the counts.
    """
    spark = keys.sparkSession
    table = distinct_counts(spark, keys, by, out, output, compact_every)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = batch.where(F.col("since") == F.col("until")).groupBy(*by).agg(F.count(F.lit(1)).alias("_new")).persist()
        try:
            total = F.col("_new") + F.coalesce(F.col(out), F.lit(0))
            table.upsert(new.join(table.rows_of(new, epoch_id), on=by, how="left").select(*by, total.alias(out)), epoch_id)
        finally:
            new.unpersist()

    return start_foreach_batch(keys, handle, checkpoint, "update", trigger, name)


def distinct_counts(spark: SparkSession, keys: DataFrame, by: list[str], out: str, output: str, compact_every: int = 50) -> KeyedTable:
    """The table that :func:`start_distinct_counts` keeps."""
    columns = [f"`{c}` {keys.schema[c].dataType.simpleString()}" for c in by]
    return KeyedTable(spark, output, by, ", ".join([*columns, f"`{out}` BIGINT"]), compact_every=compact_every)


def start_running_count(
    rows: DataFrame,
    output: str,
    state: str,
    checkpoint: str,
    out: str = "n",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Global running count, one output row per input row, in ``seq`` order.

    Every micro-batch is numbered with the distributed batch running count
    and offset by the total of all earlier micro-batches, kept per epoch under
    ``state`` with the newest arrival number; a micro-batch holding older
    arrivals stops the query rather than numbering them wrongly.
    """
    spark = rows.sparkSession

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            previous = row_before(spark, state, epoch_id, "total BIGINT, max_seq BIGINT")
            carried = previous["total"] if previous is not None else 0
            stats = batch.agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
            last = previous["max_seq"] if previous is not None else None
            if last is not None and stats["lo"] is not None and stats["lo"] <= last:
                raise RuntimeError(
                    f"micro-batch {epoch_id} holds arrivals older than {last}; "
                    "running counts need input in arrival order"
                )
            numbered = running_count(batch, [], ["seq"], out=out, materialize=False)
            write_epoch(numbered.withColumn(out, F.col(out) + F.lit(carried)), output, epoch_id)
            top = stats["hi"] if stats["hi"] is not None else last
            totals = spark.createDataFrame([(carried + stats["n"], top)], "total BIGINT, max_seq BIGINT")
            write_epoch(totals, state, epoch_id)
        finally:
            batch.unpersist()

    return start_foreach_batch(rows, handle, checkpoint, "append", trigger, name)


def start_console(
    df: DataFrame, label: str | None = None, mode: str = "update", trigger: dict | None = None,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Print every micro-batch, optionally with a ``label`` column in front."""
    if label is not None:
        df = df.select(F.lit(label).alias("label"), *df.columns)
    writer = df.writeStream.outputMode(mode).format("console").option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()


def start_keyed_running(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    output: str,
    state: str,
    checkpoint: str,
    *,
    value=None,
    out: str = "n",
    trigger: dict | None = None,
    name: str | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Per-key running count (or, with ``value``, running maximum), one output
    row per input row, computed on the JVM.

    Each micro-batch is numbered with the distributed batch operator of
    :mod:`tideline.operators.running`, which splits hot keys over arrival
    ranges, and offset by the per-key value carried from earlier batches. The
    carried values are a :class:`KeyedTable` under ``state``: a micro-batch
    reads and writes those of its own keys only, and a replayed one writes the
    same rows again. The newest arrival number is kept per epoch beside them.
    """
    spark = rows.sparkSession
    newest = f"{state}/_newest"

    def handle(arrived: DataFrame, epoch_id: int) -> None:
        arrived.persist()
        try:
            carried = KeyedTable(spark, state, keys, _carry_schema(arrived, keys, value), compact_every=compact_every)
            in_batch = F.count(F.lit(1)) if value is None else F.max(value)
            touched = arrived.groupBy(*keys).agg(in_batch.alias("_batch")).persist()
            previous = carried.rows_of(touched, epoch_id).persist()
            seen = row_before(spark, newest, epoch_id, "lo BIGINT, hi BIGINT")
            reach = arrived.agg(F.min(order[0]).alias("lo"), F.max(order[0]).alias("hi")).first()
            if seen is not None and seen["hi"] is not None and reach["lo"] is not None and reach["lo"] <= seen["hi"]:
                raise RuntimeError(
                    f"micro-batch {epoch_id} holds arrivals older than {seen['hi']}; "
                    "running outputs need input in arrival order"
                )
            if value is None:
                result = running_count(arrived, keys, order, out=out, materialize=False, earlier=previous)
                total = F.col("_batch") + F.coalesce(F.col("_carried"), F.lit(0))
            else:
                result = running_max(arrived, keys, order, value, out=out, materialize=False, earlier=previous)
                total = F.greatest(F.col("_batch"), F.col("_carried"))
            write_epoch(result, output, epoch_id)
            carried.upsert(touched.join(previous, on=keys, how="left").select(*keys, total.alias("_carried")), epoch_id)
            last = seen if reach["hi"] is None and seen is not None else reach
            write_epoch(spark.createDataFrame([last], "lo BIGINT, hi BIGINT"), newest, epoch_id)
            touched.unpersist()
            previous.unpersist()
        finally:
            arrived.unpersist()

    return start_foreach_batch(rows, handle, checkpoint, "append", trigger, name)


def _carry_schema(batch: DataFrame, keys: list[str], value) -> str:
    fields = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    carried = "BIGINT" if value is None else batch.select(value.alias("_v")).schema["_v"].dataType.simpleString()
    return ", ".join([*(f"`{k}` {fields[k]}" for k in keys), f"_carried {carried}"])


def await_done(query: StreamingQuery) -> None:
    """Block until a query with an ``availableNow`` trigger has stopped; re-raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
