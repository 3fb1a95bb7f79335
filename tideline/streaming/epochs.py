"""Per-epoch output folders for ``foreachBatch`` writers.

Micro-batch ``N`` writes ``<root>/epoch=N`` in overwrite mode. A micro-batch
replayed after a failure therefore replaces its own earlier output instead
of appending a second copy. Readers see the folders as one table with an
``epoch`` partition column and take, per key, the row of the highest epoch.

A long-running changelog is compacted now and then: ``<root>/_snapshots/epoch=N``
holds the current rows as of epoch ``N``, split by a hash of the key. Only
folders with a success marker count, so a snapshot that a crash left half
written is never read. :func:`unneeded_folders` lists what no reader and no
replay will open again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH, BUCKET = "epoch", "bucket"
SNAPSHOTS = "_snapshots"  # hidden from partition discovery of the epoch folders
#: Folders that a snapshot is split into by key hash.
SNAPSHOT_BUCKETS = 32


def epoch_path(root: str, epoch_id: int) -> str:
    return f"{root}/{EPOCH}={int(epoch_id)}"


def write_epoch(df: DataFrame, root: str, epoch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows to its own epoch folder, replacing a replay."""
    df.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(epoch_path(root, epoch_id))


def epochs_in(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """The epochs with a folder under ``root``, in order; with ``complete``, those whose folder was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = path(root)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    found = sorted(int(name.removeprefix(f"{EPOCH}=")) for name in names if name.startswith(f"{EPOCH}="))
    return [n for n in found if files.exists(path(f"{epoch_path(root, n)}/_SUCCESS"))] if complete else found


def read_epochs(spark: SparkSession, root: str, schema: str, epochs: list[int] | None = None) -> DataFrame:
    """Complete epoch folders under ``root`` (all, or those of ``epochs``) as one table with an ``epoch`` column."""
    schema = f"{schema}, {EPOCH} BIGINT"
    folders = [epoch_path(root, n) for n in (epochs_in(spark, root) if epochs is None else epochs)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row written by the highest epoch (without ``epoch``)."""
    values = [c for c in changes.columns if c not in keys and c != EPOCH]
    if not keys:
        last = changes.agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_last"))
        return last.select("_last.*")
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_last"))
    return last.select(*keys, "_last.*")


def key_bucket(keys: list[str]) -> Column:
    """The part of a snapshot that a key lies in."""
    return F.pmod(F.xxhash64(*keys), F.lit(SNAPSHOT_BUCKETS)).cast("int") if keys else F.lit(0)


def read_current(
    spark: SparkSession, root: str, schema: str, keys: list[str], until: int | None = None, own_snapshot: bool = True, buckets: list[int] | None = None
) -> DataFrame:
    """Current rows of a changelog under ``root``: the latest row per key.

    Only the newest snapshot and the epochs after it are read. ``until`` gives
    the rows as they were after that epoch, without ``own_snapshot`` from
    earlier snapshots only. ``buckets`` limits the snapshot to those parts; the caller keeps
    to keys that lie in them.
    """
    snapshots = [n for n in epochs_in(spark, f"{root}/{SNAPSHOTS}") if until is None or n < until + own_snapshot]
    base = snapshots[-1] if snapshots else -1
    changes = read_epochs(spark, root, schema, [n for n in epochs_in(spark, root) if n > base and (until is None or n <= until)])
    if snapshots:
        snapshot = read_epochs(spark, f"{root}/{SNAPSHOTS}", f"{schema}, {BUCKET} INT", [base])
        if buckets is not None:
            snapshot = snapshot.where(F.col(BUCKET).isin(buckets))
        changes = changes.unionByName(snapshot.drop(BUCKET))
    return latest_per_key(changes, keys)


def compact(spark: SparkSession, root: str, schema: str, keys: list[str], epoch_id: int) -> None:
    """Write the current rows as of ``epoch_id`` as a snapshot, so readers can
    skip the epoch folders before it. A replay builds the same snapshot again,
    from earlier ones only, since it replaces the files of its own."""
    rows = read_current(spark, root, schema, keys, until=epoch_id, own_snapshot=False).withColumn(BUCKET, key_bucket(keys))
    write_epoch(rows.repartition(BUCKET), f"{root}/{SNAPSHOTS}", epoch_id, partition_by=(BUCKET,))


def unneeded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of a compacted changelog that neither readers nor a replay of its newest micro-batch open again.

    Nothing is removed here: when they may go is up to the owner of the storage.
    """
    epochs, written = epochs_in(spark, root, complete=False), epochs_in(spark, f"{root}/{SNAPSHOTS}", complete=False)
    # A replay of the newest micro-batch starts from the snapshot before it.
    bases = [n for n in epochs_in(spark, f"{root}/{SNAPSHOTS}") if epochs and n < epochs[-1]]
    if not bases:
        return []
    return [epoch_path(root, n) for n in epochs if n <= bases[-1]] + [epoch_path(f"{root}/{SNAPSHOTS}", n) for n in written if n < bases[-1]]


def latest_epoch_rows(changes: DataFrame) -> DataFrame:
    """The rows of the highest epoch only (a complete snapshot per epoch)."""
    newest = changes.agg(F.max(EPOCH).alias(EPOCH))  # one row: safe to broadcast
    return changes.join(F.broadcast(newest), on=EPOCH, how="left_semi").drop(EPOCH)


def row_before(spark: SparkSession, root: str, epoch_id: int, schema: str):
    """The single row written by the highest epoch below ``epoch_id``, or None.

    Used for the small state some writers carry between micro-batches.
    """
    older = [n for n in epochs_in(spark, root) if n < epoch_id]
    return read_epochs(spark, root, schema, older[-1:]).drop(EPOCH).first() if older else None
