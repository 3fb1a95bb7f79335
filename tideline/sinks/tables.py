"""Keyed tables kept as a changelog.

A keyed table that is upserted once per micro-batch cannot be rewritten in
place while it is being read, and rewriting it whole would cost its size each
time. Each upsert therefore writes only the changed rows, under
``<root>/epoch=N``; the current table has, per key, the row of the highest
epoch. Replaying micro-batch ``N`` replaces its own rows and so leaves the
table unchanged. Every ``compact_every`` upserts the rows are also written as a
snapshot, split by key hash, that readers start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.sensors import upsert
from tideline.streaming.epochs import BUCKET, compact, key_bucket, read_current, write_epoch


class KeyedTable:
    """A keyed table under ``root`` with one folder of changes per epoch.

    ``initial`` is the table before the first change (for example a copy of
    the rows in a SQL table); None means empty.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: str, initial: DataFrame | None = None, compact_every: int = 50):
        self.spark, self.root, self.keys, self.schema = spark, root, keys, schema
        self.initial, self.compact_every = initial, compact_every

    def upsert(self, changes: DataFrame, epoch_id: int) -> None:
        """Write the new rows of changed keys, one per key."""
        write_epoch(changes, self.root, epoch_id)
        if epoch_id > 0 and epoch_id % self.compact_every == 0:
            compact(self.spark, self.root, self.schema, self.keys, epoch_id)

    def current(self) -> DataFrame:
        """All rows of the table as it is now."""
        changed = read_current(self.spark, self.root, self.schema, self.keys)
        return changed if self.initial is None else upsert(self.initial, changed, self.keys)

    def rows_of(self, touched: DataFrame, before: int) -> DataFrame:
        """The rows of the keys of ``touched``, as they were before epoch ``before``.

        Of the snapshot only the parts are read that those keys lie in.
        """
        buckets = [row[BUCKET] for row in touched.select(key_bucket(self.keys).alias(BUCKET)).distinct().collect()]
        older = read_current(self.spark, self.root, self.schema, self.keys, until=before - 1, buckets=buckets)
        older = older.join(touched.select(*self.keys), on=self.keys, how="left_semi")
        if self.initial is None:
            return older
        return upsert(self.initial.join(touched.select(*self.keys), on=self.keys, how="left_semi"), older, self.keys)
