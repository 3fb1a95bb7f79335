"""Upserts into a keyed SQL table over JDBC.

``DataFrameWriter.jdbc`` can only append or overwrite. An upsert therefore
stages the rows - written in parallel by the executors into a staging table -
and then runs one set-based statement in the database that inserts new keys
and updates existing ones. Rows are reduced to one per key beforehand, so a
retried micro-batch applies the same statement to the same rows and leaves
the table unchanged. Connection settings and credentials always come from
the caller.

Keys are equal only when all their bytes are, whereas many databases ignore
case or trailing spaces when they compare text. The ``merge`` statement
therefore compares bytes as well; ``ON DUPLICATE KEY`` goes by the key column,
which :func:`key_column_statement` makes exact.
"""

from __future__ import annotations

import contextlib
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass
class JdbcTarget:
    """Where and how to connect; ``properties`` carries user, password and driver."""

    url: str
    table: str
    key: str
    properties: dict[str, str] = field(default_factory=dict)
    dialect: str = "merge"  # "merge" (SQL standard MERGE) or "mysql"
    batch_size: int = 1000
    #: How the database turns a text key into bytes; "{}" where it compares text exactly by itself.
    key_bytes: str = "CAST({} AS VARBINARY(255))"


def _quote(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"unsupported identifier: {name!r}")
    return name


def upsert_statement(target: JdbcTarget, staging: str, columns: list[str]) -> str:
    """The set-based statement that merges ``staging`` into ``target.table``."""
    table, key, staging = _quote(target.table), _quote(target.key), _quote(staging)
    cols = [_quote(c) for c in columns]
    others = [c for c in cols if c != key]
    if target.dialect == "mysql":
        updates = ", ".join(f"{c} = VALUES({c})" for c in others)
        return (
            f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
            f"ON DUPLICATE KEY UPDATE {updates}"
        )
    if target.dialect == "merge":
        updates = ", ".join(f"{c} = s.{c}" for c in others)
        return (
            f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
            f"AND {target.key_bytes.format(f't.{key}')} = {target.key_bytes.format(f's.{key}')} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
        )
    raise ValueError(f"unknown dialect {target.dialect!r}")


def key_column_statement(target: JdbcTarget, length: int = 20) -> str:
    """Run once on a MySQL table: its key column then tells apart case, accents and trailing spaces."""
    return (
        f"ALTER TABLE {_quote(target.table)} MODIFY {_quote(target.key)} VARCHAR({int(length)}) "
        "CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin NOT NULL"
    )


def _stage(changes: DataFrame, target: JdbcTarget, staging: str) -> None:
    writer = changes.write.mode("overwrite").option("batchsize", str(target.batch_size))
    writer.jdbc(target.url, staging, properties=target.properties)


def _execute(spark, target: JdbcTarget, statements: list[str]) -> None:
    """Run ``statements`` in one transaction on a driver-side JDBC connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    finally:
        conn.close()


def upsert_jdbc(changes: DataFrame, target: JdbcTarget, epoch_id: int = 0) -> None:
    """Merge ``changes`` (one row per key) into the target table.

    Each call stages its rows in a table of its own, so concurrent runs do not
    meet, and drops it whether or not the merge succeeds.
    """
    staging = f"{target.table}_stage_{int(epoch_id)}_{uuid.uuid4().hex[:12]}"
    merge, drop = upsert_statement(target, staging, changes.columns), f"DROP TABLE {_quote(staging)}"
    try:
        _stage(changes, target, staging)
        _execute(changes.sparkSession, target, [merge])
    except Exception:
        with contextlib.suppress(Exception):  # staging may have failed before there was a table
            _execute(changes.sparkSession, target, [drop])
        raise
    _execute(changes.sparkSession, target, [drop])
