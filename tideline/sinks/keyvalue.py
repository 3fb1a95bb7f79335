"""Hash fields in a key-value store, written from the executors.

Each partition opens one client from ``client_factory`` - a picklable
callable, typically one that builds a Redis cluster client from the
caller's addresses - and sets its fields with pipelined ``HSET`` calls.
Setting a field to the same value twice changes nothing, so retried tasks
and replayed micro-batches are harmless.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The partition writer runs in executor Python workers. Ship this module by
# value so the workers do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIPELINE_SIZE = 500


def _write_partition(rows: Iterable, client_factory: Callable[[], object], pipeline_size: int) -> None:
    client = client_factory()
    try:
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
            pending += 1
            if pending >= pipeline_size:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
    finally:
        close = getattr(client, "close", None)
        if close is not None:
            close()


def write_hash_entries(
    entries: DataFrame, client_factory: Callable[[], object], pipeline_size: int = PIPELINE_SIZE
) -> None:
    """Set ``hash[field] = value`` for every row of ``hash, field, value``."""
    entries.select("hash", "field", "value").foreachPartition(
        lambda rows: _write_partition(rows, client_factory, pipeline_size)
    )


class RedisClusterFactory:
    """Picklable factory of Redis cluster clients for :func:`write_hash_entries`.

    ``nodes`` are ``(host, port)`` pairs supplied by the caller. The client
    library is imported on the executors when the factory is called, so the
    driver does not need it.
    """

    def __init__(self, nodes: list[tuple[str, int]], timeout_seconds: float = 2.0, password: str | None = None):
        self.nodes = list(nodes)
        self.timeout_seconds = timeout_seconds
        self.password = password

    def __call__(self):
        try:
            from redis.cluster import ClusterNode, RedisCluster
        except ImportError as exc:
            raise RuntimeError("the redis package is needed on the executors to write hashes") from exc
        return RedisCluster(
            startup_nodes=[ClusterNode(host, port) for host, port in self.nodes],
            socket_timeout=self.timeout_seconds,
            password=self.password,
        )
