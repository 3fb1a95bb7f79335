"""Command-line options that name external systems, shared by batch and streaming jobs.

Passwords never stand on the command line: an option names the environment
variable that holds them.
"""

from __future__ import annotations

import argparse
import os

from tideline.sinks.jdbc import JdbcTarget
from tideline.sinks.keyvalue import RedisClusterFactory
from tideline.sinks.topics import KafkaTarget


def add_target_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table", default="sensor")
    parser.add_argument("--jdbc-user")
    parser.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    parser.add_argument("--jdbc-dialect", default="merge", choices=["merge", "mysql"])
    parser.add_argument("--kafka-servers")
    parser.add_argument("--topic")
    parser.add_argument("--acks", default="0")
    parser.add_argument("--hash-nodes", help="host:port of key-value store nodes, separated by commas")
    parser.add_argument("--hash-password-env", help="name of the environment variable holding the password")


def jdbc_target(args: argparse.Namespace) -> JdbcTarget | None:
    """The keyed SQL table that the options name, if they do."""
    if not args.jdbc_url:
        return None
    properties = {"user": args.jdbc_user} if args.jdbc_user else {}
    if args.jdbc_password_env:
        properties["password"] = os.environ[args.jdbc_password_env]
    return JdbcTarget(args.jdbc_url, args.jdbc_table, "id", properties, dialect=args.jdbc_dialect)


def kafka_target(args: argparse.Namespace) -> KafkaTarget | None:
    """The topic that the options name, if they do."""
    return KafkaTarget(args.kafka_servers, args.topic, args.acks) if args.kafka_servers else None


def hash_clients(args: argparse.Namespace) -> RedisClusterFactory | None:
    """Clients of the key-value store that the options name, if they do."""
    if not args.hash_nodes:
        return None
    nodes = [(host, int(port)) for host, _, port in (node.rpartition(":") for node in args.hash_nodes.split(","))]
    return RedisClusterFactory(nodes, password=os.environ[args.hash_password_env] if args.hash_password_env else None)
