"""Connected components of links between items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import stored


def at_roots(links: DataFrame, roots: DataFrame | None) -> DataFrame:
    """``links`` with the columns ``root_a`` and ``root_b``, those that join two roots only. Items without a root are their own."""
    for name in ("a", "b"):
        if roots is None:
            links = links.withColumn(f"root_{name}", F.col(name))
        else:
            links = links.join(roots.select(F.col("item").alias(name), F.col("root").alias("_root")), name, "left").withColumn(f"root_{name}", F.coalesce("_root", name)).drop("_root")
    return links.filter("root_a != root_b")


def merged(links: DataFrame, roots: DataFrame | None = None) -> DataFrame | None:
    """(item, root) for every linked item; items are connected exactly if their roots are equal.

    ``roots`` is what earlier links (columns ``a`` and ``b``) led to. In each
    round every root joins its neighbour with most links, all links move along,
    and links inside one root vanish. Hashes that change with the round settle
    ties, so long chains shrink by a constant share each time. A round
    aggregates before it shuffles, so an item may have any number of links.
    """
    between = lambda df: stored(df.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    links = between(at_roots(links, roots))
    turn = 0
    while not links.isEmpty():
        turn += 1
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct((-F.count("*")).alias("links"), F.xxhash64("a", F.lit(turn)).alias("h"), F.col("a").alias("root"))
        ranks = ends.groupBy("a").agg(rank.alias("rank"))
        nearest = ends.join(ranks.select(F.col("a").alias("b"), F.col("rank").alias("to")), "b").groupBy("a").agg(F.min("to").alias("to"))
        moves = stored(nearest.join(ranks, "a").select(F.col("a").alias("item"), F.least("to", "rank")["root"].alias("root")), "moves")
        if roots is None:
            roots = moves
        else:
            moved = roots.join(moves.select(F.col("item").alias("root"), F.col("root").alias("to")), "root", "left").select("item", F.coalesce("to", "root").alias("root"))
            new = moves.join(roots, "item", "left_anti")
            roots = stored(moved.unionByName(new), "roots")
        links = between(at_roots(links, moves))
    return roots
