"""Nearest neighbours by inner product, with cross-polytope hashing.

Each table turns all vectors by its own pseudo-rotation (random signs and a
fast Hadamard transform, three times over) and files a vector under the signed
axis next to it. A query looks into the buckets of its own nearest axes in
every table, and what it finds there is ranked by the exact product of the
original vectors. Buckets hold blocks of bounded size, which queries meet as
matrices, and equal vectors are compared once. A query that finds fewer than it
asks for is compared with all vectors, block by block.

The hash sees directions only, so the recall holds for vectors of about one
length, such as unit vectors. Random directions in 64 dimensions are the
hardest case; there eight tables and sixteen probes find 99 of 100 neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.llm.common import stored, table

NEAREST = 20
TABLES = 8
PROBES = 16
#: Vectors of one bucket that are compared at a time.
BLOCK_ROWS = 20_000


def rotated(vectors: np.ndarray, number: int) -> np.ndarray:
    """``vectors`` after the pseudo-rotation of table ``number``, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    found = np.zeros((len(vectors), size))
    found[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([number, size]).choice([-1.0, 1.0], (3, size))
    for flips in signs:
        found *= flips
        width = 1
        while width < size:
            halves = found.reshape(len(found), -1, 2, width)
            found = np.concatenate([halves[:, :, :1] + halves[:, :, 1:], halves[:, :, :1] - halves[:, :, 1:]], axis=2).reshape(len(found), size)
            width *= 2
    return found


def nearest_axes(vectors: np.ndarray, number: int, probes: int) -> np.ndarray:
    """Per vector the ``probes`` nearest signed axes, as numbers from 0."""
    turned = rotated(vectors, number)
    both = np.concatenate([turned, -turned], axis=1)
    probes = min(probes, both.shape[1])
    return np.argpartition(-both, probes - 1, axis=1)[:, :probes] if probes > 1 else both.argmax(axis=1)[:, None]


def _buckets(vector: Column, tables: int, probes: int) -> Column:
    @F.pandas_udf("array<struct<number int, axis int>>")
    def file(vectors: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(vectors), dtype=object)
        for _, same in vectors.groupby(vectors.str.len()):
            matrix = np.stack(same.to_list())
            axes = np.stack([nearest_axes(matrix, t, probes) for t in range(tables)], axis=1)
            for at, own in zip(same.index, axes.tolist()):
                found[at] = [{"number": t, "axis": axis} for t, row in enumerate(own) for axis in row]
        return found

    return file(vector)


def _usable(vector: Column) -> Column:
    """Not null or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, *, k: int = NEAREST, tables: int = TABLES, probes: int = PROBES, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every query row: ``query_id``, ``rank`` (from 1), the id and ``score``.

    Ties go to the smaller id. Vectors that are null or zero, or hold null or
    non-finite components, take no part, nor do rows without an id. Rows that
    repeat id and vector count once. Vectors of different dimension never meet.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")).filter(F.col("id").isNotNull() & _usable(F.col("vector")))
    kinds = stored(rows.groupBy("vector").agg(F.min("id").alias("kind"), F.max("asks").alias("asks")), "kinds")
    members = stored(rows.join(kinds.select("vector", "kind"), "vector").select("kind", "id", "asks").distinct(), "members")

    blocks = max(1, round(kinds.count() / 64 / BLOCK_ROWS))
    index = kinds.select("kind", "vector", F.inline(_buckets(F.col("vector"), tables, 1))).withColumn("block", F.pmod(F.xxhash64("kind"), F.lit(blocks)).cast("int"))
    asked = kinds.filter("asks").select("kind", "vector", F.inline(_buckets(F.col("vector"), tables, probes))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def best(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for dimension, own in queries.groupby(queries["vector"].str.len()) if len(block) else ():
            there = block[block["vector"].str.len() == dimension]
            if not len(there):
                continue
            matrix, ids = np.stack(there["vector"].to_list()).T, there["kind"].to_numpy()
            for start in range(0, len(own), 256):
                part = own.iloc[start : start + 256]
                scores = np.stack(part["vector"].to_list()) @ matrix
                most = min(k + 1, len(ids))
                top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                # All that tie with the last one stay, so that ids can settle the tie.
                last = np.take_along_axis(scores, top, 1).min(axis=1, keepdims=True)
                query, at = np.nonzero(scores >= last - 1e-12 * np.abs(last))
                found.append(pd.DataFrame({"query": part["kind"].to_numpy()[query], "kind": ids[at], "score": scores[query, at]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "kind": [], "score": []})

    id_type = vectors.schema[id_col].dataType.simpleString()
    key = ["number", "axis", "block"]
    # Of equal vectors, the smallest ids are enough.
    copies = members.withColumn("n", F.row_number().over(Window.partitionBy("kind").orderBy("id"))).filter(F.col("n") <= k + 1).select("kind", F.col("id").alias(id_col))
    queries = members.filter("asks").select(F.col("kind").alias("query"), F.col("id").alias("query_id"))

    def ranked(asked: DataFrame, index: DataFrame, key: list[str]) -> DataFrame:
        met = asked.groupBy(key).cogroup(index.groupBy(key)).applyInPandas(best, f"query {id_type}, kind {id_type}, score double")
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "kind")
        top = met.groupBy("query", "kind").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(by_score)).filter(F.col("n") <= k + 1).drop("n")
        pairs = queries.join(top, "query").join(copies, "kind").filter(F.col("query_id") != F.col(id_col))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
        return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "query_id", "rank", id_col, "score")

    found = stored(ranked(asked, index, key), "neighbours")
    full = found.filter(F.col("rank") == k).select("query_id")
    short = queries.join(full, "query_id", "left_anti").select("query").distinct()
    blocks = max(1, round(kinds.count() / BLOCK_ROWS))
    everything = kinds.select(F.col("kind").alias("kind"), F.col("vector").alias("vector"), F.pmod(F.xxhash64("kind"), F.lit(blocks)).cast("int").alias("block"))
    asked_again = kinds.join(short.withColumnRenamed("query", "kind"), "kind").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    rest = ranked(asked_again, everything, ["block"])
    return found.join(short, "query", "left_anti").unionByName(rest).drop("query")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
