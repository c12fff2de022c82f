"""What the vector searches share: clean tables, blocks, and merging."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task.
ROWS, QUERIES = 8192, 2048


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """``vec_id, vector`` without rows that have no id, no vector, or a null or
    non-finite component. Only vectors of the commonest length stay (the longer
    one, if two are as common). A repeated id counts once, with its least
    vector."""
    v = F.col(vector).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("vector")).where(
        F.col("vec_id").isNotNull() & sound & (F.size(v) > 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    rows = rows.where(F.size("vector") == length[0]["n"]) if length else rows
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()).astype(np.float64)


def block_pairs(queries: DataFrame, rows: DataFrame, search: Callable, schema: str, n_queries: int,
                row_blocks: int) -> DataFrame:
    """Run ``search(queries, rows)`` for every pair of a block of queries and a
    block of rows (column ``block``, 0 to ``row_blocks`` - 1), in a task each."""
    query_blocks = max(1, math.ceil(n_queries / QUERIES))
    q = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # apart from the rows they come from
    q = q.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    q = q.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))))
    r = rows.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    r = r.withColumn("block", F.col("block").cast("int"))

    def pair(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return search(a, b) if len(a) and len(b) else pd.DataFrame(columns=[c.split()[0] for c in schema.split(",")])

    keys = ["query_block", "block"]
    return q.groupBy(keys).cogroup(r.groupBy(keys)).applyInPandas(pair, schema)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the rows ``query_id, vec_id, score`` found for each
    query, with their ``rank`` from 1."""
    w = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
