"""Exact top-k search by aggregation of sorted lists.

Every component of the vectors is a sorted list. The score of a row, the inner
product with a query, is a weighted sum over the lists. Lists are read from the
end that the sign of the query's component favours, always onward and never at
random. After each reading, what was seen gives every row a lower and an upper
bound: an unseen component lies between the last value read and the far end of
its list. Rows whose upper bound is below the k-th lower bound are dropped.
Reading ends when the rows that are left have final scores.

Rows are dealt to blocks, each with lists of its own, and the winners of all
blocks are merged. Bounds of many queries are matrix products.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import written
from newslens.llm.vectors import ROWS, best, block_pairs, matrix, ranked, usable

#: Parts of the lists that have been read when bounds are computed.
DEPTHS = (0.5, 0.7, 0.8, 0.9, 1.0)


def aggregate_lists(queries: np.ndarray, rows: np.ndarray, k: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be among any query's ``k`` best, and the scores of all
    queries for them: minus infinity where the bounds have excluded the row.
    ``own`` marks (query, row) pairs that don't count."""
    n = len(rows)
    ordered = np.sort(rows, axis=0)
    place = np.empty(rows.shape, np.int32)
    np.put_along_axis(place, np.argsort(rows, axis=0, kind="stable"), np.arange(n, dtype=np.int32)[:, None], axis=0)
    rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
    live, out = np.arange(n), own

    def totals(from_top, from_bottom):
        sums = rising @ from_top.T + falling @ from_bottom.T
        sums[out] = -np.inf
        return sums

    for depth in DEPTHS:
        read = math.ceil(n * depth)
        x, at = rows[live], place[live]
        if read == n:
            return live, totals(x, x)
        top, bottom = at >= n - read, at < read
        upper = totals(np.where(top, x, ordered[n - read]), np.where(bottom, x, ordered[read - 1]))
        lower = totals(np.where(top, x, ordered[0]), np.where(bottom, x, ordered[-1]))
        if len(live) > k:
            kth = np.partition(lower, len(live) - k, axis=1)[:, len(live) - k]
            out = out | (upper < kth[:, None])
            upper[out] = -np.inf
            keep = ~out.all(axis=0)
            live, out, upper, lower = live[keep], out[:, keep], upper[:, keep], lower[:, keep]
        if (out | (upper == lower)).all():
            break
    return live, upper


def top_scores(vectors: DataFrame, *, vector: str = "embedding", k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``vectors`` (``vec_id``
    and the ``vector`` column) whose id is divisible by ``every``, the ``k`` other
    rows with the highest inner product, ties to the smaller id.

    Components become ``floor(scale * x)``, so scores are whole numbers. Rows
    without a usable vector take no part (see ``vectors.usable``)."""
    whole = F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x).cast("double"))
    rows = written(usable(vectors, vector).select("vec_id", whole.alias("vector")), "whole")
    blocks = max(1, math.ceil(rows.count() / ROWS))
    queries = rows.where(F.col("vec_id") % every == 0)

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        r = r.sort_values("vec_id")
        ids, asked = r["vec_id"].to_numpy(), q["vec_id"].to_numpy()
        live, scores = aggregate_lists(matrix(q["vector"]), matrix(r["vector"]), k, asked[:, None] == ids)
        ids, out = ids[live], []
        for i, s in zip(asked, scores):
            won = best(s, ids, k)
            won = won[s[won] > -np.inf]
            out.append(pd.DataFrame({"query_id": i, "vec_id": ids[won], "score": s[won].astype(np.int64)}))
        return pd.concat(out)

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    return ranked(block_pairs(queries, dealt, search, "query_id long, vec_id long, score long", queries.count(), blocks), k)
