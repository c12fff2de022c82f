"""Nearest neighbours by several shifted Hilbert curves.

Each curve orders the vectors by the Hilbert index of a random projection to a
few dimensions, shifted by a random offset, so that neighbours which one curve
separates can meet on another. The orderings are range-partitioned and cut into
windows. On every curve a query is compared exactly with its own window and some
on either side, and the results are merged.

How many windows that takes depends on the vectors: vectors in clusters need few,
vectors without any structure need most. So it is measured. The true neighbours
of a small sample of queries are found by comparison with all rows, and the
windows reach as far as it takes to meet ``RECALL`` of them.

Equal vectors are searched for once, and the results are dealt to all copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.tables import written
from newslens.llm.vectors import best, block_pairs, matrix, ranked, usable
from newslens.operators.align import ordered_index

CURVES = 8
DIMENSIONS, BITS = 6, 10
#: Rows of a window. A query gets ``k`` rows from each window that it visits, so
#: few wide windows make fewer rows to merge than many narrow ones.
WINDOW = 16384
#: Queries compared at a time, which bounds the memory for their scores.
QUERIES = 256
#: Share of the neighbours of ``SAMPLE`` queries that the windows must hold.
RECALL, SAMPLE = 0.95, 256
FOUND = "query_id long, vec_id long, score double"


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, one per row."""
    x = [c.copy() for c in cells.T.astype(np.int64)]
    n = len(x)
    for b in range(bits - 1, 0, -1):  # undo the turns of each level, from the top
        bit, below = 1 << b, (1 << b) - 1
        for i in range(n):
            turned = (x[i] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            if i:
                x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << b), (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            index = (index << 1) | (((c ^ flip) >> b) & 1)
    return index


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Hilbert index of the vectors' directions on one of the curves."""
    size = vectors.shape[1]
    random = np.random.default_rng([curve, size])
    axes = np.linalg.qr(random.standard_normal((size, size)))[0][:, : min(DIMENSIONS, size)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Projections of a direction mostly lie within three of these deviations.
    place = unit @ axes * math.sqrt(size) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
    return hilbert_index(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1))


def _compare(q: pd.DataFrame, r: pd.DataFrame, k: int, least: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` best rows of each query, of those that reach ``least``."""
    ids, asked = r["vec_id"].to_numpy(), q["vec_id"].to_numpy()
    x, rows = matrix(q["vector"]), matrix(r["vector"])
    found, won, score = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for at in range(0, len(x), QUERIES):
        for j, s in enumerate(x[at : at + QUERIES] @ rows.T, at):
            some = np.arange(len(s)) if least is None else np.flatnonzero(s >= least[j])
            top = some[best(s[some], ids[some], k)]
            found.append(np.full(len(top), asked[j]))
            won.append(ids[top])
            score.append(s[top])
    return pd.DataFrame({"query_id": np.concatenate(found), "vec_id": np.concatenate(won), "score": np.concatenate(score)})


def _with_windows(rows: DataFrame) -> DataFrame:
    """``rows`` with ``windows``, their window on each of the curves."""

    def keys(batches):
        for b in batches:
            if len(b):
                m = matrix(b["vector"])
                for curve in range(CURVES):
                    yield pd.DataFrame({"vec_id": b["vec_id"], "curve": curve, "key": curve_keys(m, curve)})

    places = ordered_index(rows.select("vec_id", "vector").mapInPandas(keys, "vec_id long, curve int, key long"),
                           ["key", "vec_id"], ["curve"], name="place")
    window = F.struct("curve", F.floor((F.col("place") - 1) / WINDOW).alias("window"))
    windows = places.groupBy("vec_id").agg(F.sort_array(F.collect_list(window))["window"].alias("windows"))
    return rows.join(windows, "vec_id")


def _reach(placed: DataFrame, k: int) -> int:
    """How many windows apart a query and its neighbour may stand on the curve
    that brings them closest, so that ``RECALL`` of the neighbours are met."""
    sample = placed.where("asked").select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return 0

    def search(batches):
        for b in batches:
            if len(b):
                yield _compare(sample, b, k)

    true = ranked(placed.select("vec_id", "vector").mapInPandas(search, FOUND), k).select("query_id", "vec_id")
    places = placed.select("vec_id", "windows")
    # At most SAMPLE * k pairs, so they are sent to the rows.
    pairs = places.join(F.broadcast(true), "vec_id").withColumnRenamed("windows", "found").drop("vec_id")
    pairs = places.withColumnRenamed("vec_id", "query_id").join(F.broadcast(pairs), "query_id")
    apart = F.array_min(F.zip_with("windows", "found", lambda a, b: F.abs(a - b)))
    return pairs.select(apart.alias("apart")).agg(F.expr(f"percentile_disc({RECALL}) within group (order by apart)")).first()[0]


def _near_windows(placed: DataFrame, k: int) -> DataFrame:
    """Each query's best results in the windows within reach."""
    reach = int(_reach(placed, k))
    ordered = placed.select("vec_id", "vector", "asked", F.posexplode("windows").alias("curve", "window"))
    around = F.explode(F.sequence(F.col("window") - reach, F.col("window") + reach))
    visits = ordered.where("asked").withColumn("window", around)
    keys = ["curve", "window"]

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return _compare(q, r, k) if len(q) and len(r) else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    found = visits.drop("asked").groupBy(keys).cogroup(ordered.drop("asked").groupBy(keys)).applyInPandas(search, FOUND)
    return ranked(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def _completed(found: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """``found`` made exact: a query also visits each window of the first curve
    that could hold something better than the worst of its results."""
    found = written(found, "near")
    worst = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    first = placed.select("vec_id", "vector", "asked", F.col("windows")[0].alias("block"))
    queries = first.where("asked").select("vec_id", "vector").join(worst, "vec_id", "left")
    first = first.drop("asked")

    def search(q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        x, m = matrix(q["vector"]), matrix(r["vector"])
        centre = m.mean(axis=0)
        radius = np.linalg.norm(m - centre, axis=1).max()
        least = q["least"].fillna(-np.inf).to_numpy()
        reach = x @ centre + np.linalg.norm(x, axis=1) * radius
        visit = reach * (1 + 1e-9 * np.sign(reach)) + 1e-12 >= least
        return _compare(q[visit], r, k, least[visit]) if visit.any() else _compare(q[:1], r, 0)

    blocks = (first.agg(F.max("block")).first()[0] or 0) + 1
    more = block_pairs(queries, first, search, FOUND, queries.count(), blocks)
    both = found.select("query_id", "vec_id", "score").union(more)
    return ranked(both.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k)


def nearest(vectors: DataFrame, *, vector: str = "embedding", k: int = 20, every: int = 20, complete: bool = True) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every row of ``vectors`` (``vec_id``
    and the ``vector`` column) whose id is divisible by ``every``, the ``k`` other
    rows with the largest inner product, nearest first, ties to the smaller id.

    With ``complete`` the results are exact. Without it they are what the curves
    find alone, about ``RECALL`` of the neighbours. Zero vectors and rows without
    a usable vector take no part (see ``vectors.usable``)."""
    rows = usable(vectors, vector).where(F.exists("vector", lambda x: x != 0))
    # Two hashes of different seeds stand for the vector: 128 bits.
    equal = F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), F.col("vector")).alias("b"))
    rows = written(rows.select("vec_id", "vector", equal.alias("equal"), (F.col("vec_id") % every == 0).alias("asked")), "vectors")
    classes = rows.groupBy("equal").agg(
        F.min_by("vector", "vec_id").alias("vector"), F.min("vec_id").alias("vec_id"), F.max("asked").alias("asked"))
    classes = written(classes, "distinct")
    placed = written(_with_windows(classes.drop("equal")), "placed")

    # One more than k, as a query finds itself too. No result needs more copies than that.
    found = _near_windows(placed, k + 1)
    if complete:
        found = _completed(found, placed, k + 1)
    first = classes.select("equal", F.col("vec_id").alias("class_id"))
    copy = F.row_number().over(Window.partitionBy("equal").orderBy("vec_id"))
    copies = rows.select("equal", "vec_id", copy.alias("copy")).where(F.col("copy") <= k + 1).join(first, "equal").select("class_id", "vec_id")
    found = found.select("query_id", F.col("vec_id").alias("class_id"), "score").join(copies, "class_id")
    found = ranked(found, k + 1).select(F.col("query_id").alias("class_id"), "vec_id", "score")
    queries = rows.where("asked").select("equal", F.col("vec_id").alias("query_id")).join(first, "equal").drop("equal")
    return ranked(queries.join(found, "class_id").where("query_id <> vec_id"), k)
