"""Vector searches against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from newslens.llm.nearest import hilbert_index, nearest
from newslens.llm.top_scores import aggregate_lists, top_scores

SCHEMA = "vec_id long, embedding array<double>, score string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    v = random.standard_normal((300, 8)) / 3
    v[100:140] = v[100]  # a group of equal vectors, for ties
    return v


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(0, vectors[0].tolist(), "again"), (400, None, ""), (420, [math.nan] * 8, ""), (440, [None] * 8, ""),
             (460, [math.inf] * 8, ""), (480, [1.0], ""), (None, [1.0] * 8, "")]
    return spark.createDataFrame(rows, SCHEMA)


def expected(v, k):
    out = {}
    for q in range(0, len(v), 20):
        s = v @ v[q]
        order = [i for i in np.lexsort((np.arange(len(v)), -s)).tolist() if i != q][:k]
        out[q] = [(i, s[i]) for i in order]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_top_scores_are_exact(table, vectors):
    assert found(top_scores(table, k=5)) == expected(np.floor(64 * vectors), 5)
    assert top_scores(table.limit(0)).count() == 0


def test_nearest_are_exact(table, vectors):
    got, want = found(nearest(table, k=5)), expected(vectors, 5)
    assert got.keys() == want.keys()
    for q in want:
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]])
    assert nearest(table.limit(0)).count() == 0


def test_hilbert_curve_steps_to_neighbours():
    cells = np.array([(x, y) for x in range(16) for y in range(16)])
    index = hilbert_index(cells, bits=4)
    assert sorted(index) == list(range(256))
    path = cells[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("clustered", [True, False])
def test_curves_alone_find_the_neighbours(spark, monkeypatch, clustered):
    monkeypatch.setattr("newslens.llm.nearest.WINDOW", 64)
    random = np.random.default_rng(4)
    v = random.standard_normal((2000, 16))
    v = v[np.arange(2000) % 50] + v / 10 if clustered else v
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    v[500:900] = v[500]  # more copies of one vector than several windows hold
    table = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    got, want = found(nearest(table, k=10, complete=False)), expected(v, 10)
    assert got.keys() == want.keys() and all(len(rows) == 10 for rows in got.values())
    met = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert sum(met) >= 0.9 * 10 * len(want)
    assert [i for i, _ in got[600]] == [*range(500, 510)]


def test_lists_exclude_rows_before_their_end():
    random = np.random.default_rng(5)
    rows = np.floor(64 * random.standard_normal((1000, 4)))
    queries = np.floor(64 * random.standard_normal((5, 4)))
    live, scores = aggregate_lists(queries, rows, 3, np.zeros((5, 1000), bool))
    whole = queries @ rows.T
    for q in range(5):
        best = np.lexsort((np.arange(1000), -whole[q]))[:3]
        mine = np.lexsort((live, -scores[q]))[:3]
        assert live[mine].tolist() == best.tolist() and scores[q][mine].tolist() == whole[q][best].tolist()
    assert np.isinf(scores).mean() > 0.5
