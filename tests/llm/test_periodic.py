"""Periodic runs against a search over every period."""

from __future__ import annotations

import random

import pytest

from newslens.llm.jobs import periodic_run_digests
from newslens.llm.periodic import periodic_runs


def every_run(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs of at least 6 words and 4 periods, by trying every period."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            start = at
            while at + q < n and words[at] == words[at + q]:
                at += 1
            length = at - start + q
            if at > start and length >= max(6, 4 * q):
                part = words[start : start + length]
                if not any(all(part[k] == part[k + r] for k in range(length - r)) for r in range(1, q)):
                    out.append((start, length, q))
            at += at == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapsed(words, runs) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts over few words, made up for the test, so that runs nest and overlap."""
    rng = random.Random(5)
    out = [None, "", " \t\n", "a a a a a", "a a a a a a", "x " + "a b " * 4 + "a y", "a a " * 3, "É é " * 5, "a b a b\x0ba b\x0ca b"]
    for _ in range(300):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcd") for _ in range(rng.randrange(60))]
        out.append(" ".join(words))
    for period in (1, 7, 64, 65, 500):
        stuck = [f"w{i}" for i in range(period)]
        out.append(" ".join(["start", *(stuck * 5)[: period * 4 + 3], "end", *stuck[:2]]))
    return out


def test_runs_equal_brute_force(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = df.select("doc_id", periodic_runs("text").alias("f")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        want = every_run(words)
        assert [tuple(x) for x in r.f.runs] == want, texts[r.doc_id]
        assert r.f.collapsed.decode() == collapsed(words, want)


def test_the_run_with_most_periods_comes_first(spark):
    df = spark.createDataFrame([(1, "a b " * 4 + "c c c c c c c x " + "d d d d d d d"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in periodic_run_digests(df.withColumn("runs", df.doc_id)).collect()}
    assert (found[1].n_runs, found[1].start, found[1].length, found[1].period, found[1].exponent_milli) == (3, 8, 7, 1, 7000)
    assert (found[2].n_runs, found[2].start, found[2].exponent_milli) == (0, None, None)
    assert periodic_run_digests(df.where("doc_id > 9")).collect() == []


def test_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError, match="three periods"):
        periodic_runs("text", least_periods=2)
