"""Periodic runs: stretches of a text in which the same words come round again
and again, as stuck templates and scraped tickers leave them.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words so
that equal stretches of a text have equal names. If a stretch of ``size`` words
and its next occurrence lie within twice that length, their distance is a
period of the words between them. Neighbouring positions with the same distance
extend the occurrences to an arithmetic progression, whose ends are those of
the maximal run. The same run is proposed at several lengths and kept once.

A text is a whole to its task, as it is a single value of a row. All texts of a
batch are named together in NumPy; only positions whose stretch occurs again in
the same text are carried on to the next length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of text that are worked on together.
BATCH_CHARS = 4 << 20

RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:binary>"


def _named(names: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For stretches at the places ``at``: small numbers for their names, the
    distance to the next stretch of the same name (0 if there is none), and
    whether the name occurs more than once."""
    order = np.argsort(names, kind="stable")
    ranked, places = names[order], at[order]
    same = ranked[1:] == ranked[:-1]
    dense, step, again = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    dense[order[1:]] = np.cumsum(~same)
    step[order[:-1]] = np.where(same, places[1:] - places[:-1], 0)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return dense, step, again


def _factor_runs(words: np.ndarray) -> np.ndarray:
    """Rows ``start, end, period`` of all maximal runs that hold two occurrences
    of a stretch of a power of two words that isn't shorter than the period.
    ``words`` are numbers, equal for equal words of one text only."""
    found, size = [np.empty((0, 3), np.int64)], 1
    at, names = np.arange(len(words)), words
    while len(at):
        names, step, again = _named(names, at)
        near = np.flatnonzero((step > 0) & (step <= size))
        if len(near):
            start, period = at[near], step[near]
            edge = np.flatnonzero((np.diff(start) != 1) | (np.diff(period) != 0))
            first, last = np.append(0, edge + 1), np.append(edge, len(near) - 1)
            found.append(np.column_stack([start[first], start[last] + size + period[last], period[last]]))
        # Stretches of twice the length are named by the names of their halves.
        at, names = at[again], names[again]
        other = np.searchsorted(at, at + size)
        whole = np.flatnonzero(other < len(at))
        whole = whole[at[other[whole]] == at[whole] + size]
        names = names[whole] * len(words) + names[other[whole]]
        at, size = at[whole], size * 2
    return np.unique(np.concatenate(found), axis=0)


def runs_of(texts: list[bytes], *, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Per text its runs (rows ``start, length, period``, in that order) and
    its words without the repetitions."""
    split = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in split])
    numbers: list[int] = []
    for words in split:
        # Numbers start anew above those of the text before, so texts never match.
        seen: dict[bytes, int] = {}
        base = len(numbers)
        numbers.extend([base + seen.setdefault(w, len(seen)) for w in words])
    runs = _factor_runs(np.array(numbers, np.int64))
    start, length, period = runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]
    runs = np.column_stack([start, length, period])[length >= np.maximum(least_words, least_periods * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], ends)
    for words, end, a, b in zip(split, ends, np.concatenate([[0], cuts]), cuts):
        own = runs[a:b] - np.array([end - len(words), 0, 0])
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, words


def periodic_runs(text: str | Column, *, least_words: int = 6, least_periods: int = 4) -> Column:
    """All periodic runs of a text, and the text with each of them collapsed.

    Words are separated by ASCII white space. A run is a stretch of words whose
    smallest period occurs ``least_periods`` times or more in it, of at least
    ``least_words`` words, that no neighbouring word extends. Returns
    ``struct<runs: array<struct<start, length, period>>, collapsed: binary>``:
    the runs by start and period, in words from 0, and the UTF-8 words that are
    left, joined by single spaces, when each run keeps only its first period.
    Null and blank texts have no runs and collapse to nothing.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not all found")

    @F.pandas_udf(RUNS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch]
            runs, collapsed, at = [], [], 0
            while at < len(texts):
                upto, size = at, 0
                while upto < len(texts) and (upto == at or size + len(texts[upto]) <= BATCH_CHARS):
                    size += len(texts[upto])
                    upto += 1
                for own, words in runs_of(texts[at:upto], least_words=least_words, least_periods=least_periods):
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                    collapsed.append(b" ".join(words))
                at = upto
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    # Spark may neither repeat the call nor merge it into expressions over its result.
    return find.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
