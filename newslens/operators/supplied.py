"""Adapters that run a supplied model on the executors.

A supplied model is given as a *loader*: a picklable function that, called on
an executor, returns the model as a callable. Each adapter is an iterator
pandas UDF, so the model is loaded once per task and fed Arrow batches of
headlines; the Spark plan around it (tokenizing, chunking, joins) stays in the
JVM. Model files are shipped with ``SparkContext.addFile`` and opened on the
executor through ``SparkFiles.get``.

Callables:

* tagger: ``list[list[str]] -> list[list[str]]`` (one IOB tag per token);
* encoder: ``list[list[str]] -> list[array (n_tokens, width)]``;
* classifier: ``list[str | None] -> list[dict[label, probability]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Loader = Callable[[], Any]


@dataclass(frozen=True)
class SuppliedTagger:
    """Token classifier; tokens from ``max_tokens`` on are tagged ``O``."""

    loader: Loader
    max_tokens: int | None = 512

    def tags(self, words: Column) -> Column:
        loader, limit = self.loader, self.max_tokens

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = loader()
            for batch in batches:
                docs = [list(x) if x is not None else [] for x in batch]
                window = [d if limit is None else d[:limit] for d in docs]
                tagged = model(window)
                yield pd.Series([list(t) + ["O"] * (len(d) - len(t)) for d, t in zip(docs, tagged)])

        return F.pandas_udf(run, "array<string>")(words)


@dataclass(frozen=True)
class SuppliedEncoder:
    """Contextual token encoder: one vector per token."""

    loader: Loader

    def vectors(self, words: Column) -> Column:
        loader = self.loader

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = loader()
            for batch in batches:
                docs = [list(x) if x is not None else [] for x in batch]
                out = model(docs)
                yield pd.Series([[list(map(float, row)) for row in m] for m in out])

        return F.pandas_udf(run, "array<array<float>>")(words)


@dataclass(frozen=True)
class SuppliedClassifier:
    """Headline classifier returning a label and its class probabilities."""

    loader: Loader

    def classify(self, text: Column) -> Column:
        loader = self.loader

        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = loader()
            for batch in batches:
                probs = model([None if x is None else str(x) for x in batch])
                labels = [max(p, key=p.get) if p else None for p in probs]
                yield pd.DataFrame({"label": labels, "probabilities": [dict(p) for p in probs]})

        return F.pandas_udf(run, "struct<label:string,probabilities:map<string,double>>")(text)
