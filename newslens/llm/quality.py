"""Text quality by compression.

Text compresses best with a dictionary of its own kind. Two zstandard
dictionaries are built from labelled good and bad texts, every text is
compressed with both, and the normalised difference of the two sizes becomes a
probability through a logistic curve fitted on labelled texts that the
dictionaries have not seen. The compression ratio is a second input of the
curve, because text that repeats itself is small with either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import written

#: Texts are compressed in pieces, so that the dictionary and not the text's
#: own beginning explains most of each piece.
PIECE = 1024
DICTIONARY_BYTES = 64 << 10
#: Labelled texts used for fitting, chosen by a hash of their id.
SAMPLE_ROWS = 6000
#: Pieces taken from one text for a dictionary, spread evenly over it.
PIECES_PER_TEXT = 8


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    #: Intercept, and weights of the two measures.
    curve: tuple[float, float, float]

    @property
    def learned(self) -> bool:
        """Whether there were both good and bad texts to learn from."""
        return bool(self.good and self.bad)


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)]


def _compressor(dictionary: bytes):
    d = zstandard.ZstdCompressionDict(dictionary)
    d.precompute_compress(level=1)
    return zstandard.ZstdCompressor(dict_data=d, write_content_size=False, write_dict_id=False, write_checksum=False).compress


def _measures(texts, good: bytes, bad: bytes) -> np.ndarray:
    """Normalised size difference and log compression ratio of each text."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        pieces = _pieces(text)
        if pieces:
            g, b = sum(len(by_good(p)) for p in pieces), sum(len(by_bad(p)) for p in pieces)
            raw = (len(pieces) - 1) * PIECE + len(pieces[-1])
            out[i] = (b - g) / (b + g), min(0.0, np.log((b + g) / (2 * raw)) + 1.5)
    return out


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary; of few samples, their plain text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Ridge-penalised logistic regression by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] * x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += np.clip(step, -20, 20)
    return tuple(w.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, *, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the texts of ``docs`` (``doc_id, text``) that ``labels``
    (``doc_id, quality`` 0 or 1) names: at most ``rows`` of them, chosen by a
    hash of the id. Half make the dictionaries, half the curve. A document with
    both labels counts as bad. Without labels every score is 0.5."""
    named = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    named = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(named), "doc_id")
    texts = written(texts.select("text", "quality", (F.xxhash64("doc_id", F.lit(1)) % 2 == 0).alias("build")), "labelled")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for text, quality in zip(b["text"], b["quality"]):
                p = _pieces(text)
                some = {int(i) for i in np.linspace(0, len(p) - 1, PIECES_PER_TEXT)} if p else ()
                yield pd.DataFrame({"piece": [p[i] for i in sorted(some)], "quality": quality})

    pieces = texts.where("build").mapInPandas(spread, "piece binary, quality int").toPandas()
    good, bad = (_dictionary([bytes(p) for p in pieces["piece"][pieces["quality"] == q]]) for q in (1, 0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            m = _measures(b["text"].tolist(), good, bad)
            yield pd.DataFrame({"x": m[:, 0], "r": m[:, 1], "quality": b["quality"]})

    seen = texts.where("not build").mapInPandas(measure, "x double, r double, quality int").toPandas()
    return QualityModel(good, bad, _logistic(seen[["x", "r"]].to_numpy(float), seen["quality"].to_numpy(float)))


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Column with the probability, from 0 to 1, that ``text`` is good. The
    whole text counts; null and empty texts get the curve's middle value."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        z = np.column_stack([np.ones(len(texts)), _measures(texts.tolist(), model.good, model.bad)]) @ np.array(model.curve)
        return pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return score(text)
