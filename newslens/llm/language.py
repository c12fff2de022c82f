"""Language of a text from its character n-grams.

Runs of one to three characters are hashed to a fixed number of features and
weighted by TF-IDF. A multinomial logistic regression over them is trained with
follow-the-regularised-leader, whose elastic-net penalty leaves most weights at
zero. A temperature fitted on texts that training has not seen makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import written

FEATURES = 1 << 13
#: Labelled texts per language used for training, chosen by a hash of their id.
SAMPLE_ROWS = 800
#: Characters of a text counted at a time.
STRETCH = 1 << 18

UNKNOWN = "und"
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _LETTERS:
        _LETTERS.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    return _LETTERS[0]


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each feature occurs in the lower-cased text, with everything
    that is not a letter as one kind of gap; None for a text without letters."""
    total, any_letter = np.zeros(FEATURES, np.int64), False
    text = (text or "").lower()
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    for at in range(0, len(text), STRETCH):
        # Two more characters, so that n-grams run on into the next stretch.
        part = text[at : at + STRETCH + 2].encode("utf-32-le", "surrogatepass")
        c = np.frombuffer(part, np.uint32)
        letter = _is_letter()[c]
        c = np.where(letter, c, np.uint32(32))
        starts = min(STRETCH, len(text) - at)
        c = np.concatenate([c, np.full(starts + 2 - len(c), 32, np.uint32)])
        one = c * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
        for h in (one, two, three):
            h = h[:starts]
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            total += np.bincount(h >> shift, minlength=FEATURES)
        any_letter = any_letter or bool(letter.any())
    return total if any_letter else None


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Inverse document frequency per feature.
    idf: np.ndarray
    #: One row per feature and one column per language.
    weights: np.ndarray
    temperature: float

    @property
    def learned(self) -> bool:
        """Whether there was any language to learn."""
        return bool(self.languages)


def _tfidf(index: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = (1 + np.log(count)) * idf[index]
    return v / (np.sqrt(v @ v) or 1.0)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, *, passes: int = 4, alpha: float = 0.5,
               beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """FTRL-proximal weights from sparse rows ``(features, values, class)``."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(i=slice(None)):
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    for step in range(passes):
        for r in np.random.default_rng(step).permutation(len(rows)):
            i, v, y = rows[r]
            w = weights(i)
            miss = _softmax(v @ w)
            miss[y] -= 1
            g = v[:, None] * miss
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    return weights()


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts of ``docs`` each feature occurs, and the number of
    texts with letters. Tasks send one sum per feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FEATURES + 1, np.int64)
        for b in batches:
            for text in b["text"]:
                c = ngram_counts(text)
                if c is not None:
                    total[:-1] += c > 0
                    total[-1] += 1
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "n": total})

    sums = docs.select("text").mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    out = np.zeros(FEATURES + 1, np.int64)
    for feature, n in sums.collect():
        out[feature] = n
    return out[:-1], int(out[-1])


def fit_languages(docs: DataFrame, *, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on ``docs`` (``doc_id, text, lang``). Document frequencies cover all
    its texts with a ``lang``; the regression learns from at most ``rows`` texts
    per language. Rows with a null ``lang`` teach nothing."""
    docs = docs.select("doc_id", "text", "lang").where("lang is not null")
    frequency, total = document_frequencies(docs)
    idf = np.log((1 + total) / (1 + frequency)) + 0.1

    languages = tuple(sorted(r[0] for r in docs.select("lang").distinct().collect()))
    order = F.xxhash64("doc_id")
    picked = None
    for name in languages:
        some = docs.where(F.col("lang") == name).select(order.alias("order"), "doc_id").distinct().orderBy("order", "doc_id").limit(rows)
        picked = some if picked is None else picked.union(some)
    if picked is None:
        return LanguageModel((), idf, np.zeros((FEATURES, 0)), 1.0)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for text, lang, order in zip(b["text"], b["lang"], b["order"]):
                c = ngram_counts(text)
                if c is not None:
                    i = np.flatnonzero(c)
                    out.append((lang, order, i.astype(np.uint16).tobytes(), c[i].astype(np.uint32).tobytes()))
            yield pd.DataFrame(out, columns=["lang", "order", "features", "counts"])

    texts = docs.join(F.broadcast(written(picked, "picked")), "doc_id")
    sample = texts.mapInPandas(vectors, "lang string, order long, features binary, counts binary").toPandas()
    data = []
    for r in sample.sort_values(["order", "lang"]).itertuples():
        i = np.frombuffer(r.features, np.uint16).astype(np.int64)
        data.append((i, _tfidf(i, np.frombuffer(r.counts, np.uint32), idf), languages.index(r.lang)))
    unseen = data[::5] if len(data) >= 50 else data
    taught = [d for k, d in enumerate(data) if k % 5] if len(data) >= 50 else data
    weights = train_ftrl(taught, len(languages))
    logits = np.array([v @ weights[i] for i, v, _ in unseen]).reshape(-1, len(languages))
    truth = np.array([y for _, _, y in unseen], np.int64)
    heats = np.geomspace(0.05, 20, 200)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).sum() for t in heats]
    return LanguageModel(languages, idf, weights, float(heats[int(np.argmin(loss))]))


def language_of(text: str | Column, model: LanguageModel) -> Column:
    """Struct column ``lang, score``: the likeliest language of the whole text
    and its probability. Text that is null or has no letter gets ``und`` with a
    score of 0, as does everything if the model knows no language."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            c = ngram_counts(text) if model.languages else None
            if c is None:
                out.append((UNKNOWN, 0.0))
                continue
            i = np.flatnonzero(c)
            p = _softmax(_tfidf(i, c[i], model.idf) @ model.weights[i] / model.temperature)
            out.append((model.languages[int(p.argmax())], float(p.max())))
        return pd.DataFrame(out, columns=["lang", "score"])

    # Spark copies a deterministic function into every later filter on its result.
    return predict.asNondeterministic()(text)
