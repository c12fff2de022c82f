"""The language model against one with plain dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm import ngram_model
from newslens.llm.ngram_model import learn, text_score


def tokens(text, order):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return ["<s>"] * (order - 1) + [w.decode() for w in low.encode().split()] + ["</s>"]


def discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in range(1, 5)):
        return [0, 0.5, 1, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    return [0] + [max(0, k - (k + 1) * y * n[k + 1] / n[k]) for k in (1, 2, 3)]


def plain_model(texts, order):
    """Returns the probability of an n-gram's last word after the others."""
    counts = {order: Counter()}
    for text in texts:
        t = tokens(text, order)
        counts[order].update(tuple(t[i - order + 1 : i + 1]) for i in range(order - 1, len(t)))
    for level in range(order - 1, 0, -1):
        counts[level] = Counter()
        for gram, n in counts[level + 1].items():
            # Only starts stand before a start, so its followers count as often as they occur.
            counts[level][gram[1:]] += n if level > 1 and gram[1] == "<s>" else 1
    off = {level: discounts(c.values()) for level, c in counts.items()}
    after = {level: defaultdict(list) for level in counts}
    for level, c in counts.items():
        for gram, n in c.items():
            after[level][gram[:-1]].append(n)

    def p(gram):
        level = len(gram)
        lower = p(gram[1:]) if level > 1 else 1 / (len(counts[1]) + 1)
        follow = after[level].get(gram[:-1])
        if not follow:
            return lower
        n = counts[level][gram]
        rest = sum(off[level][min(f, 3)] for f in follow)
        return (max(n - off[level][min(n, 3)], 0) + rest * lower) / sum(follow)

    return p


@pytest.fixture(scope="module")
def corpus():
    """Texts over few words, made up for the test."""
    rng = random.Random(3)
    texts = [None, "", " \n", "The the THE", "É é\x0bx", "one"]
    texts += [" ".join(rng.choice(["a", "b", "of", "The", "x1", "é"] + [f"w{int(rng.expovariate(0.05))}"] * 3)
                       for _ in range(rng.randrange(1, 50))) for _ in range(200)]
    return texts + texts[-3:] + ["a b " * 3000]


@pytest.mark.parametrize("order, range_bytes", [(2, 1 << 25), (3, 4000)])
def test_scores_equal_plain_model(spark, corpus, monkeypatch, order, range_bytes):
    monkeypatch.setattr(ngram_model, "RANGE_BYTES", range_bytes)
    df = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").withColumn("words", F.lit(1)).repartition(3)
    train = df.where("doc_id % 4 > 0")
    model = learn(train, order=order)
    texts = [t for i, t in enumerate(corpus) if i % 4]
    p, seen = plain_model(texts, order), Counter(w for t in texts for w in tokens(t, order)[order - 1 :])
    assert (model.tokens, model.vocabulary) == (sum(seen.values()), len(seen))
    for r in df.select("doc_id", text_score("text", model).alias("s")).collect():
        t = tokens(corpus[r.doc_id], order)
        own = t[order - 1 :]
        assert (r.s.n_tokens, r.s.n_known) == (len(own), sum(w in seen for w in own))
        unit = sum(seen.values()) + 0.5 * (len(seen) + 1)
        assert r.s.base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / unit) for w in own))
        assert r.s.score == pytest.approx(sum(math.log10(p(tuple(t[i - order + 1 : i + 1]))) for i in range(order - 1, len(t))))


def test_probabilities_of_all_words_add_up_to_one(spark):
    texts = ["a b c a b", "b a d", "a a a"]
    model = learn(spark.createDataFrame([(t,) for t in texts], "text string"))
    import numpy as np

    words = np.array([ngram_model.word_hashes(w.encode())[1][0] for w in "abcd"] + [ngram_model.END, 12345], np.uint64)
    for before in (*words, ngram_model.START):
        p, _ = model.probabilities(np.stack([np.full(len(words), before, np.uint64), words]))
        assert p.sum() == pytest.approx(1)


def test_nothing_learned_scores_zero(spark):
    df = spark.createDataFrame([("a b",), (None,)], "text string")
    model = learn(df.where("text = 'none'"))
    assert [tuple(r.s) for r in df.select(text_score("text", model).alias("s")).collect()] == [(3, 0, 0, 0), (1, 0, 0, 0)]
    assert df.where("text = 'none'").select(text_score("text", model)).collect() == []
