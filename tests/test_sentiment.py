"""Lexicon tone, probabilities, labels and the scored result."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from newslens.operators.models import Lexicon
from newslens.operators.sentiment import class_probabilities, classify_sentiment, score_sentiment
from newslens.sources import tables as T

# A made-up lexicon.
WORDS = [("surge", 2), ("profit", 1), ("record", 1), ("loss", -1), ("heavy", -1), ("lawsuit", -1), ("plunge", -2)]

# softmax(s, 0.5, -s) for integer tone sums.
TABLE = {
    2: (0.805512, 0.179734, 0.014753, 0.790759, "positive"),
    1: (0.574097, 0.348207, 0.077696, 0.496401, "positive"),
    0: (0.274069, 0.451863, 0.274069, 0.0, "neutral"),
    -1: (0.077696, 0.348207, 0.574097, -0.496401, "negative"),
    -2: (0.014753, 0.179734, 0.805512, -0.790759, "negative"),
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon(spark.createDataFrame(WORDS, "word string, weight int"))


@pytest.mark.parametrize("inline", [True, False])
def test_probability_table(spark, lexicon, inline):
    lx = lexicon if inline else Lexicon(lexicon.words, max_inline_entries=0)
    texts = {2: "Shares SURGE", 1: "record run", 0: "profit despite lawsuit", -1: "a LOSS", -2: "heavy loss", }
    df = spark.createDataFrame([(s, t) for s, t in texts.items()], "article_id long, text string")
    out = classify_sentiment(df, lx).collect()
    for r in out:
        p, n, g, score, label = TABLE[r["article_id"]]
        assert r["probabilities"]["positive"] == pytest.approx(p, abs=1e-6)
        assert r["probabilities"]["neutral"] == pytest.approx(n, abs=1e-6)
        assert r["probabilities"]["negative"] == pytest.approx(g, abs=1e-6)
        assert sum(r["probabilities"].values()) == pytest.approx(1.0)
        assert r["score"] == pytest.approx(score, abs=1e-6)
        assert r["label"] == label


def test_null_text_is_neutral(spark, lexicon):
    df = spark.createDataFrame([(1, None), (2, "")], "article_id long, text string")
    assert {r["label"] for r in classify_sentiment(df, lexicon).collect()} == {"neutral"}


def test_score_sentiment_stamps_label(spark, lexicon):
    df = spark.createDataFrame(
        [(1, "Acme posts record profit", [["Acme", "ORG"]]), (2, "quiet day", []), (3, None, [])],
        "article_id long, text string, entities array<array<string>>",
    )
    out = {r["article_id"]: r for r in score_sentiment(df, lexicon).collect()}
    assert out[1]["Predicted_Entity_and_Sentiment"] == [["Acme", "ORG", "positive"]]
    assert out[2]["Predicted_Entity_and_Sentiment"] == []
    assert out[3]["score"] == pytest.approx(0.0)
    assert "entities" not in score_sentiment(df, lexicon).columns


def test_class_probabilities_from_metadata(spark):
    df = spark.createDataFrame([({"positive": "1.0E-4", "neutral": "0.5"},)], "m map<string,string>")
    r = df.select(*[c.alias(k) for k, c in class_probabilities(F.col("m")).items()]).first()
    assert r["positive"] == pytest.approx(0.0001)
    assert r["neutral"] == pytest.approx(0.5)
    assert r["negative"] is None


def test_matches_brute_force_on_table(spark, sf_small):
    arts = T.articles(spark, sf_small).select("article_id", "title").dropDuplicates(["article_id"])
    lx = T.lexicon(spark, sf_small)
    lex = {r["word"]: r["weight"] for r in lx.words.collect()}
    got = {r["article_id"]: r for r in classify_sentiment(arts, lx, text="title", distinct=True).collect()}
    for r in arts.collect():
        t = brute.tone(r["title"], lex)
        g = got[r["article_id"]]
        assert g["label"] == t["label"]
        assert g["score"] == pytest.approx(t["score"], abs=1e-9)


def test_prediction_helpers(spark):
    from newslens.functions.text import assemble_document
    from newslens.operators.sentiment import explode_predictions, first_prediction, flatten_label

    schema = "article_id long, text string, c array<struct<result:string,metadata:map<string,string>>>"
    rows = [(1, "x", [("positive", {"positive": "0.9"})]), (2, None, []),
            (3, "y", [("neutral", {}), ("negative", {})])]
    df = spark.createDataFrame(rows, schema)
    out = {r["article_id"]: r for r in df.select(
        "article_id", first_prediction("c")["result"].alias("first"), flatten_label("c").alias("flat"),
        assemble_document("text").alias("doc")).collect()}
    assert (out[1]["first"], out[2]["first"], out[3]["first"]) == ("positive", None, "neutral")
    assert (out[1]["flat"], out[2]["flat"], out[3]["flat"]) == ("positive", "", "neutralnegative")
    assert out[2]["doc"]["text"] == "" and out[1]["doc"]["end"] == 0
    assert explode_predictions(df, "c").count() == 4
