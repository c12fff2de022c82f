"""Supplied-model adapters run a Python model on executors, batched."""

from __future__ import annotations

import sys

import brute
from pyspark import cloudpickle
from pyspark.sql import functions as F

from newslens.operators.entities import EmbeddingTagger, HeadedEncoder, chunk_tags, entity_pairs, extract_entities, locate_spans, mentions
from newslens.operators.sentiment import classify_sentiment
from newslens.operators.supplied import SuppliedClassifier, SuppliedEncoder, SuppliedTagger
from newslens.plans import text as headline_jobs
from newslens.plans.daily import analyse_headlines
from newslens.sources import tables as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(brute)


def _gazetteer_model(names):
    def load():
        def tag(docs):
            out = []
            for words in docs:
                tags = ["O"] * len(words)
                for _, typ, f, last in brute.mentions(" ".join(words), names, None):
                    tags[f] = "B-" + typ
                    for k in range(f + 1, last + 1):
                        tags[k] = "I-" + typ
                out.append(tags)
            return out

        return tag

    return load


def test_supplied_tagger_reproduces_gazetteer(spark, sf_small):
    names = {r["name"]: r["type"] for r in T.table(spark, sf_small, "entity_names").collect()}
    tagger = SuppliedTagger(_gazetteer_model(names))
    arts = T.articles(spark, sf_small).select("article_id", "title").dropDuplicates(["article_id"])
    words = F.transform(F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(
        r"[\p{L}\p{N}]+(?:['&.-][\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]"), F.lit(0)), lambda x: x)
    spans = arts.withColumn("_spans", chunk_tags(tagger.tags(words)))
    got = {r["article_id"]: r["e"] for r in locate_spans(spans, "title").select(
        "article_id", entity_pairs(mentions("title")).alias("e")).collect()}
    for r in arts.collect():
        assert got[r["article_id"]] == [[m[0], m[1]] for m in brute.mentions(r["title"], names)]


def _lexicon_model(lex):
    def load():
        def classify(texts):
            out = []
            for t in texts:
                p = brute.tone(t, lex)
                out.append({k: p[k] for k in ("positive", "neutral", "negative")})
            return out

        return classify

    return load


def test_supplied_classifier_matches_lexicon(spark, sf_small):
    lx = T.lexicon(spark, sf_small)
    lex = {r["word"]: r["weight"] for r in lx.words.collect()}
    arts = T.articles(spark, sf_small).select("article_id", "title").dropDuplicates(["article_id"])
    sup = arts.select("article_id", SuppliedClassifier(_lexicon_model(lex)).classify(F.col("title")).alias("c"))
    got = {r["article_id"]: r["c"]["label"] for r in sup.collect()}
    exp = {r["article_id"]: r["label"] for r in classify_sentiment(arts, lx, text="title", distinct=True).collect()}
    assert got == exp


def _rounded(df):
    return sorted(
        (r["article_id"], r["text"], round(r["score"], 9), str(r["Predicted_Entity_and_Sentiment"])) for r in df.collect())


def test_daily_analysis_with_supplied_models(spark, sf_small):
    names = {r["name"]: r["type"] for r in T.table(spark, sf_small, "entity_names").collect()}
    lx = T.lexicon(spark, sf_small)
    lex = {r["word"]: r["weight"] for r in lx.words.collect()}
    rows = T.articles(spark, sf_small).withColumnRenamed("title", "text")
    expected = _rounded(analyse_headlines(rows, T.gazetteer(spark, sf_small), lx))
    tagger, classifier = SuppliedTagger(_gazetteer_model(names)), SuppliedClassifier(_lexicon_model(lex))
    assert expected and _rounded(analyse_headlines(rows, tagger, classifier)) == expected
    assert _rounded(analyse_headlines(rows, tagger, lx)) == expected


def _table_encoder(vectors, width):
    return lambda: lambda docs: [[vectors.get(w, [0.0] * width) for w in words] for words in docs]


def _entities(df):
    return sorted((r["article_id"], str(r["entities"])) for r in df.collect())


def test_routes_over_token_vectors_agree(spark, sf_small, monkeypatch):
    day = "2026-03-15"
    inline = _entities(headline_jobs.extract_entities_embedding_route(spark, sf_small, day))
    vectors, head = T.table(spark, sf_small, "token_vectors"), T.table(spark, sf_small, "tag_head")
    encoder = SuppliedEncoder(_table_encoder({r["token"]: list(r["vector"]) for r in vectors.collect()}, 16))
    rows = T.articles(spark, sf_small).where(f"date_crawled = date'{day}' and language = 'en'")
    assert _entities(extract_entities(rows, HeadedEncoder(encoder, head), text="title")) == inline

    # With every record twice, and a vocabulary beyond the inline bound.
    monkeypatch.setattr(headline_jobs, "_embedding_tagger", lambda *_: EmbeddingTagger(vectors, head, max_inline_entries=0))
    monkeypatch.setattr(headline_jobs, "_day_rows", lambda *_: rows.union(rows))
    joined = _entities(headline_jobs.extract_entities_embedding_route(spark, sf_small, day))
    assert joined == sorted(inline * 2)
