"""Limits that ordinary data seldom reach."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newslens.functions.text import domain_key, page_key, token_texts
from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.sites import approx_distinct_pages_per_domain, headline_length_stats
from newslens.plans.daily import analyse_headlines
from newslens.plans.results import replace_pairs, validate_articles
from newslens.sources import tables as T


def test_a_token_of_many_parts(spark):
    title = "-".join(["a"] * 20_000)
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(token_texts("title")).first()[0] == [title]


def test_page_estimates_are_within_two_percent(spark, sf_mid):
    a = T.articles(spark, sf_mid)
    exact = {r[0]: r[1] for r in a.groupBy(domain_key("source_domain")).agg(F.count_distinct(page_key("url"))).collect()}
    found = {r["domain"]: r["pages"] for r in approx_distinct_pages_per_domain(a).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[d] - n) <= 0.02 * n for d, n in exact.items())


def test_length_median_is_the_nearest_rank(spark):
    rows = [("en", n) for n in (3, 1, 4, 1, 5, 9, 2, 6)] + [("de", 7), ("de", 0), ("fr", 2), ("fr", 8)]
    got = {r["language"]: (r["n"], r["min_tokens"], r["max_tokens"], r["mean_tokens"], r["p50"])
           for r in headline_length_stats(spark.createDataFrame(rows, "language string, n_tokens int")).collect()}
    assert got == {"en": (8, 1, 9, 31 / 8, 3), "de": (1, 7, 7, 7.0, 7), "fr": (2, 2, 8, 5.0, 2)}


def test_accepted_articles_keep_every_column(spark, sf_small, scratch):
    a = T.articles(spark, sf_small).withColumn("extra", F.lit(1))
    validate_articles(spark, a, scratch + "/accepted", scratch + "/quarantine")
    good, bad = (spark.read.parquet(f"{scratch}/{x}") for x in ("accepted", "quarantine"))
    assert set(good.columns) == set(a.columns) and good.count() + bad.count() == a.count()


def test_recomputed_pair_without_rows_is_emptied(spark, scratch):
    from datetime import date

    rows = spark.createDataFrame([(1, date(2026, 3, 1), "en"), (2, date(2026, 3, 2), "en")],
                                 "article_id long, date_crawled date, language string")
    path = scratch + "/results"
    both = [(date(2026, 3, 1), "en"), (date(2026, 3, 2), "en")]
    replace_pairs(rows, path, both)
    replace_pairs(rows.limit(0), path, both[:1])
    assert [r["article_id"] for r in spark.read.parquet(path).collect()] == [2]


def test_headlines_are_tagged_once_without_an_exchange(spark, sf_small):
    a = T.articles(spark, sf_small).withColumnRenamed("title", "text")
    out = analyse_headlines(a, Gazetteer(T.table(spark, sf_small, "entity_names")), Lexicon(T.table(spark, sf_small, "tone_words")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") <= 4
