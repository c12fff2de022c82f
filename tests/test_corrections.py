"""Withdrawn pages and imported results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newslens.operators.models import Gazetteer, Lexicon
from newslens.plans.corrections import import_earlier_results, result_mentions, withdraw_pages, write_daily_report
from newslens.operators.reports import entity_daily_tone
from newslens.plans.results import backfill
from newslens.sources import lake
from newslens.sources import tables as T

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
NOON = dt.datetime(2026, 3, 1, 12)
COLUMNS = ("article_id long, url string, title string, source_domain string, date_publish timestamp, date_crawled date, "
           "language string")


def rows_in(df):
    return sorted(str(r) for r in df.select(sorted(df.columns)).collect())


@pytest.fixture()
def models(spark):
    names = spark.createDataFrame([("Acme", "ORG"), ("Zorg", "PER")], "name string, type string")
    return Gazetteer(names), Lexicon(spark.createDataFrame([("gains", 2), ("loses", -1)], "word string, weight int"))


def stored(spark, articles, base, models):
    """Result table and report of these articles."""
    lake.write_lake(articles, base + "/lake")
    backfill(spark, base + "/lake", base + "/results", *models)
    write_daily_report(entity_daily_tone(result_mentions(spark.read.parquet(base + "/results"))), base + "/report")


def test_withdrawn_pages_leave_no_trace(spark, scratch, models):
    # Made-up crawls: page /a in three versions, one of them in German, and a day that loses its only row.
    articles = spark.createDataFrame([
        (1, "https://www.News.test/a?from=mail", "Acme gains, Acme grows", None, None, DAYS[0], "en"),
        (1, "https://www.News.test/a?from=mail", "Acme gains, Acme grows", None, None, DAYS[0], "en"),
        (2, "https://news.test/a#top", "Zorg loses", "b.test", None, DAYS[1], "en"),
        (3, "https://news.test/a", "Acme loses", "b.test", None, DAYS[0], "de"),
        (4, "https://news.test/b", "Acme loses", "b.test", None, DAYS[0], "en"),
        (4, "https://news.test/b", "Acme loses", "b.test", None, DAYS[0], "en"),
        (5, "https://news.test/c", "Zorg gains", "b.test", None, DAYS[0], "en"),
    ], COLUMNS)
    stored(spark, articles, scratch + "/all", models)
    stored(spark, articles.where("article_id > 3"), scratch + "/rest", models)
    urls = spark.createDataFrame([("https://NEWS.test/a?x=1",), (None,), ("https://news.test/unknown",)], "url string")
    all_ = scratch + "/all"
    changed = withdraw_pages(spark, all_ + "/lake", all_ + "/results", all_ + "/report", urls)
    got = {(r["date_crawled"], r["name"]): (r["mentions_before"], r["mentions_after"], r["avg_score_after"] is None) for r in changed.collect()}
    assert got == {(DAYS[0], "Acme"): (3, 1, False), (DAYS[1], "Zorg"): (1, 0, True)}
    for part in ("/results", "/report"):
        assert rows_in(spark.read.parquet(all_ + part)) == rows_in(spark.read.parquet(scratch + "/rest" + part))
    again = withdraw_pages(spark, all_ + "/lake", all_ + "/results", all_ + "/report", urls)
    assert again.count() == 0


def test_withdrawal_equals_a_table_built_without_the_pages(spark, sf_small, scratch):
    articles, models = T.articles(spark, sf_small), (T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small))
    stored(spark, articles, scratch + "/all", models)
    urls = articles.where("article_id % 50 = 0").select("url")
    changed = withdraw_pages(spark, scratch + "/all/lake", scratch + "/all/results", scratch + "/all/report", urls)
    assert changed.where("mentions_before <= mentions_after").count() == 0 < changed.count()

    # Page keys again in plain Python.
    def key(url):
        scheme, _, rest = url.partition("://")
        host, slash, path = rest.partition("/")
        return scheme, host.lower().removeprefix("www."), (slash + path).split("?")[0].split("#")[0]

    pages = articles.select("article_id", "url").collect()
    gone = {key(r["url"]) for r in pages if r["article_id"] % 50 == 0}
    left = sorted({r["article_id"] for r in pages if key(r["url"]) not in gone})
    stored(spark, articles.where(F.col("article_id").isin(left)), scratch + "/rest", models)
    assert rows_in(spark.read.parquet(scratch + "/all/results")) == rows_in(spark.read.parquet(scratch + "/rest/results"))
    report = [spark.read.parquet(scratch + p).select("date_crawled", "name", "type", "mentions", "articles", "negative",
                                                     F.round("avg_score", 9).alias("score")) for p in ("/all/report", "/rest/report")]
    assert rows_in(report[0]) == rows_in(report[1])


def test_earlier_results_find_their_articles(spark, scratch):
    # Made-up articles and results. 1 and 2 are the same story, 3 has no publish time, 4 was published at midnight.
    midnight = dt.datetime(2026, 3, 1)
    lake.write_lake(spark.createDataFrame([
        (1, "u", "Acme gains", None, NOON, DAYS[0], "en"), (1, "u", "Acme gains", None, NOON, DAYS[0], "en"),
        (2, "v", "Acme gains", None, NOON, DAYS[1], "en"), (3, "w", "Zorg", "a.test", None, DAYS[0], "en"),
        (4, "x", "Zorg", "a.test", midnight, DAYS[0], "en"), (5, "y", "Acme gains", "", NOON, DAYS[0], "en"),
        (6, "z", "Acme gains", None, NOON, DAYS[0], "de"), (7, "z", None, None, None, DAYS[0], "en"),
    ], COLUMNS), scratch + "/lake")
    schema = ("text string, source_domain string, date_publish string, language string, positive double, neutral double, "
              "negative double, score double, Predicted_Entity_and_Sentiment array<array<string>>")
    rest = ("en", 0.5, 0.3, 0.2, 0.3, [["Acme", "ORG", "positive"]])
    earlier = spark.createDataFrame([
        ("Acme gains", None, "2026-03-01 12:00:00", *rest), ("Acme gains", None, "2026-03-01 12:00:00", *rest),
        ("Zorg", "a.test", "2026-03-01", *rest), ("Zorg", "a.test", "2026-03-02", *rest), ("acme gains", None, "2026-03-01 12:00:00", *rest),
        ("Zorg", "a.test", "no date", *rest), ("Zorg", "a.test", None, *rest), (None, None, "2026-03-01", *rest),
    ], schema)
    come = import_earlier_results(spark, earlier, scratch + "/lake", scratch + "/results", scratch + "/aside")
    want = [(1, NOON, DAYS[0]), (2, NOON, DAYS[1]), (3, midnight, DAYS[0])]
    for df in (come, spark.read.parquet(scratch + "/results")):
        assert sorted((r["article_id"], r["date_publish"], r["date_crawled"]) for r in df.collect()) == want
    assert spark.read.schema(schema).parquet(scratch + "/aside").count() == 5
    again = import_earlier_results(spark, earlier, scratch + "/lake", scratch + "/results", scratch + "/aside2")
    assert again.count() == 0 and spark.read.parquet(scratch + "/results").count() == 3
