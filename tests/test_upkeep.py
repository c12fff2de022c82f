"""Reannotation and audit of stored results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from newslens.operators.models import Gazetteer, Lexicon
from newslens.plans.results import backfill
from newslens.plans.upkeep import audit_results, index_tokens, reannotate
from newslens.sources import lake
from newslens.sources import tables as T

COLUMNS = "article_id long, title string, source_domain string, date_publish timestamp, date_crawled date, language string"


@pytest.fixture()
def small(spark, scratch):
    """A lake of three partitions with a repeated record, made up for the test."""
    import datetime as dt

    days = [dt.date(2026, 3, 1), dt.date(2026, 3, 2)]
    rows = [(1, "Acme Bank gains", days[0], "en"), (1, "Acme Bank gains", days[0], "en"), (2, "Acme loses", days[0], "en"),
            (3, "Bank of nothing", days[0], "en"), (4, "Zorg rises again", days[1], "en"), (5, "Bank Acme", days[1], "de"),
            (6, None, days[1], "de")]
    articles = spark.createDataFrame([(i, t, "a.test", None, d, lang) for i, t, d, lang in rows], COLUMNS)
    lake.write_lake(articles, scratch + "/lake")
    names = spark.createDataFrame([("Acme", "ORG"), ("Acme Bank", "ORG"), ("Zorg", "PER")], "name string, type string")
    lexicon = Lexicon(spark.createDataFrame([("gains", 2), ("loses", -1)], "word string, weight int"))
    return scratch, Gazetteer(names.where("name = 'Acme'")), Gazetteer(names), lexicon


def stored(spark, path):
    df = spark.read.parquet(path)
    return Counter(str(r) for r in df.select(sorted(df.columns)).collect())


def german_files(spark, path):
    return sorted(f for f in spark.read.parquet(path).inputFiles() if "language=de" in f)


def test_only_headlines_with_changed_mentions_are_replaced(spark, small):
    base, old, new, lexicon = small
    backfill(spark, base + "/lake", base + "/results", old, lexicon)
    backfill(spark, base + "/lake", base + "/wanted", new, lexicon)
    index_tokens(lake.scan_articles(spark, base + "/lake"), base + "/tokens")
    untouched = german_files(spark, base + "/results")

    changed = reannotate(spark, base + "/lake", base + "/results", base + "/tokens", old, new, lexicon)
    assert sorted((r.article_id, r.old_entities, r.new_entities) for r in changed.collect()) == [
        (1, [["Acme", "ORG"]], [["Acme Bank", "ORG"]]), (4, [], [["Zorg", "PER"]])]
    assert stored(spark, base + "/results") == stored(spark, base + "/wanted")
    assert german_files(spark, base + "/results") == untouched != []

    # And back again: a partition whose last row goes is left empty.
    reannotate(spark, base + "/lake", base + "/results", base + "/tokens", new, old, lexicon)
    backfill(spark, base + "/lake", base + "/before", old, lexicon)
    assert stored(spark, base + "/results") == stored(spark, base + "/before")


def test_reannotated_table_equals_a_fresh_backfill(spark, sf_small, scratch):
    names, lexicon = T.table(spark, sf_small, "entity_names"), T.lexicon(spark, sf_small)
    old, new = Gazetteer(names.where("entity_id % 10 <> 0")), Gazetteer(names)
    lake.write_lake(T.articles(spark, sf_small), scratch + "/lake")
    backfill(spark, scratch + "/lake", scratch + "/results", old, lexicon)
    backfill(spark, scratch + "/lake", scratch + "/wanted", new, lexicon)
    index_tokens(lake.scan_articles(spark, scratch + "/lake"), scratch + "/tokens")
    reannotate(spark, scratch + "/lake", scratch + "/results", scratch + "/tokens", old, new, lexicon)
    assert stored(spark, scratch + "/results") == stored(spark, scratch + "/wanted")


def test_audit_counts_every_copy(spark, small):
    base, _, gazetteer, lexicon = small
    backfill(spark, base + "/lake", base + "/results", gazetteer, lexicon)
    rows = spark.read.parquet(base + "/results")
    # The German rows are lost, one English headline changed, one is there once instead of twice.
    damaged = rows.where("language = 'en' and article_id <> 1").unionByName(rows.where("article_id = 1").limit(1))
    damaged = damaged.withColumn("text", F.when(F.col("article_id") == 4, F.lit(None)).otherwise(F.col("text")))
    damaged.write.partitionBy("date_crawled", "language").parquet(base + "/damaged")
    before = spark.read.parquet(base + "/damaged").inputFiles()
    found = audit_results(spark, base + "/lake", base + "/damaged", gazetteer, lexicon)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [("de", 1, 0, 1, 0), ("en", 1, 1, 1, 1), ("en", 3, 2, 1, 0)]
    assert spark.read.parquet(base + "/damaged").inputFiles() == before
    clean = audit_results(spark, base + "/lake", base + "/results", gazetteer, lexicon)
    assert {(r.missing, r.surplus) for r in clean.collect()} == {(0, 0)}
