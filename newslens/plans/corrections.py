"""Corrections of stored results: pages that were withdrawn, and results of an
earlier job that kept no ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions, page_key
from newslens.operators.lookup import bounded_broadcast
from newslens.operators.prepare import dedupe_by_key, midnight_utc
from newslens.operators.reports import entity_daily_tone
from newslens.plans.daily import RESULT_COLUMNS
from newslens.plans.results import replace_pairs, rows_of
from newslens.sources import fs, lake
from newslens.sources.work import checkpointed

PAIR = ("date_crawled", "language")
REPORT_KEY = ("date_crawled", "name", "type")


def result_mentions(results: DataFrame) -> DataFrame:
    """One row per entity mention of the English result rows, copies of an
    article counted once."""
    rows = results.where("language = 'en'").select(
        "article_id", "date_crawled", "score", F.col("Predicted_Entity_and_Sentiment").alias("found"))
    found = explode_positions(dedupe_by_key(rows), "found", "article_id", "date_crawled", "score", value="m")
    return found.select("article_id", "date_crawled", F.col("m")[0].alias("name"), F.col("m")[1].alias("type"),
                        F.col("m")[2].alias("label"), "score")


def write_daily_report(report: DataFrame, report_root: str) -> None:
    """Store a report by crawl day, replacing the days among its rows."""
    (report.repartition("date_crawled").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("date_crawled").parquet(report_root))


def withdraw_pages(spark: SparkSession, lake_root: str, result_root: str, report_root: str, urls: DataFrame) -> DataFrame:
    """Take withdrawn pages (column ``url``) out of a result table and out of the
    stored daily entity report (``entity_daily_tone`` by crawl day).

    Every crawled version of a page goes, whatever its tracking parameters or
    host spelling. The report is corrected from the stored results, so no
    headline is analysed again; rows and days that counted no withdrawn article
    stay as they are. The report comes first: after a stop, a second run finds
    the withdrawn rows still in the results and does both again.

    Returns the report rows that counted a withdrawn article, with ``mentions``
    and ``avg_score`` before and after. A row that is gone has 0 and null.
    """
    keys = urls.select(page_key("url").alias("_key")).where("_key is not null").distinct()
    pages = lake.scan_articles(spark, lake_root).select(*PAIR, "article_id", page_key("url").alias("_key"))
    gone = pages.join(bounded_broadcast(keys), "_key", "left_semi").select(*PAIR, "article_id").distinct()
    stored = spark.read.parquet(result_root)
    gone = checkpointed(gone.join(stored.select(*PAIR, "article_id"), [*PAIR, "article_id"], "left_semi"))
    gone_rows = bounded_broadcast(gone)
    pairs = [tuple(r) for r in gone.select(*PAIR).distinct().collect()]

    old = spark.read.parquet(report_root)
    touched = result_mentions(stored.join(gone_rows, [*PAIR, "article_id"], "left_semi")).select(*REPORT_KEY).distinct()
    touched = bounded_broadcast(checkpointed(touched))
    kept = rows_of(stored, pairs) if pairs else stored.limit(0)
    kept = kept.join(gone_rows, [*PAIR, "article_id"], "left_anti").select(stored.columns)
    fresh = checkpointed(entity_daily_tone(result_mentions(kept).join(touched, [*REPORT_KEY], "left_semi")))
    before = checkpointed(old.join(touched, [*REPORT_KEY], "left_semi"))

    days = [r[0] for r in before.select("date_crawled").distinct().collect()]
    if days:
        same = old.where(F.col("date_crawled").isin(days)).join(touched, [*REPORT_KEY], "left_anti")
        report = checkpointed(same.select(old.columns).unionByName(fresh.select(old.columns)))
        write_daily_report(report, report_root)
        left = {r[0] for r in report.select("date_crawled").distinct().collect()}
        for day in set(days) - left:  # a dynamic overwrite leaves days without rows alone
            report.drop("date_crawled").limit(0).write.mode("overwrite").parquet(f"{report_root}/date_crawled={day}")
    if pairs:
        replace_pairs(kept, result_root, pairs)

    values = [F.col(c).alias(f"{c}_before") for c in ("mentions", "avg_score")]
    after = [F.col(c).alias(f"{c}_after") for c in ("mentions", "avg_score")]
    both = before.select(*REPORT_KEY, *values).join(fresh.select(*REPORT_KEY, *after), [*REPORT_KEY], "left")
    return both.fillna(0, ["mentions_after"]).select(
        *REPORT_KEY, "mentions_before", "mentions_after", "avg_score_before", "avg_score_after")


def _published(text) -> tuple[F.Column, F.Column]:
    """A publish time written as text: the day if there is only one, else the time."""
    lone = F.length(text) == 10
    return F.when(lone, F.col(text).try_cast("date")), F.when(~lone, F.col(text).try_cast("timestamp"))


def import_earlier_results(spark: SparkSession, earlier: DataFrame, lake_root: str, result_root: str, aside_root: str) -> DataFrame:
    """Bring result rows that have no ``article_id`` and no ``date_crawled`` into
    a result table, and return those that came in.

    An earlier row belongs to every article of its language with exactly its
    title, site and publish time. ``date_publish`` is text there; a lone day
    stands for an article without a publish time that was crawled on that day.
    Every article gets one row, however many copies there are; if copies differ,
    the greatest counts. Articles that the table already holds keep their rows.
    Earlier rows that belong to no article go to ``aside_root``, a new folder.
    """
    day, time = _published("date_publish")
    match = ["language", "text", "_site", "_named", "_day", "_time"]
    site = (F.coalesce("source_domain", F.lit("")).alias("_site"), F.col("source_domain").isNotNull().alias("_named"))
    unset = (F.lit("1000-01-01").cast("date"), F.lit("1000-01-01").cast("timestamp"))  # joins need values, not nulls
    rows = earlier.select("*", *site, F.coalesce(day, unset[0]).alias("_day"), F.coalesce(time, unset[1]).alias("_time"))

    articles = dedupe_by_key(lake.scan_articles(spark, lake_root).select(
        "article_id", "title", "source_domain", "date_publish", *PAIR))
    articles = articles.select(
        "article_id", "date_crawled", "language", F.col("title").alias("text"), *site,
        F.when(F.col("date_publish").isNull(), F.col("date_crawled")).otherwise(unset[0]).alias("_day"),
        F.coalesce("date_publish", unset[1]).alias("_time"))

    values = [c for c in RESULT_COLUMNS if c not in ("article_id", "text", "language", "date_publish")]
    once = rows.groupBy(*match).agg(F.max(F.struct(*values)).alias("_r"))
    published = F.when(F.col("_day") == unset[0], F.col("_time")).otherwise(midnight_utc("_day")).alias("date_publish")
    found = articles.join(once, match).select("article_id", "date_crawled", "language", "text", published, "_r.*")
    found = checkpointed(found.select(*RESULT_COLUMNS, "date_crawled"))

    pairs = [tuple(r) for r in found.select(*PAIR).distinct().collect()]
    if pairs:
        table = found
        if fs.exists(spark, result_root):
            held = rows_of(spark.read.parquet(result_root), pairs).select(found.columns)
            found = checkpointed(found.join(held.select("article_id"), "article_id", "left_anti").select(found.columns))
            table = held.unionByName(found)
        replace_pairs(table, result_root, pairs)
    rows.join(articles.select(*match), match, "left_anti").select(earlier.columns).write.parquet(aside_root)
    return found
