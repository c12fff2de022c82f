"""Reach and tone of entities over any period, from stored daily summaries.

A summary holds the number of mentions of an entity on a crawl day and two
sketches: one of the sites that mention it and one of the headline scores.
Sketches of several days merge into the sketch of the period, so no article is
read again, and a summary stays small however often an entity is mentioned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import domain_key
from newslens.operators.mentions import annotated_articles, mention_rows
from newslens.operators.models import Gazetteer, Lexicon
from newslens.sources import tables as T
from newslens.sources.work import fresh_folder

#: 2^16 registers: a standard error of 0.4% in the number of sites.
SITE_REGISTERS_LOG2 = 16
#: Ranks of scores are right within about 0.2%; up to this many scores are kept as they are.
SCORE_SKETCH_SIZE = 2000

#: Two weeks that overlap a fortnight, and the whole month.
PERIODS = (("2026-03-01", "2026-03-07"), ("2026-03-05", "2026-03-18"), ("2026-03-01", "2026-03-30"))


def store_daily_summaries(articles: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon, path: str) -> None:
    """Write the summaries of the crawl days among ``articles``. These days are
    replaced and others kept, so each crawl day can be added as it comes."""
    columns = ("source_domain", "date_crawled")
    m = mention_rows(annotated_articles(articles, gazetteer, lexicon, columns=columns), columns)
    daily = m.groupBy("date_crawled", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_agg(domain_key("source_domain"), SITE_REGISTERS_LOG2).alias("sites"),
        F.kll_sketch_agg_double("score", SCORE_SKETCH_SIZE).alias("scores"))
    (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date_crawled").parquet(path))


def reach(summaries: DataFrame, periods: Iterable[tuple[str, str]]) -> DataFrame:
    """Mentions, sites and the median and 90th percentile of the score per
    entity for each period of crawl days (first and last day included)."""
    periods = list(dict.fromkeys(periods))
    spans = [F.struct(F.lit(a).cast("date").alias("first_day"), F.lit(b).cast("date").alias("last_day")) for a, b in periods]
    day = F.col("date_crawled")
    first, last = min(a for a, _ in periods), max(b for _, b in periods)
    rows = summaries.where(day.between(F.lit(first).cast("date"), F.lit(last).cast("date"))).withColumn(
        "_span", F.explode(F.filter(F.array(*spans), lambda s: day.between(s["first_day"], s["last_day"]))))
    merged = rows.groupBy("_span", "name", "type").agg(
        F.sum("mentions").alias("mentions"), F.hll_union_agg("sites").alias("_sites"), F.kll_merge_agg_double("scores").alias("_scores"))
    return merged.select(
        "_span.first_day", "_span.last_day", "name", "type", "mentions", F.hll_sketch_estimate("_sites").alias("sites"),
        *[F.kll_sketch_get_quantile_double("_scores", F.lit(q)).alias(f"score_p{round(q * 100)}") for q in (0.5, 0.9)])


def entity_reach_any_period(spark: SparkSession, root: str, periods=PERIODS, summary_path: str | None = None) -> DataFrame:
    """Store the daily summaries of all articles, by default in the working
    folder, and answer the periods from them."""
    path = summary_path or fresh_folder(spark, "entity-days")
    store_daily_summaries(T.articles(spark, root), T.gazetteer(spark, root), T.lexicon(spark, root), path)
    return reach(spark.read.parquet(path), periods)
