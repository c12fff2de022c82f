"""Crawl-quality and site reports over raw article records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import domain_key, headline_key, is_blank, page_key
from newslens.operators.align import nearest_rank_percentiles, ordered_index
from newslens.operators.lookup import bounded_broadcast
from newslens.operators.prepare import dedupe_by_key


def latest_crawl_per_url(articles: DataFrame) -> DataFrame:
    """Latest crawl of each page (ties to the larger article_id) and the
    number of distinct crawls, with tracking parameters and host spelling
    folded into one page key."""
    a = articles.select("article_id", "title", "crawled_at", page_key("url").alias("page_key"))
    g = a.groupBy("page_key").agg(
        F.max(F.struct("crawled_at", "article_id", "title")).alias("_l"),
        F.count_distinct("article_id").alias("crawls"),
    )
    return g.select(
        "page_key", F.col("_l.article_id").alias("article_id"), F.col("_l.title").alias("title"),
        F.col("_l.crawled_at").alias("crawled_at"), "crawls",
    )


def title_changes(labelled: DataFrame) -> DataFrame:
    """Consecutive crawls of a page whose titles differ, with both tone labels.

    ``labelled`` holds one row per article with ``page_key``, ``crawled_at``,
    ``title`` and ``label``. Crawls are numbered within their page by a
    range-partitioned index (a page with very many crawls spans several
    tasks), and each crawl meets its predecessor by an equi-join on
    (page, number - 1)."""
    cols = labelled.select("page_key", "article_id", "title", "label", "crawled_at")
    numbered = ordered_index(cols, ["crawled_at", "article_id"], ["page_key"], name="_n")
    prev = numbered.select(
        F.col("page_key").alias("_pk"), (F.col("_n") + 1).alias("_pn"),
        F.col("article_id").alias("old_article_id"), F.col("title").alias("old_title"),
        F.col("label").alias("old_label"),
    )
    j = numbered.join(prev, (F.col("page_key") == F.col("_pk")) & (F.col("_n") == F.col("_pn")))
    changed = j.where(~F.col("old_title").eqNullSafe(F.col("title")))
    return changed.select(
        "page_key", "old_article_id", F.col("article_id").alias("new_article_id"),
        "old_title", F.col("title").alias("new_title"), "old_label", F.col("label").alias("new_label"),
    )


def syndicated_headlines(articles: DataFrame, min_domains: int = 2) -> DataFrame:
    """Headlines (normalised) carried by at least ``min_domains`` sites."""
    a = articles.select(
        "article_id", "crawled_at",
        headline_key("title").alias("headline_key"), domain_key("source_domain").alias("domain"),
    ).where(F.col("headline_key").isNotNull() & (F.col("headline_key") != ""))
    g = a.groupBy("headline_key").agg(
        F.count_distinct("domain").alias("domains"),
        F.count_distinct("article_id").alias("articles"),
        F.min("crawled_at").alias("first_crawled_at"),
    )
    return g.where(F.col("domains") >= min_domains)


def publish_lag_by_domain(articles: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of crawl lag (hours after publication)
    per site, over distinct articles with a publish time."""
    a = dedupe_by_key(articles.select("article_id", "source_domain", "crawled_at", "date_publish"))
    a = a.where(F.col("date_publish").isNotNull()).select(
        domain_key("source_domain").alias("domain"),
        ((F.unix_micros("crawled_at") - F.unix_micros("date_publish")) / F.lit(3.6e9)).alias("lag_hours"),
    )
    p = nearest_rank_percentiles(a, "lag_hours", ["domain"], [50, 90, 99])
    return p.select("domain", "n", "p50", "p90", "p99")


def publish_date_anomalies(articles: DataFrame, stale_days: int = 30) -> DataFrame:
    """Per site: distinct articles, and those with a missing, future (after
    the crawl) or stale (over ``stale_days`` before the crawl) publish time."""
    a = dedupe_by_key(articles.select("article_id", "source_domain", "crawled_at", "date_publish"))
    missing = F.col("date_publish").isNull()
    future = ~missing & (F.col("date_publish") > F.col("crawled_at"))
    stale = ~missing & ~future & (
        F.col("date_publish") < F.col("crawled_at") - F.make_dt_interval(F.lit(stale_days))
    )
    return a.groupBy(domain_key("source_domain").alias("domain")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(missing).alias("missing"),
        F.count_if(future).alias("future"),
        F.count_if(stale).alias("stale"),
    )


def unregistered_domains(articles: DataFrame, sites: DataFrame) -> DataFrame:
    """Sites seen in articles but absent from the registry."""
    reg = bounded_broadcast(sites.select(F.col("domain").alias("_d")))
    a = articles.select("article_id", "date_crawled", domain_key("source_domain").alias("domain")).where(
        F.col("domain").isNotNull()
    )
    a = a.join(reg, F.col("domain") == F.col("_d"), "left_anti")
    return a.groupBy("domain").agg(
        F.count_distinct("article_id").alias("articles"), F.min("date_crawled").alias("first_seen")
    )


def domain_language_mismatch(articles: DataFrame, sites: DataFrame) -> DataFrame:
    """Per registered site: distinct articles and those not in its home language."""
    reg = bounded_broadcast(sites.select(F.col("domain").alias("_d"), "home_language"))
    a = dedupe_by_key(articles.select("article_id", "source_domain", "language"))
    a = a.withColumn("domain", domain_key("source_domain")).join(reg, F.col("domain") == F.col("_d"))
    return a.groupBy("domain", "home_language").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("language") != F.col("home_language")).alias("other_language"),
    )


def approx_distinct_pages_per_domain(articles: DataFrame, log2_buckets: int = 16) -> DataFrame:
    """Estimate of distinct pages per site from a HyperLogLog sketch, whose
    standard error is 0.4% with the default size."""
    sketch = F.hll_sketch_agg(page_key("url"), F.lit(log2_buckets))
    return articles.groupBy(domain_key("source_domain").alias("domain")).agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("long")).alias("pages")
    )


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site over articles with a non-blank title: exact ``n`` and
    approximate median and 90th percentile of the headline score (bounded
    memory per group; rank error about ``n / accuracy``)."""
    s = scored.where(~F.col("blank")).withColumn("domain", domain_key("source_domain"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    g = s.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("domain", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def sample_articles(articles: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of distinct articles: each ``article_id`` is kept with
    probability ``fraction``, decided by a seeded hash of the id so the draw is
    the same on every retry and for every copy of a record."""
    u = (F.pmod(F.xxhash64(F.lit(seed), "article_id"), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53)))
    kept = articles.where(u < F.lit(fraction))
    return dedupe_by_key(kept.select("article_id", "language", "title"))


def headline_length_stats(annotated: DataFrame) -> DataFrame:
    """Per language, over titles with at least one token: count, min, max,
    mean and nearest-rank median of the token count. Titles are first counted
    per language and length, so the median is taken from a small table."""
    a = annotated.where(F.col("n_tokens") > 0).select("language", F.col("n_tokens").cast("int").alias("n_tokens"))
    lengths = a.groupBy("language", "n_tokens").agg(F.count(F.lit(1)).alias("titles"))
    upto = Window.partitionBy("language").orderBy("n_tokens")
    lengths = lengths.withColumn("upto", F.sum("titles").over(upto)).withColumn(
        "all", F.sum("titles").over(Window.partitionBy("language"))
    )
    return lengths.groupBy("language").agg(
        F.sum("titles").alias("n"), F.min("n_tokens").alias("min_tokens"), F.max("n_tokens").alias("max_tokens"),
        (F.sum(F.col("titles") * F.col("n_tokens")) / F.sum("titles")).alias("mean_tokens"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("n_tokens"))).alias("p50"),
    )


def lexicon_coverage(annotated: DataFrame) -> DataFrame:
    """Per crawl day and language: non-blank titles, those with a tone word,
    and their share."""
    g = annotated.groupBy("date_crawled", "language").agg(
        F.count_if(~F.col("blank")).alias("titles"),
        F.count_if(~F.col("blank") & F.col("_toned")).alias("toned"),
    )
    return g.withColumn("share", F.when(F.col("titles") > 0, F.col("toned") / F.col("titles")))


def validate_records(articles: DataFrame, languages=("en", "de", "fr", "es", "it")) -> DataFrame:
    """Every input record with ``reason``: NULL when accepted, else the first of
    missing_title, bad_language, publish_after_crawl, duplicate.

    Identical records are counted per distinct record with partial
    aggregation; one copy of each group is accepted (if no other reason
    applies) and the others are marked duplicates, so a heavily copied record
    never has to be sorted or held in one task.
    """
    cols = articles.columns
    g = articles.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    reason = (
        F.when(is_blank(F.col("title")), F.lit("missing_title"))
        .when(F.col("language").isNull() | ~F.col("language").isin(*languages), F.lit("bad_language"))
        .when(F.col("date_publish") > F.col("crawled_at"), F.lit("publish_after_crawl"))
    )
    g = g.withColumn("_base", reason)
    out = g.select(*cols, "_base", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    final = F.coalesce(F.col("_base"), F.when(F.col("_copy") > 1, F.lit("duplicate")))
    return out.select(*cols, final.alias("reason"))
