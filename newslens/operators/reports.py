"""Entity reports over mention rows (see :mod:`newslens.operators.mentions`).

Each report is a grouped aggregation, so Spark combines partial counts on the
map side before the shuffle. Time-window reports (rolling sums, baselines)
expand each daily count into the few days it contributes to and re-aggregate,
which is a bounded fan-out instead of a window over an unbounded partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import domain_key, explode_positions, headline_key
from newslens.operators.lookup import bounded_broadcast
from newslens.operators.sentiment import tone_columns


def _day(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def entity_daily_tone(m: DataFrame) -> DataFrame:
    """Per crawl day and entity: mentions, distinct articles, mentions by
    label, mean score."""
    return m.groupBy("date_crawled", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("article_id").alias("articles"),
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "neutral").alias("neutral"),
        F.count_if(F.col("label") == "negative").alias("negative"),
        F.avg("score").alias("avg_score"),
    )


def top_entities_per_day(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities per crawl day; ties by name, type."""
    daily = m.groupBy("date_crawled", "name", "type").agg(F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("date_crawled").orderBy(F.desc("mentions"), F.asc("name"), F.asc("type"))
    ranked = daily.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("date_crawled", "rank", "name", "type", "mentions")


def entity_pairs_per_article(annotated: DataFrame) -> DataFrame:
    """Unordered pairs of distinct entities co-mentioned in one article,
    computed in-row from the article's mention list (no regroup)."""
    ents = F.array_sort(F.array_distinct(F.transform("mentions", lambda x: F.struct(x["name"].alias("name"), x["type"].alias("type")))))
    n = F.size(ents)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0))),
            lambda i: F.transform(
                F.sequence(i + 1, F.greatest(n - 1, i + 1)),
                lambda j: F.struct(F.get(ents, i).alias("a"), F.get(ents, j).alias("b")),
            ),
        )
    )
    pairs = F.filter(pairs, lambda p: p["a"].isNotNull() & p["b"].isNotNull() & (p["a"] != p["b"]))
    return explode_positions(annotated, F.when(n >= 2, pairs), "article_id", value="p").select(
        "article_id",
        F.col("p.a.name").alias("name_a"), F.col("p.a.type").alias("type_a"),
        F.col("p.b.name").alias("name_b"), F.col("p.b.type").alias("type_b"),
    )


def entity_cooccurrence(annotated: DataFrame) -> DataFrame:
    """Articles mentioning each unordered pair of different entities."""
    return entity_pairs_per_article(annotated).groupBy("name_a", "type_a", "name_b", "type_b").agg(
        F.count(F.lit(1)).alias("articles")
    )


def domain_tone_summary(annotated: DataFrame) -> DataFrame:
    """Per site: articles, mentions, mean headline score and negative share
    over articles with a non-blank title."""
    a = annotated.withColumn("domain", domain_key("source_domain"))
    scored = ~F.col("blank")
    return a.groupBy("domain").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum(F.size("mentions")).cast("long").alias("mentions"),
        F.avg(F.when(scored, F.col("score"))).alias("avg_score"),
        F.avg(F.when(scored, (F.col("label") == "negative").cast("double"))).alias("negative_share"),
    )


def entity_type_tone_rollup(m: DataFrame) -> DataFrame:
    """Mentions by (language, type, label) with roll-up subtotals; ``level`` is
    the number of grouped columns."""
    r = m.rollup("language", "type", "label").agg(
        F.count(F.lit(1)).alias("mentions"), F.grouping_id().alias("_g")
    )
    level = F.lit(3) - F.bit_count(F.col("_g"))
    return r.select(level.cast("int").alias("level"), "language", "type", "label", "mentions")


def entity_first_seen(m: DataFrame) -> DataFrame:
    """First crawl time and article of each entity, and its total mentions."""
    g = m.groupBy("name", "type").agg(
        F.min(F.struct("crawled_at", "article_id")).alias("_f"), F.count(F.lit(1)).alias("mentions")
    )
    return g.select(
        "name", "type",
        F.col("_f.crawled_at").alias("first_crawled_at"),
        F.col("_f.article_id").alias("first_article_id"),
        "mentions",
    )


def entity_domain_counts(m: DataFrame) -> DataFrame:
    """Mentions and distinct articles per entity and site."""
    return m.withColumn("domain", domain_key("source_domain")).groupBy("name", "type", "domain").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("article_id").alias("articles")
    )


def _daily(m: DataFrame) -> DataFrame:
    return m.groupBy("date_crawled", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions"), F.sum("score").alias("score_sum")
    )


def entity_tone_rolling(m: DataFrame, first_day, last_day, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mentions and mean score per entity for each day in
    ``[first_day, last_day]``: each daily total is added to the ``days`` days
    whose window contains it."""
    daily = _daily(m.select("date_crawled", "name", "type", "score"))
    spread = daily.select(
        "name", "type", "mentions", "score_sum",
        F.explode(F.sequence(F.col("date_crawled"), F.date_add("date_crawled", days - 1))).alias("day"),
    ).where((F.col("day") >= _day(first_day)) & (F.col("day") <= _day(last_day)))
    return spread.groupBy("day", "name", "type").agg(
        F.sum("mentions").cast("long").alias("mentions_7d"),
        (F.sum("score_sum") / F.sum("mentions")).alias("avg_score_7d"),
    )


def entity_tone_shift(m: DataFrame) -> DataFrame:
    """Day-over-day change of an entity's mean mention score (both days needed)."""
    daily = m.groupBy("date_crawled", "name", "type").agg(F.avg("score").alias("avg_score"))
    prev = daily.select(
        F.date_add("date_crawled", 1).alias("date_crawled"), "name", "type",
        F.col("avg_score").alias("prev_avg_score"),
    )
    j = daily.join(prev, ["date_crawled", "name", "type"])
    return j.select(
        "date_crawled", "name", "type", "avg_score", "prev_avg_score",
        (F.col("avg_score") - F.col("prev_avg_score")).alias("delta"),
    )


def entity_spike_alerts(m: DataFrame, first_day, last_day, *, history: int = 7,
                        min_mentions: int = 10, ratio: float = 3.0) -> DataFrame:
    """Entities whose mentions on a day reach ``min_mentions`` and ``ratio``
    times their mean over the previous ``history`` days (missing days are 0),
    for days in ``[first_day, last_day]``."""
    daily = m.groupBy("date_crawled", "name", "type").agg(F.count(F.lit(1)).alias("mentions"))
    return spike_alerts_from_daily(daily, first_day, last_day, history=history,
                                   min_mentions=min_mentions, ratio=ratio)


def spike_alerts_from_daily(daily: DataFrame, first_day, last_day, *, history: int = 7,
                            min_mentions: int = 10, ratio: float = 3.0) -> DataFrame:
    """:func:`entity_spike_alerts` from daily counts
    (``date_crawled, name, type, mentions``)."""
    spread = daily.select(
        "name", "type", "mentions",
        F.explode(F.sequence(F.date_add("date_crawled", 1), F.date_add("date_crawled", history))).alias("date_crawled"),
    )
    base = spread.groupBy("date_crawled", "name", "type").agg(
        (F.sum("mentions") / F.lit(float(history))).alias("baseline")
    )
    today = daily.where(
        (F.col("date_crawled") >= _day(first_day)) & (F.col("date_crawled") <= _day(last_day))
        & (F.col("mentions") >= min_mentions)
    )
    j = today.join(base, ["date_crawled", "name", "type"], "left").withColumn(
        "baseline", F.coalesce(F.col("baseline"), F.lit(0.0))
    )
    return j.where(F.col("mentions") >= F.lit(ratio) * F.col("baseline")).select(
        "date_crawled", "name", "type", "mentions", "baseline"
    )


def entity_share_of_voice(m: DataFrame, entity_type: str = "ORG") -> DataFrame:
    """Each entity's share of the day's mentions of ``entity_type``."""
    daily = m.where(F.col("type") == entity_type).groupBy("date_crawled", "name").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    total = F.sum("mentions").over(Window.partitionBy("date_crawled"))
    return daily.withColumn("share", F.col("mentions") / total)


def entity_rank_change_weekly(m: DataFrame, first_day, top: int = 20) -> DataFrame:
    """Weekly ranks (weeks of 7 days from ``first_day``) and the rank held the
    week before."""
    week = F.floor(F.datediff("date_crawled", _day(first_day)) / 7).cast("int")
    weekly = m.withColumn("week", week).groupBy("week", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    w = Window.partitionBy("week").orderBy(F.desc("mentions"), F.asc("name"), F.asc("type"))
    ranked = weekly.withColumn("rank", F.row_number().over(w).cast("int"))
    prev = ranked.select(
        (F.col("week") + 1).alias("week"), "name", "type", F.col("rank").alias("prev_rank")
    )
    return ranked.where(F.col("rank") <= top).join(prev, ["week", "name", "type"], "left").select(
        "week", "rank", "name", "type", "mentions", "prev_rank"
    )


def hour_utc(ts) -> F.Column:
    """Timestamp truncated to the hour in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / 3600) * 3600)


def hourly_entity_mentions(m: DataFrame) -> DataFrame:
    """Mentions per entity per crawl hour (UTC)."""
    return m.withColumn("hour", hour_utc("crawled_at")).groupBy("hour", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions")
    )


def country_entity_tone(m: DataFrame, sites: DataFrame) -> DataFrame:
    """Entity mentions and mean score by the reporting site's country; only
    registered sites count."""
    reg = bounded_broadcast(sites.select(F.col("domain").alias("_d"), "country"))
    j = m.withColumn("_k", domain_key("source_domain")).join(reg, F.col("_k") == F.col("_d"))
    return j.groupBy("country", "name", "type").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("score").alias("avg_score")
    )


def outlet_kind_tone(m: DataFrame, sites: DataFrame) -> DataFrame:
    """Entity mentions and mean score by the kind of outlet (wire, newspaper,
    blog, ...); mentions on unregistered sites have a NULL kind. Mentions are
    added up per site first, so a large site isn't joined row by row."""
    per_site = m.groupBy("name", "type", domain_key("source_domain").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_sum"))
    reg = bounded_broadcast(sites.select(F.col("domain").alias("_k"), "outlet_kind"))
    return per_site.join(reg, "_k", "left").groupBy("name", "type", "outlet_kind").agg(
        F.sum("_n").alias("mentions"), (F.sum("_sum") / F.sum("_n")).alias("avg_score"))


def daily_briefing(m: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most strongly toned stories per crawl day and entity.

    ``m`` has one row per article and entity, with the article's columns and
    its tone sum ``_s``. Articles with the same headline are one story, shown by
    its earliest crawl. Each task keeps only its own best ``k`` stories of an
    entity before they are ranked together."""
    shown = F.min(F.struct("crawled_at", "article_id", "title", "url", "_s"))
    stories = m.groupBy("date_crawled", "name", "type", headline_key("title").alias("_story")).agg(
        shown.alias("_a"), F.count_distinct(domain_key("source_domain")).alias("sites"))
    best = Window.partitionBy("date_crawled", "name", "type").orderBy(
        F.abs("_a._s").desc(), F.col("sites").desc(), "_a.article_id")
    top = stories.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    t = tone_columns("_a._s")
    return top.select("date_crawled", "name", "type", "rank", "_a.article_id", "_a.title", "_a.url",
                      t["label"].alias("label"), t["score"].alias("score"), "sites")


def site_enrichment(annotated: DataFrame, sites: DataFrame) -> DataFrame:
    """Articles with at least one mention, with registry details of their site
    (NULL for unregistered sites) and the headline label."""
    reg = bounded_broadcast(sites.select(F.col("domain").alias("_d"), "site_name", "country", "outlet_kind"))
    a = annotated.where(F.size("mentions") > 0).withColumn("domain", domain_key("source_domain"))
    j = a.join(reg, F.col("domain") == F.col("_d"), "left")
    return j.select("article_id", "domain", "site_name", "country", "outlet_kind", "label")


def approx_distinct_entities_per_day(m: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entities per crawl day and language."""
    return m.groupBy("date_crawled", "language").agg(
        F.approx_count_distinct(F.concat_ws("\u0000", "name", "type"), rsd).alias("distinct_entities")
    )


def approx_top_entities(m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned entities. Counting is a partially aggregated
    hash count whose state is bounded by the number of distinct entities (the
    gazetteer size), not by the number of mentions."""
    counts = m.groupBy("name", "type").agg(F.count(F.lit(1)).alias("mentions_est"))
    return counts.orderBy(F.desc("mentions_est"), F.asc("name"), F.asc("type")).limit(k)
