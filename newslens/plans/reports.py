"""Batch report jobs over a table folder (see :mod:`newslens.sources.tables`).

Each job takes the session and the folder and returns a DataFrame; nothing is
collected. Crawl-day ranges default to the days present in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions
from newslens.operators import reports as R
from newslens.operators import sites as S
from newslens.operators import wording
from newslens.operators.annotate import annotate
from newslens.operators.entities import mentions
from newslens.operators.mentions import annotated_articles, mention_rows
from newslens.operators.prepare import dedupe_by_key
from newslens.sources import tables as T


def _english(df: DataFrame) -> DataFrame:
    return df.where(F.col("language") == "en")


def _mentions(spark, root, columns, *, english=False, tone=True, max_tokens=512):
    a = T.articles(spark, root)
    if english:
        a = _english(a)
    lex = T.lexicon(spark, root) if tone else None
    ann = annotated_articles(a, T.gazetteer(spark, root), lex, columns=columns, max_tokens=max_tokens)
    return ann


def _day_range(spark, root, english=False):
    a = T.articles(spark, root)
    if english:
        a = _english(a)
    r = a.agg(F.min("date_crawled").alias("lo"), F.max("date_crawled").alias("hi")).first()
    return r["lo"], r["hi"]


def entity_mentions_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per entity mention of every distinct article, with the headline
    label and score and the article's site, crawl day and language."""
    ann = _mentions(spark, root, ("source_domain", "date_crawled", "language"))
    return mention_rows(ann, ("source_domain", "date_crawled", "language")).select(
        "article_id", "mention_index", "name", "type", "label", "score",
        "source_domain", "date_crawled", "language",
    )


def entity_daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Daily mention volume and tone per entity in English headlines."""
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True), ("date_crawled",))
    return R.entity_daily_tone(m)


def top_entities_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned entities of each crawl day (English)."""
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True, tone=False), ("date_crawled",))
    return R.top_entities_per_day(m, k)


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many articles mention each pair of different entities together."""
    return R.entity_cooccurrence(_mentions(spark, root, (), tone=False))


def domain_tone_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per site: articles, mentions, mean headline score, negative share."""
    return R.domain_tone_summary(_mentions(spark, root, ("source_domain",), english=True))


def entity_type_tone_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Mentions rolled up over language, entity type and label."""
    m = mention_rows(_mentions(spark, root, ("language",)), ("language",))
    return R.entity_type_tone_rollup(m)


def entity_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First crawl time and article of each entity, with total mentions."""
    m = mention_rows(_mentions(spark, root, ("crawled_at",), tone=False), ("crawled_at",))
    return R.entity_first_seen(m)


def entity_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and articles of each entity per site."""
    m = mention_rows(_mentions(spark, root, ("source_domain",), tone=False), ("source_domain",))
    return R.entity_domain_counts(m)


def entity_tone_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mentions and mean score per entity and crawl day."""
    lo, hi = _day_range(spark, root, english=True)
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True), ("date_crawled",))
    return R.entity_tone_rolling(m, lo, hi, 7)


def entity_tone_shift(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each entity's mean headline score."""
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True), ("date_crawled",))
    return R.entity_tone_shift(m)


def entity_spike_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose daily mentions jump to 10+ and 3x their 7-day mean; days
    with a full week of history."""
    lo, hi = _day_range(spark, root, english=True)
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True, tone=False), ("date_crawled",))
    import datetime as dt
    return R.entity_spike_alerts(m, lo + dt.timedelta(days=7), hi)


def entity_share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    """Each organisation's share of the day's organisation mentions."""
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True, tone=False), ("date_crawled",))
    return R.entity_share_of_voice(m, "ORG").select("date_crawled", "name", "mentions", "share")


def entity_rank_change_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly top-20 entity ranks and the rank of the week before."""
    lo, _ = _day_range(spark, root)
    m = mention_rows(_mentions(spark, root, ("date_crawled",), english=True, tone=False), ("date_crawled",))
    return R.entity_rank_change_weekly(m, lo, 20)


def hourly_entity_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per entity per crawl hour (UTC)."""
    m = mention_rows(_mentions(spark, root, ("crawled_at",), tone=False), ("crawled_at",))
    return R.hourly_entity_mentions(m)


def country_entity_tone(spark: SparkSession, root: str) -> DataFrame:
    """Entity tone by the country of registered reporting sites."""
    m = mention_rows(_mentions(spark, root, ("source_domain",), english=True), ("source_domain",))
    return R.country_entity_tone(m, T.table(spark, root, "source_sites"))


def entity_sentiment_by_outlet_kind(spark: SparkSession, root: str) -> DataFrame:
    """Entity mentions and mean tone by kind of outlet."""
    m = mention_rows(_mentions(spark, root, ("source_domain",)), ("source_domain",))
    return R.outlet_kind_tone(m, T.table(spark, root, "source_sites"))


def entity_daily_briefing(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most strongly toned stories about each entity on each crawl
    day, syndicated headlines once, with link and reach."""
    a = dedupe_by_key(T.articles(spark, root).select("article_id", "title", "url", "source_domain", "date_crawled", "crawled_at"))
    ann = annotate(a, text="title", gazetteer=T.gazetteer(spark, root), lexicon=T.lexicon(spark, root), distinct=True)
    entities = F.array_distinct(F.transform(mentions("title"), lambda m: F.struct(m["name"].alias("name"), m["type"].alias("type"))))
    m = explode_positions(ann, entities, *a.columns, "_s", value="e").select(*a.columns, "_s", "e.name", "e.type")
    return R.daily_briefing(m, k)


def entity_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` words most typical of each entity's English headlines."""
    a = _english(T.articles(spark, root))
    return wording.keywords(annotated_articles(a, T.gazetteer(spark, root), keep_tokens=True), k=k)


def entity_tone_drivers(spark: SparkSession, root: str, before=("2026-03-01", "2026-03-15"),
                        after=("2026-03-16", "2026-03-30")) -> DataFrame:
    """Which tone words changed each entity's tone in English headlines from
    one period to the next, and by how much."""
    a = _english(T.articles(spark, root))
    ann = annotated_articles(a, T.gazetteer(spark, root), columns=("date_crawled",), keep_tokens=True)
    return wording.tone_drivers(ann, T.table(spark, root, "tone_words"), before, after)


def site_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Labelled articles with mentions, enriched with site registry details."""
    ann = _mentions(spark, root, ("source_domain",))
    return R.site_enrichment(ann, T.table(spark, root, "source_sites"))


def approx_distinct_entities_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct entities per crawl day and language."""
    m = mention_rows(_mentions(spark, root, ("date_crawled", "language"), tone=False), ("date_crawled", "language"))
    return R.approx_distinct_entities_per_day(m)


def approx_top_entities(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most mentioned entities over the whole crawl."""
    m = mention_rows(_mentions(spark, root, (), tone=False))
    return R.approx_top_entities(m, 20)


def approx_score_quantiles_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile headline score per site."""
    a = T.articles(spark, root)
    ann = annotated_articles(a, None, T.lexicon(spark, root), columns=("source_domain",))
    return S.approx_score_quantiles(ann)


def headline_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Headline length in tokens per language."""
    ann = annotated_articles(T.articles(spark, root), None, None, columns=("language",))
    return S.headline_length_stats(ann)


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of headlines per crawl day and language with a tone word."""
    ann = annotated_articles(
        T.articles(spark, root), None, T.lexicon(spark, root),
        columns=("date_crawled", "language"), tone_hits=True,
    )
    return S.lexicon_coverage(ann)


def over_length_titles(spark: SparkSession, root: str, window: int = 512) -> DataFrame:
    """Headlines longer than the analysis window and the mentions beyond it."""
    a = T.articles(spark, root)
    ann = annotated_articles(a, T.gazetteer(spark, root), None, max_tokens=None)
    long = ann.where(F.col("n_tokens") > window)
    return long.select(
        "article_id",
        F.col("n_tokens").cast("int").alias("token_count"),
        F.size(F.filter("mentions", lambda m: m["first"] >= window)).cast("int").alias("mentions_beyond"),
    )


def untracked_name_candidates(spark: SparkSession, root: str, min_articles: int = 5) -> DataFrame:
    """Capitalised phrases outside known mentions that recur in at least
    ``min_articles`` English headlines: candidate gazetteer entries."""
    from newslens.operators.candidates import capitalised_runs

    a = _english(T.articles(spark, root))
    ann = annotated_articles(a, T.gazetteer(spark, root), None, keep_tokens=True)
    runs = capitalised_runs(ann)
    return runs.groupBy("candidate").agg(F.count_distinct("article_id").alias("articles")).where(
        F.col("articles") >= min_articles
    )


def latest_crawl_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The latest crawl of each page."""
    return S.latest_crawl_per_url(T.articles(spark, root))


def recrawl_title_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose headline changed between crawls, with both tone labels."""
    from newslens.functions.text import page_key

    a = T.articles(spark, root)
    ann = annotated_articles(a, None, T.lexicon(spark, root), columns=("url", "crawled_at"))
    return S.title_changes(ann.withColumn("page_key", page_key("url")))


def syndicated_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The same headline published by several sites."""
    return S.syndicated_headlines(T.articles(spark, root))


def publish_lag_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Exact percentiles of hours from publication to crawl, per site."""
    return S.publish_lag_by_domain(T.articles(spark, root))


def publish_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Articles per site with missing, future or stale publish times."""
    return S.publish_date_anomalies(T.articles(spark, root))


def unregistered_domains(spark: SparkSession, root: str) -> DataFrame:
    """Sites that articles come from but the registry lacks."""
    return S.unregistered_domains(T.articles(spark, root), T.table(spark, root, "source_sites"))


def domain_language_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Registered sites' articles outside their home language."""
    return S.domain_language_mismatch(T.articles(spark, root), T.table(spark, root, "source_sites"))


def approx_distinct_pages_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct pages crawled per site."""
    return S.approx_distinct_pages_per_domain(T.articles(spark, root))


def sample_articles_by_language(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """A 1% Bernoulli sample of distinct articles, in every language."""
    return S.sample_articles(T.articles(spark, root), fraction)


def dedupe_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles without exact duplicate records."""
    from newslens.operators.prepare import dedupe_records

    a = T.articles(spark, root).select("article_id", "url", "title", "date_crawled", "language", "crawled_at")
    return dedupe_records(a)


def count_articles(spark: SparkSession, root: str) -> DataFrame:
    """Records per crawl day and language, with NULL and blank titles."""
    from newslens.operators.prepare import count_articles as count

    return count(T.articles(spark, root))


def fill_publish_date(spark: SparkSession, root: str) -> DataFrame:
    """Publish times with gaps filled by midnight UTC of the crawl day."""
    from newslens.operators.prepare import fill_publish_date as fill

    return fill(T.articles(spark, root).select("article_id", "date_crawled", "date_publish"))


def limit_articles(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The ``n`` records with the smallest article ids."""
    from newslens.operators.prepare import limit_articles as cap

    a = T.articles(spark, root).select("article_id", "title", "date_crawled", "language")
    return cap(a, n, "article_id")


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Records numbered 1..n in article id order."""
    from newslens.operators.align import row_index as index

    a = T.articles(spark, root).select("article_id", "title")
    return index(a, "article_id").select("row_number", "article_id", "title")


def _comention_edges(spark, root, min_articles: int = 2) -> DataFrame:
    co = R.entity_cooccurrence(_mentions(spark, root, (), tone=False))
    return co.where(F.col("articles") >= min_articles).select(
        F.struct(F.col("name_a").alias("name"), F.col("type_a").alias("type")).alias("a"),
        F.struct(F.col("name_b").alias("name"), F.col("type_b").alias("type")).alias("b"),
        F.col("articles").cast("double").alias("w"),
    )


def entity_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of entities linked by co-mentions in at least two articles."""
    from newslens.operators.graph import connected_components

    cc = connected_components(_comention_edges(spark, root))
    return cc.select(
        F.col("node.name").alias("name"), F.col("node.type").alias("type"),
        F.col("component.name").alias("component_name"), F.col("component.type").alias("component_type"),
        "size",
    )


def entity_cooccurrence_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Entity centrality: PageRank over the co-mention graph weighted by
    shared articles."""
    from newslens.operators.graph import pagerank

    pr = pagerank(_comention_edges(spark, root))
    return pr.select(F.col("node.name").alias("name"), F.col("node.type").alias("type"), "rank")


def story_clusters(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Near-identical headlines (token-set Jaccard >= ``threshold``, at least
    four distinct tokens) clustered into stories across crawls and sites."""
    from newslens.functions.text import token_texts
    from newslens.operators import stories

    a = dedupe_by_key(T.articles(spark, root).select("article_id", "title"))
    sets = stories.token_sets(a.withColumn("_words", token_texts("title")))
    return stories.story_clusters(sets, threshold)
