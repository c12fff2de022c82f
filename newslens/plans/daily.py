"""The daily entity-sentiment job and its batch variants.

For one crawl day and language: load the partition, count it, find the
entity mentions of each headline, drop headlines without any, score the
headline tone, stamp the label on each mention and append the rows.

With dictionaries of the usual size the plan is one stage without an exchange:
partition scan, lookups in the row, and the write. Asking for a number of
partitions adds one exchange; larger dictionaries are matched by joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.entities import extract_entities, filter_with_entities
from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.prepare import load_articles, observe_count
from newslens.operators.sentiment import score_sentiment
from newslens.sources import lake

RESULT_COLUMNS = (
    "article_id", "text", "source_domain", "date_publish", "language",
    "positive", "neutral", "negative", "score", "Predicted_Entity_and_Sentiment",
)


def project_results(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The result columns, in order, plus any ``extra`` key columns."""
    return df.select(*RESULT_COLUMNS, *extra)


def analyse_headlines(
    df: DataFrame,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    *,
    extra: tuple[str, ...] = (),
    key: str = "article_id",
) -> DataFrame:
    """Loaded articles (``text`` column) to labelled result rows.

    Entity and tone lookups share one pass; rows whose headline mentions no
    entity are dropped before scoring. Duplicate records give duplicate rows.
    Supplied models can stand in for the gazetteer (a tagger, or an encoder
    with a head) and for the lexicon (a classifier), here and in every job
    built on this function.
    """
    with_entities = extract_entities(df, gazetteer, text="text", key=key, lexicon=lexicon)
    kept = filter_with_entities(with_entities)
    scored = score_sentiment(kept, lexicon, text="text", key=key)
    return project_results(scored, extra)


@dataclass
class DailyRun:
    """What a run did: the day, language, loaded row count and output path."""

    day: str
    language: str
    loaded: int
    path: str


def run_daily(
    spark: SparkSession,
    lake_root: str,
    result_path: str,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    *,
    day=None,
    language: str = "en",
    partitions: int | None = None,
    limit: int | None = None,
) -> DailyRun:
    """Run the daily job and append its rows to ``result_path``.

    The loaded row count is observed during the write, so it costs no extra
    pass. ``limit`` caps the input (smallest ``article_id`` first) before
    entity extraction; fewer rows may come out.
    """
    lake.check_location(result_path)
    d = lake.crawl_day(day)
    loaded = load_articles(spark, lake_root, d, language, limit=limit)
    if partitions is not None:
        loaded = lake.rebalance(loaded, partitions)
    loaded, obs = observe_count(loaded)
    result = analyse_headlines(loaded, gazetteer, lexicon)
    lake.append_results(result, result_path)
    rows = obs.get.get("rows", 0) if obs.get else 0
    return DailyRun(day=d.isoformat(), language=language, loaded=int(rows), path=result_path)
