"""Preparing loaded articles for analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from newslens.functions.text import is_blank
from newslens.sources import lake


def headline_as_text(df: DataFrame) -> DataFrame:
    """Make the title the text to analyse (``title`` becomes ``text``)."""
    if "title" not in df.columns:
        raise ValueError("input has no 'title' column to analyse")
    if "text" in df.columns:
        raise ValueError("input already has a 'text' column; refusing to overwrite it")
    return df.withColumnRenamed("title", "text")


def midnight_utc(day) -> F.Column:
    """Midnight UTC of a ``date`` column as a ``timestamp``, independent of the
    session time zone."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def fill_publish_date(df: DataFrame, day="date_crawled") -> DataFrame:
    """Replace a NULL ``date_publish`` with midnight UTC of the crawl day.

    ``day`` is a ``date`` column name or a ``date`` column expression. The
    column keeps its own type; other values, however odd, are kept.
    """
    target = df.schema["date_publish"].dataType
    fill = midnight_utc(day).cast(target)
    return df.withColumn("date_publish", F.coalesce(F.col("date_publish"), fill))


def restore_language(df: DataFrame, language: str) -> DataFrame:
    """Keep the partition's ``language`` column; add it as a literal only when
    the source lost it."""
    if "language" in df.columns:
        return df
    return df.withColumn("language", F.lit(language))


def limit_articles(df: DataFrame, n: int, order_key: str | None = "article_id") -> DataFrame:
    """Cap the input at ``n`` rows. With an ``order_key`` the rows with the
    smallest keys are kept, so the cap repeats exactly (a top-k, not a full
    sort); without one any ``n`` rows are kept."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"limit must be an int, not {type(n).__name__}")
    if n < 0:
        raise ValueError(f"limit must not be negative, got {n}")
    if order_key is None:
        return df.limit(n)
    return df.orderBy(F.col(order_key).asc()).limit(n)


def dedupe_records(df: DataFrame) -> DataFrame:
    """Drop exact duplicate records (all columns equal)."""
    return df.dropDuplicates()


def dedupe_by_key(df: DataFrame, key: str = "article_id") -> DataFrame:
    """One row per ``key``; for crawl records sharing an ``article_id`` the
    copies are identical, so any one represents them. Partial aggregation
    drops most copies before the shuffle."""
    return df.dropDuplicates([key])


def count_articles(df: DataFrame) -> DataFrame:
    """Loaded rows per crawl day and language, with NULL and blank titles."""
    title = F.col("title") if "title" in df.columns else F.col("text")
    return df.groupBy("date_crawled", "language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(title.isNull()).alias("null_titles"),
        F.count_if(title.isNotNull() & is_blank(title)).alias("blank_titles"),
    )


def load_articles(
    spark: SparkSession,
    root: str,
    day=None,
    language: str = "en",
    *,
    limit: int | None = None,
    order_key: str | None = "article_id",
    partitions: int | None = None,
) -> DataFrame:
    """Load one crawl day and language ready for analysis.

    Reads only that partition, optionally caps it (before any analysis),
    renames ``title`` to ``text``, fills a missing publish time with midnight
    UTC of the crawl day and keeps the real language. With ``partitions`` the
    rows are then hash-spread on ``article_id``.
    """
    d = lake.crawl_day(day)
    df = lake.read_partition(spark, root, d, language)
    if limit is not None:
        df = limit_articles(df, limit, order_key)
    df = headline_as_text(df)
    df = fill_publish_date(df, F.lit(d))
    df = restore_language(df, language)
    if partitions is not None:
        df = lake.rebalance(df, partitions)
    return df


def observe_count(df: DataFrame, name: str = "loaded") -> tuple[DataFrame, Observation]:
    """Attach a row count that is filled in by the next action on the result,
    without a separate pass over the data."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
