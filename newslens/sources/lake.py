"""The article lake: Parquet partitioned by ``date_crawled`` and ``language``.

Reading one crawl day points Spark at the leaf folder with ``basePath`` set to
the lake root, so only that partition is listed and read while both partition
columns are still filled in from the path. Whole-lake reads let Spark discover
the partitions and prune them from ``where`` clauses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_COLUMNS = ("date_crawled", "language")

#: Files a task keeps open while it writes a partitioned table.
OPEN_FILES = 64

#: Several tasks can share a file of more than one row group. A large crawl day
#: and language is analysed by as many tasks as it has row groups.
ROW_GROUP_BYTES = 8 << 20


def crawl_day(value=None, *, today: dt.date | None = None) -> dt.date:
    """Resolve a crawl day.

    ``None`` means yesterday (UTC). A ``date``, a ``datetime`` (time dropped;
    an aware one is taken in UTC) or an ISO-8601 string are accepted. A
    malformed string or a day after ``today`` raises ``ValueError``; any other
    type raises ``TypeError``.
    """
    today = today or dt.datetime.now(dt.timezone.utc).date()
    if value is None:
        return today - dt.timedelta(days=1)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        day = value.date()
    elif isinstance(value, dt.date):
        day = value
    elif isinstance(value, str):
        try:
            day = dt.date.fromisoformat(value)
        except ValueError:
            try:
                parsed = dt.datetime.fromisoformat(value)
            except ValueError as exc:
                raise ValueError(f"crawl day {value!r} is not an ISO date") from exc
            if parsed.tzinfo is not None:
                parsed = parsed.astimezone(dt.timezone.utc)
            day = parsed.date()
    else:
        raise TypeError(f"crawl day must be a date, datetime or ISO string, not {type(value).__name__}")
    if day > today:
        raise ValueError(f"crawl day {day.isoformat()} is in the future")
    return day


def check_partitions(n) -> int:
    """A partition count must be a positive ``int``."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise TypeError(f"partitions must be an int, not {type(n).__name__}")
    if n <= 0:
        raise ValueError(f"partitions must be positive, got {n}")
    return n


def check_location(path) -> str:
    """A source or sink location must be a string URI or path."""
    if not isinstance(path, str):
        raise TypeError(f"location must be a string, not {type(path).__name__}")
    return path


def partition_path(root: str, day: dt.date, language: str) -> str:
    """Leaf folder of one crawl day and language."""
    check_location(root)
    if not isinstance(language, str):
        raise TypeError(f"language must be a string, not {type(language).__name__}")
    return f"{root.rstrip('/')}/date_crawled={day.isoformat()}/language={language}/"


def scan_articles(spark: SparkSession, root: str) -> DataFrame:
    """The whole lake, partition columns included."""
    return spark.read.parquet(check_location(root))


def read_partition(spark: SparkSession, root: str, day, language: str = "en") -> DataFrame:
    """One crawl day and language, read from its leaf folder only.

    The day is validated before anything is read. A partition absent from the
    lake is an error (Spark raises ``PATH_NOT_FOUND``), not an empty result.
    """
    d = crawl_day(day)
    path = partition_path(root, d, language)
    return spark.read.option("basePath", root).parquet(path)


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this context keep one file open per partition
    instead of sorting each task's rows by partition, which spills when a
    partition is large. Rows should come grouped by partition, so that a task has
    few; it still sorts what is left when it has more than ``OPEN_FILES``."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, max(int(before), OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_lake(df: DataFrame, root: str, *, files_per_partition: int = 1, mode: str = "errorifexists") -> None:
    """Write articles as a lake partitioned by crawl day and language.

    Rows are hash-distributed on the partition columns plus a bucket of
    ``article_id``, so each crawl day and language lands in
    ``files_per_partition`` files written by as many tasks, however large one
    partition is.
    """
    check_location(root)
    bucket = F.pmod(F.xxhash64("article_id"), F.lit(max(files_per_partition, 1)))
    with open_partitions(df.sparkSession):
        (
            df.repartition(*[F.col(c) for c in PARTITION_COLUMNS], bucket)
            .write.mode(mode)
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(root)
        )


def append_results(df: DataFrame, path: str) -> None:
    """Append rows to an unpartitioned Parquet folder; nothing is de-duplicated."""
    df.write.mode("append").parquet(check_location(path))


def rebalance(df: DataFrame, partitions: int | None = None, key: str | Column | None = "article_id") -> DataFrame:
    """Spread rows over ``partitions`` tasks, hashed on ``key``.

    Hashing on the article key (rather than round-robin) makes later per-article
    regroups and joins co-partitioned, so they add no shuffle of their own.
    ``None`` uses the session's shuffle partition count.
    """
    if partitions is not None:
        check_partitions(partitions)
    cols = [F.col(key) if isinstance(key, str) else key] if key is not None else []
    if partitions is None:
        return df.repartition(*cols) if cols else df.repartition()
    return df.repartition(partitions, *cols)
