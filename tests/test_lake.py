"""Lake layout, partition reads, argument checks, loading and appends."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from newslens.operators.prepare import fill_publish_date, headline_as_text, load_articles
from newslens.plans.results import dedupe_folder
from newslens.sources import lake
from newslens.sources import tables as T


def test_crawl_day_arguments():
    today = dt.date(2026, 3, 20)
    leap = dt.date(2024, 2, 29)
    for given in ("2024-02-29", leap, dt.datetime(2024, 2, 29, 23, 59)):
        assert lake.crawl_day(given, today=today) == leap
    assert lake.crawl_day(None, today=today) == today - dt.timedelta(days=1)
    for day_that_is_none in ("2023-02-29", "yesterday", today + dt.timedelta(days=2)):
        with pytest.raises(ValueError):
            lake.crawl_day(day_that_is_none, today=today)
    with pytest.raises(TypeError):
        lake.crawl_day(20260319, today=today)


def test_partition_folder_names_day_and_language():
    path = lake.partition_path("hdfs:///news", dt.date(2026, 3, 9), "it")
    assert path.startswith("hdfs:///news/") and "date_crawled=2026-03-09/language=it" in path


def test_a_result_needs_a_folder_and_whole_partitions():
    assert lake.check_partitions(1) == 1
    for count, error in ((0, ValueError), (2.5, TypeError)):
        with pytest.raises(error):
            lake.check_partitions(count)
    with pytest.raises(TypeError):
        lake.check_location(None)


@pytest.fixture(scope="module")
def lake_root(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake") / "articles")
    lake.write_lake(T.articles(spark, sf_small), root, files_per_partition=2)
    return root


def test_partition_read_keeps_real_language(spark, sf_small, lake_root):
    df = lake.read_partition(spark, lake_root, "2026-03-15", "fr")
    assert {r["language"] for r in df.select("language").distinct().collect()} == {"fr"}
    expected = T.articles(spark, sf_small).where("date_crawled = date'2026-03-15' and language = 'fr'").count()
    assert df.count() == expected
    assert dict(df.dtypes)["date_crawled"] == "date"


def test_missing_partition_is_an_error(spark, lake_root):
    with pytest.raises(AnalysisException):
        lake.read_partition(spark, lake_root, "2020-01-01", "en").count()


def test_scan_round_trip(spark, sf_small, lake_root):
    a = T.articles(spark, sf_small)
    b = lake.scan_articles(spark, lake_root).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_whole_lake_filter_prunes_partitions(spark, lake_root):
    df = lake.scan_articles(spark, lake_root).where("date_crawled = date'2026-03-15' and language = 'en'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2026-03-15" in plan


def test_load_articles(spark, sf_small, lake_root):
    df = load_articles(spark, lake_root, "2026-03-15", "en")
    assert "text" in df.columns and "title" not in df.columns
    assert dict(df.dtypes)["date_publish"] == "timestamp"
    rows = df.collect()
    raw = {r["article_id"]: r for r in T.articles(spark, sf_small).where(
        "date_crawled = date'2026-03-15' and language = 'en'").collect()}
    midnight = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)
    for r in rows:
        if raw[r["article_id"]]["date_publish"] is None:
            assert r["date_publish"].astimezone(dt.timezone.utc) == midnight
        else:
            assert r["date_publish"] == raw[r["article_id"]]["date_publish"]
    assert len(rows) == T.articles(spark, sf_small).where(
        "date_crawled = date'2026-03-15' and language = 'en'").count()


def test_limit_before_analysis(spark, lake_root):
    df = load_articles(spark, lake_root, "2026-03-15", "en", limit=5)
    ids = [r["article_id"] for r in df.collect()]
    full = sorted(r["article_id"] for r in lake.read_partition(spark, lake_root, "2026-03-15", "en").collect())
    assert sorted(ids) == full[:5]


def test_missing_title_is_named(spark):
    df = spark.createDataFrame([(1, "x")], "article_id long, headline string")
    with pytest.raises(ValueError, match="title"):
        headline_as_text(df)


def test_fill_keeps_timestamp_ntz_type(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 1, 15))], "date_publish timestamp_ntz, date_crawled date")
    out = fill_publish_date(df)
    assert dict(out.dtypes)["date_publish"] == "timestamp_ntz"
    assert out.first()["date_publish"] == dt.datetime(2024, 1, 15)


def test_append_twice_doubles(spark, sf_small, scratch):
    df = T.articles(spark, sf_small).where("date_crawled = date'2026-03-15'")
    path = scratch + "/out"
    lake.append_results(df, path)
    lake.append_results(df, path)
    out = spark.read.parquet(path)
    twice = df.unionByName(df)
    assert out.exceptAll(twice).count() == 0 and twice.exceptAll(out).count() == 0


@pytest.fixture()
def files_open(spark, monkeypatch):
    """How many files a task may keep open, noted at every Parquet write."""
    noted, write = [], DataFrameWriter.parquet

    def noting(self, *args, **kwargs):
        noted.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    return noted


def test_lake_is_written_without_a_sort(spark, sf_small, scratch, files_open):
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    articles = T.articles(spark, sf_small)
    lake.write_lake(articles, scratch + "/lake")
    assert files_open == [lake.OPEN_FILES]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert lake.scan_articles(spark, scratch + "/lake").select(articles.columns).exceptAll(articles).isEmpty()
    assert lake.scan_articles(spark, scratch + "/lake").count() == articles.count()


def test_result_folder_is_rewritten_without_a_sort(spark, scratch, files_open):
    rows = spark.range(300).selectExpr("id % 150 AS article_id", "date'2026-03-01' + CAST(id % 75 AS int) AS date_crawled", "'en' AS language")
    rows.repartition(1).write.partitionBy(*lake.PARTITION_COLUMNS).parquet(scratch + "/results")
    dedupe_folder(spark, scratch + "/results", partition_cols=lake.PARTITION_COLUMNS)
    assert files_open[-1] == lake.OPEN_FILES
    assert sorted(r[0] for r in spark.read.parquet(scratch + "/results").select("article_id").collect()) == list(range(150))


def test_several_tasks_can_read_a_large_partition(spark, scratch):
    long_text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 256) for i in range(8)])
    rows = spark.range(80_000).select(F.col("id").alias("article_id"), long_text.alias("title"),
                                      F.lit(dt.date(2026, 3, 1)).alias("date_crawled"), F.lit("en").alias("language"))
    lake.write_lake(rows, scratch + "/lake")
    [file] = glob.glob(scratch + "/lake/*/*/*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
