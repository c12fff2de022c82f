"""Row index, graph algorithms, result folders, streams and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from newslens.operators.align import attach_scores, nearest_rank_percentiles, row_index
from newslens.plans import results
from newslens.plans.daily import analyse_headlines, run_daily
from newslens.operators.models import Gazetteer, Lexicon
from newslens.sources import lake
from newslens.sources import tables as T
from newslens.streaming import jobs as S


@pytest.mark.parametrize("parts", [1, 4, 32])
def test_row_index_independent_of_partitions(spark, sf_small, parts):
    a = T.articles(spark, sf_small).select("article_id").repartition(parts)
    got = sorted((r["row_number"], r["article_id"]) for r in row_index(a).collect())
    ids = sorted(r["article_id"] for r in a.collect())
    assert got == list(zip(range(1, len(ids) + 1), ids))


def test_percentiles_with_null_group(spark):
    rows = [(g, float(v)) for g, n in (("a", 10), (None, 7), ("b", 1)) for v in range(n)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in nearest_rank_percentiles(df, "v", ["g"], [50, 90]).collect()}
    assert (out["a"]["p50"], out["a"]["p90"]) == (4.0, 8.0)
    assert (out[None]["p50"], out[None]["p90"]) == (3.0, 6.0)
    assert out["b"]["p50"] == 0.0


def test_attach_scores_never_shifts(spark):
    arts = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "article_id long, title string")
    scores = spark.createDataFrame([(1, 0.1), (3, 0.3)], "article_id long, score double")
    got = sorted((r["article_id"], r["score"]) for r in attach_scores(arts, scores).collect())
    assert got == [(1, 0.1), (3, 0.3)]


def _node(n):
    return (n, "ORG")


@pytest.fixture(scope="module")
def small_lake(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake2") / "articles")
    lake.write_lake(T.articles(spark, sf_small), root)
    return root


def _pair_counts(df):
    return {(r["date_crawled"], r["language"]): r["count"] for r in df.groupBy("date_crawled", "language").count().collect()}


def test_backfill_resumes_without_repeating(spark, sf_small, small_lake, scratch):
    g, lx = T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small)
    full, resumed = scratch + "/full", scratch + "/resumed"
    results.backfill(spark, small_lake, full, g, lx)
    first = results.backfill(spark, small_lake, resumed, g, lx, pairs_per_job=7, stop_after_jobs=2)
    assert len(first) == 14
    rest = results.backfill(spark, small_lake, resumed, g, lx, pairs_per_job=7)
    assert not set(first) & set(rest)
    a, b = spark.read.parquet(full), spark.read.parquet(resumed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    results.rerun_day(spark, small_lake, resumed, g, lx, day="2026-03-15", language="en")
    results.rerun_day(spark, small_lake, resumed, g, lx, day="2026-03-15", language="en")
    assert _pair_counts(spark.read.parquet(resumed)) == _pair_counts(a)


def test_compact_and_dedupe_keep_rows(spark, sf_small, small_lake, scratch):
    g, lx = T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small)
    path = scratch + "/res"
    for _ in range(2):
        run_daily(spark, small_lake, path, g, lx, day="2026-03-15", language="en")
    before = spark.read.parquet(path).collect()
    results.compact_folder(spark, path)
    after = spark.read.parquet(path)
    assert sorted(map(repr, after.collect())) == sorted(map(repr, before))
    assert len(after.inputFiles()) == 1
    results.dedupe_folder(spark, path)
    deduped = spark.read.parquet(path)
    assert deduped.count() == deduped.distinct().count() == spark.createDataFrame(before).distinct().count()


def test_upsert_keeps_latest_version_per_url(spark, sf_small, small_lake, scratch):
    g, lx = T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small)
    path = results.upsert_by_url(spark, small_lake, scratch + "/t", g, lx,
                                 days=[dt.date(2026, 3, d) for d in range(1, 6)])
    table = results.read_upserted(spark, path)
    assert table.count() == table.select("url").distinct().count()
    assert table.where(F.size("Predicted_Entity_and_Sentiment") == 0).count() == 0


def test_upsert_rewrites_few_earlier_days(spark, scratch):
    # Made-up crawls: one page a day, and one that every day crawls again.
    names = Gazetteer(spark.createDataFrame([("Acme", "ORG")], "name string, type string"))
    words = Lexicon(spark.createDataFrame([("wins", 2)], "word string, weight int"))
    times = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 8)]
    rows = [(10 * t.day + k, u, "d", "Acme wins", t, t.date(), "en", t) for t in times for k, u in enumerate((f"u{t.day}", "again"))]
    lake.write_lake(spark.createDataFrame(rows, "article_id long, url string, source_domain string, title string, date_publish timestamp, "
                                                "date_crawled date, language string, crawled_at timestamp"), scratch + "/lake")
    for days in ([t.date() for t in times[:3]], [t.date() for t in times[3:]]):
        path = results.upsert_by_url(spark, scratch + "/lake", scratch + "/t", names, words, days=days)
    got = {r["url"]: r["article_id"] for r in results.read_upserted(spark, path).collect()}
    assert got == {**{f"u{d}": 10 * d for d in range(1, 8)}, "again": 71}
    assert [spark.read.parquet(f"{scratch}/t/v{v:05d}").count() for v in range(1, 8)] == [2, 3, 2, 5, 2, 3, 2]


def test_an_older_version_brings_no_deleted_url_back(spark):
    # Made-up crawls of one page: the edited headline names nobody.
    names = Gazetteer(spark.createDataFrame([("Acme", "ORG")], "name string, type string"))
    words = Lexicon(spark.createDataFrame([("wins", 2)], "word string, weight int"))
    schema = ("article_id long, url string, source_domain string, title string, date_publish timestamp, "
              "date_crawled date, language string, crawled_at timestamp")

    def crawl(i, title):
        t = dt.datetime(2026, 3, i, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(i, "u", "d", title, t, t.date(), "en", t)], schema)

    table = None
    for day in (crawl(1, "Acme wins"), crawl(2, "Somebody wins"), crawl(1, "Acme wins")):
        table = results.upsert_day(table, day, names, words)
    assert [(r["article_id"], r["deleted"]) for r in table.collect()] == [(2, True)]
    back = results.upsert_day(table, crawl(3, "Acme again"), names, words)
    assert [(r["article_id"], r["deleted"]) for r in back.collect()] == [(3, False)]


def test_validation_reasons(spark, scratch):
    # Made-up crawl records covering each reason.
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [
        (1, "u1", "d", "Ok", t0, dt.date(2026, 3, 2), "en", t0),
        (1, "u1", "d", "Ok", t0, dt.date(2026, 3, 2), "en", t0),
        (2, "u2", "d", " \t", t0, dt.date(2026, 3, 2), "en", t0),
        (3, "u3", "d", "Ok", t0, dt.date(2026, 3, 2), "xx", t0),
        (4, "u4", "d", "Ok", t0 + dt.timedelta(hours=1), dt.date(2026, 3, 2), "en", t0),
    ]
    schema = ("article_id long, url string, source_domain string, title string, date_publish timestamp, "
              "date_crawled date, language string, crawled_at timestamp")
    df = spark.createDataFrame(rows, schema)
    results.validate_articles(spark, df, scratch + "/acc", scratch + "/q")
    q = sorted((r["article_id"], r["reason"]) for r in spark.read.parquet(scratch + "/q").collect())
    assert q == [(1, "duplicate"), (2, "missing_title"), (3, "bad_language"), (4, "publish_after_crawl")]
    assert spark.read.parquet(scratch + "/acc").count() == 1
    with pytest.raises(ValueError, match="title"):
        results.check_schema(df.drop("title"))


def test_new_stream_has_few_state_partitions(spark, scratch):
    row = "id AS article_id, 'u' AS url, 'Acme wins' AS title, DATE'2026-03-01' AS date_crawled, 'en' AS language, TIMESTAMP'2026-03-01' AS crawled_at"
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        for first, partitions in ((0, "40"), (50, "3")):  # the second run resumes with other settings
            spark.conf.set(key, partitions)
            spark.range(first, first + 100).selectExpr(*row.split(", ")).write.mode("append").parquet(scratch + "/in")
            S.stream_dedupe_articles(spark, scratch + "/in", scratch + "/out", scratch + "/ckpt")
            assert spark.conf.get(key) == partitions
            assert len([d for d in os.listdir(scratch + "/ckpt/state/0") if d.isdigit()]) == S.LEAST_STATE_PARTITIONS
    finally:
        spark.conf.set(key, before)
    assert spark.read.parquet(scratch + "/out").count() == 150


def test_sentiment_stream_writes_one_file_per_small_partition(spark, scratch):
    # Made-up headlines in four files, each with both languages.
    at = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(i, f"u{i}", "d", "Acme wins", at, at.date(), "en" if i % 2 else "de", at) for i in range(40)]
    spark.createDataFrame(rows, "article_id long, url string, source_domain string, title string, date_publish timestamp, "
                          "date_crawled date, language string, crawled_at timestamp").repartition(4).write.parquet(scratch + "/in")
    g = Gazetteer(spark.createDataFrame([("Acme", "ORG")], "name string, type string"))
    lx = Lexicon(spark.createDataFrame([("wins", 2)], "word string, weight int"))
    S.stream_entity_sentiment(spark, scratch + "/in", scratch + "/out", scratch + "/ckpt", g, lx)
    out = spark.read.parquet(scratch + "/out")
    assert out.count() == 40
    assert len(out.inputFiles()) == 2


def test_spike_alert_stream_remembers_english_articles_only(spark, scratch):
    # Made-up headlines, a quarter of them English.
    day = dt.date(2026, 3, 1)
    rows = [(i, "Acme wins", day, "de" if i % 4 else "en") for i in range(40)]
    spark.createDataFrame(rows, "article_id long, title string, date_crawled date, language string").write.parquet(scratch + "/in")
    g = Gazetteer(spark.createDataFrame([("Acme", "ORG")], "name string, type string"))
    q = S.stream_entity_spike_alerts(spark, scratch + "/in", scratch + "/state", scratch + "/ckpt", g, first_day=day)
    assert q.lastProgress["stateOperators"][0]["numRowsTotal"] == 10
    assert spark.read.parquet(scratch + "/state/counts").agg(F.sum("mentions")).first()[0] == 10


def test_stream_dedupe_survives_restart(spark, sf_small, scratch):
    src = T.articles(spark, sf_small)
    inbox = scratch + "/inbox"
    halves = src.randomSplit([0.5, 0.5], seed=3)
    for i, part in enumerate(halves):
        part.coalesce(1).write.mode("append").parquet(inbox)
        S.stream_dedupe_articles(spark, inbox, scratch + "/out", scratch + "/ckpt")
    out = spark.read.parquet(scratch + "/out")
    assert out.count() == src.select("article_id").distinct().count()


def test_daily_plan_shape(spark, sf_small):
    a = T.articles(spark, sf_small).where("date_crawled = date'2026-03-15' and language = 'en'")
    from newslens.operators.prepare import fill_publish_date, headline_as_text

    df = analyse_headlines(fill_publish_date(headline_as_text(a)), T.gazetteer(spark, sf_small),
                           T.lexicon(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("Exchange", "Window", "BatchEvalPython", "ArrowEvalPython", "Join"):
        assert banned not in plan, banned
    assert "PushedFilters" in plan and "2026-03-15" in plan


def test_windowed_tone_keeps_pages_crawled_days_after_publishing(spark, sf_small, scratch):
    g, lx = T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small)
    day, inbox = dt.datetime(2026, 3, 10, 12), scratch + "/inbox"
    # Made-up records; the last has no headline and ends the windows before it.
    for i, (title, age) in enumerate([("Dalnavfen Robotics", 0), ("Dalnavfen Robotics", 2), (None, -30)]):
        row = (i, title, day - dt.timedelta(days=age), day.date(), "en")
        spark.createDataFrame([row], "article_id long, title string, date_publish timestamp, date_crawled date, language string"
                              ).write.mode("append").parquet(inbox)
        S.stream_windowed_tone(spark, inbox, scratch + "/out", scratch + "/ckpt", g, lx, files_per_batch=1)
    assert sorted(r["window_start"].day for r in spark.read.parquet(scratch + "/out").collect()) == [8, 10]
