"""Headlines as labelled, reach over any period and counting streams, compared
with plain Python or with the batch jobs."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.functions.text import domain_key, page_key
from newslens.operators.asof import version_at
from newslens.operators.bursts import bursts
from newslens.operators.reports import entity_spike_alerts
from newslens.plans import labels, reach, reports
from newslens.sources import tables as T
from newslens.streaming import jobs as S

NOON = dt.datetime(2026, 3, 1, 12)


def test_version_at_with_one_thing_changed_very_often(spark):
    pick = random.Random(4)
    versions = [("hot" if i % 3 else f"t{i % 40}", NOON + dt.timedelta(minutes=pick.randrange(500)), (i,)) for i in range(3000)]
    events = [(i, pick.choice(["hot", "t3", "t6", "unknown", None]), NOON + dt.timedelta(minutes=pick.randrange(-20, 520))) for i in range(400)]
    events += [(400, "hot", None), (401, "hot", NOON), (401, "hot", NOON)]
    got = version_at(spark.createDataFrame(events, "id int, thing string, at timestamp"),
                     spark.createDataFrame(versions + [(None, NOON, (-1,)), ("hot", None, (-2,))],
                                           "thing string, at timestamp, version struct<id: int>")).collect()
    history = defaultdict(list)
    for thing, at, (i,) in versions:
        history[thing].append((at, i))
    for h in history.values():
        h.sort()

    def shown(thing, at):
        k = bisect_right(history[thing], (at, 10**9)) if at else 0
        return history[thing][k - 1][1] if k else None

    assert sorted((r.id, r.version and r.version.id or 0) for r in got) == sorted((i, shown(t, at) or 0) for i, t, at in events)


def test_headline_as_labelled(spark, sf_mid):
    given = T.table(spark, sf_mid, "headline_labels").withColumn("labelled_at", F.col("labelled_at") - F.expr("interval 20 days"))
    articles = {r.article_id: r for r in T.articles(spark, sf_mid).withColumn("page", page_key("url")).collect()}
    versions = defaultdict(list)
    for a in articles.values():
        versions[a.page].append(a)
    want = {}
    for label in given.collect():
        own = articles.get(label.article_id)
        old = [a for a in versions[own.page] if a.crawled_at <= label.labelled_at] if own else []
        best = max(old, key=lambda a: (a.crawled_at, a.article_id), default=None)
        want[label.label_id] = (best and best.article_id, best and best.title, best and best.title == own.title)
    got = labels.headline_as_labelled(given, T.articles(spark, sf_mid)).collect()
    assert len(got) == len(want) and len({r.same_title for r in got}) > 1
    assert {r.label_id: (r.shown_article_id, r.shown_title, r.same_title) for r in got} == want


def test_reach_over_any_period(spark, sf_mid, scratch):
    found = defaultdict(list)
    for m in reports.entity_mentions_long(spark, sf_mid).withColumn("site", domain_key("source_domain")).collect():
        for a, b in reach.PERIODS:
            if a <= str(m.date_crawled) <= b:
                found[a, b, m.name, m.type].append((m.score, m.site))
    got = reach.entity_reach_any_period(spark, sf_mid, summary_path=scratch + "/days").collect()
    assert {(str(r.first_day), str(r.last_day), r.name, r.type) for r in got} == set(found) and len(got) == len(found)
    for r in got:
        rows = found[str(r.first_day), str(r.last_day), r.name, r.type]
        sites = len({s for _, s in rows} - {None})
        assert r.mentions == len(rows) and abs(r.sites - sites) <= (0 if sites < 50 else 0.02 * sites)
        for q, value in ((0.5, r.score_p50), (0.9, r.score_p90)):
            assert sum(s < value - 1e-9 for s, _ in rows) <= (q + 0.01) * len(rows)
            assert sum(s <= value + 1e-9 for s, _ in rows) >= (q - 0.01) * len(rows)


def test_a_day_stored_again_replaces_its_summaries(spark, sf_small, scratch):
    a, models = T.articles(spark, sf_small), (T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small))
    first = a.where("date_crawled <= '2026-03-10'")
    for rows in (first, a.where("date_crawled >= '2026-03-10'")):
        reach.store_daily_summaries(rows, *models, scratch + "/days")
    total = spark.read.parquet(scratch + "/days").agg(F.sum("mentions")).first()[0]
    assert total == reports.entity_mentions_long(spark, sf_small).count()


@pytest.fixture()
def arrivals(spark, sf_small, scratch):
    """Runs a stream over half of the articles, then over the rest. Copies of a
    record and times are spread over both halves."""
    def run(stream):
        a = T.articles(spark, sf_small)
        for part in (a.where("article_id % 2 = 0"), a.where("article_id % 2 = 1 or article_id % 10 = 0")):
            part.coalesce(2).write.mode("append").parquet(scratch + "/inbox")
            stream(scratch + "/inbox", scratch + "/ckpt")
    return run


def test_hourly_stream_equals_batch(spark, sf_small, scratch, arrivals):
    g = T.gazetteer(spark, sf_small)
    arrivals(lambda inbox, ckpt: S.stream_hourly_entity_mentions(spark, inbox, scratch + "/hours", ckpt, g, files_per_batch=1))
    got = S.read_hourly_mentions(spark, scratch + "/hours")
    want = reports.hourly_entity_mentions(spark, sf_small)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_burst_stream_joins_bursts_and_survives_a_restart(spark, sf_small, scratch, arrivals):
    models = T.gazetteer(spark, sf_small), T.lexicon(spark, sf_small)
    arrivals(lambda inbox, ckpt: S.stream_entity_bursts(spark, inbox, scratch + "/bursts", ckpt, *models, files_per_batch=1))
    crawled = {r.article_id: r.crawled_at for r in T.articles(spark, sf_small).collect()}
    by_entity = defaultdict(list)
    for m in reports.entity_mentions_long(spark, sf_small).collect():
        by_entity[m.name, m.type].append((crawled[m.article_id], m.article_id, m.score))
    want = {}
    for entity, rows in by_entity.items():
        burst = []
        for row in sorted(rows):
            if burst and row[0] - burst[-1][0] >= dt.timedelta(hours=2):
                burst = []
            burst.append(row)
            want[(*entity, burst[0][0])] = (burst[-1][0], len(burst), len({r[1] for r in burst}), round(sum(r[2] for r in burst) / len(burst), 9))
    got = S.read_bursts(spark, scratch + "/bursts").collect()
    assert len(got) == len(want)
    assert {(r.name, r.type, r.burst_start): (r.burst_end, r.mentions, r.articles, round(r.avg_score, 9)) for r in got} == want


def test_a_pause_of_exactly_two_hours_ends_a_burst(spark):
    times = [NOON, NOON + dt.timedelta(hours=2), NOON + dt.timedelta(hours=4, microseconds=-1), None]
    cells = spark.createDataFrame([("a", "ORG", None if t is None else i, t, t, 1, 1, 0.5) for i, t in enumerate(times)],
                                  "name string, type string, cell long, first timestamp, last timestamp, mentions long, articles long, score_sum double")
    got = sorted((str(r.burst_start), str(r.burst_end), r.mentions) for r in bursts(cells, 7200).collect())
    assert got == [("2026-03-01 12:00:00", "2026-03-01 12:00:00", 1), ("2026-03-01 14:00:00", "2026-03-01 15:59:59.999999", 2), ("None", "None", 1)]


def test_alerts_come_once_even_for_late_days_and_after_an_end(spark, sf_small, scratch):
    """Made-up headlines: an entity is quiet, then in the news on three days, two
    of which become known only after the input ended once."""
    name = T.table(spark, sf_small, "entity_names").orderBy("name").first().name
    g, day = T.gazetteer(spark, sf_small), dt.date(2026, 3, 1)

    def put(ids, d):
        rows = [(i, name, day + dt.timedelta(days=d), "en") for i in ids]
        spark.createDataFrame(rows, "article_id long, title string, date_crawled date, language string").coalesce(1).write.mode(
            "append").parquet(scratch + "/inbox")
        S.stream_entity_spike_alerts(spark, scratch + "/inbox", scratch + "/state", scratch + "/ckpt", g, first_day=day)

    put(range(100, 112), 20)
    S.finish_spike_alerts(spark, scratch + "/state", first_day=day)
    assert S.read_alerts(spark, scratch + "/state").count() == 1
    put(range(200, 211), 9)
    put(range(300, 330), 19)  # day 20 is no longer above its usual level
    put([400], 27)
    S.finish_spike_alerts(spark, scratch + "/state", first_day=day)
    S.finish_spike_alerts(spark, scratch + "/state", first_day=day)
    alerts = S.read_alerts(spark, scratch + "/state")
    mentions = spark.read.parquet(scratch + "/inbox").select("date_crawled", F.lit(name).alias("name"), F.lit("x").alias("type"))
    want = entity_spike_alerts(mentions, day, day + dt.timedelta(days=30))
    key = ("date_crawled", "mentions", "baseline")
    assert sorted(map(tuple, alerts.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    assert alerts.count() == 2
    log = S.alert_log(spark, scratch + "/state").groupBy("date_crawled").agg(F.count_if(F.col("change") > 0), F.count_if(F.col("change") < 0))
    assert sorted(map(tuple, log.collect())) == [(day + dt.timedelta(days=d), 1, int(d == 20)) for d in (9, 19, 20)]
