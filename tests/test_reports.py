"""Report jobs compared with their DuckDB SQL and with brute-force counts."""

from __future__ import annotations

import collections
import datetime as dt
import math

import brute
import duckdb
import pytest
from pyspark.sql import functions as F

from newslens.plans import labels, oracles, reports, text
from newslens.sources import tables as T

TABLES = ["articles", "headline_labels", "entity_names", "tone_words", "source_sites"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def duck(sf_mid):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_mid}/{t}.parquet')")
    return con


CASES = [
    (reports.count_articles, oracles.COUNT_ARTICLES_SQL),
    (reports.dedupe_articles, oracles.DEDUPE_ARTICLES_SQL),
    (reports.fill_publish_date, oracles.FILL_PUBLISH_DATE_SQL),
    (reports.limit_articles, oracles.LIMIT_ARTICLES_SQL),
    (reports.row_index, oracles.ROW_INDEX_SQL),
    (reports.publish_date_anomalies, oracles.PUBLISH_DATE_ANOMALIES_SQL),
    (reports.unregistered_domains, oracles.UNREGISTERED_DOMAINS_SQL),
    (reports.domain_language_mismatch, oracles.DOMAIN_LANGUAGE_MISMATCH_SQL),
    (reports.latest_crawl_per_url, oracles.LATEST_CRAWL_PER_URL_SQL),
    (reports.syndicated_headlines, oracles.SYNDICATED_HEADLINES_SQL),
    (reports.publish_lag_by_domain, oracles.PUBLISH_LAG_BY_DOMAIN_SQL),
    (labels.normalise_labels, oracles.NORMALISE_LABELS_SQL),
    (labels.majority_label, oracles.MAJORITY_LABEL_SQL),
    (labels.annotator_agreement, oracles.ANNOTATOR_AGREEMENT_SQL),
    (labels.annotator_accuracy, oracles.ANNOTATOR_ACCURACY_SQL),
    (text.token_frequency, oracles.TOKEN_FREQUENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, duck, sf_mid, job, sql):
    df = job(spark, sf_mid)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    exp = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)
    assert got == exp


@pytest.fixture(scope="module")
def mentions_small(spark, sf_small):
    """Brute-force mentions per distinct article: (article row, mentions, tone)."""
    arts = {}
    for r in T.articles(spark, sf_small).collect():
        arts[r["article_id"]] = r
    names = {r["name"]: r["type"] for r in T.table(spark, sf_small, "entity_names").collect()}
    lex = {r["word"]: r["weight"] for r in T.table(spark, sf_small, "tone_words").collect()}
    return [(a, brute.mentions(a["title"], names), brute.tone(a["title"], lex)) for a in arts.values()]


def test_entity_daily_tone(spark, sf_small, mentions_small):
    exp = collections.defaultdict(lambda: [0, set(), 0, 0, 0, 0.0])
    for a, ms, t in mentions_small:
        if a["language"] != "en":
            continue
        for name, typ, _, _ in ms:
            e = exp[(a["date_crawled"], name, typ)]
            e[0] += 1
            e[1].add(a["article_id"])
            e[2 + ["positive", "neutral", "negative"].index(t["label"])] += 1
            e[5] += t["score"]
    got = reports.entity_daily_tone(spark, sf_small).collect()
    assert len(got) == len(exp)
    for r in got:
        e = exp[(r["date_crawled"], r["name"], r["type"])]
        assert (r["mentions"], r["articles"], r["positive"], r["neutral"], r["negative"]) == (
            e[0], len(e[1]), e[2], e[3], e[4])
        assert r["avg_score"] == pytest.approx(e[5] / e[0])


def test_entity_cooccurrence(spark, sf_small, mentions_small):
    exp = collections.Counter()
    for a, ms, _ in mentions_small:
        ents = sorted({(m[0], m[1]) for m in ms})
        for i in range(len(ents)):
            for j in range(i + 1, len(ents)):
                exp[ents[i] + ents[j]] += 1
    got = {(r["name_a"], r["type_a"], r["name_b"], r["type_b"]): r["articles"]
           for r in reports.entity_cooccurrence(spark, sf_small).collect()}
    assert got == dict(exp)


def test_top_entities_and_rollup(spark, sf_small, mentions_small):
    top = reports.top_entities_per_day(spark, sf_small).collect()
    by_day = collections.defaultdict(list)
    for r in top:
        by_day[r["date_crawled"]].append(r)
    for rows in by_day.values():
        assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
    roll = {(r["level"], r["language"], r["type"], r["label"]): r["mentions"]
            for r in reports.entity_type_tone_rollup(spark, sf_small).collect()}
    total = sum(len(ms) for _, ms, _ in mentions_small)
    assert roll[(0, None, None, None)] == total


def test_rolling_and_spikes_consistent(spark, sf_small):
    roll = reports.entity_tone_rolling_7d(spark, sf_small)
    daily = reports.entity_daily_tone(spark, sf_small)
    # A trailing window total equals the sum of that entity's daily totals in the window.
    j = roll.alias("r").join(
        daily.alias("d"),
        (F.col("r.name") == F.col("d.name")) & (F.col("r.type") == F.col("d.type"))
        & (F.col("d.date_crawled") <= F.col("r.day")) & (F.col("d.date_crawled") > F.date_sub("r.day", 7)),
    ).groupBy("r.day", "r.name", "r.type", "r.mentions_7d").agg(F.sum("d.mentions").alias("s"))
    assert j.where(F.col("s") != F.col("mentions_7d")).count() == 0


def test_percentiles_are_nearest_rank(spark, sf_small):
    out = {r["language"]: r for r in reports.headline_length_stats(spark, sf_small).collect()}
    lens = collections.defaultdict(list)
    seen = set()
    for r in T.articles(spark, sf_small).collect():
        if r["article_id"] in seen:
            continue
        seen.add(r["article_id"])
        n = len(brute.tokens(r["title"]))
        if n:
            lens[r["language"]].append(n)
    for lang, v in lens.items():
        v.sort()
        assert out[lang]["n"] == len(v)
        assert out[lang]["p50"] == v[math.ceil(0.5 * len(v)) - 1]
        assert out[lang]["min_tokens"] == v[0] and out[lang]["max_tokens"] == v[-1]


def test_sample_is_per_distinct_article(spark, sf_mid):
    s = reports.sample_articles_by_language(spark, sf_mid)
    assert s.count() == s.select("article_id").distinct().count()
    again = reports.sample_articles_by_language(spark, sf_mid)
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, again.collect()))


def test_approximations_close(spark, sf_mid):
    top = reports.approx_top_entities(spark, sf_mid).collect()
    assert len(top) == 20
    est = {(r["date_crawled"], r["language"]): r["distinct_entities"]
           for r in reports.approx_distinct_entities_per_day(spark, sf_mid).collect()}
    exact = reports.entity_mentions_long(spark, sf_mid).groupBy("date_crawled", "language").agg(
        F.count_distinct("name", "type").alias("n")).collect()
    for r in exact:
        assert abs(est[(r["date_crawled"], r["language"])] - r["n"]) <= 0.05 * r["n"]
