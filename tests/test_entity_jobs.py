"""Entity jobs compared with plain Python over the sample tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import brute
import pytest

from newslens.functions.text import assemble_document, sentences
from newslens.operators.trained import TrainedClassifier, train_classifier
from newslens.plans import labels, reports, text
from newslens.sources import tables as T


@pytest.fixture(scope="module")
def data(spark, sf_mid):
    """Articles once each, gazetteer and lexicon, in Python."""
    articles = {r.article_id: r for r in T.articles(spark, sf_mid).collect()}
    names = {r.name: r for r in T.table(spark, sf_mid, "entity_names").collect()}
    words = {r.word: r.weight for r in T.table(spark, sf_mid, "tone_words").collect()}
    return articles, names, words


def domain(site):
    return None if site is None else re.sub(r"^www\.", "", site.lower())


def test_sentences_keep_their_place_in_the_document(spark):
    document = "One. Two!\tThree?no break\r\n ... \n\nlast"
    row = spark.createDataFrame([(document,), (None,), ("",)], "d string").select(sentences(assemble_document("d")).alias("s")).collect()
    assert [s.text for s in row[0].s] == ["One.", " Two!", "\tThree?no break", " ...", "last"]
    assert all(document[s.begin : s.end + 1] == s.text for s in row[0].s)
    assert [len(r.s) for r in row[1:]] == [0, 0]


def test_description_mentions(spark, sf_mid, data):
    articles, names, words = data
    types, want = {n: r.type for n, r in names.items()}, set()
    for a in articles.values():
        pieces = [p for line in re.split(r"[\r\n]", a.description or "") for p in re.split(r"(?<=[.!?])(?=[ \t])", line)]
        for i, piece in enumerate(p for p in pieces if brute.tokens(p)):
            tone = brute.tone(piece, words)
            tokens = [t[0] for t in brute.tokens(piece)]
            for j, (_, typ, first, last) in enumerate(brute.mentions(piece, types, None)):
                want.add((a.article_id, i, j, " ".join(tokens[first : last + 1]), typ, tone["label"], round(tone["score"], 9)))
    got = text.description_entity_sentiment(spark, sf_mid).collect()
    assert len(got) == len(want) > 0
    assert {(*tuple(r)[:6], round(r.score, 9)) for r in got} == want


def fold(word):
    return re.sub(r"'s$", "", word.lower())


def test_missed_mentions(spark, sf_mid, data):
    articles, names, _ = data
    loose_names = {}
    for r in sorted(names.values(), key=lambda r: r.entity_id):
        loose_names.setdefault(" ".join(map(fold, r.name.split(" "))), r.entity_id)
    exact, loose = Counter(), Counter()
    exact_names = {n: r.entity_id for n, r in names.items()}
    for a in articles.values():
        exact.update(m[1] for m in brute.mentions(a.title, exact_names))
        folded = " ".join(fold(t[0]) for t in brute.tokens(a.title))
        loose.update(m[1] for m in brute.mentions(folded, loose_names))
    got = {r.entity_id: (r.exact_mentions, r.loose_mentions, r.gain) for r in text.missed_entity_mentions(spark, sf_mid).collect()}
    assert got == {k: (exact[k], loose[k], loose[k] - exact[k]) for k in exact | loose}


def test_both_models_are_counted_in_full(spark, sf_mid):
    got = {(r.language, r.type): r for r in text.compare_entity_models(spark, sf_mid).collect()}
    language = {r.article_id: r.language for r in T.articles(spark, sf_mid).select("article_id", "language").collect()}
    spans = defaultdict(set)
    for r in text.chunk_entities(spark, sf_mid).collect():
        spans["embedding"].add((r.article_id, r.begin, r.end, r.type))
    titles = {r.article_id: r.title for r in T.articles(spark, sf_mid).select("article_id", "title").collect()}
    types = {r.name: r.type for r in T.table(spark, sf_mid, "entity_names").collect()}
    for i, title in titles.items():
        at = brute.tokens(title)
        spans["gazetteer"].update((i, at[a][1], at[b][2], typ) for _, typ, a, b in brute.mentions(title, types))
    for name, mine, other in (("gazetteer_only", "gazetteer", "embedding"), ("embedding_only", "embedding", "gazetteer")):
        want = Counter((language[s[0]], s[3]) for s in spans[mine] - spans[other])
        assert {k: getattr(r, name) for k, r in got.items() if getattr(r, name)} == want
    assert sum(r.agreed for r in got.values()) == len(spans["gazetteer"] & spans["embedding"]) > 0


def test_briefing(spark, sf_mid, data):
    articles, names, words = data
    types, stories = {n: r.type for n, r in names.items()}, defaultdict(list)
    for a in articles.values():
        key = re.sub(r"\s+", " ", a.title or "").strip(" ").lower()
        for entity in {m[:2] for m in brute.mentions(a.title, types)}:
            stories[a.date_crawled, *entity, key].append(a)
    ranked = defaultdict(list)
    for (day, name, typ, _), members in stories.items():
        shown = min(members, key=lambda a: (a.crawled_at, a.article_id))
        sites = len({domain(a.source_domain) for a in members} - {None})
        tone = brute.tone(shown.title, words)
        ranked[day, name, typ].append((-abs(tone["s"]), -sites, shown.article_id, tone["label"], shown.url))
    want = {(*k, i): (s[2], s[3], s[4], -s[1]) for k, v in ranked.items() for i, s in enumerate(sorted(v)[:3], 1)}
    got = reports.entity_daily_briefing(spark, sf_mid).collect()
    assert {(r.date_crawled, r.name, r.type, r.rank): (r.article_id, r.label, r.url, r.sites) for r in got} == want


def test_outlet_kinds(spark, sf_mid, data):
    articles, names, words = data
    kinds = {r.domain: r.outlet_kind for r in T.table(spark, sf_mid, "source_sites").collect()}
    types, scores = {n: r.type for n, r in names.items()}, defaultdict(list)
    for a in articles.values():
        for m in brute.mentions(a.title, types):
            scores[(*m[:2], kinds.get(domain(a.source_domain)))].append(brute.tone(a.title, words)["score"])
    got = {(r.name, r.type, r.outlet_kind): (r.mentions, r.avg_score) for r in
           reports.entity_sentiment_by_outlet_kind(spark, sf_mid).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in scores.items()}
    assert all(got[k][1] == pytest.approx(sum(v) / len(v), abs=1e-9) for k, v in scores.items())


def test_trained_classifier_learns_and_survives_saving(spark, scratch):
    rows = [(f"{'good' if i % 2 else 'bad'} news {i}", "positive" if i % 2 else "negative") for i in range(60)] + [("x", None), (None, "odd")]
    model = train_classifier(spark.createDataFrame(rows, "text string, label string"))
    model.save(scratch + "/model")
    texts = spark.createDataFrame([("a good day",), ("a BAD day",), ("a good day",), (None,), ("",)], "text string")
    got = [r.c for r in TrainedClassifier.load(scratch + "/model").answers(texts, "text", "c").collect()]
    assert [c.label for c in got[:3]] == ["positive", "negative", "positive"] and got[0] == got[2] and got[3] == got[4]
    assert all(sum(c.probabilities.values()) == pytest.approx(1) for c in got)
    with pytest.raises(ValueError, match="no labelled"):
        train_classifier(texts.selectExpr("text", "'odd' label"))


def test_tone_model_beats_the_commonest_label(spark, data_dir, scratch):
    root = data_dir + "/sf0.1"
    scored = labels.train_tone_classifier(spark, root, scratch + "/model")
    english = T.articles(spark, root).where("language = 'en'").select("article_id").distinct().count()
    assert (scored.count(), scored.where("abs(positive + neutral + negative - 1) > 1e-6").count()) == (english, 0)
    found = spark.read.parquet(scratch + "/model-held-out").collect()
    gold, right = Counter(), 0
    for r in found:
        gold[r.gold] += r.articles
        right += r.articles * (r.gold == r.predicted)
    assert gold.total() >= 200 and right / gold.total() >= max(gold.values()) / gold.total() + 0.15
