"""Keywords and tone drivers compared with plain Python over the sample tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import brute
import pytest

from newslens.plans import reports
from newslens.sources import tables as T


@pytest.fixture(scope="module")
def headlines(spark, sf_mid):
    """Per English article with a mention: its entities, tokens in lower case,
    the words outside its mentions, and its crawl day."""
    names = {r.name: r.type for r in T.table(spark, sf_mid, "entity_names").collect()}
    out = {}
    for a in T.articles(spark, sf_mid).where("language = 'en'").collect():
        found = brute.mentions(a.title, names)
        tokens = [t[0].lower() for t in brute.tokens(a.title)]
        covered = {i for *_, first, last in found for i in range(first, last + 1)}
        words = {t for i, t in enumerate(tokens) if i not in covered and any(c.isalpha() for c in t)}
        if found:
            out[a.article_id] = ({m[:2] for m in found}, tokens, words, str(a.date_crawled))
    return list(out.values())


def test_keywords(spark, sf_mid, headlines):
    n, of_entity, of_word, both = len(headlines), Counter(), Counter(), Counter()
    for entities, _, words, _ in headlines:
        of_entity.update(entities)
        of_word.update(words)
        both.update((e, w) for e in entities for w in words)
    found = defaultdict(list)
    for (e, w), o in both.items():
        if o >= 3 and o * n > of_entity[e] * of_word[w]:
            keyness = 0
            for rows, has in ((of_entity[e], True), (n - of_entity[e], False)):
                for columns, with_word in ((of_word[w], True), (n - of_word[w], False)):
                    cell = {(1, 1): o, (1, 0): of_entity[e] - o, (0, 1): of_word[w] - o, (0, 0): n - of_entity[e] - of_word[w] + o}[has, with_word]
                    keyness += 2 * cell * math.log(cell * n / rows / columns) if cell else 0
            found[e].append((-round(keyness, 9), w, o))
    want = {(*e, i + 1): (w, o, -k) for e, rows in found.items() for i, (k, w, o) in enumerate(sorted(rows)[:10])}
    got = {(r.name, r.type, r.rank): (r.word, r.headlines, r.keyness) for r in reports.entity_keywords(spark, sf_mid).collect()}
    assert len(want) > 100 and got.keys() == want.keys()
    for key, (word, seen, keyness) in want.items():
        assert got[key][:2] == (word, seen) and got[key][2] == pytest.approx(keyness, abs=1e-6)


def test_tone_drivers_add_up_to_the_change(spark, sf_mid, headlines):
    weights = {r.word: r.weight for r in T.table(spark, sf_mid, "tone_words").collect()}
    sums, uses = defaultdict(lambda: ([], [])), defaultdict(lambda: [0, 0])
    for entities, tokens, _, day in headlines:
        late = day > "2026-03-15"
        for e in entities:
            sums[e][late].append(sum(weights.get(t, 0) for t in tokens))
            for t in tokens:
                if t in weights:
                    uses[(*e, t)][late] += 1
    changes = {e: sum(b) / len(b) - sum(a) / len(a) for e, (a, b) in sums.items() if a and b}
    got = reports.entity_tone_drivers(spark, sf_mid).collect()
    assert {(r.name, r.type, r.word): [r.uses_before, r.uses_after] for r in got} == {k: v for k, v in uses.items() if k[:2] in changes}
    total = Counter()
    for r in got:
        total[r.name, r.type] += r.contribution
    assert len(got) > 100 and all(total[e] == pytest.approx(change, abs=1e-9) for e, change in changes.items())


def test_no_articles(spark, sf_small, scratch):
    for name in ("entity_names", "tone_words", "articles"):
        T.table(spark, sf_small, name).where(str(name != "articles")).write.parquet(f"{scratch}/{name}.parquet")
    assert reports.entity_keywords(spark, scratch).count() == 0
    assert reports.entity_tone_drivers(spark, scratch).count() == 0
