"""Corpus jobs over texts, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from newslens.llm import packing, shards
from newslens.llm.byte_tokens import encode, encoding, round_trip, stretches
from newslens.llm.jobs import BYTE_RANKS, GOOD, WORD_VOCABULARY, document_language, document_quality, read
from newslens.llm.language import UNKNOWN, fit_languages, language_of
from newslens.llm.main_text import main_text
from newslens.llm.near_duplicates import _links, band_hashes, components, one_per_class, signatures, text_classes
from newslens.llm.quality import fit_quality, quality_score
from newslens.llm.repeats import cut_repeats, without_repeats
from newslens.llm.word_tokens import WordTokenizer

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def odd(spark, odd_texts):
    """The odd documents, with columns whose names the jobs might use."""
    rows = [(*r, "x", 0, None) for r in odd_texts]
    return spark.createDataFrame(rows, SCHEMA + ", digest string, tag int, score double")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA + ", lang string")


def brute_classes(texts):
    """Least id of each class of texts linked by shared five-word shingles."""
    sets = []
    for _, t in texts:
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
        k = min(5, len(w))
        sets.append(Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) if k else Counter())
    label = list(range(len(texts)))
    for i, (_, a) in enumerate(texts):
        for j in range(i):
            b = texts[j][1]
            shared, every = sum((sets[i] & sets[j]).values()), sum((sets[i] | sets[j]).values())
            if a is not None and b is not None and (a == b or (every and shared >= 0.8 * every)):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (i, _), x in zip(texts, label):
        least[x] = min((v for v in (least.get(x), i) if v is not None), default=None)
    return Counter((i, least[x]) for (i, _), x in zip(texts, label))


def test_near_duplicate_classes(spark, odd, odd_texts, sf_small):
    assert Counter(map(tuple, text_classes(odd).select("doc_id", "class_id").collect())) == brute_classes(odd_texts)
    docs = [tuple(r) for r in read(spark, sf_small, "documents").select("doc_id", "text").collect()]
    found = text_classes(spark.createDataFrame(docs, SCHEMA)).select("doc_id", "class_id").collect()
    assert Counter(map(tuple, found)) == brute_classes(docs)


@pytest.mark.parametrize("n", [4, 7, 600])
def test_texts_that_link_through_each_other_are_one_class(spark, n):
    """Each text is similar to the next one only, so no leader matches all."""
    texts = [(b"%04d" % i, list(range(10 * i, 10 * i + 100))) for i in range(n)]
    elements = spark.createDataFrame(texts, "digest binary, elements array<int>")
    members = elements.selectExpr("1L bucket", "digest", f"{n}L size")
    roots = components(_links(members, elements, 0.8)).collect()
    assert len(roots) == n and {bytes(r["root"]) for r in roots} == {b"0000"}


def test_lone_pairs_share_a_band():
    sets = np.random.default_rng(3).integers(0, 1 << 63, (4000, 100)).astype(np.uint64)
    a, b = (band_hashes(signatures(list(s))) for s in (sets[:, :90], sets[:, 10:]))
    assert (a == b).any(axis=1).all()


def test_one_document_of_each_class_stays(odd, nothing):
    kept = one_per_class(odd)
    assert kept.columns == odd.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 4, 5, 7, 8, 9, 10, 11]
    assert one_per_class(nothing).count() == 0


def brute_cut(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0])))
    return out


def test_repeats_are_cut_like_brute_force(spark, odd_texts, nothing):
    passage = "".join(chr(97 + i * i % 23) for i in range(330))
    texts = [t for _, t in odd_texts if len(t or "") < 50_000]
    texts += [f"A {passage} B", f"{passage[:260]} é {passage[70:]}", "z" * 450, passage[:200], passage[100:299]]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = [tuple(r["cut"]) for r in cut_repeats(docs).orderBy("doc_id").collect()]
    assert [(bytes(k), *n) for k, *n in found] == brute_cut(texts)
    assert without_repeats(nothing).count() == 0


def test_word_tokens_equal_the_library(odd_texts, tokenizers_dir):
    own = WordTokenizer(os.path.join(tokenizers_dir, WORD_VOCABULARY))
    for text in [t or "" for _, t in odd_texts] + ["IT'S 12.5% don't.", "<|endoftext|>a", "ΟΔΟΣ İ é a\x1cb", "½ Ⅷ _x_", "a\x01b \x00\x7f", "!'s 'S ٣4५ ²"]:
        assert own.encode(text) == own._library(text)


def test_packing_holds_every_token_once(odd, nothing, tokenizers_dir):
    vocabulary = os.path.join(tokenizers_dir, WORD_VOCABULARY)
    rows = packing.packed_documents(odd, vocabulary).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        ends = [0]
        for offset, n in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + n)
        assert ends[-1] <= packing.CAPACITY
    own = WordTokenizer(vocabulary)
    assert sum(r["length"] for r in rows) == sum(len(own.encode(r["text"] or "")) // 4 + 1 for r in odd.collect())
    assert packing.packed_documents(nothing, vocabulary).count() == 0


def test_pieces_equal_those_of_the_library(spark, odd, tokenizers_dir):
    """Start, length and ids of every piece, control characters included."""
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, WORD_VOCABULARY))
    library.encode_special_tokens = True
    texts = {i: t for i, t in enumerate([*(r["text"] for r in odd.collect()), "a\x01b", "tab\x1cbed"])}
    want = set()
    for i, text in texts.items():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            want.add((i, piece, at, len(part), zlib.crc32(part.tobytes())))
    docs = spark.createDataFrame(list(texts.items()), SCHEMA)
    rows = packing.packed_documents(docs, os.path.join(tokenizers_dir, WORD_VOCABULARY)).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == want


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).lognormal(6, 1, 3000).clip(1, 4096).astype(np.int64)
    sequences = packing.place(lengths, 4096)[0].max() + 1
    assert sequences <= -(-lengths.sum() // 4096) + 2


def test_byte_tokens_round_trip(odd, tokenizers_dir):
    ranks = os.path.join(tokenizers_dir, BYTE_RANKS)
    for r in round_trip(odd, ranks).collect():
        assert bytes(r["bytes"]).decode() == (r["text"] or "")
    text = "Well,  then \n\n it's 1234 " * 50 + "x" * 400 + "   end  "
    assert "".join(stretches(text, 100)) == text and len(list(stretches(text, 100))) > 5
    whole = encoding(ranks).encode_ordinary(text)
    assert [i for part in stretches(text, 100) for i in encoding(ranks).encode_ordinary(part)] == whole
    assert encode(text, encoding(ranks)).tolist() == whole


def test_least_capacity_is_the_least():
    random = np.random.default_rng(2)
    for _ in range(30):
        sizes = random.integers(1, 40, random.integers(1, 12))
        n = int(random.integers(1, 5))
        best = {0: {0: 0}}  # shards used: items placed: largest shard
        for k in range(1, n + 1):
            best[k] = {}
            for start, most in best[k - 1].items():
                for end in range(start, len(sizes) + 1):
                    v = max(most, int(sizes[start:end].sum()))
                    best[k][end] = min(v, best[k].get(end, v))
        capacity = shards.least_capacity(sizes, n)
        assert capacity == best[n][len(sizes)]
        ends = [0, *shards.even_ends(sizes, capacity, n)]
        assert ends[-1] == len(sizes) and len(ends) <= n + 1
        assert max(sizes[a:z].sum() for a, z in zip(ends, ends[1:])) <= capacity


def test_shards(spark, odd, nothing, sf_mid):
    assert shards.sharded(odd).count() == odd.count() and shards.sharded(nothing).count() == 0
    rows = shards.sharded(read(spark, sf_mid, "documents"), shards=10).collect()
    size, slots, texts = Counter(), {}, {}
    for r in rows:
        size[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        texts.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
    assert len(size) == 10 and max(size.values()) < 1.2 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())


def test_held_out_quality(spark, sf_mid, odd, nothing):
    labels = read(spark, sf_mid, "labels")
    rows = document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.93
    model = fit_quality(nothing, labels)
    assert {r[0] for r in odd.select(quality_score("text", model)).collect()} == {0.5}
    assert 0 < GOOD < 1


def test_held_out_language(spark, sf_mid, odd, nothing):
    truth = {r["doc_id"]: r["lang"] for r in read(spark, sf_mid, "documents").collect()}
    rows = document_language(spark, sf_mid).where("held_out").collect()
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in rows]) > 0.95
    empty = fit_languages(nothing)
    assert {r[0]["lang"] for r in odd.select(language_of("text", empty)).collect()} == {UNKNOWN}


def test_main_text():
    page = """<html><head><title>t</title><style>p{}</style></head><body><header><p>The site's name</p></header>
    <nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-banner">This site uses cookies for many things.</div>
    <article><h1>A &amp; B</h1><p><b>First   words<br>and more.<p>Short.</p><div class="ad">Buy this thing now.</div>
    <form><p>Write to us here</p></form></article><section id="comments"><p>A reader wrote a long comment about it.</p></section>
    <aside>Other news</aside><footer>&copy; 2026</footer><script>document.write("<p>no</p>")</script></body></html>"""
    assert main_text(page) == "A & B\nFirst words and more.\nShort."
    assert main_text(None) == main_text("") == main_text("<p>") == ""


LONG = "The council met on Monday to hear what the new bridge will cost and when the work on it can begin this year."
LINKS = '<ul><li><a href="/1">Other news of the day</a></li><li><a href="/2">More news</a></li></ul>'


@pytest.mark.parametrize("page", [
    "<body><form id='aspnetForm'>{}</form></body>",
    "<body><div class='layout has-sidebar'><article>{}</article><div class='sidebar'>Read this too</div></div></body>",
    "<body><main><h1></h1><div class='has-sidebar'>{}</div></main><section id='comments'><p>" + LONG * 9 + "</p></section></body>",
    "<html><head><title>t</title><meta charset='utf-8'><body>{}",
    "<html><head><title>t</title><div>{}</div>",
])
def test_main_text_in_a_wrapper_or_after_an_open_head(page):
    assert main_text(page.format(f"<p>{LONG}</p><p>{LONG}</p>")) == f"{LONG}\n{LONG}"


def test_main_text_beside_links_without_article_markup():
    page = f"<body><div>{LINKS}</div><div><p>{LONG}</p><p>{LONG}</p></div><div>{LINKS}</div><div><p>{LONG}</p></div>{LINKS}</body>"
    assert main_text(page) == "\n".join([LONG] * 3)


PARAGRAPH = "This is a paragraph of the article with quite a few words in it, so that nobody takes it for a menu."


@pytest.mark.parametrize("page, kept", [
    ("<article><header class='entry-header'><h1>The headline</h1></header><p>{p}</p></article>", ["The headline", PARAGRAPH]),
    ("<article><div class='article-header'><h1>The headline</h1></div><p>{p}</p></article>", ["The headline", PARAGRAPH]),
    ("<article><h2 id='social-impact'>Impact</h2><p>{p}</p><h2 id='footer-design'>Design</h2><p>{p}</p></article>",
     ["Impact", PARAGRAPH, "Design", PARAGRAPH]),
    ("<main>" + "<div class='search results'><article><p>{p}</p></article></div>" * 2 + "</main>", [PARAGRAPH] * 2),
    ("<article><p title=it's>{p}</p><p>{p} <a title='it's here' href=x>More</a></p><p>{p}</p></article>",
     [PARAGRAPH, PARAGRAPH + " More", PARAGRAPH]),
    ("<article><p>{p}</p><div class='share'>Share this story</div></article><div class='site-footer'>Imprint of the site</div>", [PARAGRAPH]),
])
def test_articles_keep_their_parts(page, kept):
    """Pages made up for the test, with the markup of common themes."""
    assert main_text(page.format(p=PARAGRAPH) if "{p}" in page else page).split("\n") == kept


def test_broken_pages_take_time_in_proportion():
    page = "<div class='sidebar x'>" * 50_000 + f"<article><p>{PARAGRAPH}</p>" + "</span>" * 50_000
    began = time.process_time()
    assert PARAGRAPH in main_text(page)
    assert time.process_time() - began < 2
