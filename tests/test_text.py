"""Tokenizer, offsets and key normalisation."""

from __future__ import annotations

import brute
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.functions.text import domain_key, headline_key, is_blank, page_key, token_spans, token_texts

# Made-up headlines covering the tokenizer's edge cases.
TITLES = [
    "Acme's R&D unit posts 3.5% gain",
    "Borealis  Bank,\theavy LOSS",
    "Nuvé Labs rises \U0001F680 today",
    "x''y a--b e-mail co-op's",
    "  padded title  ",
    "",
    None,
    "Cobalt | MARKETS - Example Site",
    "Ünïcödé Wörds and 12,345 items",
]


def _rows(spark, titles):
    return spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id long, title string")


def test_tokens_and_offsets_match_token_rules(spark):
    df = _rows(spark, TITLES).select("id", "title", token_spans("title").alias("t"))
    for r in df.collect():
        expected = brute.tokens(r["title"])
        got = [(x["token"], x["begin"], x["end"]) for x in r["t"]]
        assert got == expected, r["title"]
        for tok, b, e in got:
            assert r["title"][b:e] == tok


def test_null_and_empty_titles_have_no_tokens(spark):
    df = _rows(spark, [None, "", " \t "]).select(F.size(token_texts("title")).alias("n"))
    assert [r["n"] for r in df.collect()] == [0, 0, 0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZé9 \t'&.-, |")), max_size=25), min_size=1, max_size=8))
def test_tokenizer_property(spark, titles):
    df = _rows(spark, titles).select("title", token_spans("title").alias("t"))
    for r in df.collect():
        assert [(x["token"], x["begin"], x["end"]) for x in r["t"]] == brute.tokens(r["title"])


def test_keys(spark):
    rows = [
        ("WWW.Example.COM", "https://WWW.Example.COM/a/b?utm=1#comments", "  Big  News\tToday "),
        (None, "http://www.site.test/x#frag", "   "),
        ("www.www.host.test", "https://host.test/p?q", None),
    ]
    df = spark.createDataFrame(rows, "d string, u string, t string").select(
        domain_key("d").alias("dk"), page_key("u").alias("pk"), headline_key("t").alias("hk"), is_blank("t").alias("b")
    )
    out = df.collect()
    assert [r["dk"] for r in out] == ["example.com", None, "www.host.test"]
    assert [r["pk"] for r in out] == ["https://example.com/a/b", "http://site.test/x", "https://host.test/p"]
    assert [r["hk"] for r in out] == ["big news today", "", None]
    assert [r["b"] for r in out] == [False, True, True]
