"""Gazetteer matching, IOB chunking and the entity list."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from newslens.operators.annotate import annotate
from newslens.operators.entities import chunk_tags, extract_entities, filter_with_entities
from newslens.operators.models import Gazetteer
from newslens.sources import tables as T

# A made-up gazetteer.
NAMES = [
    ("Acme Motors", "ORG"), ("Acme", "ORG"), ("Borealis Bank", "ORG"), ("Nuvé Labs", "ORG"),
    ("Cobalt", "ORG"), ("Jordan Vale", "PER"), ("Port Ellis", "LOC"), ("Nordic", "MISC"),
]

CASES = [
    ("Acme Motors posts record profit", [["Acme Motors", "ORG"]]),
    ("Acme faces lawsuit in Port Ellis", [["Acme", "ORG"], ["Port Ellis", "LOC"]]),
    ("Cobalt shares surge after Nordic deal with Cobalt", [["Cobalt", "ORG"], ["Nordic", "MISC"], ["Cobalt", "ORG"]]),
    ("Nuvé Labs sees profit despite lawsuit", [["Nuvé Labs", "ORG"]]),
    ("Acme Cobalt", [["Acme", "ORG"], ["Cobalt", "ORG"]]),
    ("Borealis  Bank, heavy LOSS", [["Borealis  Bank", "ORG"]]),
    ("Acmeville acme shares plunge", []),
    ("Acme's results beat", []),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def gazetteer(spark):
    return Gazetteer(spark.createDataFrame(NAMES, "name string, type string"))


@pytest.mark.parametrize("inline", [True, False])
def test_edge_cases(spark, gazetteer, inline):
    g = gazetteer if inline else Gazetteer(gazetteer.names, max_inline_entries=0)
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "article_id long, text string")
    out = {r["article_id"]: r["entities"] for r in extract_entities(df, g).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert out[i] == expected, CASES[i][0]


def test_window_of_512_tokens(spark, gazetteer):
    title = " ".join(["w"] * 511) + " Acme Motors Cobalt"
    df = spark.createDataFrame([(1, title)], "article_id long, text string")
    ent = extract_entities(df, gazetteer).first()["entities"]
    # "Acme" starts at token 511; "Motors" (512) is outside, so only "Acme" fits.
    assert ent == [["Acme", "ORG"]]
    full = extract_entities(df, gazetteer, max_tokens=None).first()["entities"]
    assert full == [["Acme Motors", "ORG"], ["Cobalt", "ORG"]]


def test_filter_keeps_only_rows_with_entities(spark, gazetteer):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "article_id long, text string")
    kept = filter_with_entities(extract_entities(df, gazetteer)).count()
    assert kept == sum(1 for _, e in CASES if e)


def test_duplicates_keep_multiplicity(spark, gazetteer):
    df = spark.createDataFrame([(1, "Acme rises"), (1, "Acme rises"), (2, "none")], "article_id long, text string")
    assert extract_entities(df, gazetteer, filter_non_entities=True).count() == 2


def test_matches_brute_force_on_table(spark, sf_small):
    arts = T.articles(spark, sf_small).select("article_id", "title").dropDuplicates(["article_id"])
    g = T.gazetteer(spark, sf_small)
    names = {r["name"]: r["type"] for r in g.names.collect()}
    got = {r["article_id"]: r["entities"] for r in extract_entities(arts, g, text="title", distinct=True).collect()}
    for r in arts.collect():
        exp = [[m[0], m[1]] for m in brute.mentions(r["title"], names)]
        assert got[r["article_id"]] == exp, r["title"]


def test_inline_and_join_routes_agree(spark, sf_small):
    arts = T.articles(spark, sf_small).select("article_id", "title").dropDuplicates(["article_id"])
    names = T.table(spark, sf_small, "entity_names")
    a = annotate(arts, gazetteer=Gazetteer(names), distinct=True).select("article_id", "_spans")
    b = annotate(arts, gazetteer=Gazetteer(names, max_inline_entries=0), distinct=True).select("article_id", "_spans")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "tags,expected",
    [
        (["O", "I-ORG", "I-ORG"], [(1, 2, "ORG")]),
        (["B-ORG", "I-PER"], [(0, 0, "ORG"), (1, 1, "PER")]),
        (["B-LOC", "I-LOC", "O", "I-LOC", "B-LOC", "I-LOC"], [(0, 1, "LOC"), (3, 3, "LOC"), (4, 5, "LOC")]),
        (["B-ORG", "B-ORG"], [(0, 0, "ORG"), (1, 1, "ORG")]),
        ([], []),
    ],
)
def test_chunking(spark, tags, expected):
    df = spark.createDataFrame([(tags,)], "tags array<string>").select(chunk_tags(F.col("tags")).alias("s"))
    got = [(s["first"], s["last"], s["type"]) for s in df.first()["s"]]
    assert got == expected
