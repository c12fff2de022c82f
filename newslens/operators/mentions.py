"""One row per entity mention, the long form that entity reports aggregate.

Crawl records sharing an ``article_id`` are identical copies, so reports count
each article once: the articles are de-duplicated on ``article_id`` (one
shuffle, with partial aggregation ahead of it), annotated in-row, and their
mention spans exploded. Reports then aggregate mentions with partial
aggregation, so a hot site or entity never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions, is_blank
from newslens.operators.annotate import DEFAULT_MAX_TOKENS, annotate
from newslens.operators.entities import mentions
from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.prepare import dedupe_by_key
from newslens.operators.sentiment import tone_columns


def annotated_articles(
    articles: DataFrame,
    gazetteer: Gazetteer | None,
    lexicon: Lexicon | None = None,
    *,
    columns: tuple[str, ...] = (),
    max_tokens: int | None = DEFAULT_MAX_TOKENS,
    dedupe: bool = True,
    tone_hits: bool = False,
    keep_tokens: bool = False,
) -> DataFrame:
    """One row per article (``article_id``, ``title``, ``columns``) with
    ``mentions`` (``array<struct<name, type, first, last>>``), ``n_tokens``,
    ``blank`` and, with a lexicon, ``label`` and ``score``."""
    cols = ["article_id", "title", *[c for c in columns if c not in ("article_id", "title")]]
    a = articles.select(*cols)
    if dedupe:
        a = dedupe_by_key(a)
    a = annotate(a, text="title", gazetteer=gazetteer, lexicon=lexicon, max_tokens=max_tokens, distinct=True,
                 tone_hits=tone_hits)
    out = a.withColumn("mentions", mentions("title")).withColumn("n_tokens", F.size("_words")).withColumn(
        "blank", is_blank(F.col("title"))
    )
    if lexicon is not None:
        t = tone_columns("_s")
        out = out.withColumn("label", t["label"]).withColumn("score", t["score"])
    if tone_hits:
        out = out.withColumn("_toned", F.col("_hits") > 0).drop("_hits")
    out = out.drop("_spans", "_s")
    return out if keep_tokens else out.drop("_words")


def mention_rows(annotated: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Explode annotated articles to ``article_id, mention_index, name, type``
    plus ``columns`` (and ``label``/``score`` when present)."""
    extra = [c for c in ("label", "score") if c in annotated.columns and c not in columns]
    return explode_positions(annotated, "mentions", "article_id", *columns, *extra,
                             pos="mention_index", value="m").select(
        "article_id",
        F.col("mention_index").cast("int").alias("mention_index"),
        F.col("m.name").alias("name"),
        F.col("m.type").alias("type"),
        *columns,
        *extra,
    )


def article_mentions(
    articles: DataFrame,
    gazetteer: Gazetteer,
    lexicon: Lexicon | None = None,
    *,
    columns: tuple[str, ...] = (),
    max_tokens: int | None = DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Mentions of distinct articles, one row each (see :func:`mention_rows`)."""
    ann = annotated_articles(articles, gazetteer, lexicon, columns=columns, max_tokens=max_tokens)
    return mention_rows(ann, columns)
