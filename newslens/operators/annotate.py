"""One pass that tokenizes headlines and applies the default models.

``annotate`` adds three columns to an article DataFrame:

* ``_words``: ``array<string>``, the tokens;
* ``_spans``: ``array<struct<first, last, type, begin, end>>``, gazetteer
  mentions as token index ranges (leftmost-longest within the first
  ``max_tokens`` tokens) with their code-point offsets in the text;
* ``_s``: the lexicon tone sum over all lower-cased tokens.

With dictionaries of bounded size (the usual case) everything is computed
in-row, bound once per row so that no part is evaluated twice, and the pass
adds no exchange to the plan. A dictionary beyond the inline bound is matched
by joins on the distinct keys, joined back by ``key``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.dictionary import hit_count, mention_spans, weight_sum
from newslens.functions.text import gap_token_matches, let, token_texts, with_offsets
from newslens.operators.lookup import DictionaryRefs, dictionary_hits
from newslens.operators.models import Gazetteer, InlineNames, InlineWords, Lexicon

DEFAULT_MAX_TOKENS = 512
SPANS_TYPE = "array<struct<first:int,last:int,type:string,begin:int,end:int>>"
_BARE_SPANS = "array<struct<first:int,last:int,type:string>>"


def annotate(
    df: DataFrame,
    *,
    key: str = "article_id",
    text: str = "title",
    gazetteer: Gazetteer | None = None,
    lexicon: Lexicon | None = None,
    max_tokens: int | None = DEFAULT_MAX_TOKENS,
    distinct: bool = False,
    tone_hits: bool = False,
    fold: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``_words``, ``_spans`` and ``_s`` (see module docstring); with
    ``tone_hits`` also ``_hits``, the number of tokens found in the lexicon.

    ``key`` identifies identical records (crawl copies share ``article_id``);
    it is used only on the join route, where each distinct key is looked up
    once. ``distinct=True`` promises one row per key there.

    ``fold`` is applied to every token before names are looked up, so names
    must be folded too; spans and offsets are still those of the text itself.
    """
    if fold is not None and lexicon is not None:
        raise ValueError("tokens are folded for names only")
    g = gazetteer.plan() if gazetteer is not None else None
    lx = lexicon.plan() if lexicon is not None else None
    join_names = g is not None and not isinstance(g, InlineNames)
    join_words = lx is not None and not isinstance(lx, InlineWords)

    def per_row(b):
        w, m = b["w"], b["m"]
        fields = [w.alias("words"), m.alias("matches")]
        if isinstance(g, InlineNames):
            looked_up = w if fold is None else F.transform(w, fold)
            spans = with_offsets(mention_spans(looked_up, g.by_type, max_tokens), w, m)
        else:
            spans = F.array().cast(SPANS_TYPE)
        fields.append(spans.alias("spans"))
        if isinstance(lx, InlineWords):
            fields.append(weight_sum(w, lx.by_weight).alias("s"))
            fields.append((hit_count(w, lx.by_weight) if tone_hits else F.lit(0)).alias("hits"))
        else:
            fields.append(F.lit(0).cast("long").alias("s"))
            fields.append(F.lit(0).alias("hits"))
        return F.struct(*fields)

    bound = F.struct(token_texts(text).alias("w"), gap_token_matches(text).alias("m"))
    out = df.withColumn("_a", let(bound, per_row))
    out = out.select(
        *[F.col(c) for c in df.columns],
        F.col("_a.words").alias("_words"),
        F.col("_a.matches").alias("_matches"),
        F.col("_a.spans").alias("_spans"),
        F.col("_a.s").alias("_s"),
        *([F.col("_a.hits").alias("_hits")] if tone_hits else []),
    )

    if join_names or join_words:
        refs = DictionaryRefs(
            names=g.side if join_names else None,
            max_words=g.max_words if join_names else 1,
            words=lx.side if join_words else None,
        )
        base = df if distinct else df.select(F.col(key), F.col(text)).dropDuplicates([key])
        words = token_texts(text)
        base = base.select(F.col(key), (words if fold is None else F.transform(words, fold)).alias("_words"))
        hits = dictionary_hits(base, key, "_words", refs, max_tokens)
        keep = [F.col(key)]
        if join_names:
            keep.append(F.col("_spans").alias("_j_spans"))
        if join_words:
            keep.append(F.col("_s").alias("_j_s"))
            keep.append(F.col("_n").alias("_j_n"))
        out = out.join(hits.select(*keep), on=key, how="left")
        if join_names:
            bare = F.coalesce(F.col("_j_spans"), F.array().cast(_BARE_SPANS))
            out = out.withColumn("_spans", with_offsets(bare, F.col("_words"), F.col("_matches"))).drop("_j_spans")
        if join_words:
            out = out.withColumn("_s", F.coalesce(F.col("_j_s"), F.lit(0).cast("long"))).drop("_j_s")
            if tone_hits:
                out = out.withColumn("_hits", F.coalesce(F.col("_j_n"), F.lit(0)).cast("int"))
            out = out.drop("_j_n")
    return out.drop("_matches")
