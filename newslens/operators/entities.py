"""Entity extraction: tagging tokens, merging tag runs into spans, and the
per-headline entity list.

Two routes produce the same span representation,
``array<struct<first:int, last:int, type:string>>`` (token index ranges):

* the gazetteer route, a dictionary lookup done as joins
  (:func:`newslens.operators.annotate.annotate`);
* the embedding route: a vector per token from a token-vector table (a join),
  a linear tag head (arithmetic on the vector), then IOB chunking.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex as _re
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.dictionary import token_tags

from newslens.functions.text import TOKEN_PATTERN, explode_positions, gap_token_matches, let, token_spans, token_texts, with_offsets
from newslens.operators.annotate import DEFAULT_MAX_TOKENS, annotate
from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.supplied import SuppliedEncoder, SuppliedTagger

SPANS_TYPE = "array<struct<first:int,last:int,type:string>>"
_TOKEN_RE = _re.compile(TOKEN_PATTERN)
TAGS = ("O", "B-ORG", "I-ORG", "B-PER", "I-PER", "B-LOC", "I-LOC", "B-MISC", "I-MISC")


def mentions(text, spans: str = "_spans") -> Column:
    """``array<struct<name, type, first, last>>``: each span with its name cut
    from the original text by the span's offsets (inner white space kept)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(
        F.col(spans),
        lambda s: F.struct(
            F.substring(t, s["begin"] + 1, s["end"] - s["begin"]).alias("name"),
            s["type"].alias("type"),
            s["first"].alias("first"),
            s["last"].alias("last"),
        ),
    )


def locate_spans(df: DataFrame, text: str, bare: str = "_spans") -> DataFrame:
    """Give token-range spans (``first, last, type``) their text offsets."""
    bound = F.struct(F.col(bare).alias("s"), token_texts(text).alias("w"), gap_token_matches(text).alias("m"))
    return df.withColumn(bare, let(bound, lambda b: with_offsets(b["s"], b["w"], b["m"])))


def entity_pairs(mention_col: Column) -> Column:
    """``[name, type]`` per mention, order and repeats kept."""
    return F.transform(mention_col, lambda m: F.array(m["name"], m["type"]))


def supplied_spans(df: DataFrame, tagger: SuppliedTagger | HeadedEncoder, text: str) -> DataFrame:
    """Add ``_spans`` with text offsets from the tags of a supplied model."""
    return locate_spans(df.withColumn("_spans", chunk_tags(tagger.tags(token_texts(text)))), text)


def extract_entities(
    df: DataFrame,
    gazetteer: Gazetteer | SuppliedTagger | HeadedEncoder,
    *,
    text: str = "text",
    key: str = "article_id",
    max_tokens: int | None = DEFAULT_MAX_TOKENS,
    filter_non_entities: bool = False,
    distinct: bool = False,
    lexicon=None,
) -> DataFrame:
    """Add ``entities`` (``array<array<string>>`` of ``[name, type]``) to every
    row; a NULL or empty text gives ``[]``. Other columns are kept.

    A supplied tagger, or encoder with a head, can stand in for the gazetteer;
    its own token window applies instead of ``max_tokens``. With a gazetteer
    and a :class:`Lexicon` the same lookup pass also leaves the tone sum ``_s``
    for :func:`newslens.operators.sentiment.score_sentiment`.
    """
    if isinstance(gazetteer, Gazetteer):
        words = lexicon if isinstance(lexicon, Lexicon) else None
        out = annotate(
            df, key=key, text=text, gazetteer=gazetteer, lexicon=words,
            max_tokens=max_tokens, distinct=distinct,
        ).drop("_words")
        out = out if words is not None else out.drop("_s")
    else:
        out = supplied_spans(df, gazetteer, text)
    out = out.withColumn("entities", entity_pairs(mentions(text))).drop("_spans")
    if filter_non_entities:
        out = filter_with_entities(out)
    return out


def filter_with_entities(df: DataFrame, col: str = "entities") -> DataFrame:
    """Keep rows whose entity list is non-empty (NULL lists drop too).

    The filter stands behind a generator. A plain filter would be pushed below
    the projection that finds the entities, and find them twice."""
    once = df.select("*", F.inline_outer(F.array(F.struct(F.col(col).alias("_found")))))
    return once.where(F.size("_found") > 0).withColumn(col, F.col("_found")).drop("_found")


def tags_from_spans(words: str = "_words", spans: str = "_spans") -> Column:
    """IOB tag per token from spans: ``B-`` + type on a span's first token,
    ``I-`` + type on its later tokens, ``O`` elsewhere."""

    def tag(_t, i):
        covering = F.filter(F.col(spans), lambda s: (s["first"] <= i) & (i <= s["last"]))
        named = F.transform(
            covering,
            lambda s: F.concat(F.when(s["first"] == i, F.lit("B-")).otherwise(F.lit("I-")), s["type"]),
        )
        return F.coalesce(F.try_element_at(named, F.lit(1)), F.lit("O"))

    return F.transform(F.col(words), tag)


def chunk_indexed(indexed: Column) -> Column:
    """Merge IOB tags into spans ``array<struct<first, last, type>>``.

    ``indexed`` is ``array<struct<i:int, tag:string>>`` in position order; it
    may skip positions, which count as ``O``. ``B-X`` opens a span of type X;
    ``I-X`` continues an open X span ending at the directly preceding position
    and otherwise opens one; ``O`` (or any tag without a ``B-``/``I-`` prefix)
    closes any span.
    """
    init = F.struct(
        F.array().cast(SPANS_TYPE).alias("spans"),
        F.lit(None).cast("string").alias("open"),
        F.lit(-2).alias("at"),
    )

    def step(acc, x):
        tag, i = x["tag"], x["i"]
        kind = F.substring(tag, 1, 2)
        typ = F.substring(tag, 3, 1 << 20)
        inside = tag.isNotNull() & ((kind == F.lit("B-")) | (kind == F.lit("I-")))
        continues = (
            (kind == F.lit("I-")) & acc["open"].isNotNull() & (acc["open"] == typ) & (acc["at"] == i - 1)
        )
        n = F.size(acc["spans"])
        extended = F.concat(
            F.slice(acc["spans"], 1, n - 1),
            F.array(
                F.struct(
                    F.get(acc["spans"], n - 1)["first"].alias("first"),
                    i.alias("last"),
                    typ.alias("type"),
                )
            ),
        )
        opened = F.array_append(
            acc["spans"], F.struct(i.alias("first"), i.alias("last"), typ.alias("type"))
        )
        closed = F.struct(
            acc["spans"].alias("spans"), F.lit(None).cast("string").alias("open"), i.alias("at")
        )
        return (
            F.when(~inside, closed)
            .when(continues, F.struct(extended.alias("spans"), typ.alias("open"), i.alias("at")))
            .otherwise(F.struct(opened.alias("spans"), typ.alias("open"), i.alias("at")))
        )

    return F.aggregate(indexed, init, step, lambda acc: acc["spans"])


def chunk_tags(tags: Column) -> Column:
    """:func:`chunk_indexed` over a dense tag array (one tag per token)."""
    return chunk_indexed(F.transform(tags, lambda t, i: F.struct(i.alias("i"), t.alias("tag"))))


def head_logits_tag(vector: Column, head: list[tuple[str, int, list[float], float]]) -> Column:
    """Tag with the largest ``weights . vector + bias``; ties go to the smaller
    ``tag_order``. ``head`` rows are ``(tag, tag_order, weights, bias)``."""
    scored = []
    for tag, order, weights, bias in head:
        w = F.array(*[F.lit(float(x)) for x in weights])
        dot = F.aggregate(
            F.zip_with(vector, w, lambda v, x: F.coalesce(v.cast("double"), F.lit(0.0)) * F.coalesce(x, F.lit(0.0))),
            F.lit(float(bias)),
            lambda acc, x: acc + x,
        )
        scored.append(F.struct(dot.alias("logit"), F.lit(-int(order)).alias("neg_order"), F.lit(tag).alias("tag")))
    return F.greatest(*scored)["tag"] if len(scored) > 1 else scored[0]["tag"]


def default_tag(head: list[tuple[str, int, list[float], float]]) -> str:
    """Tag of a token without a vector (all zeros): the largest bias, ties to
    the smaller ``tag_order``."""
    return max(head, key=lambda r: (r[3], -r[1]))[0]


def vocabulary_tags(token_vectors: DataFrame, head) -> DataFrame:
    """``token, tag`` for every token of the vector table.

    The default encoder gives a token the same vector wherever it occurs, so
    the head is applied once per vocabulary entry instead of once per token
    occurrence; token rows then only look their tag up."""
    return token_vectors.select(F.col("token"), head_logits_tag(F.col("vector"), head).alias("tag"))


def collect_head(tag_head: DataFrame) -> list[tuple[str, int, list[float], float]]:
    """Bring a linear tag head to the driver. It is a model with one row per
    tag, not data that grows."""
    rows = tag_head.select("tag", "tag_order", "weights", "bias").orderBy("tag_order").collect()
    return [(r["tag"], int(r["tag_order"]), [float(x) for x in r["weights"]], float(r["bias"])) for r in rows]


def token_rows(df: DataFrame, *, key: str = "article_id", text: str = "title") -> DataFrame:
    """One row per token: ``key, position, token, begin, end``."""
    return explode_positions(df, token_spans(text), F.col(key), pos="position", value="t").select(
        F.col(key),
        F.col("position").cast("int").alias("position"),
        F.col("t.token").alias("token"),
        F.col("t.begin").alias("begin"),
        F.col("t.end").alias("end"),
    )


def embed_token_rows(tokens: DataFrame, token_vectors: DataFrame, *, width: int | None = None,
                     max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Attach ``vector`` to token rows by exact (case-sensitive) token; tokens
    without a vector get zeros. The vector table is broadcast when its size is
    within the bound, else joined by shuffle."""
    vec = token_vectors.select(F.col("token").alias("_vt"), F.col("vector").alias("_vv"))
    if width is None:
        width = int(vec.select(F.max(F.size("_vv"))).first()[0] or 0)
    n = vec.count()
    side = F.broadcast(vec) if n <= max_broadcast_rows else vec
    zeros = F.array_repeat(F.lit(0.0).cast("float"), width)
    out = tokens.join(side, tokens["token"] == side["_vt"], "left")
    return out.withColumn("vector", F.coalesce(F.col("_vv"), zeros)).drop("_vt", "_vv")


def tag_token_rows(tokens: DataFrame, token_vectors: DataFrame, head, *,
                   max_tokens: int | None = DEFAULT_MAX_TOKENS, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Add ``tag`` to token rows: the head's tag for the token's vector (looked
    up from the per-vocabulary tags), the zero-vector tag for unknown tokens,
    and ``O`` from position ``max_tokens`` on."""
    vocab = vocabulary_tags(token_vectors, head).select(F.col("token").alias("_vt"), F.col("tag").alias("_vtag"))
    n = token_vectors.count()
    side = F.broadcast(vocab) if n <= max_broadcast_rows else vocab
    out = tokens.join(side, tokens["token"] == side["_vt"], "left")
    tag = F.coalesce(F.col("_vtag"), F.lit(default_tag(head)))
    if max_tokens is not None:
        tag = F.when(F.col("position") < max_tokens, tag).otherwise(F.lit("O"))
    return out.withColumn("tag", tag).drop("_vt", "_vtag")


def spans_from_token_tags(tagged: DataFrame, *, key: str = "article_id") -> DataFrame:
    """Regroup per-token tags into ``_spans`` per key.

    Only non-``O`` tokens travel, as ``(position, tag)`` pairs sorted by
    position; a skipped position counts as ``O``. The regroup is keyed on
    ``key``; when the token rows are hash-partitioned on it, Spark adds no
    shuffle.
    """
    inside = tagged.where(F.col("tag") != F.lit("O")).groupBy(key).agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("position").cast("int").alias("i"), F.col("tag")))
        ).alias("_it")
    )
    return inside.select(F.col(key), chunk_indexed(F.col("_it")).alias("_spans"))


@dataclass(frozen=True)
class HeadedEncoder:
    """A supplied contextual encoder and the linear head that tags its vectors.
    Tokens from ``max_tokens`` on belong to no entity."""

    encoder: SuppliedEncoder
    tag_head: DataFrame
    max_tokens: int | None = DEFAULT_MAX_TOKENS

    def tags(self, words: Column) -> Column:
        head = collect_head(self.tag_head)
        seen = words if self.max_tokens is None else F.slice(words, 1, self.max_tokens)
        return F.transform(self.encoder.vectors(seen), lambda v: head_logits_tag(v, head))


@dataclass(frozen=True)
class EmbeddingTagger:
    """The embedding route's default model: a token-vector table (tokens
    without a row get zeros) and a linear tag head.

    The encoder is not contextual, so the head's tag is a function of the
    token alone: it is computed once per vocabulary entry, and tagging a
    headline is a dictionary lookup per token, done in-row when the vocabulary
    is within the inline bound and by a join otherwise."""

    token_vectors: DataFrame
    tag_head: DataFrame
    max_inline_entries: int = 200_000

    def plan(self):
        head = collect_head(self.tag_head)
        dflt = default_tag(head)
        n = self.token_vectors.count()
        if n > self.max_inline_entries:
            return None, head, dflt
        by_tag: dict[str, list[str]] = {}
        for r in vocabulary_tags(self.token_vectors, head).collect():
            if r["tag"] != dflt and " " not in r["token"] and _TOKEN_RE.fullmatch(r["token"]):
                by_tag.setdefault(r["tag"], []).append(r["token"])
        return by_tag, head, dflt

    def tags(self, words: Column, max_tokens: int | None = DEFAULT_MAX_TOKENS) -> Column:
        """In-row tags (requires the inline route)."""
        by_tag, _, dflt = self.plan()
        if by_tag is None:
            raise ValueError("vocabulary beyond the inline bound: use tag_token_rows")
        return token_tags(words, by_tag, dflt, max_tokens)
