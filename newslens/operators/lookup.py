"""Dictionary lookups over headline tokens as Spark joins.

Both default models are dictionaries: the gazetteer maps word sequences to an
entity type and the lexicon maps a lower-cased word to a tone weight. Instead
of shipping the dictionaries into a UDF, each headline is exploded into its
candidate keys (word n-grams up to the longest name, and lower-cased words),
joined to the dictionaries, and the hits are regrouped per article.

The regroup is keyed on the same column the input is hash-partitioned on
(``article_id`` after a dedupe or rebalance), so Spark plans no extra shuffle
for it, and the join back to the articles is co-partitioned. A dictionary is
broadcast only after its row count is checked against a bound; beyond the bound
the same join runs as a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dictionaries up to this many rows are broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

SPAN_STRUCT = "struct<first:int,last:int,type:string>"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows.

    The count is an explicit, cheap job over a dimension table; a table that
    outgrows the bound is joined by shuffle instead of being broadcast.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass(frozen=True)
class DictionaryRefs:
    """Resolved dictionaries for one lookup pass."""

    names: DataFrame | None  # name, type
    max_words: int
    words: DataFrame | None  # word, weight


def _candidates(words: Column, limit: Column, max_words: int, lower: bool) -> Column:
    """Candidate keys of one headline as ``array<struct<start, len, gram, lw>>``.

    Every token gives a length-1 candidate (``lw`` is its lower-cased form for
    the lexicon); longer word n-grams, up to ``max_words``, are generated only
    where they end within the first ``limit`` tokens, the gazetteer window."""
    size = F.size(words)
    singles = F.transform(
        words,
        lambda w, p: F.struct(
            p.alias("start"),
            F.lit(1).alias("len"),
            w.alias("gram"),
            (F.lower(w) if lower else F.lit(None).cast("string")).alias("lw"),
        ),
    )
    if max_words <= 1:
        return singles

    def at_length(k):
        starts = F.filter(
            F.sequence(F.lit(0), F.greatest(limit - 1, F.lit(0))), lambda p: p + k <= limit
        )
        return F.transform(
            starts,
            lambda p: F.struct(
                p.alias("start"),
                k.alias("len"),
                F.array_join(F.slice(words, p + 1, k), " ").alias("gram"),
                F.lit(None).cast("string").alias("lw"),
            ),
        )

    longer = F.flatten(F.transform(F.sequence(F.lit(2), F.lit(max_words)), at_length))
    return F.when(size > 0, F.concat(singles, longer)).otherwise(singles)


def dictionary_hits(
    base: DataFrame,
    key: str,
    words_col: str,
    refs: DictionaryRefs,
    max_tokens: int | None,
) -> DataFrame:
    """Per ``key``: ``_spans`` (leftmost-longest gazetteer matches within the
    first ``max_tokens`` tokens, as ``array<struct<first,last,type>>``) and
    ``_s`` (sum of lexicon weights over all lower-cased tokens).

    ``base`` must hold one row per key. Keys without any hit are absent; callers
    left-join and default to ``[]`` and ``0``. The candidates form one exploded
    stream that meets each dictionary in a join that keeps the stream's
    partitioning, so the final ``groupBy(key)`` reuses it.
    """
    words = F.col(words_col)
    size = F.size(words)
    limit = size if max_tokens is None else F.least(size, F.lit(max_tokens))
    use_names = refs.names is not None
    use_words = refs.words is not None
    cand = base.select(
        F.col(key),
        limit.alias("_limit"),
        F.inline(_candidates(words, limit, refs.max_words if use_names else 1, use_words)),
    )
    hit = F.lit(False)
    m = F.lit(None).cast("struct<start:int,neg_len:int,type:string>")
    w = F.lit(None).cast("int")
    if use_names:
        names = refs.names
        cand = cand.join(
            names,
            (cand["gram"] == names["name"]) & (cand["start"] + cand["len"] <= cand["_limit"]),
            "left",
        )
        hit = hit | F.col("type").isNotNull()
        m = F.when(
            F.col("type").isNotNull(),
            F.struct(F.col("start"), (-F.col("len")).alias("neg_len"), F.col("type")),
        )
    if use_words:
        lex = refs.words
        cand = cand.join(lex, cand["lw"] == lex["word"], "left")
        hit = hit | F.col("weight").isNotNull()
        w = F.col("weight").cast("int")
    grouped = (
        cand.where(hit)
        .select(F.col(key), m.alias("m"), w.alias("w"))
        .groupBy(key)
        .agg(F.collect_list("m").alias("_cands"), F.sum("w").alias("_s"), F.count("w").alias("_n"))
    )
    return grouped.select(
        F.col(key), leftmost_longest(F.col("_cands")).alias("_spans"), F.col("_s"), F.col("_n")
    )


def leftmost_longest(cands: Column) -> Column:
    """Greedy resolution of candidate matches ``struct<start, neg_len, type>``:
    walk them by start (longest first at equal start) and keep a match only when
    it starts after the end of the last kept one."""
    ordered = F.array_sort(cands)
    init = F.struct(
        F.array().cast(f"array<{SPAN_STRUCT}>").alias("spans"), F.lit(0).alias("nxt")
    )

    def step(acc, c):
        end = c["start"] - c["neg_len"]
        taken = F.struct(
            F.array_append(
                acc["spans"],
                F.struct(
                    c["start"].alias("first"), (end - 1).alias("last"), c["type"].alias("type")
                ),
            ).alias("spans"),
            end.alias("nxt"),
        )
        return F.when(c["start"] >= acc["nxt"], taken).otherwise(acc)

    return F.aggregate(ordered, init, step, lambda acc: acc["spans"])
