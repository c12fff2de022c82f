"""Default model backends: a gazetteer tagger and a tone lexicon.

Both are plain tables (``name, type`` and ``word, weight``). Each is resolved
once per pass into one of two routes:

* **inline** (the usual case): the table is small enough (checked by one
  aggregation) to be compiled into a trie-shaped regular expression, and
  matching runs in-row in the executor JVM with no join or shuffle
  (:mod:`newslens.functions.dictionary`);
* **join**: a larger table is matched by exploding candidate keys and joining
  them to the table (:mod:`newslens.operators.lookup`), broadcast while within
  the broadcast bound and shuffled beyond it.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex as _re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.dictionary import usable_words
from newslens.functions.text import TOKEN_PATTERN
from newslens.operators.lookup import DEFAULT_BROADCAST_ROWS

# Dictionaries up to this many entries and characters are compiled inline.
DEFAULT_INLINE_ENTRIES = 200_000
DEFAULT_INLINE_CHARS = 4_000_000

_TOKEN_RE = _re.compile(TOKEN_PATTERN)


@dataclass(frozen=True)
class InlineNames:
    by_type: dict[str, list[str]]


@dataclass(frozen=True)
class JoinNames:
    side: DataFrame
    max_words: int


@dataclass(frozen=True)
class InlineWords:
    by_weight: dict[int, list[str]]


@dataclass(frozen=True)
class JoinWords:
    side: DataFrame


@dataclass(frozen=True)
class Gazetteer:
    """Case-sensitive, whole-token, leftmost-longest entity dictionary.

    ``names`` has columns ``name`` (words separated by single spaces) and
    ``type`` (for example ``ORG``, ``PER``, ``LOC``, ``MISC``).
    """

    names: DataFrame
    max_inline_entries: int = DEFAULT_INLINE_ENTRIES
    max_inline_chars: int = DEFAULT_INLINE_CHARS
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def plan(self) -> InlineNames | JoinNames:
        names = self.names.select(F.col("name"), F.col("type")).where(
            F.col("name").isNotNull() & F.col("type").isNotNull()
        )
        row = names.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.length("name")), F.lit(0)).alias("chars"),
            F.max(F.size(F.split(F.col("name"), " "))).alias("k"),
        ).first()
        n, chars, k = int(row["n"]), int(row["chars"]), int(row["k"] or 1)
        if n <= self.max_inline_entries and chars <= self.max_inline_chars:
            by_type: dict[str, list[str]] = {}
            for r in names.collect():
                if usable_words(r["name"], _TOKEN_RE):
                    by_type.setdefault(r["type"], []).append(r["name"])
            return InlineNames(by_type)
        side = F.broadcast(names) if n <= self.max_broadcast_rows else names
        return JoinNames(side, k)


@dataclass(frozen=True)
class Lexicon:
    """Tone lexicon: lower-case ``word`` and integer ``weight``.

    A headline's tone sum ``s`` is the sum of weights over its lower-cased
    tokens, counting each occurrence; the class probabilities are
    ``softmax(s, 0.5, -s)`` over (positive, neutral, negative).
    """

    words: DataFrame
    max_inline_entries: int = DEFAULT_INLINE_ENTRIES
    max_inline_chars: int = DEFAULT_INLINE_CHARS
    max_inline_weights: int = 64
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    def plan(self) -> InlineWords | JoinWords:
        words = self.words.select(F.col("word"), F.col("weight")).where(
            F.col("word").isNotNull() & F.col("weight").isNotNull()
        )
        row = words.agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum(F.length("word")), F.lit(0)).alias("chars"),
            F.count_distinct("weight").alias("w"),
        ).first()
        n, chars, w = int(row["n"]), int(row["chars"]), int(row["w"])
        if n <= self.max_inline_entries and chars <= self.max_inline_chars and w <= self.max_inline_weights:
            by_weight: dict[int, list[str]] = {}
            for r in words.collect():
                if " " not in r["word"] and _TOKEN_RE.fullmatch(r["word"]):
                    by_weight.setdefault(int(r["weight"]), []).append(r["word"])
            return InlineWords(by_weight)
        side = F.broadcast(words) if n <= self.max_broadcast_rows else words
        return JoinWords(side)
