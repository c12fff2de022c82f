"""In-row dictionary matching with JVM regular expressions.

Tokens never contain white space, so a headline's tokens joined by single
spaces form a string in which token boundaries are exactly the spaces. A
dictionary of (multi-)word names then becomes one regular expression shaped
as a character trie, anchored on those boundaries. Java's matcher scans left
to right and, at each start, tries the longer branches of the trie before
accepting a shorter name, which is exactly a leftmost-longest scan over
tokens. Everything runs inside the executor JVM on one row; there is no join,
shuffle or Python worker.

The trie is built on the driver from a dictionary whose size has been checked
(see :mod:`newslens.operators.models`); larger dictionaries use the join route
in :mod:`newslens.operators.lookup`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.text import let

# Characters that never occur inside a token, used to mark matches.
_OPEN, _CLOSE, _TYPE_SEP = "\t", "\n", "\r"
_START = r"(?<![^ ])"  # at the start of the string or after a space
_END = r"(?![^ ])"  # at the end of the string or before a space

SPANS_TYPE = "array<struct<first:int,last:int,type:string>>"


def _escape(ch: str) -> str:
    if ch.isalnum() or ord(ch) > 127:
        return ch
    return "\\" + ch


def trie_regex(strings) -> str:
    """A regular expression matching exactly ``strings``, shaped as a trie so
    that at every node longer continuations are tried before stopping."""
    root: dict = {}
    for s in strings:
        node = root
        for ch in s:
            node = node.setdefault(ch, {})
        node[""] = True

    def emit(node) -> str:
        branches = [_escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != ""]
        if "" in node:
            branches.append("")
        if len(branches) == 1:
            return branches[0]
        return "(?:" + "|".join(branches) + ")"

    return emit(root) if root else "(?!)"


def usable_words(name: str, token_re) -> bool:
    """A name can match only if each space-separated word is a whole token."""
    words = name.split(" ")
    return all(w and token_re.fullmatch(w) for w in words)


def _spaces(x: Column) -> Column:
    return F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))


def joined_words(words: Column, max_tokens: int | None) -> Column:
    """The tokens (optionally only the first ``max_tokens``) joined by spaces."""
    w = words if max_tokens is None else F.slice(words, 1, max_tokens)
    return F.array_join(w, " ")


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def mention_spans(words: Column, names_by_type: dict[str, list[str]], max_tokens: int | None) -> Column:
    """Leftmost-longest gazetteer spans over ``words`` (``array<string>``) as
    ``array<struct<first, last, type>>`` token index ranges.

    One ``regexp_replace`` wraps every match in tab/newline markers; one more
    pass per entity type (trying only at the markers) appends the type to the
    matches of that type. A match's first token index is the number of spaces
    before its marker.
    """
    all_names = [n for names in names_by_type.values() for n in names]
    if not all_names:
        return F.array().cast(SPANS_TYPE)
    pattern = _START + "(" + trie_regex(all_names) + ")" + _END
    marked = F.regexp_replace(joined_words(words, max_tokens), F.lit(pattern), F.lit(_OPEN + "$1" + _CLOSE))
    for typ, names in sorted(names_by_type.items()):
        typed = _OPEN + "(" + trie_regex(names) + ")" + _CLOSE
        marked = F.regexp_replace(
            marked, F.lit(typed), F.lit(_OPEN + "$1" + _TYPE_SEP + _replacement_literal(typ) + _CLOSE)
        )

    def spans(mk: Column) -> Column:
        pieces = F.slice(F.split(mk, _OPEN), 2, 1 << 30)

        def one(p, k):
            match = F.substring_index(p, _CLOSE, 1)
            name = F.substring_index(match, _TYPE_SEP, 1)
            first = _spaces(F.call_function("substring_index", mk, F.lit(_OPEN), k + 1))
            return F.struct(
                first.alias("first"),
                (first + _spaces(name)).alias("last"),
                F.substring_index(match, _TYPE_SEP, -1).alias("type"),
            )

        return F.transform(pieces, one)

    return let(marked, spans)


def weight_sum(words: Column, words_by_weight: dict[int, list[str]]) -> Column:
    """Sum of weights over the lower-cased tokens, counting each occurrence.

    One scan extracts every lexicon word among the tokens; each hit's weight
    is then found by anchored per-weight patterns.
    """
    everything = [w for ws in words_by_weight.values() for w in ws]
    if not everything:
        return F.lit(0).cast("long")
    pattern = _START + "(?:" + trie_regex(everything) + ")" + _END
    lowered = F.lower(F.array_join(words, " "))
    hits = F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0))
    return F.aggregate(
        hits,
        F.lit(0).cast("long"),
        lambda acc, h: acc + _weight_of(h, words_by_weight).cast("long"),
    )


def _weight_of(h: Column, words_by_weight: dict[int, list[str]]) -> Column:
    expr = None
    for wt, ws in sorted(words_by_weight.items()):
        cond = h.rlike("^(?:" + trie_regex(ws) + ")$")
        expr = F.when(cond, F.lit(wt)) if expr is None else expr.when(cond, F.lit(wt))
    return F.coalesce(expr, F.lit(0))


def hit_count(words: Column, words_by_weight: dict[int, list[str]]) -> Column:
    """Number of lower-cased tokens found in the lexicon."""
    everything = [w for ws in words_by_weight.values() for w in ws]
    if not everything:
        return F.lit(0)
    pattern = _START + "(?:" + trie_regex(everything) + ")" + _END
    lowered = F.lower(F.array_join(words, " "))
    return F.size(F.regexp_extract_all(lowered, F.lit(pattern), F.lit(0)))


def token_tags(words: Column, tokens_by_tag: dict[str, list[str]], default: str, max_tokens: int | None) -> Column:
    """One tag per token from a token-to-tag dictionary (``default`` for
    tokens not in it, ``O`` from position ``max_tokens`` on).

    Each tag's tokens form one trie pattern; a ``regexp_replace`` pass per tag
    appends a tab and the tag to every whole-token match in the space-joined
    window, and the tagged window is split back into tokens.
    """
    window = joined_words(words, max_tokens)
    marked = window
    for tag, toks in sorted(tokens_by_tag.items()):
        if not toks:
            continue
        pattern = _START + "(" + trie_regex(toks) + ")" + _END
        marked = F.regexp_replace(marked, F.lit(pattern), F.lit("$1" + _OPEN + _replacement_literal(tag)))

    def split_tags(mk: Column) -> Column:
        parts = F.when(F.size(words) > 0, F.split(mk, " ")).otherwise(F.array().cast("array<string>"))
        tagged = F.transform(
            parts,
            lambda p: F.when(F.instr(p, _OPEN) > 0, F.substring_index(p, _OPEN, -1)).otherwise(F.lit(default)),
        )
        if max_tokens is None:
            return tagged
        rest = F.array_repeat(F.lit("O"), F.greatest(F.size(words) - F.lit(max_tokens), F.lit(0)))
        return F.concat(tagged, rest)

    return let(marked, split_tags)
