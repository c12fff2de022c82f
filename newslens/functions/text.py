"""Column expressions over headline text.

Everything here is a plain ``pyspark.sql.Column`` built from JVM-side functions
(regular expressions and higher-order array functions), so it runs inside the
executor JVM without a Python worker and composes with any projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters/digits that may be joined by one of ' & . -
# (so "R&D", "3.5" and "Acme's" stay whole), or any other single character
# except ASCII white space (so a no-break space or an emoji is a token). The
# quantifiers are possessive: a token of many thousand parts needs no stack.
TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:['&.-][\p{L}\p{N}]++)*+|[^\p{L}\p{N} \t\r\n]"

# Between two successive tokens only these characters can occur, so a match of
# "gap then token" walks the text without skipping anything.
_GAP_THEN_TOKEN = r"([ \t\r\n]*)(" + TOKEN_PATTERN + ")"

# Unicode white space, including the no-break space.
_WHITE_SPACE = r"(?U)\s+"

TOKEN_STRUCT = "struct<token:string,begin:int,end:int>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_texts(text) -> Column:
    """``array<string>`` of the tokens of ``text``; NULL text gives ``[]``."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(_GAP_THEN_TOKEN), F.lit(2))


def token_spans(text) -> Column:
    """``array<struct<token, begin, end>>`` with 0-based code-point offsets.

    ``end`` is exclusive, so ``substring(text, begin + 1, end - begin)`` is the
    token. Offsets come from a running sum of gap and token lengths, folded in
    the row with ``aggregate``.
    """
    t = F.coalesce(_col(text), F.lit(""))
    gaps = F.regexp_extract_all(t, F.lit(_GAP_THEN_TOKEN), F.lit(1))
    toks = F.regexp_extract_all(t, F.lit(_GAP_THEN_TOKEN), F.lit(2))
    steps = F.zip_with(gaps, toks, lambda g, k: F.length(g) + F.length(k))
    start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("ends"))
    ends = F.aggregate(
        steps,
        start,
        lambda acc, x: F.struct(
            (acc["total"] + x).alias("total"),
            F.array_append(acc["ends"], acc["total"] + x).alias("ends"),
        ),
        lambda acc: acc["ends"],
    )
    return F.zip_with(
        toks,
        ends,
        lambda k, e: F.struct(
            k.alias("token"), (e - F.length(k)).alias("begin"), e.alias("end")
        ),
    )


def let(value, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (a function of
    one column), so an expensive expression used several times inside a
    lambda is not recomputed for each use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def gap_token_matches(text) -> Column:
    """``array<string>``: each token with the white space before it, so the
    concatenation of the first ``k`` elements is the text up to the end of
    token ``k - 1``."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.regexp_extract_all(t, F.lit(_GAP_THEN_TOKEN), F.lit(0))


def with_offsets(spans: Column, words: Column, matches: Column) -> Column:
    """Add code-point ``begin``/``end`` (end exclusive) to token-range spans,
    computed only for the spans, from ``words`` and :func:`gap_token_matches`."""

    def end_of(i):
        return F.length(F.array_join(F.slice(matches, 1, i + 1), ""))

    return F.transform(
        spans,
        lambda s: F.struct(
            s["first"].alias("first"),
            s["last"].alias("last"),
            s["type"].alias("type"),
            (end_of(s["first"]) - F.length(F.get(words, s["first"]))).alias("begin"),
            end_of(s["last"]).alias("end"),
        ),
    )


def is_blank(text) -> Column:
    """True when text is NULL, empty or only (Unicode) white space."""
    t = _col(text)
    return t.isNull() | (F.regexp_replace(t, F.lit(_WHITE_SPACE), F.lit("")) == F.lit(""))


def domain_key(domain) -> Column:
    """Site key: lower-cased host with one leading ``www.`` removed; NULL stays NULL."""
    return F.regexp_replace(F.lower(_col(domain)), F.lit(r"^www\."), F.lit(""))


def page_key(url) -> Column:
    """Page key of a url: host lower-cased without one leading ``www.``, and
    everything from the first ``?`` or ``#`` removed. Scheme and path are kept."""
    u = _col(url)
    head = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)", 1)
    host = F.regexp_extract(u, r"^([A-Za-z][A-Za-z0-9+.\-]*://)?([^/?#]*)", 2)
    rest = F.regexp_extract(u, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://)?[^/?#]*([^?#]*)", 1)
    host = F.regexp_replace(F.lower(host), F.lit(r"^www\."), F.lit(""))
    return F.concat(head, host, rest)


def headline_key(title) -> Column:
    """Headline key: white-space runs (no-break space included) collapsed to one
    space, trimmed, lower-cased. Blank titles give an empty string."""
    collapsed = F.regexp_replace(_col(title), F.lit(_WHITE_SPACE), F.lit(" "))
    return F.lower(F.trim(collapsed))


def explode_positions(df, array_col, *keep, pos: str = "pos", value: str = "value"):
    """One row per element of ``array_col`` with its 0-based position, keeping
    the ``keep`` columns; rows with an empty or NULL array produce nothing.

    Uses the outer generator and drops its padding row afterwards: a plain
    ``posexplode`` makes Spark infer a ``size(array) > 0`` filter that it then
    pushes below the projection, evaluating a computed array twice."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    out = df.select(*keep, F.posexplode_outer(c).alias(pos, value))
    return out.where(F.col(pos).isNotNull())


def assemble_document(text) -> Column:
    """The whole text as one document, ``struct<text, begin, end>`` with
    0-based inclusive character bounds; NULL text becomes an empty document."""
    t = F.coalesce(_col(text), F.lit(""))
    return F.struct(t.alias("text"), F.lit(0).alias("begin"), (F.length(t) - 1).alias("end"))


# Before and after every line break, and between a full stop, question mark or
# exclamation mark and the white space after it.
_SENTENCE_EDGE = r"(?<=[\r\n])|(?=[\r\n])|(?<=[.!?])(?=[ \t])"


def sentences(document: Column) -> Column:
    """The sentences of an assembled document, in order and in the same form:
    ``array<struct<text, begin, end>>`` with 0-based inclusive bounds in the
    document. Pieces without a token are no sentences."""
    def located(pieces):
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("ends"))
        ends = F.aggregate(
            pieces, start,
            lambda acc, p: F.struct((acc["total"] + F.length(p)).alias("total"),
                                    F.array_append(acc["ends"], acc["total"] + F.length(p)).alias("ends")),
            lambda acc: acc["ends"])
        return F.zip_with(pieces, ends, lambda p, e: F.struct(p.alias("text"), (e - F.length(p)).alias("begin"), (e - 1).alias("end")))

    found = let(F.split(document["text"], _SENTENCE_EDGE), located)
    return F.filter(found, lambda s: s["text"].rlike(r"[^ \t\r\n]"))


def folded_word(word: Column) -> Column:
    """A token without regard to case and to one possessive at its end."""
    return F.regexp_replace(F.lower(word), r"'s$", "")
