"""Byte-level BPE encoding and decoding with ``tiktoken`` and a local rank file.

Long texts are encoded in stretches that end before white space which follows
other characters. The split pattern always starts a new match there and never
looks back, so the ids are those of the whole text, with bounded memory.
Decoding joins the raw bytes of the ids; nothing is lost where an id holds part
of a character.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at a time, if the text has a safe place to cut.
STRETCH = 1 << 17

#: Characters that ``re`` and the pattern's engine both take for white space.
_SAFE = re.compile(r"(?<=[^\s\x1c-\x1f])(?=[ \t\n])")


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank per line."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut at safe places."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def encode(text: str, to_ids: tiktoken.Encoding) -> np.ndarray:
    """Ids of the whole text; strings of special tokens are ordinary text."""
    ids = [i for part in stretches(text) for i in to_ids.encode_ordinary(part)]
    return np.array(ids, "<u4")


def encoded(text: str | Column, ranks: str) -> Column:
    """Binary column with the ids of ``text``, 32 bits each, little-endian. A
    null text is empty. ``ranks`` is the rank file, at the same path on every
    machine."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        e = encoding(ranks)
        return texts.map(lambda t: encode(t or "", e).tobytes())

    return ids(text)


def decoded(ids: str | Column, ranks: str) -> Column:
    """Binary column with the bytes that the ids of :func:`encoded` stand for."""

    @F.pandas_udf("binary")
    def data(column: pd.Series) -> pd.Series:
        e = encoding(ranks)
        return column.map(lambda b: e.decode_bytes(np.frombuffer(b, "<u4").tolist()))

    return data(ids)


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``bytes``: each text encoded, and
    those ids decoded again."""
    named = docs.withColumn("ids", encoded("text", ranks))
    return named.withColumn("bytes", decoded("ids", ranks))
