"""Removal of long byte strings that occur more than once in a corpus.

The repeats are those a suffix array would show: positions whose next 200 bytes
equal the 200 bytes at some other position. They are found by refining
buckets, as in bucket-pointer suffix sorting. Positions start in buckets by a
short q-gram, and a bucket is refined by the identifiers of the buckets that
later offsets fall into; identifiers of longer strings are made from those of
shorter ones. They are content hashes, so a task computes the identifier of any
later offset from its own text and needs no lookup.

Positions are refined together as long as possible, which keeps the number of
rows far below one per byte:

1. A position is filed under the least q-gram of its 200 bytes, its anchor.
   Neighbouring positions mostly share an anchor and form one row, a run. Equal
   strings have equal anchors, so none are missed. Runs alone in their q-gram's
   bucket are dropped.
2. If all bytes that a run's strings cover recur as a whole, every position of
   the run is a repeat.
3. Other runs are cut into blocks of up to 16 positions. Positions of a block
   share a core of 185 bytes; a core that is alone in its bucket rules out the
   block, and a recurring cover (all 215 bytes) proves it.
4. What is left is decided position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.hashing import CHUNK, U64, mix, prefix_sums, substring_hash
from newslens.llm.tables import join_listed, written

LENGTH = 200
GRAM = 24
BLOCK = 16
#: Low bits of an anchor's sort key, which hold its position in the buffer.
PLACE = U64((1 << 20) - 1)

KEY = ["doc_id", "tag"]
LONG, INT, BIN = pa.int64(), pa.int32(), pa.binary()


def _bytes(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Least key of every ``width`` neighbouring ones."""
    n = len(keys) - width + 1
    full = np.full(-(-len(keys) // width) * width, np.iinfo(U64).max, U64)
    full[: len(keys)] = keys
    blocks = full.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchored_runs(pieces: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring positions with one anchor, over pieces of texts
    ``(text number, offset, bytes)`` of at least 200 bytes: text number, first
    position, number of positions, anchor's distance from the first position,
    identifier of the anchor's q-gram, and identifier of the bytes covered."""
    b = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
    sizes = np.array([len(p) for _, _, p in pieces])
    ends = np.cumsum(sizes)
    sums = prefix_sums(b)
    grams = mix(substring_hash(sums, slice(0, len(b) - GRAM + 1), slice(GRAM, None)))
    keys = (grams & ~PLACE) | np.arange(len(grams), dtype=U64)
    anchor = (window_minima(keys, LENGTH - GRAM + 1) & PLACE).astype(np.int64)
    for end in ends[:-1]:  # no string crosses the end of its piece
        anchor[end - LENGTH + 1 : end] = -1
    start = np.flatnonzero(np.diff(anchor, prepend=-2))
    n = np.diff(start, append=len(anchor))
    inside = anchor[start] >= 0
    start, n = start[inside], n[inside]
    place = anchor[start]
    whole = mix(substring_hash(sums, start, start + n - 1 + LENGTH) + (n * 1024 + place - start).astype(U64))
    piece = np.searchsorted(ends, start, side="right")
    text = np.array([t for t, _, _ in pieces])[piece]
    shift = np.array([at for _, at, _ in pieces]) - (ends - sizes)
    return text, start + shift[piece], n, place - start, grams[place].view(np.int64), whole.view(np.int64)


def _buffers(texts: Iterator[bytes]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Pieces of texts, gathered to about ``CHUNK`` bytes. Neighbouring pieces
    of a long text overlap, so that each string lies in one of them."""
    held, size = [], 0
    for i, data in enumerate(texts):
        for at in range(0, len(data) - LENGTH + 1, CHUNK):
            held.append((i, at, data[at : at + CHUNK + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, tags = (batch.column(c).to_pandas().to_numpy() for c in KEY)
        for pieces in _buffers(map(_bytes, batch.column("text"))):
            text, start, n, place, gram, whole = anchored_runs(pieces)
            columns = [pa.array(ids[text], LONG, from_pandas=True), pa.array(tags[text], INT), pa.array(start),
                       pa.array(n, INT), pa.array(place, INT), pa.array(gram), pa.array(whole)]
            yield pa.RecordBatch.from_arrays(columns, [*KEY, "start", "n", "place", "gram", "whole"])


RUNS = "doc_id long, tag int, start long, n int, place int, gram long, whole long"


def blocks_of(data: bytes, runs: list[dict]) -> Iterator[tuple]:
    """Blocks of positions for the runs of one text: first position, number of
    positions, identifiers of core and cover (null if the run has only part of
    the block), and the bytes before and after the core."""
    runs = sorted(runs, key=lambda r: r["start"])
    first = 0
    while first < len(runs):  # as many runs as lie in one chunk of the text
        base, last = runs[first]["start"], first
        while last < len(runs) and runs[last]["start"] < base + CHUNK:
            last += 1
        part = runs[first:last]
        stop = max(r["start"] + r["n"] for r in part) + LENGTH - 1
        sums = prefix_sums(np.frombuffer(data, np.uint8, stop - base, base))
        rows = []
        for r in part:
            # d is the distance from a position to the anchor.
            most = r["place"]
            least = most - r["n"] + 1
            at = r["start"] + r["place"]
            for k in range(least // BLOCK, most // BLOCK + 1):
                low, high = max(least, k * BLOCK), min(most, k * BLOCK + BLOCK - 1)
                core = at - k * BLOCK
                rows.append((at - high, high - low + 1, core, core - BLOCK + 1 + LENGTH, r["gram"], k))
        start, n, left, right, gram, k = np.array(rows, np.int64).T
        core = mix(substring_hash(sums, left - base, right - base) ^ mix(gram.view(U64) + k.astype(U64)))
        full = n == BLOCK
        cover = np.zeros(len(n), U64)
        cover[full] = mix(substring_hash(sums, start[full] - base, start[full] + BLOCK - 1 + LENGTH - base))
        for s, m, a, z, c, f, v in zip(*(x.tolist() for x in (start, n, left, right, core.view(np.int64), full, cover.view(np.int64)))):
            yield s, m, c, v if f else None, data[s:a], data[z : s + m - 1 + LENGTH]
        first = last


def _find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, types = [*KEY, "start", "n", "core", "cover", "before", "after"], [LONG, INT, LONG, INT, LONG, LONG, BIN, BIN]

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    rows: list[tuple] = []
    for batch in batches:
        for i, tag, text, runs in zip(*(batch.column(c) for c in (*KEY, "text", "runs"))):
            i, tag = i.as_py(), tag.as_py()
            rows += [(i, tag, *b) for b in blocks_of(_bytes(text), runs.as_py())]
            if len(rows) > 50_000:
                yield table(rows)
                rows = []
    if rows:
        yield table(rows)


BLOCKS = "doc_id long, tag int, start long, n int, core long, cover long, before binary, after binary"


def _same_document(a: str, b: str):
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.tag") == F.col(f"{b}.tag"))


def _span(last_start) -> list:
    return [*KEY, F.col("start").alias("from"), (last_start + LENGTH).alias("to")]


def merged_spans(spans: DataFrame) -> DataFrame:
    """``doc_id, tag, from, to`` with overlapping and touching ranges merged,
    as one row per text with the arrays ``from`` and ``to``."""
    spans = spans.groupBy(*KEY, "from").agg(F.max("to").alias("to"))
    earlier = Window.partitionBy(*KEY).orderBy("from").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("new", (F.col("from") > F.coalesce(F.max("to").over(earlier), F.lit(-1))).cast("int"))
    spans = spans.withColumn("range", F.sum("new").over(Window.partitionBy(*KEY).orderBy("from")))
    ranges = spans.groupBy(*KEY, "range").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    list_ = F.sort_array(F.collect_list(F.struct("from", "to")))
    return ranges.groupBy(*KEY).agg(list_.alias("s")).select(*KEY, F.col("s.from").alias("from"), F.col("s.to").alias("to"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, tag, spans``: the byte ranges of each text to remove, merged
    and in order. ``docs`` has ``doc_id, tag, text``."""
    runs = docs.mapInArrow(_find_runs, RUNS)
    common = runs.groupBy("gram").count().where("count > 1").select("gram")
    runs = written(runs.join(common, "gram", "left_semi"), "runs")

    wholes = runs.groupBy("gram", "whole").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "start", "n", "place")).alias("first"))
    wholes = written(wholes, "wholes")
    recurring = runs.join(wholes.where("copies > 1"), ["gram", "whole"], "left_semi").select(
        *_span(F.col("start") + F.col("n") - 1))

    # Runs that differ from others in their bucket: one of each kind is enough.
    mixed = wholes.groupBy("gram").count().where("count > 1").select("gram")
    unlike = wholes.join(mixed, "gram", "left_semi").select("first.*", "gram")
    unlike = written(unlike.groupBy(*KEY).agg(F.collect_list(F.struct("start", "n", "place", "gram")).alias("runs")), "unlike")
    text = join_listed(docs.alias("d"), unlike.alias("u"), _same_document("d", "u")).select("d.*", "u.runs")
    blocks = written(text.mapInArrow(_find_blocks, BLOCKS), "blocks")
    cores = blocks.groupBy("core").count().where("count > 1").select("core")
    blocks = written(blocks.join(cores, "core", "left_semi"), "cores")

    covers = blocks.where("cover is not null").groupBy("core", "cover").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*KEY, "start", "n", "before", "after")).alias("first"))
    covered = blocks.join(covers.where("copies > 1"), ["core", "cover"], "left_semi").select(
        *_span(F.col("start") + F.col("n") - 1))
    rest = blocks.where("cover is null").select("core", *KEY, "start", "n", "before", "after").union(
        covers.select("core", "first.*"))
    # The string at the i-th position: bytes before the core, core, bytes after.
    single = rest.select("core", *KEY, "start", "n", "before", "after", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"))
    more = F.length("after") - (F.col("n") - 1) + F.col("i")
    single = single.select(*KEY, (F.col("start") + F.col("i")).alias("start"), "core", F.xxhash64(
        F.length("before") - F.col("i"), F.substr("before", F.col("i") + 1), F.substr("after", F.lit(1), more)).alias("string"))
    again = single.groupBy("core", "string").count().where("count > 1")
    singles = single.join(again, ["core", "string"], "left_semi").select(*_span(F.col("start")))

    return merged_spans(recurring.union(covered).union(singles))


def _kept(text: str | None, start, end) -> tuple[bytes, int]:
    """The remaining bytes, and the number of all bytes."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if start is None:
        return data, len(data)
    return b"".join([data[i:j] for i, j in zip([0, *end], [*start, len(data)])]), len(data)


def _cut(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.DataFrame:
    rows = []
    for t, a, z in zip(text, start, end):
        kept, n = _kept(t, a, z)
        rows.append((kept, n, n - len(kept), 0 if a is None else len(a)))
    return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])


def _cut_text(text: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    return pd.Series([None if t is None else _kept(t, a, z)[0].decode("utf-8", "ignore") for t, a, z in zip(text, start, end)], dtype=object)


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the byte ranges to remove, ``_cut_from`` and ``_cut_to``."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"), "text")
    spans = written(repeated_spans(keyed), "spans").select(
        F.col("doc_id").alias("_cut_id"), F.col("tag").alias("_cut_tag"), F.col("from").alias("_cut_from"), F.col("to").alias("_cut_to"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_cut_id")) & (F.hash("text") == F.col("_cut_tag"))
    return join_listed(docs, spans, same, "left")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (``doc_id, text``), and a last column
    ``cut`` with the remaining bytes ``kept`` and the counts ``n_bytes``,
    ``n_removed`` and ``n_spans`` (separate ranges removed).

    Every byte is removed that lies in a 200-byte string which also starts
    elsewhere in the column, in the same text or another. A null text counts as
    empty; texts of under 200 bytes lose nothing; repeated rows are repeats of
    each other."""
    cut = F.pandas_udf(_cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    return _with_spans(docs).select(*docs.columns, cut("text", "_cut_from", "_cut_to").alias("cut"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeats cut from ``text``. A character of which a cut
    leaves only some bytes goes too. Texts that are null stay null."""
    # Spark copies a deterministic function into every later filter on its result.
    cut = F.pandas_udf(_cut_text, "string").asNondeterministic()
    return _with_spans(docs).withColumn("text", cut("text", "_cut_from", "_cut_to")).select(docs.columns)
