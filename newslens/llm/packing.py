"""Packing of tokenized documents into training sequences of fixed capacity.

Documents longer than a sequence are cut into pieces. Pieces are placed by the
sum-of-squares rule: with ``N(g)`` open sequences that have ``g`` tokens left, a
piece goes where the sum of ``N(g)**2`` becomes smallest. This keeps the gaps
varied, so that some gap fits whatever comes next. Longer pieces are placed
first. Groups of 100,000 pieces are packed side by side; what the last open
sequences of a group leave empty is small against its size.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import written
from newslens.llm.word_tokens import WordTokenizer

CAPACITY = 4096
#: Id put after every document.
END = 1
GROUP_ROWS = 100_000


def token_pieces(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for the texts of ``docs``: the
    token ids (little-endian, 32 bits each) of every document and a closing
    end id, cut after every ``capacity`` ids. A null or empty text is the end id
    alone. ``tokenizer`` is the vocabulary file, at the same path everywhere."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordTokenizer(tokenizer), np.array([END], "<u4").tobytes()
        names = ["doc_id", "piece", "start", "length", "ids"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids, doc = words.encode(text.as_py() or "") + end, doc.as_py()
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, part))
                size += len(ids)
                if size > 8 << 20:
                    yield table(rows)
                    rows, size = [], 0
        if rows:
            yield table(rows)
        # The worker process lives on, and the next task has its own tokenizer.
        words.forget()
        del words
        gc.collect()

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each length (1 to ``capacity``)."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences by tokens left
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        # Half the change of the sum of squares when a gap of n, n + 1, ... is used.
        after = count[: capacity + 1 - n] - count[n:] + 1.0
        after[0] = 0.5 - count[n]  # a full sequence leaves no gap behind
        after[count[n:] == 0] = np.inf
        best = int(after.argmin())
        if after[best] == np.inf:
            gap, s = capacity, opened
            opened += 1
        else:
            gap = n + best
            s = by_gap[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = s, capacity - gap
        if gap > n:
            by_gap[gap - n].append(s)
            count[gap - n] += 1
    return sequence, offset


def pack(pieces: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with two more columns, ``sequence_id`` and ``offset``: where
    each row's ``length`` tokens lie. No sequence holds more than ``capacity``
    tokens, and its pieces follow each other without gaps. ``pieces`` should be
    a stored table, as it is read twice."""
    groups = max(1, math.ceil(pieces.count() / GROUP_ROWS))

    def pack_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts, ignore_index=True)
            sequence, offset = place(rows["length"].to_numpy(np.int64), capacity)
            yield rows.assign(sequence_id=sequence + (TaskContext.get().partitionId() << 32), offset=offset)

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return pieces.repartition(groups).mapInPandas(pack_group, schema)


def packed_documents(docs: DataFrame, tokenizer: str, *, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its ids as
    a check: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = token_pieces(docs, tokenizer, capacity=capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(pieces, "pieces"), capacity=capacity)
