"""Contiguous shards of nearly equal size.

Equal texts form a group that stays together. Groups are put in the order of a
hash and cut into consecutive shards whose largest is as small as it can be: a
binary search finds the least capacity for which filling shards greedily needs
no more of them than allowed.

The search needs running totals in order, but not the whole list. The driver
holds the totals of some thousand ranges of the hash. Ranges into which a cut
can fall are split further, until no such range holds more than one group.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import written
from newslens.operators.align import ordered_index

SHARDS = 40
#: Bytes counted for a row besides its text.
ROW_BYTES = 16
#: Leading bits of the hash that form the first ranges, and bits added when a
#: range is split.
FIRST_BITS, MORE_BITS = 12, 8


def greedy_ends(total: np.ndarray, capacity: int, shards: int, at: int = 0) -> list[int] | None:
    """Ends of consecutive shards of items from number ``at`` on, each filled up
    to ``capacity``; None if ``shards`` of them can't hold all. ``total`` has
    the running totals, starting with 0."""
    ends: list[int] = []
    while at < len(total) - 1:
        end = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
        if len(ends) == shards or end == at:
            return None
        ends.append(end)
        at = end
    return ends


def least_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` consecutive shards hold all."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max()), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(total, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def even_ends(sizes: np.ndarray, capacity: int, shards: int) -> list[int]:
    """Ends of at most ``shards`` shards within ``capacity``. Each takes an even
    part of what is left, or more if the others couldn't hold the rest."""
    total, ends, at = np.concatenate([[0], np.cumsum(sizes)]), [], 0
    for left in range(shards, 0, -1):
        if at == len(sizes):
            break
        fair = total[at] + (total[-1] - total[at]) / left
        end = int(np.abs(total - fair).argmin())
        end = max(at + 1, end)
        if total[end] - total[at] > capacity or greedy_ends(total, capacity, left - 1, end) is None:
            end = int(np.searchsorted(total, total[at] + capacity, side="right")) - 1
        ends.append(end)
        at = end
    return ends


def _ranges(groups: DataFrame, bits: int) -> pd.DataFrame:
    """Totals of the ranges that share the first ``bits`` bits of the key."""
    start = F.shiftleft(F.shiftright("key", 64 - bits), 64 - bits) if bits < 64 else F.col("key")
    return groups.groupBy(start.alias("start")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"), F.max("size").alias("largest")
    ).toPandas().assign(bits=bits)


def _where_cuts_fall(sizes: np.ndarray, low: int, high: int, shards: int) -> np.ndarray:
    """Which items a shard's end can lie in, for capacities ``low`` to ``high``."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    hit, first = np.zeros(len(sizes) + 1, bool), 0
    for k in range(1, shards + 1):
        # At the earliest, every shard loses the item that it can't take whole.
        first = int(np.searchsorted(total, total[first] + low, side="right")) - 1
        last = int(np.searchsorted(total, k * high, side="right")) - 1
        hit[first : last + 1] = True
    return hit[:-1]


def shard_starts(groups: DataFrame, shards: int = SHARDS) -> list[int]:
    """First key of every shard but the first, from one row per group (``key``,
    ``size``)."""
    items = _ranges(groups, FIRST_BITS).sort_values("start", ignore_index=True)
    if items.empty:
        return []
    while True:
        sizes = items["size"].to_numpy(np.int64)
        low = max(int(items["largest"].max()), -(-int(sizes.sum()) // shards))
        high = least_capacity(sizes, shards)
        split = items[_where_cuts_fall(sizes, low, high, shards) & (items["groups"] > 1).to_numpy()]
        if low == high or split.empty:
            break
        parts = []
        for bits, some in split.groupby("bits"):
            wanted = groups.sparkSession.createDataFrame(some[["start"]])
            mine = F.shiftleft(F.shiftright("key", 64 - bits), 64 - bits) == F.col("start")
            inside = groups.join(F.broadcast(wanted), mine, "left_semi")
            parts.append(_ranges(inside, min(64, bits + MORE_BITS)))
        items = pd.concat([items.drop(split.index), *parts]).sort_values("start", ignore_index=True)
    return [int(items["start"][end]) for end in even_ends(sizes, high, shards) if end < len(items)]


def sharded(docs: DataFrame, *, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``
    (``doc_id, text``).

    ``size`` is the text's UTF-8 length plus 16; null texts count as empty.
    Rows of equal text share a shard, so a shard can only exceed an even part if
    such a group does. ``slot`` numbers the rows of a shard from 0. With fewer
    groups than shards, the last shards stay empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "rows")
    groups = written(rows.groupBy("key").agg(F.sum("size").alias("size")), "groups")
    passed = [(F.col("key") >= start).cast("int") for start in shard_starts(groups, shards)]
    rows = rows.withColumn("shard", reduce(add, passed, F.lit(0)))
    numbered = ordered_index(rows, ["key", "doc_id"], ["shard"], name="slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
