"""Bursts of news about an entity: mentions without a long pause between them.

Mentions are first counted in cells as long as the pause that ends a burst. Two
mentions in one cell are always closer than that, so they share a burst, and an
entity has at most one row per cell however often it is mentioned. Cells add
up in any order, so late mentions extend, fill or join bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions, let

KEYS = ("name", "type", "cell")


def burst_cells(annotated: DataFrame, pause_seconds: int) -> DataFrame:
    """Mentions per entity and cell of ``crawled_at``, from annotated articles
    (once each, with ``score``)."""
    names = F.transform("mentions", lambda m: F.struct(m["name"].alias("name"), m["type"].alias("type")))
    counted = let(names, lambda all_names: F.transform(F.array_distinct(all_names), lambda e: F.struct(
        e["name"].alias("name"), e["type"].alias("type"), F.size(F.filter(all_names, lambda n: n == e)).alias("n"))))
    rows = explode_positions(annotated, counted, "crawled_at", "score", value="e")
    return rows.groupBy("e.name", "e.type", F.floor(F.unix_micros("crawled_at") / (pause_seconds * 1_000_000)).alias("cell")).agg(
        F.min("crawled_at").alias("first"), F.max("crawled_at").alias("last"), F.sum("e.n").alias("mentions"),
        F.count(F.lit(1)).alias("articles"), F.sum(F.col("score") * F.col("e.n")).alias("score_sum"))


def bursts(cells: DataFrame, pause_seconds: int) -> DataFrame:
    """Bursts from cells of any number of arrivals. A mention that comes
    ``pause_seconds`` or more after the one before starts a new burst. Mentions
    without a time form a burst of their own, without times."""
    cells = cells.groupBy(*KEYS).agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                     *[F.sum(c).alias(c) for c in ("mentions", "articles", "score_sum")])
    by_time = Window.partitionBy("name", "type").orderBy("cell")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.coalesce(pause >= pause_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = cells.withColumn("_starts", starts).withColumn("_burst", F.sum("_starts").over(by_time))
    return numbered.groupBy("name", "type", "_burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("mentions").alias("mentions"),
        F.sum("articles").alias("articles"), (F.sum("score_sum") / F.sum("mentions")).alias("avg_score")).drop("_burst")
