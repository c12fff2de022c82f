"""Positions in a global order, and matching scores back to articles.

``ordered_index`` numbers rows 1..n by an order key (optionally within
groups) without a global window: rows are range-partitioned and sorted on
(group, order), so a large group spans several tasks; each task's rows get
increasing ids; a small table of per-(task, group) counts gives every task
its starting offset. Nothing gathers a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.sources.work import checkpointed


def ordered_index(df: DataFrame, order_cols, group_cols=(), *, name: str = "row_number",
                  partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row by ``order_cols`` within
    ``group_cols``. Rows equal in every key take consecutive positions in some
    order."""
    keys = [*group_cols, *order_cols]
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Materialise once so the ids are fixed for both uses below.
    ranged = checkpointed(ranged)
    gcols = [F.col(c) for c in group_cols]
    stats = ranged.groupBy("_pid", *gcols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*gcols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    stats = stats.withColumn("_before", F.sum("_cnt").over(w) - F.col("_cnt"))
    st = stats.select(
        F.col("_pid").alias("_spid"), *[F.col(c).alias(f"_s_{c}") for c in group_cols], "_before", "_first"
    )
    cond = F.col("_pid") == F.col("_spid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    out = ranged.join(st, cond).drop("_spid", *[f"_s_{c}" for c in group_cols])
    out = out.withColumn(name, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return out.drop("_pid", "_mid", "_before", "_first")


def row_index(df: DataFrame, order_col: str = "article_id", *, name: str = "row_number") -> DataFrame:
    """Number all rows 1..n by ``order_col``."""
    return ordered_index(df, [order_col], name=name)


def nearest_rank_percentiles(df: DataFrame, value: str, group_cols, percents) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per group: for ``p``, the
    smallest value with at least ``p`` percent of the values at or below it.

    Returns the group columns, ``n`` and one column ``p<percent>`` each."""
    ranked = ordered_index(df.select(*group_cols, value), [value], group_cols, name="_r")
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(*[F.col(c).alias(f"_c_{c}") for c in group_cols], "n")
    cond = F.lit(True)
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    j = ranked.join(counts, cond).drop(*[f"_c_{c}" for c in group_cols])
    aggs = []
    for p in percents:
        target = F.ceil(F.col("n") * F.lit(p) / F.lit(100.0))
        aggs.append(F.max(F.when(F.col("_r") == target, F.col(value))).alias(f"p{p}"))
    return j.groupBy(*group_cols).agg(F.first("n").alias("n"), *aggs)


def attach_scores(articles: DataFrame, scores: DataFrame, key: str = "article_id") -> DataFrame:
    """Inner equi-join of articles to scores computed elsewhere, by key; each
    article row gets its own scores and never another article's."""
    return articles.join(scores, on=key, how="inner")
