"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.sources.work import fresh_folder

#: Rows of at most about 100 bytes that may be sent to every executor.
BROADCAST_ROWS = 500_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared working folder, read back. Like a
    checkpoint it cuts lineage and survives lost executors, but compressed."""
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_listed(texts: DataFrame, listed: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a table of long texts with a written table of short rows. The short
    rows are broadcast if their counted number allows it, which leaves the
    texts where they are; otherwise both sides are shuffled."""
    small = listed.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return texts.join(F.broadcast(listed) if small else listed, on, how)
