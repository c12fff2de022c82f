"""As-of lookup: for every event, the version of a thing that was valid then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.sources.work import checkpointed


def version_at(events: DataFrame, versions: DataFrame, *, version: str = "version") -> DataFrame:
    """Add to each event the latest version of its thing at or before its time.

    ``events`` and ``versions`` both have ``thing`` and ``at``; ``versions`` has
    a struct ``version`` besides, and versions of the same time are ordered by
    it. Events keep their columns and number. Without a ``thing`` or an ``at``,
    or before the first version, ``version`` is null.

    Both tables are sorted together by range, so a thing with very many versions
    spans several tasks. Each task carries its latest version forward; then the
    tasks that begin in the middle of a thing get the last version before them,
    which is at most one row per task.
    """
    payload = F.struct(*[c for c in events.columns if c not in ("thing", "at")])
    both = events.select("thing", "at", F.lit(None).cast(versions.schema["version"].dataType).alias(version),
                         F.lit(1).alias("_event"), payload.alias("_row")).unionByName(
        versions.where(F.col("thing").isNotNull() & F.col("at").isNotNull()).select(
            "thing", "at", F.col("version").alias(version), F.lit(0).alias("_event")), allowMissingColumns=True)
    order = ("thing", "at", "_event", version)
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(both.repartitionByRange(tasks, *order).withColumn("_task", F.spark_partition_id()))

    earlier = Window.partitionBy("_task", "thing").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    within = ranged.withColumn("_here", F.last(version, ignorenulls=True).over(earlier)).where("_event = 1")
    ends = ranged.where(F.col("thing").isNotNull()).groupBy("_task", "thing").agg(
        F.max(F.when(F.col("_event") == 0, F.struct("at", version))).alias("_end"))
    before = Window.partitionBy("thing").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("_carried", F.last("_end", ignorenulls=True).over(before)[version]).where(
        F.col("_carried").isNotNull()).select("_task", "thing", "_carried")
    found = within.join(F.broadcast(carried), ["_task", "thing"], "left")
    valid = F.when(F.col("at").isNotNull(), F.coalesce("_here", "_carried"))
    return found.select("thing", "at", "_row.*", valid.alias(version))
