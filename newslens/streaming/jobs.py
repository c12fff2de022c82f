"""Structured Streaming versions of the daily analysis and its reports.

Articles are read as a stream of Parquet files (the lake, or any folder that
receives crawl files). Progress lives in each query's checkpoint folder, so a
stopped query resumes where it left off:

* row-local jobs (analysis, de-duplication) append to a Parquet file sink,
  whose commit log makes every input record count exactly once;
* counting jobs de-duplicate records on ``article_id`` in checkpointed state
  and write each micro-batch's counts into a folder named by the batch id. A
  replayed batch replaces its own folder instead of counting twice, earlier
  counts are never written again, and readers add up all batches, so late
  records update the periods they belong to.

Jobs that count per micro-batch accept a gazetteer of any size. The two that
append straight from the stream match their models in-row, and reject a
gazetteer or lexicon beyond the inline bound.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.operators.bursts import burst_cells, bursts
from newslens.operators.mentions import mention_rows
from newslens.operators.models import Gazetteer, InlineNames, InlineWords, Lexicon
from newslens.operators.reports import hour_utc
from newslens.plans.results import analyse_pairs, by_partition
from newslens.sources import fs, lake

#: Two hours without a mention end a burst.
PAUSE_SECONDS = 7200

#: For streams that start before the cluster has all its cores.
LEAST_STATE_PARTITIONS = 8


def article_stream(spark: SparkSession, source: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Crawl records under ``source`` as a stream (schema taken once from the
    files present; partition folders become columns)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _require_inline(gazetteer: Gazetteer | None, lexicon: Lexicon | None) -> None:
    if isinstance(gazetteer, Gazetteer) and not isinstance(gazetteer.plan(), InlineNames):
        raise ValueError("streaming needs a gazetteer within the inline size bound")
    if isinstance(lexicon, Lexicon) and not isinstance(lexicon.plan(), InlineWords):
        raise ValueError("streaming needs a lexicon within the inline size bound")


@contextmanager
def _state_partitions(spark: SparkSession):
    """Start a new stream with one state partition per core, if the session has
    more shuffle partitions. Every batch opens, writes and commits all of them,
    however few records it has. A stream that resumes keeps the number in its
    checkpoint."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), max(LEAST_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _run(spark: SparkSession, writer, available_now: bool, *, stateful: bool = True):
    # A stream copies the session's settings when it starts.
    with _state_partitions(spark) if stateful else nullcontext():
        q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def stream_entity_sentiment(spark: SparkSession, source: str, out: str, checkpoint: str,
                            gazetteer: Gazetteer, lexicon: Lexicon, *, files_per_batch: int | None = None,
                            available_now: bool = True):
    """The daily analysis over the stream, appended to ``out`` partitioned by
    crawl day and language. No watermark: late records are never dropped.
    A batch writes few files per crawl day and language, however large it is."""
    _require_inline(gazetteer, lexicon)
    rows = article_stream(spark, source, files_per_batch=files_per_batch)
    result = by_partition(analyse_pairs(rows, gazetteer, lexicon))
    w = (result.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .partitionBy("date_crawled", "language").outputMode("append"))
    with lake.open_partitions(spark):
        return _run(spark, w, available_now, stateful=False)


DEDUPE_COLUMNS = ("article_id", "url", "title", "date_crawled", "language", "crawled_at")


def stream_dedupe_articles(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                           files_per_batch: int | None = None, available_now: bool = True):
    """Each distinct record once, whenever its copies arrive; seen keys are
    kept in checkpointed state (copies share ``article_id``)."""
    rows = article_stream(spark, source, files_per_batch=files_per_batch).select(*DEDUPE_COLUMNS)
    w = (rows.dropDuplicates(["article_id"]).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(spark, w, available_now)


def write_step(df: DataFrame, table: str, step: int) -> None:
    """Write what one step adds to ``table``; a repeated step replaces itself."""
    df.write.mode("overwrite").parquet(f"{table}/step={step}")


def read_counts(spark: SparkSession, table: str, keys: tuple[str, ...]) -> DataFrame:
    """``mentions`` per ``keys`` over all batches written to ``table``."""
    return spark.read.parquet(table).groupBy(*keys).agg(F.sum("mentions").alias("mentions"))


def _deduped_mentions(spark, source, gazetteer, files_per_batch, columns, language=None):
    rows = article_stream(spark, source, files_per_batch=files_per_batch)
    if language:
        rows = rows.where(F.col("language") == language)
    return rows.select("article_id", "title", *columns).dropDuplicates(["article_id"])


def stream_hourly_entity_mentions(spark: SparkSession, source: str, table: str, checkpoint: str,
                                  gazetteer: Gazetteer, *, files_per_batch: int | None = None,
                                  available_now: bool = True):
    """Hourly mention counts per entity, updated as records (late ones too)
    arrive; :func:`read_hourly_mentions` gives the current result."""
    from newslens.operators.mentions import annotated_articles

    distinct = _deduped_mentions(spark, source, gazetteer, files_per_batch, ("crawled_at",))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # a large gazetteer reads it more than once
        ann = annotated_articles(batch, gazetteer, None, columns=("crawled_at",), dedupe=False)
        m = mention_rows(ann, ("crawled_at",))
        delta = m.groupBy(hour_utc("crawled_at").alias("hour"), "name", "type").agg(
            F.count(F.lit(1)).alias("mentions")
        )
        write_step(delta, table, batch_id)
        batch.unpersist()

    w = distinct.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(spark, w, available_now)


def read_hourly_mentions(spark: SparkSession, table: str) -> DataFrame:
    return read_counts(spark, table, ("hour", "name", "type"))


def stream_entity_bursts(spark: SparkSession, source: str, table: str, checkpoint: str, gazetteer: Gazetteer,
                         lexicon: Lexicon, *, pause_seconds: int = PAUSE_SECONDS, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Follow bursts of news about each entity (see :mod:`newslens.operators.bursts`).
    No record is too late: one that closes a gap joins two bursts into one.
    :func:`read_bursts` gives the current bursts."""
    from newslens.operators.mentions import annotated_articles

    distinct = _deduped_mentions(spark, source, gazetteer, files_per_batch, ("crawled_at",))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ann = annotated_articles(batch, gazetteer, lexicon, columns=("crawled_at",), dedupe=False)
        write_step(burst_cells(ann, pause_seconds), table, batch_id)
        batch.unpersist()

    w = distinct.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(spark, w, available_now)


def read_bursts(spark: SparkSession, table: str, *, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """The bursts over everything that arrived so far. ``pause_seconds`` is the
    one the stream was started with."""
    return bursts(spark.read.parquet(table), pause_seconds)


def stream_entity_spike_alerts(spark: SparkSession, source: str, state: str, checkpoint: str,
                               gazetteer: Gazetteer, *, first_day, lateness_days: int = 5,
                               history: int = 7, min_mentions: int = 10, ratio: float = 3.0,
                               files_per_batch: int | None = None, available_now: bool = True):
    """Spike alerts emitted once per (day, entity) when the day is complete:
    a day counts as complete once records ``lateness_days`` newer have been
    seen, and :func:`finish_spike_alerts` completes the rest when the input
    ends. Records that come later still can raise an alert for their day, and
    withdraw one that they prove wrong; :func:`alert_log` has both."""
    from newslens.operators.mentions import annotated_articles

    distinct = _deduped_mentions(spark, source, gazetteer, files_per_batch, ("date_crawled",), language="en")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        ann = annotated_articles(batch, gazetteer, None, columns=("date_crawled",), dedupe=False)
        m = mention_rows(ann, ("date_crawled",))
        delta = m.groupBy("date_crawled", "name", "type").agg(F.count(F.lit(1)).alias("mentions"))
        write_step(delta, f"{state}/counts", batch_id)
        batch.unpersist()
        _emit_alerts(spark, state, batch_id, first_day, lateness_days, history, min_mentions, ratio)

    w = distinct.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _run(spark, w, available_now)


def _emit_alerts(spark, state, batch_id, first_day, lateness_days, history, min_mentions, ratio, final: bool = False) -> None:
    """Write how the alerts change after a batch, or at the end of the input.

    Alerts of batch ``n`` are step ``2n``, those of an end of the input after it
    step ``2n + 1``, so a stream that goes on after an end knows its alerts."""
    from newslens.operators.reports import spike_alerts_from_daily

    first = first_day if isinstance(first_day, dt.date) else dt.date.fromisoformat(str(first_day))
    counts = spark.read.parquet(f"{state}/counts")
    new = F.col("step") == batch_id
    days = counts.agg(F.max("date_crawled").alias("last"), F.max(F.when(~new, F.col("date_crawled"))).alias("known"),
                      F.min(F.when(new, F.col("date_crawled"))).alias("touched")).first()
    if days["last"] is None:
        return
    late = dt.timedelta(days=lateness_days)
    through = days["last"] if final else days["last"] - late
    # Days that the batch touched or completed; earlier ones can't have changed.
    changed = [d for d in (days["touched"], days["known"] and days["known"] - late) if d]
    since = first if final else max(first, min(changed))
    if since > through:
        return
    near = counts.where(F.col("date_crawled") >= F.lit(since - dt.timedelta(days=history)))
    daily = near.groupBy("date_crawled", "name", "type").agg(F.sum("mentions").alias("mentions"))
    alerts = spike_alerts_from_daily(daily, since, through, history=history, min_mentions=min_mentions, ratio=ratio)
    step = 2 * batch_id + int(final)
    logged = alert_log(spark, state).where(F.col("date_crawled").between(F.lit(since), F.lit(through)) & (F.col("step") != step))
    both = alerts.withColumn("change", F.lit(1)).unionByName(logged.withColumn("change", -F.col("change")).drop("step"))
    write_step(_net(both).where("change != 0"), f"{state}/alerts", step)


def finish_spike_alerts(spark: SparkSession, state: str, *, first_day, history: int = 7,
                        min_mentions: int = 10, ratio: float = 3.0) -> None:
    """At the end of the input, emit alerts for every day not yet completed."""
    if not fs.exists(spark, f"{state}/counts"):
        return
    last = spark.read.parquet(f"{state}/counts").agg(F.max("step")).first()[0]
    if last is not None:
        _emit_alerts(spark, state, last, first_day, 0, history, min_mentions, ratio, final=True)


ALERT = ("date_crawled", "name", "type", "mentions", "baseline")


def _net(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*ALERT).agg(F.sum("change").cast("int").alias("change"))


def alert_log(spark: SparkSession, state: str) -> DataFrame:
    """What each step emitted (``change`` 1) or withdrew (-1)."""
    schema = "date_crawled date, name string, type string, mentions long, baseline double, change int, step int"
    if not fs.exists(spark, f"{state}/alerts"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{state}/alerts")


def read_alerts(spark: SparkSession, state: str) -> DataFrame:
    """The alerts that stand after everything that arrived so far."""
    return _net(alert_log(spark, state)).where("change > 0").drop("change")


def stream_windowed_tone(spark: SparkSession, source: str, out: str, checkpoint: str,
                         gazetteer: Gazetteer, lexicon: Lexicon, *, watermark: str = "7 days",
                         window: str = "1 hour", files_per_batch: int | None = None,
                         available_now: bool = True):
    """Hourly entity tone over publish time, English headlines. The watermark
    on publish time bounds the state: a window is emitted once the watermark
    passes it, and records older than the watermark are dropped as too late.

    Pages are often crawled days after they were published. Seven days cover
    nearly all of them but pages from an archive. The windows of the last seven
    days follow when newer records arrive."""
    from newslens.operators.mentions import annotated_articles
    from newslens.operators.prepare import midnight_utc

    _require_inline(gazetteer, lexicon)
    rows = article_stream(spark, source, files_per_batch=files_per_batch).where(F.col("language") == "en")
    rows = rows.withColumn("date_publish", F.coalesce("date_publish", midnight_utc("date_crawled")))
    rows = rows.withWatermark("date_publish", watermark).dropDuplicates(["article_id", "date_publish"])
    ann = annotated_articles(rows, gazetteer, lexicon, columns=("date_publish",), dedupe=False)
    m = mention_rows(ann, ("date_publish",))
    agg = m.groupBy(F.window("date_publish", window).alias("w"), "name", "type").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("score").alias("avg_score")
    )
    out_df = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "name", "type", "mentions", "avg_score")
    w = (out_df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return _run(spark, w, available_now)
