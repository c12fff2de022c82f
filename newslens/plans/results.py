"""Jobs that maintain result folders: backfill, rerun, upsert, compaction,
de-duplication and crawl validation.

Result tables partitioned by ``date_crawled`` and ``language`` are written
with dynamic partition overwrite, so a job replaces exactly the pairs it
recomputes and leaves every other partition untouched; a pair that a stopped
job wrote in part is simply rewritten. Progress is recorded as a small table
of finished pairs next to the results.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.prepare import fill_publish_date, headline_as_text
from newslens.operators.sites import validate_records
from newslens.plans.daily import RESULT_COLUMNS, analyse_headlines
from newslens.sources import fs, lake
from newslens.sources.work import checkpointed

PAIR_SCHEMA = T.StructType([
    T.StructField("date_crawled", T.DateType()),
    T.StructField("language", T.StringType()),
])


def _prepare_lake_rows(df: DataFrame) -> DataFrame:
    """Lake rows ready for analysis: ``text``, publish time filled with each
    row's own crawl day."""
    return fill_publish_date(headline_as_text(df), "date_crawled")


def analyse_pairs(lake_rows: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon) -> DataFrame:
    """Daily analysis over rows of any number of crawl days and languages;
    the result keeps ``date_crawled`` for partitioning."""
    return analyse_headlines(_prepare_lake_rows(lake_rows), gazetteer, lexicon, extra=("date_crawled",))


def by_partition(df: DataFrame) -> DataFrame:
    """Rows of a crawl day and language together, so that a partitioned write
    makes few files. Large partitions are split by size, small ones share a task."""
    return df.hint("rebalance", F.col("date_crawled"), F.col("language"))


def _write_pairs(df: DataFrame, result_root: str) -> None:
    with lake.open_partitions(df.sparkSession):
        (by_partition(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("date_crawled", "language").parquet(result_root))


def _done_pairs(spark: SparkSession, state: str) -> DataFrame:
    if fs.exists(spark, state):
        return spark.read.schema(PAIR_SCHEMA).parquet(state)
    return spark.createDataFrame([], PAIR_SCHEMA)


def rows_of(lake_rows: DataFrame, pairs: list[tuple]) -> DataFrame:
    """Rows of the given (crawl day, language) pairs. The days and languages
    prune partitions; a join with the pairs decides."""
    wanted = lake_rows.sparkSession.createDataFrame(pairs, PAIR_SCHEMA)
    near = lake_rows.where(
        F.col("date_crawled").isin(sorted({d for d, _ in pairs})) & F.col("language").isin(sorted({x for _, x in pairs}))
    )
    return near.join(F.broadcast(wanted), ["date_crawled", "language"], "left_semi")


def _empty_pairs(result_root: str, rows: DataFrame, pairs: list[tuple]) -> None:
    """Leave no old rows of recomputed pairs that now have no result: their
    partitions, which a dynamic overwrite doesn't touch, become empty."""
    spark = rows.sparkSession
    for day, language in pairs:
        path = lake.partition_path(result_root, day, language)
        if fs.exists(spark, path):
            old = spark.read.parquet(result_root).where(
                (F.col("date_crawled") == F.lit(day)) & (F.col("language") == F.lit(language)))
            if not old.isEmpty():
                rows.drop("date_crawled", "language").limit(0).write.mode("overwrite").parquet(path)


def replace_pairs(df: DataFrame, result_root: str, pairs: list[tuple]) -> None:
    """Replace the result rows of exactly these pairs by ``df``."""
    df = checkpointed(df)
    _write_pairs(df, result_root)
    found = {tuple(r) for r in df.select("date_crawled", "language").distinct().collect()}
    _empty_pairs(result_root, df, [p for p in pairs if p not in found])


def backfill(
    spark: SparkSession,
    lake_root: str,
    result_root: str,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    *,
    state: str | None = None,
    pairs_per_job: int | None = None,
    stop_after_jobs: int | None = None,
) -> list[tuple]:
    """Run the daily job for every (crawl day, language) in the lake that is
    not yet recorded as done, ``pairs_per_job`` pairs per write job (all at
    once by default). Each job overwrites only its own pairs and then records
    them, so a restart skips finished pairs and rewrites a partial one.

    ``stop_after_jobs`` ends the run early, as an interrupted run would.
    Returns the pairs processed by this call.
    """
    state = state or result_root.rstrip("/") + "_done"
    lake_df = lake.scan_articles(spark, lake_root)
    present = lake_df.select("date_crawled", "language").distinct()
    pending = present.join(_done_pairs(spark, state), ["date_crawled", "language"], "left_anti")
    # One row per crawl day and language: a small list, planned on the driver.
    todo = sorted((r["date_crawled"], r["language"]) for r in pending.collect())
    step = pairs_per_job or max(len(todo), 1)
    processed: list[tuple] = []
    for job, i in enumerate(range(0, len(todo), step)):
        if stop_after_jobs is not None and job >= stop_after_jobs:
            break
        batch = todo[i:i + step]
        replace_pairs(analyse_pairs(rows_of(lake_df, batch), gazetteer, lexicon), result_root, batch)
        spark.createDataFrame(batch, PAIR_SCHEMA).coalesce(1).write.mode("append").parquet(state)
        processed.extend(batch)
    return processed


def rerun_day(
    spark: SparkSession,
    lake_root: str,
    result_root: str,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    *,
    day,
    language: str = "en",
    state: str | None = None,
) -> None:
    """Recompute one crawl day and language and replace just that partition
    of the result table."""
    d = lake.crawl_day(day)
    rows = lake.read_partition(spark, lake_root, d, language)
    replace_pairs(analyse_pairs(rows, gazetteer, lexicon), result_root, [(d, language)])
    state = state or result_root.rstrip("/") + "_done"
    done = _done_pairs(spark, state).where(
        (F.col("date_crawled") == F.lit(d)) & (F.col("language") == F.lit(language))
    )
    if done.isEmpty():
        spark.createDataFrame([(d, language)], PAIR_SCHEMA).write.mode("append").parquet(state)


UPSERT_COLUMNS = (*RESULT_COLUMNS, "url", "date_crawled")


def _latest_per_url(df: DataFrame) -> DataFrame:
    """Per url the row with the latest ``crawled_at`` (ties to the larger
    ``article_id``); a partially aggregated ``max`` over a struct, so a hot
    url never gathers its rows in one task."""
    rest = [c for c in df.columns if c not in ("url", "crawled_at", "article_id")]
    g = df.groupBy("url").agg(F.max(F.struct("crawled_at", "article_id", *rest)).alias("_l"))
    return g.select("url", "_l.*")


def upsert_day(current: DataFrame | None, day_rows: DataFrame, gazetteer: Gazetteer, lexicon: Lexicon) -> DataFrame:
    """Merge one crawl day into the url-keyed table: the newer version of a url
    wins. A url whose newest version mentions no entity stays as a row marked
    ``deleted``, so that an older version merged later doesn't bring it back."""
    from newslens.operators.entities import extract_entities
    from newslens.operators.sentiment import score_sentiment

    prepared = _prepare_lake_rows(day_rows)
    ent = extract_entities(prepared, gazetteer, text="text", lexicon=lexicon)
    scored = score_sentiment(ent.withColumn("deleted", F.size("entities") == 0), lexicon, text="text")
    new = scored.select(*UPSERT_COLUMNS, "crawled_at", "deleted")
    if current is not None:
        new = current.select(*UPSERT_COLUMNS, "crawled_at", "deleted").unionByName(new)
    return _latest_per_url(new)


def _version_folders(table_root: str, version: int, after: int = 0) -> list[str]:
    """The few folders that together hold what versions ``after + 1`` to
    ``version`` merged. Version ``v`` merges as many versions, its own included,
    as the largest power of two that divides ``v``."""
    folders = []
    while version > after:
        folders.append(f"{table_root}/v{version:05d}")
        version -= version & -version
    return folders


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of one version of the url-keyed table."""
    table_root, version = path.rstrip("/").rsplit("/v", 1)
    rows = spark.read.parquet(*_version_folders(table_root, int(version)))
    return _latest_per_url(rows).where(~F.col("deleted")).drop("deleted", "crawled_at")


def upsert_by_url(
    spark: SparkSession,
    lake_root: str,
    table_root: str,
    gazetteer: Gazetteer,
    lexicon: Lexicon,
    *,
    days=None,
) -> str:
    """Merge crawl days, in order, into a url-keyed table kept as versions under
    ``table_root`` (``v00001``, ...); each version is written completely before
    the next day reads it. A day is merged with the latest versions only, ever
    more of them at ever longer intervals, so a row is rewritten a few times
    and not once for every later day. Returns the newest version's path, for
    :func:`read_upserted`. Existing versions are kept; the newest complete one
    is current."""
    lake_df = lake.scan_articles(spark, lake_root)
    if days is None:
        days = sorted(r["date_crawled"] for r in lake_df.select("date_crawled").distinct().collect())
    version = 0
    while fs.exists(spark, f"{table_root}/v{version + 1:05d}/_SUCCESS"):
        version += 1
    for d in days:
        version += 1
        recent = _version_folders(table_root, version - 1, version - (version & -version))
        current = spark.read.parquet(*recent) if recent else None
        merged = upsert_day(current, lake_df.where(F.col("date_crawled") == F.lit(d)), gazetteer, lexicon)
        merged.write.mode("errorifexists").parquet(f"{table_root}/v{version:05d}")
    return f"{table_root}/v{version:05d}" if version else None


def _swap_in(spark: SparkSession, path: str, staged: str) -> str:
    """Replace folder ``path`` by ``staged``: the original is renamed aside
    (kept as a backup), then the staged folder takes its name. Returns the
    backup path."""
    backup = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex[:8]}"
    if not fs.rename(spark, path, backup):
        raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(spark, staged, path):
        fs.rename(spark, backup, path)
        raise RuntimeError(f"could not move {staged} into place; {path} restored")
    return backup


def _rewrite(spark: SparkSession, path: str, transform, *, partition_cols=()) -> str:
    staged = f"{path.rstrip('/')}.staged-{uuid.uuid4().hex[:8]}"
    src = spark.read.parquet(path)
    out = transform(src)
    w = out.write.mode("errorifexists")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    with lake.open_partitions(spark):
        w.parquet(staged)
    return _swap_in(spark, path, staged)


def compact_folder(spark: SparkSession, path: str, *, target_file_bytes: int = 256 << 20,
                   partition_cols=()) -> str:
    """Rewrite a folder of many small files into files of about
    ``target_file_bytes`` with the same rows and schema. The new files are
    written beside the folder and swapped in only when complete, so a stop
    midway loses nothing. Returns the path of the kept original."""
    files = max(1, math.ceil(fs.size_bytes(spark, path) / target_file_bytes))

    def transform(df):
        if partition_cols:
            return df.hint("rebalance", *[F.col(c) for c in partition_cols])
        return df.repartition(files)

    return _rewrite(spark, path, transform, partition_cols=partition_cols)


def dedupe_folder(spark: SparkSession, path: str, *, partition_cols=()) -> str:
    """Rewrite a result folder keeping one copy of each distinct row, with
    the same staged swap as :func:`compact_folder`."""
    return _rewrite(spark, path, lambda df: df.distinct(), partition_cols=partition_cols)


REQUIRED_ARTICLE_SCHEMA = {
    "article_id": T.LongType(),
    "url": T.StringType(),
    "source_domain": T.StringType(),
    "title": T.StringType(),
    "date_publish": T.TimestampType(),
    "date_crawled": T.DateType(),
    "language": T.StringType(),
    "crawled_at": T.TimestampType(),
}


def check_schema(df: DataFrame, required=REQUIRED_ARTICLE_SCHEMA) -> None:
    """Fail, naming the column, if a required column is missing or mistyped.
    Uses only the schema, so no row is read."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, typ in required.items():
        if name not in fields:
            raise ValueError(f"required column '{name}' is missing")
        if fields[name] != typ:
            raise ValueError(f"column '{name}' has type {fields[name].simpleString()}, expected {typ.simpleString()}")


def validate_articles(
    spark: SparkSession,
    articles: DataFrame,
    accepted_root: str,
    quarantine_root: str,
) -> None:
    """Check the crawl schema, then write accepted records partitioned by crawl
    day and language and quarantined records, with their reason, apart."""
    check_schema(articles)
    checked = checkpointed(validate_records(articles))
    with lake.open_partitions(spark):
        by_partition(checked.where(F.col("reason").isNull()).drop("reason")).write.mode("errorifexists").partitionBy(
            "date_crawled", "language"
        ).parquet(accepted_root)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine_root)
