"""Upkeep of stored results: bringing them up to date after the gazetteer
changed, and checking them against the lake."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions, token_texts
from newslens.operators.entities import extract_entities
from newslens.operators.lookup import bounded_broadcast
from newslens.operators.models import Gazetteer, Lexicon
from newslens.operators.prepare import dedupe_by_key
from newslens.plans.results import analyse_pairs, replace_pairs, rows_of
from newslens.sources import fs, lake
from newslens.sources.work import checkpointed

PAIR = ("date_crawled", "language")


def index_tokens(lake_rows: DataFrame, index_root: str) -> None:
    """Write which headline holds which token, by crawl day and language. The
    days and languages among the rows are replaced, so each new crawl day can
    be added as it comes."""
    words = lake_rows.select(*PAIR, "article_id", F.array_distinct(token_texts("title")).alias("_words"))
    tokens = explode_positions(words, "_words", *PAIR, "article_id", value="token").drop("pos").distinct()
    (tokens.repartition(*PAIR, F.pmod(F.xxhash64("article_id"), F.lit(8))).sortWithinPartitions(*PAIR, "token")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PAIR).parquet(index_root))


def changed_names(old: Gazetteer, new: Gazetteer) -> DataFrame:
    """Names that only one of the gazetteers has, or has with this type."""
    a, b = old.names.select("name", "type"), new.names.select("name", "type")
    return a.exceptAll(b).unionByName(b.exceptAll(a)).select("name").distinct()


def articles_with_names(index: DataFrame, names: DataFrame) -> DataFrame:
    """``date_crawled, language, article_id`` of headlines that hold every word
    of one of the names, found in the token index."""
    words = names.select("name", F.array_distinct(F.split("name", " ")).alias("_words"))
    words = words.select("name", F.size("_words").alias("_n"), F.explode("_words").alias("token"))
    hits = index.join(bounded_broadcast(words), "token").groupBy(*PAIR, "article_id", "name").agg(
        F.count(F.lit(1)).alias("_found"), F.first("_n").alias("_n"))
    return hits.where("_found = _n").select(*PAIR, "article_id").distinct()


def reannotate(spark: SparkSession, lake_root: str, result_root: str, index_root: str, old: Gazetteer, new: Gazetteer,
               lexicon: Lexicon) -> DataFrame:
    """Bring a backfilled result table from the ``old`` gazetteer to the ``new``.

    The token index gives the headlines that a changed name can concern. Only
    they are read and annotated again. Where their entities differ, their rows
    are replaced, added or removed; the files of other crawl days and languages
    aren't touched. Returns the changed articles, once each:
    ``article_id, date_crawled, language, old_entities, new_entities``.
    """
    near = checkpointed(articles_with_names(spark.read.parquet(index_root), changed_names(old, new)))
    rows = lake.scan_articles(spark, lake_root).join(bounded_broadcast(near), [*PAIR, "article_id"], "left_semi")
    both = extract_entities(rows, old, text="title").withColumnRenamed("entities", "old_entities")
    both = extract_entities(both, new, text="title").withColumnRenamed("entities", "new_entities")
    changed = checkpointed(both.where(F.col("old_entities") != F.col("new_entities")))

    pairs = [tuple(r) for r in changed.select(*PAIR).distinct().collect()]
    if pairs:
        fresh = analyse_pairs(changed.drop("old_entities", "new_entities"), new, lexicon)
        if fs.exists(spark, result_root):
            stored = rows_of(spark.read.parquet(result_root), pairs).select(fresh.columns)
            ids = changed.select(*PAIR, "article_id").distinct()
            fresh = stored.join(bounded_broadcast(ids), [*PAIR, "article_id"], "left_anti").select(fresh.columns).unionByName(fresh)
        replace_pairs(fresh, result_root, pairs)
    return dedupe_by_key(changed).select("article_id", *PAIR, "old_entities", "new_entities")


def _row_hash(df: DataFrame) -> Column:
    """Hash of a whole row. Nulls are marked, as a plain hash passes over them."""
    simple = [F.to_json(f.name) if f.dataType.typeName() in ("array", "map", "struct") else F.col(f.name) for f in df.schema]
    return F.xxhash64(*simple, *[F.col(c).isNull() for c in df.columns])


def fingerprints(rows: DataFrame, name: str) -> DataFrame:
    """Per crawl day and language the number of rows (``name``) and the sum of
    their hashes, which doesn't depend on their order but on every copy."""
    return rows.groupBy(*PAIR).agg(F.count(F.lit(1)).alias(name), F.sum(_row_hash(rows).cast("decimal(20,0)")).alias(f"_{name}"))


def audit_results(spark: SparkSession, lake_root: str, result_root: str, gazetteer: Gazetteer, lexicon: Lexicon) -> DataFrame:
    """Compare a result table with what the lake gives, without changing it.

    Every crawl day and language of the lake gets one row with the number of
    rows ``expected`` and ``stored``, and how many are ``missing`` and
    ``surplus``, copies counted. Fingerprints tell which of them differ; only
    those are compared row by row.
    """
    articles = lake.scan_articles(spark, lake_root)
    expected = analyse_pairs(articles, gazetteer, lexicon)
    stored = spark.read.parquet(result_root).select(expected.columns)
    both = articles.select(*PAIR).distinct().join(fingerprints(expected, "expected"), [*PAIR], "left").join(
        fingerprints(stored, "stored"), [*PAIR], "left")
    both = checkpointed(both.fillna(0, ["expected", "stored"]))
    same = (F.col("expected") == F.col("stored")) & F.col("_expected").eqNullSafe(F.col("_stored"))
    pairs = [tuple(r) for r in both.where(~same).select(*PAIR).collect()]

    wanted = analyse_pairs(rows_of(articles, pairs), gazetteer, lexicon)
    rows = wanted.withColumn("_balance", F.lit(1)).unionByName(rows_of(stored, pairs).withColumn("_balance", F.lit(-1)))
    balance = rows.groupBy(*expected.columns).agg(F.sum("_balance").alias("_balance")).groupBy(*PAIR).agg(
        F.sum(F.greatest("_balance", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("_balance"), F.lit(0))).alias("surplus"))
    return both.join(balance, [*PAIR], "left").fillna(0, ["missing", "surplus"]).select(
        *PAIR, "expected", "stored", "missing", "surplus")
