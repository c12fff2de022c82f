"""Corpus jobs over a folder of Parquet tables, ``<folder>/<table>.parquet``.

Each takes ``(spark, folder)`` and covers the whole table. Tokenizer files are
read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.byte_tokens import round_trip
from newslens.llm.language import fit_languages, language_of
from newslens.llm.main_text import extracted
from newslens.llm.near_duplicates import text_classes
from newslens.llm.nearest import nearest
from newslens.llm.ngram_model import learn, text_score
from newslens.llm.packing import packed_documents
from newslens.llm.periodic import periodic_runs
from newslens.llm.quality import fit_quality, quality_score
from newslens.llm.repeats import cut_repeats
from newslens.llm.shards import sharded
from newslens.llm.top_scores import top_scores

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Texts below this probability of being good are rejected.
GOOD = 0.7


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Texts can be long, so the session is set to send
    Python only 1000 rows at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Fold of a document, by the CRC-32 of its id written as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, class_id`` for every document; documents of one class are
    copies or near copies of each other."""
    return text_classes(read(spark, folder, "documents")).select("doc_id", "class_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packed_documents(read(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. Fold 2 of 4 is held out: its labels are not
    learned from, so they can measure the scores."""
    docs, held = read(spark, folder, "documents"), fold(4).eqNullSafe(2)
    model = fit_quality(docs, read(spark, folder, "labels").where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. Fold 1 of 3 is held out: its languages are
    not learned from, so they can measure the predictions."""
    docs, held = read(spark, folder, "documents"), fold(3).eqNullSafe(1)
    found = language_of("text", fit_languages(docs.where(~held)))
    return docs.select("doc_id", held.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and what remains."""
    cut = cut_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest whole-number scores for every 20th embedding."""
    return top_scores(read(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding, as the curves find them."""
    return nearest(read(spark, folder, "embeddings"), complete=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, folder, "pages").select("page_id", "url", extracted("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level token ids, and of what they
    decode to."""
    coded = round_trip(read(spark, folder, "documents").select("doc_id", "text"), tokenizer_file(BYTE_RANKS))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard, and a place in it, for every document. Shards are of nearly
    equal size in bytes."""
    return sharded(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) the number of its periodic runs, the
    one that comes round most often, and digests of all runs and of the text
    that is left when each run keeps only its first period."""
    runs = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    # The most periods first; then the smallest start, then the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.array_max(ranked).alias("top"),
                      F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return out.select("doc_id", "n_runs", (-F.col("top.start")).alias("start"), "top.length", (-F.col("top.period")).alias("period"),
                      F.expr("1000 * top.length div -top.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a language model of the corpus.
    Fold 1 of 5 is held out: the model doesn't learn from it."""
    docs, held = read(spark, folder, "documents"), fold(5).eqNullSafe(1)
    model = learn(docs.where(~held))
    scored = docs.select("doc_id", held.alias("held_out"), text_score("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score")
