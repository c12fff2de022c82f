"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where
``docs`` has the columns of the ``documents`` table and ``folder`` holds the
tables, and returns what it keeps. The output of each is written and read again
before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.llm.jobs import GOOD, WORD_VOCABULARY, read, tokenizer_file
from newslens.llm.language import UNKNOWN, fit_languages, language_of
from newslens.llm.near_duplicates import one_per_class
from newslens.llm.packing import packed_documents
from newslens.llm.quality import fit_quality, quality_score
from newslens.llm.repeats import without_repeats
from newslens.llm.tables import written

#: Documents whose language is less certain than this are rejected.
SURE = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labels to
    learn from, all stay."""
    model = fit_quality(docs, read(spark, folder, "labels"))
    if not model.learned:
        return docs
    return docs.where(quality_score("text", model) >= GOOD)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language. The others get the predicted
    language where they had none. If no document has a language, all stay."""
    model = fit_languages(docs)
    if not model.learned:
        return docs
    kept = docs.withColumn("_found", language_of("text", model))
    kept = kept.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= SURE))
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_class(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that also stand elsewhere. Documents with nothing left go."""
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).where("trim(text) <> ''").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packed_documents(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("language", known_language),
    ("near_duplicates", without_near_copies),
    ("repeats", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
