"""Jobs that run supplied (pretrained) models in the model slots.

The model runs inside an Arrow-batched UDF; everything around it stays in the
JVM: the articles are de-duplicated on ``article_id`` first (so each headline
is inferred once), tokens come from the built-in tokenizer, and tag runs are
merged into spans by :func:`newslens.operators.entities.chunk_tags`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions, token_texts
from newslens.operators import entities as E
from newslens.operators.prepare import dedupe_by_key
from newslens.operators.supplied import SuppliedClassifier, SuppliedEncoder, SuppliedTagger
from newslens.sources import lake
from newslens.sources import tables as T


def _distinct_words(spark, root) -> DataFrame:
    a = dedupe_by_key(T.articles(spark, root).select("article_id", "title"))
    return a.withColumn("_words", token_texts("title"))


def tag_tokens(spark: SparkSession, root: str, tagger: SuppliedTagger) -> DataFrame:
    """``article_id, position, token, tag`` from a supplied token classifier."""
    a = _distinct_words(spark, root)
    tagged = a.withColumn("_tags", tagger.tags(F.col("_words")))
    z = F.arrays_zip(F.col("_words").alias("t"), F.col("_tags").alias("g"))
    return explode_positions(tagged, z, "article_id", pos="position", value="z").select(
        "article_id", F.col("position").cast("int").alias("position"),
        F.col("z.t").alias("token"), F.col("z.g").alias("tag"),
    )


def embed_tokens(spark: SparkSession, root: str, encoder: SuppliedEncoder) -> DataFrame:
    """``article_id, position, token, vector`` from a supplied contextual encoder."""
    a = _distinct_words(spark, root)
    enc = a.withColumn("_vec", encoder.vectors(F.col("_words")))
    z = F.arrays_zip(F.col("_words").alias("t"), F.col("_vec").alias("v"))
    return explode_positions(enc, z, "article_id", pos="position", value="z").select(
        "article_id", F.col("position").cast("int").alias("position"),
        F.col("z.t").alias("token"), F.col("z.v").alias("vector"),
    )


def classify_sentiment(spark: SparkSession, root: str, classifier: SuppliedClassifier) -> DataFrame:
    """``article_id, label, positive, neutral, negative, score`` per distinct
    article from a supplied headline classifier."""
    a = dedupe_by_key(T.articles(spark, root).select("article_id", "title"))
    c = a.withColumn("_c", classifier.classify(F.col("title")))
    p = F.col("_c.probabilities")
    return c.select(
        "article_id", F.col("_c.label").alias("label"),
        *[F.try_element_at(p, F.lit(k)).alias(k) for k in ("positive", "neutral", "negative")],
    ).withColumn("score", F.col("positive") - F.col("negative"))


def extract_entities(spark: SparkSession, root: str, tagger: SuppliedTagger, *, day=None,
                     language: str = "en") -> DataFrame:
    """Entity lists of one crawl day and language from a supplied tagger:
    the model tags each distinct headline once, tag runs become spans and the
    spans are joined back to every record (duplicates kept)."""
    d = lake.crawl_day(day)
    rows = T.articles(spark, root).where((F.col("date_crawled") == F.lit(d)) & (F.col("language") == language))
    distinct = dedupe_by_key(rows.select("article_id", "title")).withColumn("_words", token_texts("title"))
    spans = distinct.select("article_id", E.chunk_tags(tagger.tags(F.col("_words"))).alias("_spans"))
    j = E.locate_spans(rows.join(spans, "article_id", "left").withColumn(
        "_spans", F.coalesce("_spans", F.array().cast(E.SPANS_TYPE))), "title")
    return j.select("article_id", F.col("title").alias("text"), "language",
                    E.entity_pairs(E.mentions("title")).alias("entities"))
