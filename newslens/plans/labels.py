"""Jobs over annotator tone labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.functions.text import page_key
from newslens.operators import labels as L
from newslens.operators.asof import version_at
from newslens.operators.mentions import annotated_articles
from newslens.operators.prepare import dedupe_by_key
from newslens.operators.sentiment import class_probabilities, polarity_score
from newslens.operators.trained import TrainedClassifier, train_classifier
from newslens.sources import tables as T
from newslens.sources.work import fresh_folder

log = logging.getLogger(__name__)


def _norm(spark, root) -> DataFrame:
    return L.normalise_labels(T.table(spark, root, "headline_labels"))


def normalise_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each annotator's latest valid label per article."""
    return _norm(spark, root)


def majority_label(spark: SparkSession, root: str) -> DataFrame:
    """Majority tone label per labelled article (NULL on a tie)."""
    return L.majority_label(_norm(spark, root))


def annotator_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise agreement of annotators on shared articles."""
    return L.annotator_agreement(_norm(spark, root))


def annotator_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of each annotator with the untied majority label."""
    norm = _norm(spark, root)
    return L.annotator_accuracy(norm, L.majority_label(norm))


def evaluate_tone_vs_labels(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of lexicon tone labels against majority labels."""
    gold = L.majority_label(_norm(spark, root)).where(F.col("label").isNotNull()).select(
        "article_id", F.col("label").alias("gold")
    )
    arts = T.articles(spark, root).join(gold.select("article_id"), "article_id", "left_semi")
    pred = annotated_articles(arts, None, T.lexicon(spark, root)).select(
        "article_id", F.col("label").alias("predicted")
    )
    return L.evaluate_against_gold(pred, gold)


def headline_as_labelled(given: DataFrame, articles: DataFrame) -> DataFrame:
    """For every label (``label_id, article_id, labelled_at``) the headline that
    the page showed at that time, and whether it is the labelled article's.

    A page is crawled again under new article ids. The version shown is its
    latest crawl at or before the label, ties to the larger id; it is null if
    there is none or the labelled article is unknown."""
    crawls = dedupe_by_key(articles.select("article_id", "url", "title", "crawled_at")).withColumn("thing", page_key("url"))
    labelled = given.select("label_id", "article_id", F.col("labelled_at").alias("at")).join(
        crawls.select("article_id", "thing", F.col("title").alias("labelled_title")), "article_id", "left")
    versions = crawls.select("thing", F.col("crawled_at").alias("at"), F.struct("article_id", "title").alias("version"))
    shown = version_at(labelled, versions)
    same = F.when(F.col("version").isNotNull(), F.col("version.title").eqNullSafe(F.col("labelled_title")))
    return shown.select("label_id", "article_id", F.col("version.article_id").alias("shown_article_id"),
                        F.col("version.title").alias("shown_title"), same.alias("same_title"))


def train_tone_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train a tone classifier on the majority labels of English headlines and
    score every English headline with it.

    Every fifth article by id is held out. How the held-out labels were
    predicted is logged and written beside the model, as ``<model_path>-held-out``
    (``gold, predicted, articles``). The model is saved under ``model_path``,
    by default in the working folder, for :meth:`TrainedClassifier.load`.
    """
    path = model_path or fresh_folder(spark, "tone-classifier")
    english = dedupe_by_key(T.articles(spark, root).where(F.col("language") == "en").select("article_id", "title"))
    gold = L.majority_label(_norm(spark, root)).where(F.col("label").isNotNull()).select("article_id", F.col("label").alias("gold"))
    labelled = english.join(gold, "article_id")
    held_out = F.col("article_id") % 5 == 0
    train_classifier(labelled.where(~held_out), text="title", label="gold").save(path)

    model = TrainedClassifier.load(path)
    predicted = model.answers(labelled.where(held_out), "title", "_c").select("article_id", F.col("_c.label").alias("predicted"))
    L.evaluate_against_gold(predicted, gold).write.parquet(f"{path}-held-out")
    found = spark.read.parquet(f"{path}-held-out").agg(
        F.sum("articles").alias("n"), F.sum(F.when(F.col("gold") == F.col("predicted"), F.col("articles"))).alias("right")).first()
    log.info("tone classifier %s: %s of %s held-out headlines right", path, found["right"] or 0, found["n"] or 0)

    p = class_probabilities("_c.probabilities")
    return model.answers(english, "title", "_c").select(
        "article_id", F.col("_c.label").alias("label"), *[p[k].alias(k) for k in ("positive", "neutral", "negative")],
        polarity_score(p["positive"], p["negative"]).alias("score"))
