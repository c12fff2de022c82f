"""Annotator tone labels: cleaning, majority vote, agreement, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID = ("positive", "neutral", "negative")


def normalise_labels(labels: DataFrame) -> DataFrame:
    """Trim and lower-case labels, drop anything but the three classes, and keep
    each annotator's latest label per article (ties to the larger label_id)."""
    clean = F.lower(F.regexp_replace(F.col("label"), r"(?U)^\s+|\s+$", ""))
    valid = labels.withColumn("label", clean).where(F.col("label").isin(*VALID))
    latest = valid.groupBy("annotator", "article_id").agg(
        F.max(F.struct("labelled_at", "label_id", "label")).alias("_l")
    )
    return latest.select("annotator", "article_id", F.col("_l.label_id").alias("label_id"), F.col("_l.label").alias("label"))


def majority_label(norm: DataFrame) -> DataFrame:
    """One label per article by majority vote; NULL when the top count ties."""
    per = norm.groupBy("article_id", "label").agg(F.count(F.lit(1)).alias("c"))
    g = per.groupBy("article_id").agg(
        F.sum("c").alias("votes"),
        F.max(F.struct("c", "label")).alias("_top"),
        F.max("c").alias("_m"),
        F.collect_list("c").alias("_cs"),
    )
    ties = F.size(F.filter("_cs", lambda c: c == F.col("_m")))
    return g.select(
        "article_id", F.col("votes").cast("long").alias("votes"),
        F.when(ties == 1, F.col("_top.label")).alias("label"),
    )


def annotator_agreement(norm: DataFrame) -> DataFrame:
    """Per annotator pair (a < b): shared articles, agreements and rate."""
    a = norm.select("article_id", F.col("annotator").alias("annotator_a"), F.col("label").alias("la"))
    b = norm.select("article_id", F.col("annotator").alias("annotator_b"), F.col("label").alias("lb"))
    j = a.join(b, "article_id").where(F.col("annotator_a") < F.col("annotator_b"))
    g = j.groupBy("annotator_a", "annotator_b").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(F.col("la") == F.col("lb")).alias("agreed")
    )
    return g.withColumn("rate", F.col("agreed") / F.col("shared"))


def evaluate_against_gold(predicted: DataFrame, gold: DataFrame) -> DataFrame:
    """Confusion counts of predicted labels (``article_id, predicted``) against
    gold labels (``article_id, gold``); articles missing on either side skip."""
    j = gold.join(predicted, "article_id")
    return j.groupBy("gold", "predicted").agg(F.count(F.lit(1)).alias("articles"))


def annotator_accuracy(norm: DataFrame, majority: DataFrame) -> DataFrame:
    """How often each annotator's label equals the (untied) majority label."""
    gold = majority.where(F.col("label").isNotNull()).select("article_id", F.col("label").alias("gold"))
    j = norm.join(gold, "article_id")
    g = j.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if(F.col("label") == F.col("gold")).alias("agreed")
    )
    return g.withColumn("rate", F.col("agreed") / F.col("labels"))
