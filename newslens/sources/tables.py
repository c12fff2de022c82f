"""Reading the lookup and label tables that sit beside the article lake.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``:
``articles``, ``headline_labels``, ``entity_names``, ``tone_words``,
``token_vectors``, ``tag_head`` and ``source_sites``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newslens.operators.models import Gazetteer, Lexicon


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def articles(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "articles")


def gazetteer(spark: SparkSession, root: str) -> Gazetteer:
    return Gazetteer(table(spark, root, "entity_names"))


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon(table(spark, root, "tone_words"))
