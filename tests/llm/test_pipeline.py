"""The stages from raw documents to packed sequences, in order."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture()
def folder(spark, sf_small, scratch):
    """The sample documents without any label."""
    spark.read.parquet(f"{sf_small}/labels.parquet").limit(0).write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_works_on_what_the_one_before_kept(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns, name
        ids = [r.doc_id for r in kept.collect()]
        assert len(set(ids)) == len(ids) and 0 < len(ids) <= len(left) and left.issuperset(ids), name
        docs, left = kept, set(ids)
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == left


def test_nothing_to_learn_from_drops_nothing(spark, folder, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.good_documents(spark, docs, folder).count() == docs.count()
    assert corpus_pipeline.known_language(spark, docs, folder).count() == docs.count()


def test_empty_documents(spark, folder, sf_small):
    spark.read.parquet(f"{sf_small}/documents.parquet").limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
