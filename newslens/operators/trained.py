"""A tone classifier trained on labelled headlines.

Multinomial logistic regression over hashed words. Spark ML spreads the training
over the cluster and applies the model in the JVM. The number of features is
fixed, so the model doesn't grow with the labels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import token_texts
from newslens.functions.tone import LABELS, tone_label

FEATURES = 1 << 16


def headline_terms(text: str) -> Column:
    """The lower-cased tokens of a text."""
    return F.transform(token_texts(text), F.lower)


@dataclass(frozen=True)
class TrainedClassifier:
    """Takes the place of the lexicon in every job that scores headlines."""

    model: PipelineModel

    def answers(self, df: DataFrame, text: str, name: str) -> DataFrame:
        """Add ``name``, ``struct<label, probabilities: map>``. Equal texts get
        equal answers; a null text is an empty one."""
        scored = self.model.transform(df.withColumn("_terms", headline_terms(text)))
        p = vector_to_array("_probability")
        by_label = [F.get(p, i) for i in range(len(LABELS))]
        answer = F.struct(tone_label(*by_label).alias("label"),
                          F.create_map(*[x for pair in zip(map(F.lit, LABELS), by_label) for x in pair]).alias("probabilities"))
        return scored.withColumn(name, answer).drop("_terms", "_features", "_raw", "_probability", "_predicted")

    def save(self, path: str) -> None:
        self.model.write().save(path)

    @staticmethod
    def load(path: str) -> TrainedClassifier:
        return TrainedClassifier(PipelineModel.load(path))


def train_classifier(labelled: DataFrame, *, text: str = "text", label: str = "label", penalty: float = 0.03) -> TrainedClassifier:
    """Learn from headlines with a ``positive``, ``neutral`` or ``negative``
    label; others are left out. Without any such label, an error is raised."""
    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col(label)) - 1
    rows = labelled.select(headline_terms(text).alias("_terms"), number.cast("double").alias("_label")).where("_label >= 0")
    if rows.isEmpty():
        raise ValueError("no labelled headlines to learn from")
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", rawPredictionCol="_raw", probabilityCol="_probability",
                                    predictionCol="_predicted", family="multinomial", regParam=penalty)
    hashed = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES, binary=True)
    # A class without labels still has its place in the answer.
    smallest = labelled.sparkSession.createDataFrame([([], float(i)) for i in range(len(LABELS))], "_terms array<string>, _label double")
    return TrainedClassifier(Pipeline(stages=[hashed, regression]).fit(rows.unionByName(smallest)))
