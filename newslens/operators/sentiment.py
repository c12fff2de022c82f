"""Headline tone: classification, scores and per-entity labels.

The default classifier is a lexicon (:class:`newslens.operators.models.Lexicon`):
the tone sum is computed in the same join pass as the entity lookup, and the
probabilities, score and label are plain column arithmetic on that sum. Every
value is computed on the row it belongs to, so no positional re-alignment of
scores to articles is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.tone import polarity_score, tone_label, tone_probabilities
from newslens.operators.annotate import annotate
from newslens.operators.models import Lexicon
from newslens.operators.supplied import SuppliedClassifier
from newslens.operators.trained import TrainedClassifier

SCORE_COLUMNS = ("positive", "neutral", "negative", "score")


def label_entities(entities, label) -> Column:
    """Append the headline label to each ``[name, type]``; ``[]`` stays ``[]``."""
    e = F.col(entities) if isinstance(entities, str) else entities
    lab = F.col(label) if isinstance(label, str) else label
    return F.transform(e, lambda x: F.concat(x, F.array(F.coalesce(lab, F.lit("")))))


def tone_columns(s) -> dict[str, Column]:
    """``positive, neutral, negative, score, label`` from a tone sum column."""
    p = tone_probabilities(s)
    return {
        **p,
        "score": polarity_score(p["positive"], p["negative"]),
        "label": tone_label(p["positive"], p["neutral"], p["negative"]),
    }


def class_probabilities(metadata) -> dict[str, Column]:
    """Pull the three class probabilities out of a ``map<string, string>`` (or
    numeric map) of classifier metadata; a missing or unparsable value is NULL."""
    m = F.col(metadata) if isinstance(metadata, str) else metadata
    return {k: F.try_element_at(m, F.lit(k)).cast("string").try_cast("double") for k in ("positive", "neutral", "negative")}


def explode_predictions(df: DataFrame, annotations: str, *, key: str = "article_id") -> DataFrame:
    """One row per classifier annotation (``struct<result, metadata>``), the
    row key kept; a row without annotations keeps one row with NULLs."""
    return df.select(key, F.explode_outer(annotations).alias("prediction"))


def first_prediction(annotations) -> Column:
    """The first annotation of a row (NULL when there is none), so scores stay
    on the row they belong to."""
    a = F.col(annotations) if isinstance(annotations, str) else annotations
    return F.try_element_at(a, F.lit(1))


def flatten_label(annotations) -> Column:
    """The labels (``result`` fields) of a row joined with no separator; no
    annotations give ``""``."""
    a = F.col(annotations) if isinstance(annotations, str) else annotations
    return F.array_join(F.transform(a, lambda x: x["result"]), "")


def with_tone_sum(df: DataFrame, lexicon: Lexicon, *, text: str = "text", key: str = "article_id",
                  distinct: bool = False) -> DataFrame:
    """Add the lexicon tone sum ``_s`` (NULL or empty text gives 0)."""
    return annotate(df, key=key, text=text, lexicon=lexicon, distinct=distinct).drop("_words", "_spans")


def classify_sentiment(df: DataFrame, lexicon: Lexicon, *, text: str = "text", key: str = "article_id",
                       distinct: bool = False) -> DataFrame:
    """Add ``label``, ``probabilities`` (map of the three classes) and ``score``."""
    out = df if "_s" in df.columns else with_tone_sum(df, lexicon, text=text, key=key, distinct=distinct)
    t = tone_columns("_s")
    probs = F.create_map(
        F.lit("positive"), t["positive"], F.lit("neutral"), t["neutral"], F.lit("negative"), t["negative"]
    )
    return out.withColumn("label", t["label"]).withColumn("probabilities", probs).withColumn(
        "score", t["score"]
    ).drop("_s")


def _model_tone(df: DataFrame, classifier: SuppliedClassifier | TrainedClassifier, text: str) -> tuple[DataFrame, dict[str, Column]]:
    """``df`` with the classifier's answer in ``_c``, and the tone columns from it."""
    p = class_probabilities("_c.probabilities")
    tone = {**p, "score": polarity_score(p["positive"], p["negative"]), "label": F.col("_c.label")}
    if isinstance(classifier, TrainedClassifier):
        return classifier.answers(df, text, "_c"), tone
    return df.withColumn("_c", classifier.classify(F.col(text))), tone


def score_sentiment(df: DataFrame, lexicon: Lexicon | SuppliedClassifier | TrainedClassifier | None = None, *, text: str = "text",
                    key: str = "article_id", entities: str = "entities",
                    distinct: bool = False) -> DataFrame:
    """Score each headline that already carries its entity list.

    Adds ``positive, neutral, negative, score`` and
    ``Predicted_Entity_and_Sentiment`` (each ``[name, type]`` with the headline
    label appended) and drops ``entities``. Other columns pass through. If the
    rows already carry a tone sum ``_s`` from the entity pass, the lexicon is
    not consulted again. A supplied or trained classifier can stand in for the
    lexicon; its label is then stamped on the entities.
    """
    required = {text, entities}
    missing = sorted(required - set(df.columns))
    if missing:
        raise ValueError(f"input lacks column(s) {missing}")
    if isinstance(lexicon, SuppliedClassifier | TrainedClassifier):
        out, t = _model_tone(df, lexicon, text)
    else:
        out, t = df, tone_columns("_s")
        if "_s" not in out.columns:
            if lexicon is None:
                raise ValueError("a lexicon is needed when rows carry no tone sum")
            out = with_tone_sum(out, lexicon, text=text, key=key, distinct=distinct)
    for name in SCORE_COLUMNS:
        out = out.withColumn(name, t[name])
    out = out.withColumn("Predicted_Entity_and_Sentiment", label_entities(entities, t["label"]))
    return out.drop("_s", "_c", entities)
