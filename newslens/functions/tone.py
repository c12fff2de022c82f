"""Tone probabilities from a lexicon sum, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("positive", "neutral", "negative")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tone_probabilities(s) -> dict[str, Column]:
    """``softmax(s, 0.5, -s)`` over (positive, neutral, negative).

    The largest logit is subtracted before ``exp`` so large sums cannot
    overflow.
    """
    x = _col(s).cast("double")
    top = F.greatest(x, F.lit(0.5), -x)
    ep, en, eg = F.exp(x - top), F.exp(F.lit(0.5) - top), F.exp(-x - top)
    z = ep + en + eg
    return {"positive": ep / z, "neutral": en / z, "negative": eg / z}


def tone_label(positive, neutral, negative) -> Column:
    """Name of the largest probability."""
    p, n, g = _col(positive), _col(neutral), _col(negative)
    return (
        F.when((p >= n) & (p >= g), F.lit("positive"))
        .when(n >= g, F.lit("neutral"))
        .otherwise(F.lit("negative"))
    )


def polarity_score(positive, negative) -> Column:
    """``positive - negative`` on doubles, within [-1, 1]."""
    return _col(positive).cast("double") - _col(negative).cast("double")


def with_tone(df, s: str = "_s"):
    """Add ``positive, neutral, negative, score, label`` from the tone sum."""
    probs = tone_probabilities(s)
    out = df
    for name, c in probs.items():
        out = out.withColumn(name, c)
    return out.withColumn("score", polarity_score("positive", "negative")).withColumn(
        "label", tone_label("positive", "neutral", "negative")
    )
