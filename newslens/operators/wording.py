"""What is said about entities: words typical of their headlines, and the tone
words behind a change of their tone.

Both count words per entity in one pass. Each headline also adds a row without
a word (or without an entity), so the same aggregation gives the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions.text import let
from newslens.operators.lookup import bounded_broadcast
from newslens.sources.work import checkpointed


def _entities() -> Column:
    return F.array_distinct(F.transform("mentions", lambda m: F.struct(m["name"].alias("name"), m["type"].alias("type"))))


def keywords(annotated: DataFrame, *, k: int = 10, min_headlines: int = 3) -> DataFrame:
    """The ``k`` words most typical of each entity's headlines compared with all
    other headlines that mention someone, by log-likelihood ratio (``keyness``).

    ``annotated`` has each article once, with ``mentions`` and ``_words``. Words
    are compared in lower case, hold a letter and stand outside the mentions. A
    word counts if it is in at least ``min_headlines`` of the entity's headlines
    and in more of them than expected."""
    def outside(h):  # bound once: names aren't looked up again for every word
        kept = F.filter(h["words"], lambda w, i: w.rlike(r"\p{L}") & ~F.exists(h["mentions"], lambda m: i.between(m["first"], m["last"])))
        return F.array_distinct(F.transform(kept, F.lower))

    bound = F.struct(F.col("mentions"), F.col("_words").alias("words"))
    headlines = annotated.where(F.size("mentions") > 0).select(_entities().alias("_entities"), let(bound, outside).alias("_words"))
    anyone = F.array(F.lit(None).cast("struct<name: string, type: string>"))
    rows = headlines.select(F.explode(F.concat("_entities", anyone)).alias("e"), F.concat("_words", F.array(F.lit(None).cast("string"))).alias("_words"))
    counts = checkpointed(rows.select("e.name", "e.type", F.explode("_words").alias("word")).groupBy("name", "type", "word").agg(
        F.count(F.lit(1)).alias("headlines")))

    whole = counts.where("name is null and word is null").first()
    n = F.lit(float(whole["headlines"] if whole else 0))
    of_word = counts.where("name is null and word is not null").select("word", F.col("headlines").alias("_w"))
    of_entity = counts.where("name is not null and word is null").select("name", "type", F.col("headlines").alias("_e"))
    both = counts.where((F.col("headlines") >= min_headlines) & F.col("name").isNotNull() & F.col("word").isNotNull())
    both = both.join(of_word, "word").join(of_entity, ["name", "type"]).where(F.col("headlines") * n > F.col("_e") * F.col("_w"))

    e, w, seen = F.col("_e"), F.col("_w"), F.col("headlines")
    cells = [(seen, e, w), (e - seen, e, n - w), (w - seen, n - e, w), (n - e - w + seen, n - e, n - w)]
    terms = [F.when(o > 0, o * F.log(o * n / (row * column))).otherwise(0.0) for o, row, column in cells]
    best = Window.partitionBy("name", "type").orderBy(F.desc("keyness"), "word")
    ranked = both.withColumn("keyness", 2 * (terms[0] + terms[1] + terms[2] + terms[3])).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("name", "type", "rank", "word", "headlines", "keyness")


def tone_drivers(annotated: DataFrame, lexicon: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """How much each tone word added to the change of an entity's mean tone sum
    from one period of crawl days to another (first and last day included).

    ``annotated`` has each article once, with ``mentions``, ``_words`` and
    ``date_crawled``; ``lexicon`` has ``word`` and ``weight``. Entities need
    headlines in both periods. Contributions of an entity add up to the change."""
    def within(days):
        return F.col("date_crawled").between(*[F.lit(d).cast("date") for d in days]).cast("int")

    headline = F.array(F.lit(""))  # no token is empty
    rows = annotated.where(F.size("mentions") > 0).select(
        _entities().alias("_entities"), within(before).alias("_before"), within(after).alias("_after"),
        F.explode(F.concat(F.transform("_words", F.lower), headline)).alias("word")).where("_before + _after > 0")
    toned = rows.join(bounded_broadcast(lexicon.select("word", "weight").where("weight is not null")), "word", "left").where("weight is not null or word = ''")
    uses = checkpointed(toned.withColumn("e", F.explode("_entities")).groupBy("e.name", "e.type", "word", "weight").agg(
        F.sum("_before").alias("uses_before"), F.sum("_after").alias("uses_after")))
    headlines = uses.where("word = '' and uses_before > 0 and uses_after > 0").select(
        "name", "type", F.col("uses_before").alias("_n_before"), F.col("uses_after").alias("_n_after"))
    change = F.col("uses_after") / F.col("_n_after") - F.col("uses_before") / F.col("_n_before")
    return uses.where("word <> ''").join(headlines, ["name", "type"]).select(
        "name", "type", "word", "uses_before", "uses_after", (F.col("weight") * change).alias("contribution"))
