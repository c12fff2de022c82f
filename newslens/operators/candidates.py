"""Candidate entity names: capitalised phrases the gazetteer does not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import explode_positions

_RUN = "struct<start:int,words:array<string>>"


def capitalised_runs(annotated: DataFrame) -> DataFrame:
    """Distinct capitalised runs per article: maximal runs of consecutive
    tokens that start with an upper-case letter and lie outside every mention,
    except a run made of the title's first token alone. ``annotated`` carries
    ``_words`` and ``mentions``; returns ``article_id, candidate``."""

    def flag(t, i):
        covered = F.exists("mentions", lambda m: (m["first"] <= i) & (i <= m["last"]))
        return F.struct(i.alias("i"), t.alias("w"), (t.rlike(r"^\p{Lu}") & ~covered).alias("cap"))

    flagged = F.transform("_words", flag)
    empty = F.struct(F.lit(-1).alias("start"), F.array().cast("array<string>").alias("words"))
    init = F.struct(F.array().cast(f"array<{_RUN}>").alias("done"), empty.alias("cur"))

    def step(acc, x):
        cur = acc["cur"]
        grown = F.struct(
            F.when(F.size(cur["words"]) == 0, x["i"]).otherwise(cur["start"]).alias("start"),
            F.array_append(cur["words"], x["w"]).alias("words"),
        )
        closed = F.when(F.size(cur["words"]) > 0, F.array_append(acc["done"], cur)).otherwise(acc["done"])
        return F.when(x["cap"], F.struct(acc["done"].alias("done"), grown.alias("cur"))).otherwise(
            F.struct(closed.alias("done"), empty.alias("cur"))
        )

    def finish(acc):
        return F.when(F.size(acc["cur"]["words"]) > 0, F.array_append(acc["done"], acc["cur"])).otherwise(acc["done"])

    runs = F.aggregate(flagged, init, step, finish)
    kept = F.filter(runs, lambda r: ~((r["start"] == 0) & (F.size(r["words"]) == 1)))
    texts = F.array_distinct(F.transform(kept, lambda r: F.array_join(r["words"], " ")))
    return explode_positions(annotated, texts, "article_id", value="candidate").drop("pos")
