"""Command line: run the daily job for one crawl day and language.

    python -m newslens --lake s3a://bucket/articles --tables s3a://bucket/ref \
        --out s3a://bucket/entity_sentiment --day 2026-03-15 --language en
"""

from __future__ import annotations

import argparse


def main(argv=None) -> None:
    from pyspark.sql import SparkSession

    from newslens.plans.daily import run_daily
    from newslens.sources import tables

    p = argparse.ArgumentParser(prog="newslens", description=__doc__.splitlines()[0])
    p.add_argument("--lake", required=True, help="root of the article lake (partitioned by day and language)")
    p.add_argument("--tables", required=True, help="folder holding entity_names and tone_words")
    p.add_argument("--out", required=True, help="result folder (rows are appended)")
    p.add_argument("--day", default=None, help="crawl day, ISO date (default: yesterday, UTC)")
    p.add_argument("--language", default="en")
    p.add_argument("--partitions", type=int, default=None, help="rebalance to this many tasks")
    p.add_argument("--limit", type=int, default=None, help="cap the input at the N smallest article ids")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("newslens-daily").getOrCreate()
    run = run_daily(
        spark, args.lake, args.out, tables.gazetteer(spark, args.tables), tables.lexicon(spark, args.tables),
        day=args.day, language=args.language, partitions=args.partitions, limit=args.limit,
    )
    print(f"{run.day} {run.language}: {run.loaded} articles loaded, results appended to {run.path}")


if __name__ == "__main__":
    main()
