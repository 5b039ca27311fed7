"""Command line: run the batch jobs over a tables folder.

    python -m platecheck analyze  TABLES OUT [--grain violation|visit] [--as-of-year 2025]
    python -m platecheck prepare  TABLES OUT
    python -m platecheck findings TABLES
    python -m platecheck insights RUN OUT
    python -m platecheck crawl    URL OUT --feed inspections|lots
    python -m platecheck ingest   OUT --feed inspections|lots
    python -m platecheck refresh  PAGES OUT

``analyze`` writes the analysis table, the six reports and their CSV
exports under OUT; ``prepare`` writes the distinct landing tables and the
name-level join; ``findings`` prints the headline findings; ``insights``
writes findings and chart tables from the exports that ``analyze`` left in
RUN.  ``crawl`` publishes a live feed's records to its topic under OUT and
``ingest`` lands the topic's new messages; ``refresh`` does everything from
the stored feed pages in PAGES to the findings.  The session is
taken from the environment (``spark-submit`` settings), falling back to a
local one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from platecheck.plans import analysis, complete, findings, prepare, refresh
from platecheck.streaming import feeds
from platecheck.streaming.ingest import running_counts


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName("platecheck")
    try:
        return builder.getOrCreate()
    except Exception:
        from platecheck.session import local_session

        return local_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platecheck")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("analyze")
    run.add_argument("tables")
    run.add_argument("out")
    run.add_argument("--grain", default="violation", choices=["violation", "visit"])
    run.add_argument("--as-of-year", type=int, default=2025)
    prep = commands.add_parser("prepare")
    prep.add_argument("tables")
    prep.add_argument("out")
    find = commands.add_parser("findings")
    find.add_argument("tables")
    show = commands.add_parser("insights")
    show.add_argument("run")
    show.add_argument("out")
    crawl = commands.add_parser("crawl")
    crawl.add_argument("url")
    crawl.add_argument("out")
    land = commands.add_parser("ingest")
    land.add_argument("out")
    for command in (crawl, land):
        command.add_argument("--feed", required=True, choices=list(feeds.FEEDS))
    whole = commands.add_parser("refresh")
    whole.add_argument("pages")
    whole.add_argument("out")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "analyze":
        result = complete.run_analysis(spark, args.tables, args.out, args.grain, args.as_of_year)
        complete.report_row_counts(spark, result).show(truncate=False)
    elif args.command == "prepare":
        out = prepare.prepare(spark, args.tables, args.out)
        prepare.preview(spark.read.parquet(out.joined_names)).show(truncate=False)
        prepare.join_coverage(spark.read.parquet(out.joined_names), "assesstot", "joined_names").show()
    elif args.command == "insights":
        findings.write_insights(spark, args.run, args.out)["key_findings"].show(truncate=False)
    elif args.command == "crawl":
        feeds.publish_crawl(spark, args.url, feeds.FeedLocation(args.out), args.feed)
    elif args.command == "ingest":
        location = feeds.FeedLocation(args.out)
        feeds.land_topic(spark, location, args.feed)
        running_counts(spark, location.landing(args.feed)).show()
    elif args.command == "refresh":
        result = refresh.refresh(spark, args.pages, args.out)
        complete.report_row_counts(spark, result).show(truncate=False)
    else:
        analysis.key_findings(spark, args.tables).show(truncate=False)


if __name__ == "__main__":
    main()
