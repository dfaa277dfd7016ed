"""Command-line jobs.  Each reads its inputs from the given locations, runs
on the active (or a new) Spark session and stores its output; nothing is
collected on the driver."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from adlens.plans import geo as geo_jobs
from adlens.plans import ingest as ingest_jobs
from adlens.plans import reports
from adlens.plans.profiles import DEFAULT_DAY, build_user_profiles


def _session() -> SparkSession:
    return SparkSession.builder.appName("adlens").getOrCreate()


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="adlens", description=__doc__)
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="raw log text to typed Parquet")
    s.add_argument("raw"), s.add_argument("out"), s.add_argument("--quarantine")

    s = sub.add_parser("region-counts", help="events per province/city as JSON folders")
    s.add_argument("log"), s.add_argument("out")

    s = sub.add_parser("region-funnel", help="region funnel as Parquet by province/city")
    s.add_argument("log"), s.add_argument("out")

    s = sub.add_parser("funnel", help="one standard funnel report, written as Parquet")
    s.add_argument("dimension", choices=sorted(reports.FUNNEL_REPORTS))
    s.add_argument("log"), s.add_argument("out")

    s = sub.add_parser("daily-reports", help="all seven standard reports as one Parquet table")
    s.add_argument("log"), s.add_argument("out")

    s = sub.add_parser("app-report", help="app funnel rendered as text lines")
    s.add_argument("dictionary"), s.add_argument("log"), s.add_argument("out")

    s = sub.add_parser("profiles", help="daily user profiles into the profile store")
    for name in ("log", "dictionary", "stopwords", "cache", "responses", "store"):
        s.add_argument(name)
    s.add_argument("--day", default=DEFAULT_DAY)
    s.add_argument("--new-cache", help="where to write the grown area cache")

    s = sub.add_parser("update-cache", help="resolve uncached cells into a new cache snapshot")
    for name in ("log", "cache", "responses", "new_cache"):
        s.add_argument(name)

    s = sub.add_parser("poi-counts", help="point-of-interest counts by area and by type")
    s.add_argument("responses"), s.add_argument("out")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen job."""
    args = _parser().parse_args(argv)
    spark = _session()
    if args.job == "ingest":
        ingest_jobs.ingest_log(spark, args.raw, args.out, args.quarantine)
    elif args.job == "region-counts":
        reports.region_counts_job(spark, args.log, args.out)
    elif args.job == "region-funnel":
        reports.export_region_funnel_parquet(spark, args.log, args.out)
    elif args.job == "funnel":
        reports.funnel_report_job(spark, args.log, args.dimension).write.parquet(args.out)
    elif args.job == "daily-reports":
        reports.daily_reports_job(spark, args.log).write.parquet(args.out)
    elif args.job == "app-report":
        reports.app_report_job(spark, args.dictionary, args.log, args.out)
    elif args.job == "profiles":
        build_user_profiles(spark, args.log, args.dictionary, args.stopwords, args.cache,
                            args.responses, args.store, args.day, args.new_cache)
    elif args.job == "update-cache":
        geo_jobs.update_area_cache_job(spark, args.log, args.cache, args.responses, args.new_cache)
    elif args.job == "poi-counts":
        geo_jobs.poi_area_counts_job(spark, args.responses).write.parquet(f"{args.out}/by_area")
        geo_jobs.poi_type_counts_job(spark, args.responses).write.parquet(f"{args.out}/by_type")
