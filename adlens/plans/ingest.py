"""Ingest: raw log text to typed Parquet, with short lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators.funnel import funnel_by_region
from adlens.operators.ingest import short_log_lines, typed_log
from adlens.sinks.writers import write_log, write_short_lines
from adlens.sources.readers import read_ad_log, read_raw_log


def ingest_log(spark: SparkSession, raw_path: str, out_path: str,
               quarantine_path: str | None = None, fmt: str = "auto") -> DataFrame:
    """Type the raw lines at ``raw_path`` and store them at ``out_path``.

    Lines with fewer than 85 fields go to ``quarantine_path`` when given.
    The typing is a single narrow stage with no shuffle; the quarantine is a
    second filter over the same input.  Returns the stored typed log.
    """
    lines = read_raw_log(spark, raw_path, fmt)
    write_log(typed_log(lines), out_path)
    if quarantine_path is not None:
        write_short_lines(short_log_lines(lines), quarantine_path)
    return read_ad_log(spark, out_path)


def daily_region_report_from_raw(spark: SparkSession, raw_path: str, out_path: str,
                                 quarantine_path: str, fmt: str = "auto") -> DataFrame:
    """Ingest the day's raw lines, then report the region funnel from the
    stored Parquet, which reads only the columns the report needs."""
    log = ingest_log(spark, raw_path, out_path, quarantine_path, fmt)
    return funnel_by_region(log)
