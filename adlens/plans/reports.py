"""Report jobs over the typed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import apps, funnel
from adlens.plans.workspace import materialize
from adlens.sinks.writers import (
    write_region_json, write_region_parquet, write_report_jdbc, write_report_lines,
)
from adlens.sources.readers import read_ad_log, read_app_dict

FUNNEL_REPORTS = {
    "region": funnel.funnel_by_region,
    "carrier": funnel.funnel_by_carrier,
    "network": funnel.funnel_by_network,
    "device_type": funnel.funnel_by_device_type,
    "os": funnel.funnel_by_os,
    "media_type": funnel.funnel_by_media_type,
    "channel": funnel.funnel_by_channel,
}


def funnel_report_job(spark: SparkSession, log_path: str, dimension: str) -> DataFrame:
    """One standard funnel report (``region``, ``carrier``, ``network``,
    ``device_type``, ``os``, ``media_type`` or ``channel``) of the log at ``log_path``."""
    return FUNNEL_REPORTS[dimension](read_ad_log(spark, log_path))


def daily_reports_job(spark: SparkSession, log_path: str) -> DataFrame:
    """All seven standard reports of the log in one table, from one scan."""
    return funnel.daily_funnel_reports(read_ad_log(spark, log_path))


def region_counts_job(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Count events per province and city and store them as JSON in
    province/city folders.  Returns the counts."""
    counts = materialize(funnel.region_counts(read_ad_log(spark, log_path)), "region_counts")
    write_region_json(counts, out_path)
    return counts


def export_region_funnel_parquet(spark: SparkSession, log_path: str, out_path: str) -> DataFrame:
    """Store the region funnel as Parquet partitioned by province and city.
    Returns the report."""
    report = materialize(funnel.funnel_by_region(read_ad_log(spark, log_path)), "region_funnel")
    write_region_parquet(report, out_path)
    return report


def export_region_counts_jdbc(spark: SparkSession, log_path: str, url: str, table: str,
                              properties: dict[str, str] | None = None) -> DataFrame:
    """Append the region event counts to a relational table.  Returns the counts."""
    counts = materialize(funnel.region_counts(read_ad_log(spark, log_path)), "region_counts")
    write_report_jdbc(counts, url, table, properties)
    return counts


def app_report_job(spark: SparkSession, dict_path: str, log_path: str,
                   out_path: str | None = None, rules: str = "exclusive") -> DataFrame:
    """The app funnel with dictionary fallback; when ``out_path`` is given the
    rows are also rendered as text lines there.  Returns the funnel rows."""
    report = apps.funnel_by_app(read_ad_log(spark, log_path), read_app_dict(spark, dict_path),
                                rules)
    if out_path is not None:
        report = materialize(report, "app_funnel")
        write_report_lines(apps.report_lines(report), out_path)
    return report


def app_report_lines_job(spark: SparkSession, dict_path: str, log_path: str,
                         out_path: str) -> DataFrame:
    """Render the exclusive-rule app funnel as text lines and store them.

    Returns one row per app.  An app name may hold a line break, so the stored
    text can have more lines than that.
    """
    lines = materialize(apps.report_lines(apps.funnel_by_app(
        read_ad_log(spark, log_path), read_app_dict(spark, dict_path))), "app_report_lines")
    write_report_lines(lines, out_path)
    return lines
