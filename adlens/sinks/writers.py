"""Sinks.  Every writer commits through Spark's output protocol: a folder is
complete (``_SUCCESS``) only after all its tasks committed, so a reader never
sees half a result, and a lost executor's tasks are simply rerun."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.profiles import merge_profiles
from adlens.plans.workspace import materialize
from adlens.sources.readers import read_profile_store


def write_log(log: DataFrame, path: str) -> None:
    """Typed log as Snappy Parquet; fails if ``path`` exists."""
    log.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def write_short_lines(short_lines: DataFrame, path: str) -> None:
    """Quarantine of lines too short to be events, ``[line, n_fields]``."""
    short_lines.write.mode("errorifexists").parquet(path)


def write_region_json(counts: DataFrame, path: str) -> None:
    """Region counts as JSON records holding only ``ct``, in
    ``provincename=.../cityname=...`` folders."""
    counts.write.mode("errorifexists").partitionBy("provincename", "cityname").json(path)


def write_region_parquet(report: DataFrame, path: str) -> None:
    """A region report as Parquet partitioned by province, then city."""
    report.write.mode("errorifexists").partitionBy("provincename", "cityname").parquet(path)


def write_report_jdbc(report: DataFrame, url: str, table: str,
                      properties: dict[str, str] | None = None) -> None:
    """Append a report to a relational table over JDBC (the driver jar must be
    on the classpath).  Each task writes its partition in its own transaction."""
    report.write.mode("append").jdbc(url, table, properties=properties or {})


def write_report_lines(lines: DataFrame, path: str) -> None:
    """Rendered report lines as a plain text folder."""
    lines.select("line").write.mode("errorifexists").text(path)


def write_area_cache(cache: DataFrame, path: str) -> None:
    """A complete area-cache snapshot ``[geohash, areas]`` at a new location.

    The snapshot replaces the old cache only when its readers switch to the
    new path, which they can do once the write has committed.
    """
    cache.select("geohash", "areas").write.mode("errorifexists").parquet(path)


def _stored_profiles(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_profile_store(spark, path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert_profiles(spark: SparkSession, new_rows: DataFrame, path: str, day: str) -> DataFrame:
    """Store ``new_rows`` (``[user_id, day, tags_text]`` for ``day``) in the
    profile store at ``path``, partitioned by ``day``.

    Only ``day``'s partition is rewritten: it keeps the stored rows of users
    absent from ``new_rows`` and takes the new value of every present user.
    The merged partition is written completely to a staging table in the
    shared folder before it replaces the old one.  Assumes a single writer per
    store.  The store is created if absent; a rerun with the same rows changes
    nothing.  Returns the staged partition ``[user_id, day, tags_text, is_new]``.
    """
    fresh = materialize(new_rows.filter(F.col("day") == day).select("user_id", "day", "tags_text"), "new_profiles")
    stored = _stored_profiles(spark, path)
    if stored is None:
        merged = fresh.withColumn("is_new", F.lit(True))
    else:
        merged = merge_profiles(stored.filter(F.col("day") == day), fresh, day, mark_new=True)
    staged = materialize(merged.select("user_id", "tags_text", "day", "is_new"), "profile_merge")
    (staged.drop("is_new").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return staged.select("user_id", "day", "tags_text", "is_new")
