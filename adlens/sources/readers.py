"""Scans of the log and its side inputs.

Text inputs (raw log, app dictionary, stop list) may arrive as plain text
files or as Parquet tables with one string column; both give a DataFrame of
one ``line`` column.  Parsing lives in :mod:`adlens.operators`, so it runs the
same way on either form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.schema import AD_LOG_SCHEMA, PROFILE_STORE_SCHEMA


def read_lines(spark: SparkSession, path: str, fmt: str = "auto", column: str = "line") -> DataFrame:
    """One ``line`` per input line.  ``fmt`` is ``text``, ``parquet`` or ``auto``
    (Parquet when the path ends in ``.parquet``); a Parquet input holds the
    text in ``column``."""
    if fmt == "auto":
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "text":
        return spark.read.text(path).withColumnRenamed("value", "line")
    df = spark.read.schema(T.StructType([T.StructField(column, T.StringType())])).parquet(path)
    return df.select(F.col(column).alias("line"))


def read_raw_log(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """The raw comma-separated log as ``[line]``."""
    return read_lines(spark, path, fmt)


# The declared log schema plus the older name of the longitude column.
AD_LOG_READ_SCHEMA = T.StructType(AD_LOG_SCHEMA.fields + [T.StructField("long1", T.StringType())])


def read_ad_log(spark: SparkSession, path: str) -> DataFrame:
    """The typed 85-column log.

    The declared schema is given to the reader, so no job is needed to infer
    it and columns are matched by name.  Older ingests wrote longitude as
    ``long1``; when ``long`` is absent its value is taken from ``long1``.
    """
    return with_longitude(spark.read.schema(AD_LOG_READ_SCHEMA).parquet(path))


def with_longitude(log: DataFrame) -> DataFrame:
    """A log read with :data:`AD_LOG_READ_SCHEMA` in the declared 85 columns."""
    return log.withColumn("long", F.coalesce(F.col("long"), F.col("long1"))).drop("long1")


def register_ad_log(spark: SparkSession, path: str, view: str = "log") -> DataFrame:
    """Read the typed log and register it as a temporary view for SQL reports."""
    log = read_ad_log(spark, path)
    log.createOrReplaceTempView(view)
    return log


def read_app_dict(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """App dictionary ``[appid, dict_appname]``, one name per id."""
    from adlens.operators.lookups import parse_app_dict

    return parse_app_dict(read_lines(spark, path, fmt))


def read_stopwords(spark: SparkSession, path: str, fmt: str = "auto",
                   distinct: bool = True) -> DataFrame:
    """Keyword stop list ``[word]``.  ``distinct=False`` skips removing
    repeated lines, which an anti-join against the list does not need."""
    from adlens.operators.lookups import parse_stopwords

    return parse_stopwords(read_lines(spark, path, fmt), distinct)


_AREA_CACHE_READ_SCHEMA = T.StructType([
    T.StructField("geohash", T.StringType()),
    T.StructField("areas_text", T.StringType()),
    T.StructField("areas", T.ArrayType(T.StringType())),
])


def read_area_cache(spark: SparkSession, path: str) -> DataFrame:
    """Business-area cache ``[geohash, areas]``; blank entries are misses.

    Accepts the text form (``geohash, areas_text`` with comma-joined names)
    and the snapshots written by :func:`adlens.sinks.write_area_cache`
    (``geohash, areas`` as an array).
    """
    from adlens.operators.geo import parse_area_cache

    return parse_area_cache(spark.read.schema(_AREA_CACHE_READ_SCHEMA).parquet(path))


_GEO_RESPONSES_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("lon_deg", T.DoubleType()),
    T.StructField("lat_deg", T.DoubleType()),
    T.StructField("body", T.StringType()),
])


def read_geo_responses(spark: SparkSession, path: str, fmt: str = "auto") -> DataFrame:
    """Reverse-geocoder answers ``[doc_id, lon_deg, lat_deg, body]``.

    A Parquet table is read as is.  A text file holds one JSON document per
    line; its documents get ``doc_id`` from their position in the file and no
    coordinates.
    """
    if fmt == "auto":
        fmt = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if fmt == "parquet":
        return spark.read.schema(_GEO_RESPONSES_SCHEMA).parquet(path)
    lines = spark.read.text(path)
    return lines.select(
        F.monotonically_increasing_id().alias("doc_id"),
        F.lit(None).cast("double").alias("lon_deg"),
        F.lit(None).cast("double").alias("lat_deg"),
        F.col("value").alias("body"),
    )


def read_profile_history(spark: SparkSession, path: str) -> DataFrame:
    """A flat profile table ``[user_id, day, tags_text]``."""
    return (spark.read.schema("user_id string, day string, tags_text string").parquet(path)
            .select("user_id", "day", "tags_text"))


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """The profile store ``[user_id, day, tags_text]``.

    The store is Parquet partitioned by ``day``; the explicit schema keeps
    ``day`` a string, so partition values such as ``2026-03-07`` are not
    reinterpreted as dates.  A ``day`` is never null; partition folders
    cannot tell an empty one from null, so that is read as empty.
    """
    return (spark.read.schema(PROFILE_STORE_SCHEMA).parquet(path)
            .select("user_id", F.coalesce("day", F.lit("")).alias("day"), "tags_text"))
