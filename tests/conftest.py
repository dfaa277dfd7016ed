"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

TABLES = ["ad_log", "raw_ad_lines", "app_dict_lines", "stopword_lines", "area_cache",
          "geo_responses", "profile_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("adlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="adlens-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return sf_dir("sf0.01")


def duck_views(folder: str):
    """A DuckDB connection with one view per test table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    con = duck_views(sf_dir("sf0.01"))
    yield con
    con.close()


def norm(value):
    """Comparable form of one value: doubles rounded, lists as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def assert_same_bag(actual, expected, label: str = "") -> None:
    a, e = bag(actual), bag(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(f"{label}: {sum((e - a).values())} rows missing, "
                             f"{sum((a - e).values())} unexpected\n"
                             f"missing: {missing}\nunexpected: {extra}")


def make_log(spark, rows: list[dict]):
    """A typed log from partial rows; unlisted strings are '' and numbers 0."""
    from adlens.schema import AD_LOG_SCHEMA

    def default(field):
        return "" if field.dataType.typeName() == "string" else (
            0.0 if field.dataType.typeName() == "double" else 0)

    data = [tuple(r.get(f.name, default(f)) for f in AD_LOG_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, AD_LOG_SCHEMA)


def lines_df(spark, lines: list[str]):
    return spark.createDataFrame([(line,) for line in lines], "line string")
