"""Raw log lines to typed rows.

A raw line is split at every comma with no quoting, keeping empty fields.
Lines with fewer than 85 fields are not events and are set aside; fields
after the 85th are ignored.  Each field is typed by its position, and a
number that does not parse reads as 0, so the typed log holds no NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.numbers import jvm_double, jvm_int, valid_double, valid_int
from adlens.schema import AD_LOG_FIELDS, INT_COLUMNS, N_FIELDS, NUMERIC_COLUMNS

FIELD_SEPARATOR = ","


def _fields():
    return F.split(F.col("line"), FIELD_SEPARATOR, -1)


def split_log_lines(lines: DataFrame) -> DataFrame:
    """``[fields]`` for lines with at least 85 fields."""
    return lines.select(_fields().alias("fields")).filter(F.size("fields") >= N_FIELDS)


def type_log_fields(fields: DataFrame) -> DataFrame:
    """The 85 typed columns from the first 85 fields."""
    cols = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        raw = F.col("fields")[i]
        if kind == "int":
            cols.append(jvm_int(raw).alias(name))
        elif kind == "double":
            cols.append(jvm_double(raw).alias(name))
        else:
            cols.append(raw.alias(name))
    return fields.select(*cols)


def typed_log(lines: DataFrame) -> DataFrame:
    """The typed log from raw ``[line]`` rows."""
    return type_log_fields(split_log_lines(lines))


def field_count() -> Column:
    """Fields of a raw line: its commas plus one, counted without splitting."""
    line = F.col("line")
    return (F.length(line) - F.length(F.replace(line, F.lit(FIELD_SEPARATOR), F.lit(""))) + 1).cast("int")


def short_log_lines(lines: DataFrame) -> DataFrame:
    """``[line, n_fields]`` for lines with fewer than 85 fields (commas + 1)."""
    return (lines.select(F.col("line"), field_count().alias("n_fields"))
            .filter(F.col("n_fields") < N_FIELDS))


def ingest_parse_failures(lines: DataFrame) -> DataFrame:
    """``[column_name, bad_fields]``: per numeric column, how many kept lines
    hold a field that is not a valid number and so became 0.

    One pass: every column's failures are summed in a single global
    aggregation, then unpivoted to one row per column.
    """
    kept = split_log_lines(lines)
    index = {name: i for i, (name, _) in enumerate(AD_LOG_FIELDS)}
    sums = []
    for name in NUMERIC_COLUMNS:
        raw = F.col("fields")[index[name]]
        ok = valid_int(raw) if name in INT_COLUMNS else valid_double(raw)
        sums.append(F.coalesce(F.sum(F.when(~ok, F.lit(1)).otherwise(F.lit(0))), F.lit(0))
                    .cast("long").alias(name))
    totals = kept.agg(*sums)
    return totals.unpivot([], NUMERIC_COLUMNS, "column_name", "bad_fields")
