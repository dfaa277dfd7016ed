"""User identity: one user id per event from its device identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident, literal, not_blank_sql
from adlens.schema import ANONYMOUS_USER, DEVICE_ID_PRIORITY


def user_id_sql() -> str:
    """SQL text of the user id: first non-blank device id in priority order,
    with its prefix; else the shared anonymous user."""
    candidates = [
        f"CASE WHEN {not_blank_sql(ident(col))} THEN concat({literal(prefix)}, {ident(col)}) END"
        for col, prefix in DEVICE_ID_PRIORITY
    ]
    return "coalesce(" + ", ".join(candidates + [literal(ANONYMOUS_USER)]) + ")"


def user_id_column() -> Column:
    """The event's user id.  Values are kept as logged (no trimming, hashing
    or case folding), and two ids of one device are never linked."""
    return F.expr(user_id_sql())


def with_user_id(log: DataFrame) -> DataFrame:
    """The log plus its ``user_id`` column."""
    return log.withColumn("user_id", user_id_column())


def event_user_ids(log: DataFrame) -> DataFrame:
    """``[sessionid, user_id]``, one row per event."""
    return log.select("sessionid", user_id_column().alias("user_id"))
