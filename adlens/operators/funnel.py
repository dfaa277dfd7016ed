"""The ad funnel: nine measures per event and their sums per report key.

Two rule sets exist.  The *standard* rules are those of the region, device,
carrier, network, OS, media and channel reports: each measure is a
conditional value with no ELSE, so a group with no contributing event gets
NULL, and a NULL test counts as false.  The *exclusive* rules are those of
the app report: NULL inputs read as 0, and an event that bid takes the bid
branch only, so a bid that also won adds no win or spend; every measure is 0
when it does not apply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = [
    "raw_requests", "effective_requests", "ad_requests", "bids", "wins",
    "impressions", "clicks", "ad_cost", "ad_payment",
]

# Columns the measures read; selecting them first keeps the scan narrow.
MEASURE_INPUTS = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]


_BILLED = "iseffective = 1 AND isbilling = 1"

# Per-event contributions under the standard rules, as SQL text; a CASE
# without ELSE gives NULL (no contribution), and a NULL test is false.
STANDARD_RULES = [
    ("raw_requests", "CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 END"),
    ("effective_requests", "CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 END"),
    ("ad_requests", "CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 END"),
    ("bids", f"CASE WHEN {_BILLED} AND isbid = 1 THEN 1 END"),
    ("wins", f"CASE WHEN {_BILLED} AND iswin = 1 AND adorderid <> 0 THEN 1 END"),
    ("impressions", "CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 END"),
    ("clicks", "CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 END"),
    ("ad_cost", f"CASE WHEN {_BILLED} AND iswin = 1 THEN winprice / 1000.0D END"),
    ("ad_payment", f"CASE WHEN {_BILLED} AND iswin = 1 THEN adpayment / 1000.0D END"),
]


def _z(name: str) -> str:
    return f"coalesce({name}, 0)"


_X_BILLED = f"{_z('iseffective')} = 1 AND {_z('isbilling')} = 1"
_X_BID = f"({_X_BILLED} AND {_z('isbid')} = 1)"
_X_WIN = f"(NOT {_X_BID} AND {_X_BILLED} AND {_z('iswin')} = 1 AND {_z('adorderid')} <> 0)"
_MODE, _NODE, _EFF = _z("requestmode"), _z("processnode"), _z("iseffective")

# Per-event contributions under the exclusive rules (NULL inputs read as 0,
# and the bid branch is taken before the win branch), as SQL text.
EXCLUSIVE_RULES = [
    ("raw_requests", f"CASE WHEN {_MODE} = 1 AND {_NODE} IN (1, 2, 3) THEN 1 ELSE 0 END"),
    ("effective_requests", f"CASE WHEN {_MODE} = 1 AND {_NODE} IN (2, 3) THEN 1 ELSE 0 END"),
    ("ad_requests", f"CASE WHEN {_MODE} = 1 AND {_NODE} = 3 THEN 1 ELSE 0 END"),
    ("bids", f"CASE WHEN {_X_BID} OR {_X_WIN} THEN 1 ELSE 0 END"),
    ("wins", f"CASE WHEN {_X_WIN} THEN 1 ELSE 0 END"),
    ("impressions", f"CASE WHEN {_MODE} = 2 AND {_EFF} = 1 THEN 1 ELSE 0 END"),
    ("clicks", f"CASE WHEN {_MODE} = 3 AND {_EFF} = 1 THEN 1 ELSE 0 END"),
    ("ad_cost", f"CASE WHEN {_X_WIN} THEN coalesce(winprice, 0.0D) / 1000.0D ELSE 0.0D END"),
    ("ad_payment", f"CASE WHEN {_X_WIN} THEN coalesce(adpayment, 0.0D) / 1000.0D ELSE 0.0D END"),
]


def standard_measures() -> list[tuple[str, Column]]:
    """Per-event contributions under the standard rules (NULL = no contribution)."""
    return [(name, F.expr(sql)) for name, sql in STANDARD_RULES]


def exclusive_measures() -> list[tuple[str, Column]]:
    """Per-event contributions under the exclusive rules (never NULL)."""
    return [(name, F.expr(sql)) for name, sql in EXCLUSIVE_RULES]


def measures_for(rules: str) -> list[tuple[str, Column]]:
    """The per-event measure columns of the ``standard`` or ``exclusive`` rules."""
    if rules == "standard":
        return standard_measures()
    if rules == "exclusive":
        return exclusive_measures()
    raise ValueError(f"unknown funnel rules {rules!r}; use 'standard' or 'exclusive'")


def funnel_flags(log: DataFrame) -> DataFrame:
    """The log plus each event's nine contributions under the standard rules."""
    return log.select("*", *[v.alias(n) for n, v in standard_measures()])


def _exclusive_subset(log: DataFrame, names: list[str]) -> DataFrame:
    rules = dict(EXCLUSIVE_RULES)
    return log.select("*", *[F.expr(rules[n]).alias(n) for n in names])


def request_flags(log: DataFrame) -> DataFrame:
    """The log plus ``raw_requests``, ``effective_requests``, ``ad_requests``
    under the exclusive rules: request events at node 1, 2 or 3 give (1,0,0),
    (1,1,0) or (1,1,1), anything else zeros."""
    return _exclusive_subset(log, ["raw_requests", "effective_requests", "ad_requests"])


def engagement_flags(log: DataFrame) -> DataFrame:
    """The log plus ``impressions`` and ``clicks`` of effective events."""
    return _exclusive_subset(log, ["impressions", "clicks"])


def bid_flags(log: DataFrame) -> DataFrame:
    """The log plus ``bids``, ``wins``, ``ad_cost``, ``ad_payment`` under the
    exclusive rules: a billed bid counts as a bid only; otherwise a billed win
    with an order counts as bid, win and spend."""
    return _exclusive_subset(log, ["bids", "wins", "ad_cost", "ad_payment"])


def with_funnel_measures(log: DataFrame, keys: Sequence[str], rules: str = "standard") -> DataFrame:
    """Project the keys and the nine per-event measure contributions."""
    return log.select(*[F.col(k) for k in keys], *[v.alias(n) for n, v in measures_for(rules)])


def sum_measures() -> list[Column]:
    """Sums of the nine measure columns; counts come out as long, money as double."""
    return [F.sum(F.col(n)).alias(n) for n in MEASURES]


def funnel_report(log: DataFrame, keys: Sequence[str], rules: str = "standard") -> DataFrame:
    """``[*keys, *MEASURES]``: the funnel summed per distinct key value.

    Keys are grouped exactly as stored (no trimming; NULL and empty are groups
    of their own).  The aggregation is partial then final, so even a key that
    holds a large share of the rows is combined map-side before the shuffle.
    """
    return with_funnel_measures(log, keys, rules).groupBy(*keys).agg(*sum_measures())


def region_counts(log: DataFrame) -> DataFrame:
    """``[provincename, cityname, ct]``: events per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("ct"))


def funnel_by_region(log: DataFrame) -> DataFrame:
    """Standard funnel per province and city."""
    return funnel_report(log, ["provincename", "cityname"])


def funnel_by_carrier(log: DataFrame) -> DataFrame:
    """Standard funnel per carrier name."""
    return funnel_report(log, ["ispname"])


def funnel_by_network(log: DataFrame) -> DataFrame:
    """Standard funnel per network type name."""
    return funnel_report(log, ["networkmannername"])


def funnel_by_device_type(log: DataFrame) -> DataFrame:
    """Standard funnel per device type code."""
    return funnel_report(log, ["devicetype"])


def funnel_by_os(log: DataFrame) -> DataFrame:
    """Standard funnel per operating-system code."""
    return funnel_report(log, ["client"])


def funnel_by_media_type(log: DataFrame) -> DataFrame:
    """Standard funnel per media type code."""
    return funnel_report(log, ["mediatype"])


def funnel_by_channel(log: DataFrame) -> DataFrame:
    """Funnel per ad platform (``adplatformproviderid``), not per ``channelid``."""
    return funnel_report(log, ["adplatformproviderid"])


# The seven standard reports of the day and their key columns.
DAILY_DIMENSIONS: list[tuple[str, list[str]]] = [
    ("region", ["provincename", "cityname"]),
    ("carrier", ["ispname"]),
    ("network", ["networkmannername"]),
    ("device_type", ["devicetype"]),
    ("os", ["client"]),
    ("media_type", ["mediatype"]),
    ("channel", ["adplatformproviderid"]),
]


def daily_funnel_reports(log: DataFrame) -> DataFrame:
    """All seven standard reports in one table ``[dimension, key1, key2, *MEASURES]``.

    One scan and one shuffle: the reports are grouping sets of a single
    aggregation, and ``grouping_id`` tells the dimensions apart, so NULL keys
    stay distinct from the rolled-up columns.
    """
    key_cols: list[str] = []
    for _, cols in DAILY_DIMENSIONS:
        for col in cols:
            if col not in key_cols:
                key_cols.append(col)
    n = len(key_cols)

    def gid(cols: list[str]) -> int:
        return sum(1 << (n - 1 - i) for i, k in enumerate(key_cols) if k not in cols)

    projected = with_funnel_measures(log, key_cols, "standard")
    agg = projected.groupingSets([list(cols) for _, cols in DAILY_DIMENSIONS], *key_cols).agg(
        *sum_measures(), F.grouping_id().alias("__gid"))
    dimension = key1 = key2 = None
    for name, cols in DAILY_DIMENSIONS:
        hit = F.col("__gid") == gid(cols)
        k1 = F.col(cols[0]).cast("string")
        k2 = F.col(cols[1]).cast("string") if len(cols) > 1 else F.lit(None).cast("string")
        dimension = F.when(hit, F.lit(name)) if dimension is None else dimension.when(hit, F.lit(name))
        key1 = F.when(hit, k1) if key1 is None else key1.when(hit, k1)
        key2 = F.when(hit, k2) if key2 is None else key2.when(hit, k2)
    return agg.select(dimension.alias("dimension"), key1.alias("key1"), key2.alias("key2"),
                      *[F.col(m) for m in MEASURES])
