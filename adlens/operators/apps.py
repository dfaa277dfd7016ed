"""Per-app reports: the app funnel, its text rendering and audience reach.

The app name of an event is its logged ``appname`` when not blank, else the
dictionary name of its ``appid``.  The log is first aggregated per
(logged name, id needing a lookup); only those few rows meet the dictionary,
so the join never sees the full log and one app holding a large share of the
events costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.funnel import measures_for, sum_measures
from adlens.operators.lookups import lookup_app_names, own_app_name
from adlens.operators.users import user_id_column

_OWN = "__own_app_name"
_LOOKUP = "__lookup_appid"

# Field order of a rendered app report line.
REPORT_LINE_ORDER = [
    "raw_requests", "effective_requests", "ad_requests", "impressions", "clicks",
    "bids", "wins", "ad_cost", "ad_payment",
]


def _app_keys() -> list:
    own = own_app_name("appname")
    return [own.alias(_OWN), F.when(own.isNull(), F.col("appid")).alias(_LOOKUP)]


def funnel_by_app(log: DataFrame, app_dict: DataFrame | None, rules: str = "exclusive",
                  default: str = "unknown") -> DataFrame:
    """``[app_name, *MEASURES]``.

    ``rules='exclusive'`` (the app report's own rules) never gives NULL;
    ``rules='standard'`` reconciles with the region and device reports.  With
    ``app_dict=None`` blank names are not looked up and take the default.
    """
    pre = (log.select(*_app_keys(), *[v.alias(n) for n, v in measures_for(rules)])
           .groupBy(_OWN, _LOOKUP).agg(*sum_measures()))
    named = lookup_app_names(pre, app_dict, default, _OWN, _LOOKUP, "app_name",
                             spread_on=[_OWN])
    return named.groupBy("app_name").agg(*sum_measures())


def funnel_by_app_raw_names(log: DataFrame) -> DataFrame:
    """Exclusive-rule app funnel grouped by ``appname`` exactly as logged."""
    return (log.select(F.col("appname"), *[v.alias(n) for n, v in measures_for("exclusive")])
            .groupBy("appname").agg(*sum_measures()))


def report_lines(app_funnel: DataFrame) -> DataFrame:
    """``[line]``: ``name:v1,...,v9`` with every value printed as a double
    (``3.0``, ``0.125``, ``1.25E7``) in the report's field order."""
    values = [F.col(m).cast("double").cast("string") for m in REPORT_LINE_ORDER]
    return app_funnel.select(
        F.concat(F.col("app_name"), F.lit(":"), F.concat_ws(",", *values)).alias("line"))


def approx_users_by_app(log: DataFrame, app_dict: DataFrame | None, lg_config_k: int = 14,
                        default: str = "unknown") -> DataFrame:
    """``[app_name, users_est]``: estimated distinct users per app name.

    Each (logged name, lookup id) group keeps an HLL sketch of its user ids;
    after the dictionary lookup the sketches of one app are unioned, so no
    user id list is ever gathered.  ``lg_config_k=14`` gives a relative
    standard error near 0.8 %.
    """
    pre = (log.select(*_app_keys(), user_id_column().alias("user_id"))
           .groupBy(_OWN, _LOOKUP)
           .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("__sketch")))
    named = lookup_app_names(pre, app_dict, default, _OWN, _LOOKUP, "app_name",
                             spread_on=[_OWN])
    return named.groupBy("app_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("__sketch")).cast("double").alias("users_est"))


def approx_users_by_region(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``[provincename, cityname, users_est]``: estimated distinct users per region.

    HLL sketches keep exact hash coupons while a group is small and about
    0.8 % relative standard error once it is large (``lg_config_k=14``); the
    sketches are built map-side, so a region holding most events is still
    combined before the shuffle.
    """
    return (log.select("provincename", "cityname", user_id_column().alias("user_id"))
            .groupBy("provincename", "cityname")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
                 .cast("double").alias("users_est")))

