"""Event tags: rules that turn one event into weighted tags.

A tag rule is a Column of ``array<struct<tag: string, weight: long>>``
computed from one row; ``apply_tag_rules`` concatenates the arrays of any set
of rules and explodes them once, so all families come out of a single scan as
one long table ``[sessionid, user_id, tag, weight, family]``.  Rules that
need side tables read columns added by joins beforehand: the app name from
the dictionary and the areas of the event's geohash cell.  Stop words are
removed from the keyword family after the explode, with an anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident, literal, not_blank_sql, split_literal_sql
from adlens.operators.geo import CELL_PRECISION, with_location
from adlens.operators.lookups import lookup_app_names, own_app_name, spread_null_key
from adlens.operators.users import user_id_column
from adlens.schema import ANONYMOUS_USER

KEYWORD_SEPARATOR = "|"
KEYWORD_MIN_LENGTH = 3
KEYWORD_MAX_LENGTH = 8

# Codes of the device rules: operating system by client code, network type
# by name, carrier by name; each list ends with the code for anything else.
OS_CODES = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
OS_OTHER = "D00010004"
NETWORK_CODES = [("Wifi", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"),
                 ("2G", "D00020004")]
NETWORK_OTHER = "D00020005"
CARRIER_CODES = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER = "D00030004"

# Family names, in the order the rules are applied.
FAMILIES = ["slot", "app", "area", "device", "channel", "keyword", "location"]

# Columns added before tagging by lookups.
APP_NAME_COL = "__tag_app_name"
AREAS_COL = "__tag_areas"


def tag_sql(text: str, weight: str = "1L") -> str:
    """SQL text of one tag struct."""
    return f"named_struct('tag', {text}, 'weight', CAST({weight} AS BIGINT))"


def _optional_sql(*pairs: tuple[str, str]) -> str:
    """SQL text: array of the tags whose condition holds, in argument order."""
    items = [f"CASE WHEN {cond} THEN {tag_sql(text)} END" for cond, text in pairs]
    return f"array_compact(array({', '.join(items)}))"


def _code_sql(column: str, codes, other: str) -> str:
    branches = " ".join(
        f"WHEN {value if isinstance(value, int) else literal(value)} THEN {literal(code)}"
        for value, code in codes)
    return f"CASE {ident(column)} {branches} ELSE {literal(other)} END"


_EMPTY_TEXTS = "CAST(array() AS ARRAY<STRING>)"


def slot_rule_sql() -> str:
    """SQL text of :func:`slot_rule`."""
    t = "coalesce(adspacetype, 0)"
    lc = (f"CASE WHEN {t} > 9 THEN concat('LC', CAST({t} AS STRING)) "
          f"ELSE concat('LC0', CAST({t} AS STRING)) END")
    ln = _optional_sql((not_blank_sql("adspacetypename"), "concat('LN', adspacetypename)"))
    return f"concat(array({tag_sql(lc)}), {ln})"


def app_rule_sql(name_col: str = APP_NAME_COL) -> str:
    """SQL text of :func:`app_rule`."""
    text = f"concat('APP', {ident(name_col)})"
    return f"array({tag_sql(text)})"


def area_rule_sql(areas_col: str = AREAS_COL) -> str:
    """SQL text of :func:`area_rule`."""
    return f"transform(coalesce({ident(areas_col)}, {_EMPTY_TEXTS}), a -> {tag_sql('a')})"


def device_rule_sql() -> str:
    """SQL text of :func:`device_rule`."""
    return "array(" + ", ".join([
        tag_sql(_code_sql("client", OS_CODES, OS_OTHER)),
        tag_sql(_code_sql("networkmannername", NETWORK_CODES, NETWORK_OTHER)),
        tag_sql(_code_sql("ispname", CARRIER_CODES, CARRIER_OTHER)),
    ]) + ")"


def channel_rule_sql() -> str:
    """SQL text of :func:`channel_rule`."""
    text = "concat('CN', CAST(coalesce(adplatformproviderid, 0) AS STRING))"
    return f"array({tag_sql(text)})"


def keyword_pieces_sql() -> str:
    """SQL text: keyword pieces of 3 to 8 code points, untrimmed, in order with repeats."""
    pieces = f"coalesce({split_literal_sql('keywords', KEYWORD_SEPARATOR)}, {_EMPTY_TEXTS})"
    return (f"filter({pieces}, p -> length(p) BETWEEN {KEYWORD_MIN_LENGTH} "
            f"AND {KEYWORD_MAX_LENGTH})")


KEYWORD_TAG = "concat('K', p)"


def keyword_rule_sql() -> str:
    """SQL text of :func:`keyword_rule`."""
    return f"transform({keyword_pieces_sql()}, p -> {tag_sql(KEYWORD_TAG)})"


def location_rule_sql() -> str:
    """SQL text of :func:`location_rule`."""
    return _optional_sql(
        (not_blank_sql("provincename"), "concat('ZP', provincename)"),
        (not_blank_sql("cityname"), "concat('ZC', cityname)"),
    )


def slot_rule() -> Column:
    """``LC`` + slot type (``LC0`` + it when 9 or less; NULL reads as 0), and
    ``LN`` + the slot type name when not blank."""
    return F.expr(slot_rule_sql())


def app_rule(name_col: str = APP_NAME_COL) -> Column:
    """``APP`` + the resolved app name."""
    return F.expr(app_rule_sql(name_col))


def area_rule(areas_col: str = AREAS_COL) -> Column:
    """One unprefixed tag per business area of the event's cell, in order."""
    return F.expr(area_rule_sql(areas_col))


def device_rule() -> Column:
    """Operating system, network type and carrier codes; matching is exact."""
    return F.expr(device_rule_sql())


def channel_rule() -> Column:
    """``CN`` + the ad platform id in plain decimal (NULL reads as 0)."""
    return F.expr(channel_rule_sql())


def keyword_rule() -> Column:
    """``K`` + each kept keyword piece; stop words are removed afterwards."""
    return F.expr(keyword_rule_sql())


def location_rule() -> Column:
    """``ZP`` + province and ``ZC`` + city, each when not blank."""
    return F.expr(location_rule_sql())


def standard_rules_sql() -> dict[str, str]:
    """The seven standard rules as SQL text, by family."""
    return {
        "slot": slot_rule_sql(), "app": app_rule_sql(), "area": area_rule_sql(),
        "device": device_rule_sql(), "channel": channel_rule_sql(),
        "keyword": keyword_rule_sql(), "location": location_rule_sql(),
    }


def _labelled(rule: Column | str, family: str) -> Column:
    """The rule's tags with their family; a rule given as SQL text is labelled
    in SQL, which builds the same expression with a single call."""
    if isinstance(rule, str):
        return F.expr(f"transform({rule}, t -> named_struct('tag', t.tag, "
                      f"'weight', CAST(t.weight AS BIGINT), 'family', {literal(family)}))")

    def label(t: Column) -> Column:
        return F.struct(t["tag"].alias("tag"), t["weight"].cast("long").alias("weight"),
                        F.lit(family).alias("family"))
    return F.transform(rule, label)


def apply_tag_rules(df: DataFrame, rules: Mapping[str, Column | str]) -> DataFrame:
    """``[sessionid, user_id, tag, weight, family]`` from any set of rules.

    ``rules`` maps a family name to a Column (or SQL text) of
    ``array<struct<tag: string, weight: long>>``.  ``user_id`` is taken from
    the input when present, else derived from the device ids.  Tags of all
    families are concatenated per row and exploded once; repeats are kept.
    """
    if not rules:
        raise ValueError("at least one tag rule is needed")
    parts = [_labelled(rule, family) for family, rule in rules.items()]
    user = F.col("user_id") if "user_id" in df.columns else user_id_column()
    return (df.select(F.col("sessionid"), user.alias("user_id"),
                      (F.concat(*parts) if len(parts) > 1 else parts[0]).alias("__tags"))
            .select("sessionid", "user_id", F.inline("__tags"))
            .select("sessionid", "user_id", "tag", "weight", "family"))


def with_app_names(log: DataFrame, app_dict: DataFrame | None) -> DataFrame:
    """Add the tag rules' app name (default: the anonymous name)."""
    own = "__tag_own_app"
    return lookup_app_names(log.withColumn(own, own_app_name("appname")), app_dict,
                            ANONYMOUS_USER, own, "appid", APP_NAME_COL,
                            spread_on=["sessionid"]).drop(own)


def with_cell_areas(log: DataFrame, areas_by_cell: DataFrame | None,
                    precision: int = CELL_PRECISION) -> DataFrame:
    """Add the business areas of the event's cell (NULL outside the box or
    when the cell has none)."""
    cell = "__tag_cell"
    located = (with_location(log, precision).withColumnRenamed("geohash", cell)
               .drop("lon_deg", "lat_deg"))
    if areas_by_cell is None:
        return located.withColumn(AREAS_COL, F.lit(None).cast("array<string>")).drop(cell)
    lookup = areas_by_cell.select(F.col("geohash").alias(cell), F.col("areas").alias(AREAS_COL))
    keyed = located.withColumn(cell, spread_null_key(F.col(cell), "sessionid"))
    return keyed.join(lookup, cell, "left").drop(cell)


def drop_stopword_tags(tags: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Remove keyword-family tags whose word is a stop word; other families pass.

    Non-keyword rows get a join key that matches nothing, so they are kept
    without a second scan.
    """
    if stopwords is None:
        return tags
    stop = stopwords.select(F.concat(F.lit("K"), F.col("word")).alias("__stop_tag"))
    own = [c for c in ("sessionid", "user_id", "tag") if c in tags.columns]
    keyed = tags.withColumn("__kw_tag", spread_null_key(
        F.when(F.col("family") == "keyword", F.col("tag")), *own))
    return (keyed.join(stop, F.col("__kw_tag") == F.col("__stop_tag"), "left_anti")
            .drop("__kw_tag"))


def event_tags(log: DataFrame, app_dict: DataFrame | None, stopwords: DataFrame | None,
               areas_by_cell: DataFrame | None,
               families: list[str] | None = None) -> DataFrame:
    """``[sessionid, user_id, tag, weight, family]``: every tag of every event.

    ``areas_by_cell`` is ``[geohash, areas]`` (see
    :func:`adlens.operators.geo.cell_areas`).  ``families`` restricts the
    rules applied; the side tables of unused families are not read.
    """
    chosen = FAMILIES if families is None else families
    unknown = set(chosen) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    df = log.withColumn("user_id", user_id_column())
    if "app" in chosen:
        df = with_app_names(df, app_dict)
    if "area" in chosen:
        df = with_cell_areas(df, areas_by_cell)
    rules = standard_rules_sql()
    tags = apply_tag_rules(df, {f: rules[f] for f in FAMILIES if f in chosen})
    if "keyword" in chosen:
        tags = drop_stopword_tags(tags, stopwords)
    return tags


def family_tags(log: DataFrame, family: str, app_dict: DataFrame | None = None,
                stopwords: DataFrame | None = None,
                areas_by_cell: DataFrame | None = None) -> DataFrame:
    """``[sessionid, user_id, tag, weight]`` of one tag family."""
    return event_tags(log, app_dict, stopwords, areas_by_cell, [family]).drop("family")
