"""User profiles: tag weights per user, their text form and the profile store.

``user_tag_weights`` gives the long form ``[user_id, tag, weight]``.  It
explodes every event's tags once and sums them per (user, tag) before any
lookup: app names and business areas are resolved on the aggregated rows,
not per event, so the dictionary and cell joins see one row per (user, app)
and (user, cell) instead of the whole log.  The shared anonymous user and
heavy devices are combined map-side like any other key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.functions.text import literal
from adlens.operators.geo import CELL_PRECISION, with_location
from adlens.operators.lookups import own_app_name_sql, spread_null_key
from adlens.operators.tags import (
    channel_rule_sql, device_rule_sql, drop_stopword_tags, keyword_rule_sql, location_rule_sql,
    slot_rule_sql,
)
from adlens.operators.users import user_id_column
from adlens.schema import ANONYMOUS_USER

# Profile text sorts tags in code-point order.  Tags are grouped by their
# first few characters before the final per-user join, so each sort and
# concatenation handles one slice of a user's tags; slices in prefix order
# concatenate to the fully sorted text.
PROFILE_SLICE_CHARS = 3


def _profile_slice() -> Column:
    return F.substring("tag", 1, PROFILE_SLICE_CHARS)


def _entry_sql(family: str, tag: str = "CAST(NULL AS STRING)", weight: str = "1L",
               app_key: str = "CAST(NULL AS STRING)", cell: str = "CAST(NULL AS STRING)") -> str:
    return (f"named_struct('family', {literal(family)}, 'tag', {tag}, "
            f"'weight', CAST({weight} AS BIGINT), 'app_key', {app_key}, 'cell', {cell})")


def _family_entries_sql(rule_sql: str, family: str) -> str:
    return f"transform({rule_sql}, t -> {_entry_sql(family, 't.tag', 't.weight')})"


def _entries_sql() -> str:
    """SQL text: every finished tag of an event, plus pending app and cell entries."""
    own = own_app_name_sql("appname")
    own_tag = _entry_sql("app", tag=f"concat('APP', {own})")
    app = (f"array(CASE WHEN {own} IS NOT NULL THEN {own_tag} "
           f"ELSE {_entry_sql('app', app_key='appid')} END)")
    area = f"array_compact(array(CASE WHEN geohash IS NOT NULL THEN {_entry_sql('area', cell='geohash')} END))"
    return "concat(" + ", ".join([
        _family_entries_sql(slot_rule_sql(), "slot"), app, area,
        _family_entries_sql(device_rule_sql(), "device"),
        _family_entries_sql(channel_rule_sql(), "channel"),
        _family_entries_sql(keyword_rule_sql(), "keyword"),
        _family_entries_sql(location_rule_sql(), "location"),
    ]) + ")"


def tag_entries(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """``[user_id, family, tag, app_key, cell, weight]``: the day's tags summed
    per user before any lookup.

    Every event emits its finished tags, one pending app entry (``app_key``
    = its app id) when the logged name is blank, and one pending area entry
    (``cell`` = its geohash) when it lies in the country box.  The entries
    are summed map-side and then per key, so this is the only pass over the
    log; its distinct ``cell`` values are also the day's event cells.
    """
    base = with_location(log.withColumn("user_id", user_id_column()), precision)
    return (base.select("user_id", F.inline(F.expr(_entries_sql())))
            .groupBy("user_id", "family", "tag", "app_key", "cell")
            .agg(F.sum("weight").alias("weight")))


def _lookup_tags(app_dict: DataFrame | None, areas_by_cell: DataFrame | None) -> DataFrame | None:
    """``[__family, __key, __found]``: the tags of every app id and every cell in one table,
    so that pending entries of both kinds are resolved by a single join."""
    sides = []
    if app_dict is not None:
        sides.append(app_dict.select(F.lit("app").alias("__family"), F.col("appid").alias("__key"),
                                     F.array(F.concat(F.lit("APP"), F.col("dict_appname"))).alias("__found")))
    if areas_by_cell is not None:
        sides.append(areas_by_cell.select(F.lit("area").alias("__family"), F.col("geohash").alias("__key"),
                                          F.col("areas").alias("__found")))
    return reduce(DataFrame.unionByName, sides) if sides else None


def resolve_tag_entries(entries: DataFrame, app_dict: DataFrame | None,
                        stopwords: DataFrame | None,
                        areas_by_cell: DataFrame | None) -> DataFrame:
    """``[user_id, tag, weight]`` from :func:`tag_entries`: pending app entries
    take the dictionary name, pending area entries become one tag per area of
    their cell, keyword stop words are dropped, and weights are summed per
    (user, tag).  Every join sees aggregated rows, never the raw log."""
    pending_app = (F.col("family") == "app") & F.col("tag").isNull()
    looked_up = _lookup_tags(app_dict, areas_by_cell)
    if looked_up is None:
        found = entries.withColumn("__found", F.lit(None).cast("array<string>"))
    else:
        # The key is part of the condition only, so the rows that are exchanged do not carry it.
        key = spread_null_key(F.when(pending_app, F.col("app_key")).when(F.col("family") == "area", F.col("cell")),
                              "user_id", "tag", "app_key", "cell")
        found = entries.join(looked_up, (F.col("family") == F.col("__family")) & (key == F.col("__key")), "left")
    default = F.when(pending_app, F.lit(f"APP{ANONYMOUS_USER}")).otherwise(F.col("tag"))
    tag_list = F.coalesce(F.col("__found"), F.when(F.col("family") != "area", F.array(default)))
    tags = found.select("user_id", "family", F.explode(tag_list).alias("tag"), "weight")
    tags = drop_stopword_tags(tags, stopwords)
    # Entries are summed already, so hardly any could be combined before this exchange, and
    # format_profiles needs a user's slices together: dealt out by slice, they are exchanged once for both.
    return (tags.repartition("user_id", _profile_slice()).groupBy("user_id", "tag", _profile_slice())
            .agg(F.sum("weight").cast("long").alias("weight")).select("user_id", "tag", "weight"))


def entry_cells(entries: DataFrame) -> DataFrame:
    """``[geohash]``: the distinct in-box cells behind :func:`tag_entries`."""
    return (entries.filter(F.col("family") == "area")
            .select(F.col("cell").alias("geohash")).distinct())


def user_tag_weights(log: DataFrame, app_dict: DataFrame | None, stopwords: DataFrame | None,
                     areas_by_cell: DataFrame | None,
                     precision: int = CELL_PRECISION) -> DataFrame:
    """``[user_id, tag, weight]``: how often each user's events carry each tag.

    Equal to summing :func:`adlens.operators.tags.event_tags` per (user, tag),
    but as one linear plan over a single scan with every lookup applied to
    aggregated rows (see :func:`tag_entries` and :func:`resolve_tag_entries`).
    """
    return resolve_tag_entries(tag_entries(log, precision), app_dict, stopwords, areas_by_cell)


def weights_from_tags(tags: DataFrame) -> DataFrame:
    """``[user_id, tag, weight]`` summed from a long tag table."""
    return tags.groupBy("user_id", "tag").agg(F.sum("weight").cast("long").alias("weight"))


def format_profiles(weights: DataFrame, day: str) -> DataFrame:
    """``[user_id, day, tags_text]`` with ``tags_text`` = ``(tag,weight),...``
    sorted by tag in code-point order."""
    def item(x: Column) -> Column:
        return F.concat(F.lit("("), x["tag"], F.lit(","), x["weight"].cast("string"), F.lit(")"))

    slices = (weights
              .withColumn("__slice", _profile_slice())
              .groupBy("user_id", "__slice")
              .agg(F.array_join(F.transform(
                  F.array_sort(F.collect_list(F.struct("tag", "weight"))), item), ",")
                  .alias("__text")))
    return (slices.groupBy("user_id")
            .agg(F.array_join(F.transform(
                F.array_sort(F.collect_list(F.struct("__slice", "__text"))),
                lambda s: s["__text"]), ",").alias("tags_text"))
            .select("user_id", F.lit(day).alias("day"), "tags_text"))


_ITEM_SPLIT = r"(?<=\)),(?=\()"
_ITEM_SHAPE = r"(?s)\A\((.*),([0-9]+)\)\z"


def parse_profiles(history: DataFrame) -> DataFrame:
    """``[user_id, day, tag, weight]`` from stored ``tags_text``.

    Items are split at each comma between ``)`` and ``(``; the weight is the
    digits after an item's last comma, and the tag everything before it, so a
    tag may hold commas or parentheses.  Items of another shape are skipped.
    """
    items = history.select("user_id", "day",
                           F.explode(F.split(F.col("tags_text"), _ITEM_SPLIT, -1)).alias("__item"))
    return (items.filter(F.col("__item").rlike(_ITEM_SHAPE))
            .select("user_id", "day",
                    F.regexp_extract("__item", _ITEM_SHAPE, 1).alias("tag"),
                    F.regexp_extract("__item", _ITEM_SHAPE, 2).try_cast("long").alias("weight"))
            .filter(F.col("weight").isNotNull()))


def stored_days(history: DataFrame) -> list[str]:
    """Every day of ``history``, in order: one value per calendar day, read from that column alone."""
    return [r["day"] for r in history.select("day").where(F.col("day").isNotNull()).distinct().orderBy("day").collect()]


def profiles_wide(history: DataFrame, days: list[str]) -> DataFrame:
    """One row per user, one ``tags_text`` column per day of ``days`` (the
    column-per-day layout), NULL where the user has no profile for it.

    The caller names the days, so the history is read once and any number of
    days works.  A user without a profile on any of them still has a row.
    """
    return history.groupBy("user_id").pivot("day", sorted(days)).agg(F.first("tags_text"))


def tag_audience_sizes(weights: DataFrame) -> DataFrame:
    """``[tag, users, total_weight]``: users carrying each tag and their total weight."""
    return weights.groupBy("tag").agg(F.count(F.lit(1)).alias("users"),
                                      F.sum("weight").cast("long").alias("total_weight"))


def merge_profiles(store: DataFrame, new_rows: DataFrame, day: str,
                   mark_new: bool = False) -> DataFrame:
    """The store after replacing ``day``'s value of every user in ``new_rows``.

    Other users keep their row for that day, other days are untouched, and
    nothing is summed across days.  Running the merge again on its own
    output with the same new rows changes nothing.

    Stored rows of the day are anti-joined on the user id alone, so no profile
    text is sorted or compared.  ``new_rows`` is read twice: stage it first if it is
    costly.  With ``mark_new`` the result has a boolean ``is_new`` column.
    """
    columns = ["user_id", "day", "tags_text"]
    fresh = new_rows.filter(F.col("day") == day).select(*columns)
    replaced = F.col("day").eqNullSafe(F.lit(day)) & F.col("user_id").eqNullSafe(F.col("__user"))
    kept = store.select(*columns).join(fresh.select(F.col("user_id").alias("__user")), replaced, "left_anti")
    if mark_new:
        kept, fresh = kept.withColumn("is_new", F.lit(False)), fresh.withColumn("is_new", F.lit(True))
    return kept.unionByName(fresh)
