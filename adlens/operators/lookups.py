"""Side-table parsing and lookups: the app dictionary and the keyword stop list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import ident, not_blank, not_blank_sql

# Separators of the dictionary file: each single space, tab, line feed,
# vertical tab, form feed or carriage return ends a field.
_DICT_SEPARATOR = r"[ \t\n\x0B\f\r]"
_DICT_TRAILING = r"[ \t\n\x0B\f\r]+\z"
_DICT_MIN_FIELDS = 5
_DICT_NAME_FIELD = 1
_DICT_ID_FIELD = 4


def parse_app_dict(lines: DataFrame) -> DataFrame:
    """``[line]`` to ``[appid, dict_appname]``, one row per app id.

    Trailing white space is removed, then each single separator character
    ends a field, so doubled separators give empty fields.  Lines with fewer
    than five fields are ignored.  When an id is listed with several names the
    greatest name (code-point order) wins, so the result does not depend on
    file order.
    """
    fields = F.split(F.regexp_replace(F.col("line"), _DICT_TRAILING, ""), _DICT_SEPARATOR, -1)
    return (
        lines.select(fields.alias("f"))
        .filter(F.size("f") >= _DICT_MIN_FIELDS)
        .select(F.get("f", _DICT_ID_FIELD).alias("appid"),
                F.get("f", _DICT_NAME_FIELD).alias("dict_appname"))
        .groupBy("appid")
        .agg(F.max("dict_appname").alias("dict_appname"))
    )


def parse_stopwords(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """``[line]`` to ``[word]``: each whole, untrimmed line is a word, once
    (or as often as listed with ``distinct=False``)."""
    words = lines.select(F.col("line").alias("word"))
    return words.distinct() if distinct else words


# Prefix of the stand-in join keys given to rows that must match nothing.  It
# starts with U+0000: geohashes use a fixed alphabet and keyword tags start
# with "K", so neither can equal it, and app ids are printable text.
_NO_MATCH_PREFIX = "\u0000nomatch-"


def spread_null_key(key: Column, *spread_on: Column | str) -> Column:
    """A join key where NULL is replaced by one of many values that match nothing.

    Rows that need no lookup carry a NULL key.  In a shuffled join all NULL
    keys hash to the same task, so a large share of NULLs would make one task
    do most of the work; spreading them by a hash of ``spread_on`` keeps the
    tasks even, and in a broadcast join it costs nothing.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in spread_on]
    return F.coalesce(key, F.concat(F.lit(_NO_MATCH_PREFIX), F.xxhash64(*cols).cast("string")))


def own_app_name_sql(name: str = "appname") -> str:
    """SQL text: the logged app name when it is not blank, else NULL."""
    return f"CASE WHEN {not_blank_sql(ident(name))} THEN {ident(name)} END"


def own_app_name(name: Column | str = "appname") -> Column:
    """The logged app name when it is not blank, else NULL."""
    if isinstance(name, str):
        return F.expr(own_app_name_sql(name))
    return F.when(not_blank(name), name)


def lookup_app_names(df: DataFrame, app_dict: DataFrame | None, default: str,
                     own_col: str, id_col: str, out_col: str,
                     spread_on: list[str] | None = None) -> DataFrame:
    """Resolve ``out_col`` = own name, else the dictionary name of the id, else ``default``.

    Only rows without an own name take part in the join: the others get a
    key that matches nothing (spread over many values by a hash of
    ``spread_on`` when given, see :func:`spread_null_key`).  An empty dictionary name is a hit.
    With ``app_dict`` None no lookup is made and rows without an own name
    take the default.
    """
    if app_dict is None:
        return df.withColumn(out_col, F.coalesce(F.col(own_col), F.lit(default)))
    key = "__app_lookup_id"
    dict_side = app_dict.select(
        F.col("appid").alias(key),
        F.col("dict_appname").alias("__dict_name"),
        F.lit(True).alias("__dict_hit"),
    )
    lookup = F.when(F.col(own_col).isNull(), F.col(id_col))
    if spread_on:
        lookup = spread_null_key(lookup, *spread_on)
    joined = df.withColumn(key, lookup).join(dict_side, key, "left")
    name = F.coalesce(F.col(own_col),
                      F.when(F.col("__dict_hit"), F.col("__dict_name")),
                      F.lit(default))
    return joined.withColumn(out_col, name).drop(key, "__dict_name", "__dict_hit")


def resolve_app_name(log: DataFrame, app_dict: DataFrame | None, default: str = "unknown",
                     out_col: str = "app_name") -> DataFrame:
    """Add ``out_col``: a non-blank ``appname`` as logged, else the dictionary
    name of ``appid``, else ``default``."""
    own = "__own_app_name"
    return lookup_app_names(log.withColumn(own, own_app_name("appname")), app_dict, default,
                            own, "appid", out_col).drop(own)


def drop_stopwords(words: DataFrame, stopwords: DataFrame, word_col: str = "word") -> DataFrame:
    """Remove rows whose ``word_col`` equals a stop word exactly; repeats of
    other words are kept."""
    stop = stopwords.select(F.col("word").alias("__stop"))
    return words.join(stop, F.col(word_col) == F.col("__stop"), "left_anti")
