"""Event locations, geohash cells and the business-area cache.

Events are placed in geohash cells of precision 6 (about 1.2 km x 0.6 km).
The area cache maps a cell to its business-area names; cells the cache lacks
are resolved from reverse-geocoder answers whose point falls in the same
cell.  All lookups are joins on the cell key, so each distinct cell is
resolved once however many events fall into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.functions.numbers import jvm_double
from adlens.functions.once import with_computed_once
from adlens.functions.text import not_blank
from adlens.operators.responses import response_areas_with_points

CELL_PRECISION = 6

# The country box: events outside it have no business area.
LON_MIN, LON_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 54.0


def parse_area_cache(cache: DataFrame) -> DataFrame:
    """``[geohash, areas]`` for cached cells with at least one non-blank name.

    The text form splits ``areas_text`` at every comma; snapshots already
    hold an array.  Blank names are dropped, the rest kept unchanged and in
    order; a cell left with no name is a miss and does not appear.
    """
    if "areas_text" in cache.columns and "areas" in cache.columns:
        pieces = F.coalesce(F.split(F.col("areas_text"), ",", -1), F.col("areas"))
    elif "areas_text" in cache.columns:
        pieces = F.split(F.col("areas_text"), ",", -1)
    else:
        pieces = F.col("areas")
    names = F.filter(pieces, lambda p: not_blank(p))
    kept = with_computed_once(cache.select("geohash", *[c for c in ("areas_text", "areas")
                                                        if c in cache.columns]),
                              {"__names": names})
    return (kept.filter(F.coalesce(F.size("__names") > 0, F.lit(False)))
            .select("geohash", F.col("__names").alias("areas")))


def in_box(lon: str = "lon_deg", lat: str = "lat_deg") -> Column:
    """True for points inside the country box (bounds included)."""
    return F.col(lon).between(LON_MIN, LON_MAX) & F.col(lat).between(LAT_MIN, LAT_MAX)


def in_geo_bounds(log: DataFrame) -> DataFrame:
    """Events inside the country box, with ``lon_deg`` and ``lat_deg``."""
    located = with_computed_once(log, {"lon_deg": jvm_double("long"), "lat_deg": jvm_double("lat")})
    return located.filter(in_box())


def with_location(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Add ``lon_deg``, ``lat_deg`` (the text read as numbers, 0 when unreadable)
    and ``geohash``, which is NULL for events outside the country box."""
    located = with_computed_once(log, {"lon_deg": jvm_double("long"), "lat_deg": jvm_double("lat")})
    return with_geohash(located, "lon_deg", "lat_deg", "geohash", precision, keep=in_box())


def event_geo_cells(log: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """``[sessionid, lon_deg, lat_deg, geohash]`` for events inside the country box."""
    located = in_geo_bounds(log.select("sessionid", "long", "lat")).select(
        "sessionid", "lon_deg", "lat_deg")
    return with_geohash(located, "lon_deg", "lat_deg", "geohash", precision)


def events_with_areas(log: DataFrame, cache: DataFrame,
                      precision: int = CELL_PRECISION) -> DataFrame:
    """``[sessionid, geohash, areas]``: each in-box event with its cell's cached
    areas, NULL when the cell is not cached.  Keeps the row count."""
    return (event_geo_cells(log, precision).select("sessionid", "geohash")
            .join(cache.select("geohash", "areas"), "geohash", "left")
            .select("sessionid", "geohash", "areas"))


def responses_by_cell(responses: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """``[geohash, areas]``: per cell, the areas of the lowest-``doc_id``
    answer in it that names at least one area."""
    points = response_areas_with_points(responses).filter(
        F.col("lon_deg").isNotNull() & F.col("lat_deg").isNotNull())
    return (with_geohash(points, "lon_deg", "lat_deg", "geohash", precision)
            .groupBy("geohash")
            .agg(F.min_by("areas", "doc_id").alias("areas")))


def resolve_cells(cells: DataFrame, cache: DataFrame, answered: DataFrame) -> DataFrame:
    """``[geohash, areas]`` for each of the distinct ``cells`` the cache lacks,
    with the areas of ``answered`` (see :func:`responses_by_cell`), else NULL."""
    missing = cells.select("geohash").join(cache.select("geohash"), "geohash", "left_anti")
    return missing.join(answered, "geohash", "left")


def resolve_missing_cells(log: DataFrame, cache: DataFrame, responses: DataFrame,
                          precision: int = CELL_PRECISION) -> DataFrame:
    """``[geohash, areas]`` for each distinct event cell the cache lacks;
    ``areas`` is NULL when no answer names an area for the cell."""
    cells = event_geo_cells(log, precision).select("geohash").distinct()
    return resolve_cells(cells, cache, responses_by_cell(responses, precision))


def update_area_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The next cache: every cached cell unchanged, plus resolved cells that
    have areas.  Cells without an answer stay absent, so they are retried."""
    new_cells = (resolved.filter(F.col("areas").isNotNull() & (F.size("areas") > 0))
                 .join(cache.select("geohash"), "geohash", "left_anti"))
    return cache.select("geohash", "areas").unionByName(new_cells.select("geohash", "areas"))


def cell_areas(cache: DataFrame, responses: DataFrame,
               precision: int = CELL_PRECISION) -> DataFrame:
    """``[geohash, areas]``: the areas tagging uses for a cell.

    A cached cell keeps its cached names; any other cell takes the areas of
    its lowest-``doc_id`` answer.  This is the cache after an update with
    every answered cell, whether or not the day's events reach it.
    """
    return cell_areas_from_answers(cache, responses_by_cell(responses, precision))


def cell_areas_from_answers(cache: DataFrame, answered: DataFrame) -> DataFrame:
    """:func:`cell_areas` from answers already reduced to one row per cell."""
    return update_area_cache(cache, answered)


def cell_cache_coverage(log: DataFrame, cache: DataFrame, responses: DataFrame,
                        precision: int = CELL_PRECISION) -> DataFrame:
    """One row: in-box events and distinct cells, split into cached, resolved
    from answers, and unresolved.

    Events are first counted per cell (partial aggregation), so only one row
    per cell meets the cache and the answers.
    """
    per_cell = (event_geo_cells(log, precision).groupBy("geohash")
                .agg(F.count(F.lit(1)).alias("n")))
    cached = cache.select("geohash", F.lit(True).alias("__cached"))
    answered = responses_by_cell(responses, precision).select(
        "geohash", F.lit(True).alias("__answered"))
    status = (per_cell.join(cached, "geohash", "left").join(answered, "geohash", "left")
              .withColumn("__status",
                          F.when(F.col("__cached"), F.lit("cached"))
                          .when(F.col("__answered"), F.lit("resolved"))
                          .otherwise(F.lit("unresolved"))))

    def events(kind: str | None):
        value = F.col("n") if kind is None else F.when(F.col("__status") == kind, F.col("n"))
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    def cells(kind: str | None):
        value = F.lit(1) if kind is None else F.when(F.col("__status") == kind, F.lit(1))
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return status.agg(
        events(None).alias("in_box_events"), events("cached").alias("cached_events"),
        events("resolved").alias("resolved_events"),
        events("unresolved").alias("unresolved_events"),
        cells(None).alias("cells"), cells("cached").alias("cached_cells"),
        cells("resolved").alias("resolved_cells"), cells("unresolved").alias("unresolved_cells"),
    )
