"""The nearest of many places for each of many points, without comparing them in pairs.

Points and places are put on the globe in metres and sorted into boxes, and those
into boxes 8 times as wide, and so on.  The search starts with the widest boxes on
both sides.  Each step opens the boxes of places first, then the boxes of points: of the boxes
of places at hand, a box of points keeps only those that can hold the nearest place of some
point in it, because their least distance does not exceed the greatest distance to another box.
In the end points and places themselves are what the boxes hold.

The narrowest boxes get narrower as places get denser, so the work for a point does not grow
with the number of places around it.

Distances through the globe and along its surface rise together, so straight lines
decide which boxes to open, and no border of the map needs special care.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.geo import in_geo_bounds
from adlens.operators.responses import response_areas_with_points
from adlens.plans.workspace import materialize

EARTH_RADIUS_M = 6_371_008.8
#: Places this much farther than the nearest count as equally near.
SAME_DISTANCE_M = 0.001

AXES = ("x", "y", "z")
#: Positions are counted in steps of 2 ** -6 m.  One box of 2 ** 30 steps holds the globe;
#: boxes inside another are 2 ** 3 times narrower.
_STEPS_PER_M, _GLOBE_BITS, _LEVEL_BITS = 64, 30, 3
#: The narrowest boxes are 2 ** 15 steps (512 m) wide, or less where that leaves more places in one of them.
_NARROW_BITS, _BOX_PLACES = 15, 64


def _on_globe(points: DataFrame) -> DataFrame:
    """``points`` (``lon_deg``, ``lat_deg``) with their position in whole steps."""
    lon, lat = F.radians("lon_deg"), F.radians("lat_deg")
    position = dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    return points.withColumns({a: F.floor(p * EARTH_RADIUS_M * _STEPS_PER_M).cast("int") + (1 << (_GLOBE_BITS - 1))
                               for a, p in position.items()})


def _box(bits: int) -> Column:
    """The box of 2 ** ``bits`` steps around a position."""
    return F.struct(*[F.shiftright(a, bits).alias(a) for a in AXES])


def _around(bits: int) -> Column:
    """The box of 2 ** ``bits`` steps around what starts at ``low``."""
    return F.struct(*[F.shiftright(F.col("low")[a], bits).alias(a) for a in AXES])


def _narrow_bits(places: DataFrame) -> int:
    """How narrow boxes must be for none to hold many places."""
    for bits in range(_NARROW_BITS, 0, -_LEVEL_BITS):
        fullest = places.groupBy(_box(bits).alias("box")).count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= _BOX_PLACES:
            return bits
    return 0


def _levels(positions: DataFrame, bits: int, name: str) -> list[DataFrame]:
    """``[own, low, high]``: what is sorted into boxes, from single positions to the
    widest boxes, with the limits of what it holds."""
    limits = [F.struct(*[(F.col(a) + more).alias(a) for a in AXES]).alias(side) for side, more in (("low", 0), ("high", 1))]
    levels = [positions.select(F.struct("lon_deg", "lat_deg").alias("own"), *limits)]
    for width in range(bits, _GLOBE_BITS + 1, _LEVEL_BITS):
        limits = [F.struct(*[f(f"{side}.{a}").alias(a) for a in AXES]).alias(side) for f, side in ((F.min, "low"), (F.max, "high"))]
        levels.append(materialize(levels[-1].groupBy(_around(width).alias("own")).agg(*limits), name))
    return levels


def _reach(nearest: bool) -> Column:
    """Least or greatest distance in steps between what ``low`` and ``high`` and what ``p_low`` and ``p_high`` limit."""
    def apart(a: str) -> Column:
        one, two = F.col("low")[a] - F.col("p_high")[a], F.col("p_low")[a] - F.col("high")[a]
        return (F.greatest(one, two, F.lit(0)) if nearest else F.greatest(-one, -two)).cast("double")
    return F.sqrt(reduce(Column.__add__, [apart(a) * apart(a) for a in AXES]))


def _near_pairs(points: DataFrame, places: DataFrame) -> DataFrame:
    """``[own, near]``: each point with the places that are nearest or, to a few steps, equally near."""
    bits = _narrow_bits(places)
    asked, held = _levels(points, bits, "point-boxes"), _levels(places, bits, "place-boxes")
    found = asked.pop().select("own").crossJoin(held.pop().select(F.col("own").alias("near")))
    for width in reversed(range(bits, _GLOBE_BITS + 1, _LEVEL_BITS)):
        inside = held.pop().select(_around(width).alias("near"), F.col("own").alias("inner"), F.col("low").alias("p_low"), F.col("high").alias("p_high"))
        # With places' boxes opened first, the pairs to exchange do not grow with the points in a box.
        opened = materialize(found.join(inside, "near").select(F.col("own").alias("up"), F.col("inner").alias("near"), "p_low", "p_high"), "near-boxes")
        shared = _around(width) == F.col("up")
        # All pairs of opened boxes stay in their task, which passes on one row per box of points.
        enough = (asked.pop().join(opened, shared).groupBy("own", "low", "high")
                  .agg(F.min(_reach(nearest=False)).alias("enough")))
        found = enough.join(opened, shared).where(_reach(nearest=True) <= F.col("enough") + 1).select("own", "near")
    return found


def _surface_distance() -> Column:
    """Great-circle distance in metres from (``lon_deg``, ``lat_deg``) to (``p_lon``, ``p_lat``)."""
    half = lambda a, b: F.sin((F.radians(a) - F.radians(b)) / 2)
    part = half("lat_deg", "p_lat") ** 2 + F.cos(F.radians("lat_deg")) * F.cos(F.radians("p_lat")) * half("lon_deg", "p_lon") ** 2
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(part), F.sqrt(F.greatest(1 - part, F.lit(0.0))))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``[lon_deg, lat_deg, doc_id, areas, distance_m]`` for each distinct point.

    ``places`` are ``[doc_id, lon_deg, lat_deg, areas]``.  Of places that are
    equally near to within a millimetre the smallest ``doc_id`` wins.
    """
    # Of places at the very same point only the smallest doc_id can win.
    distinct = materialize(_on_globe(places.groupBy("lon_deg", "lat_deg").agg(
        F.min(F.struct("doc_id", "areas")).alias("place"))), "places")
    asked = materialize(_on_globe(points.select("lon_deg", "lat_deg").distinct()), "points")
    held = distinct.select(F.col("lon_deg").alias("p_lon"), F.col("lat_deg").alias("p_lat"), "place")
    point = ["lon_deg", "lat_deg"]
    compared = _near_pairs(asked, distinct).select("own.*", F.col("near.lon_deg").alias("p_lon"), F.col("near.lat_deg").alias("p_lat")).join(
        held, ["p_lon", "p_lat"]).select(*point, "place", _surface_distance().alias("distance_m"))
    of_point = Window.partitionBy(*point)
    return (compared.withColumn("least", F.min("distance_m").over(of_point))
            .where(F.col("distance_m") <= F.col("least") + SAME_DISTANCE_M)
            .withColumn("rank", F.row_number().over(of_point.orderBy("place", "distance_m"))).where(F.col("rank") == 1)
            .select(*point, "place.doc_id", "place.areas", "distance_m"))


def nearest_business_areas(log: DataFrame, responses: DataFrame) -> DataFrame:
    """``[sessionid, lon_deg, lat_deg, doc_id, areas, distance_m]``: each event inside the
    country box with the business areas of the nearest point that the geocoder
    named some for.

    Answers without an area and those at no real point are no places; without any
    place the last three columns are NULL.
    """
    events = in_geo_bounds(log.select("sessionid", "long", "lat")).select("sessionid", "lon_deg", "lat_deg")
    places = response_areas_with_points(responses).where(
        F.col("lon_deg").between(-180, 180) & F.col("lat_deg").between(-90, 90) & (F.size("areas") > 0))
    found = materialize(nearest_places(events, places), "nearest-places")
    return events.join(found, ["lon_deg", "lat_deg"], "left").select(
        "sessionid", "lon_deg", "lat_deg", "doc_id", "areas", "distance_m")
