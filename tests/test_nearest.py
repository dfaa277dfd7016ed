"""The nearest place of each point against a comparison with every place."""

from __future__ import annotations

import math
import random

import pytest

from adlens import queries as q
from adlens.operators import nearest
from adlens.operators.nearest import EARTH_RADIUS_M, _near_pairs, _on_globe, nearest_business_areas, nearest_places
from adlens.plans.workspace import materialize
from tests.conftest import sf_dir


def metres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(h), math.sqrt(max(0, 1 - h)))


def assert_nearest(found, points, places):
    """Every point has the smallest id among the places within a millimetre of its nearest."""
    got = {(r.lon_deg, r.lat_deg): r for r in found}
    assert got.keys() == set(points)
    for point, r in got.items():
        apart = {doc: metres(point, at) for doc, at in places.items()}
        limit = min(apart.values()) + 0.001
        assert r.distance_m == pytest.approx(apart[r.doc_id], abs=1e-6) and apart[r.doc_id] <= limit + 1e-6
        assert not [doc for doc, d in apart.items() if d < limit - 1e-6 and doc < r.doc_id]


def test_equals_all_pairs(spark):
    rng = random.Random(4)
    near = lambda lon, lat, by: (lon + rng.uniform(-by, by), max(-90.0, min(90.0, lat + rng.uniform(-by, by))))
    centres = [(179.999, 10.0), (-179.999, 10.0), (0.0, 90.0), (116.4, 39.9), (116.5, 39.9)]
    spots = [near(*rng.choice(centres), rng.choice([0.001, 0.1, 3])) for _ in range(300)]
    places = dict(enumerate(spots + spots[:20] + [(lon, lat + 4e-9) for lon, lat in spots[20:40] if lat < 89]))
    points = [near(*rng.choice(centres), rng.choice([0.001, 1, 40])) for _ in range(300)] + spots[15:30]
    points = [(math.remainder(lon, 360), lat) for lon, lat in points]
    found = nearest_places(
        spark.createDataFrame(points + points[:9], "lon_deg double, lat_deg double"),
        spark.createDataFrame([(d, *at, [f"area {d}"]) for d, at in places.items()],
                              "doc_id long, lon_deg double, lat_deg double, areas array<string>")).collect()
    assert_nearest(found, points, places)
    assert all(r.areas == [f"area {r.doc_id}"] for r in found)


def test_crowded_places_add_no_pairs(spark):
    """However many places surround a point, few are left to compare it with."""
    rng = random.Random(6)
    spot = lambda: (116.4 + rng.uniform(0, 0.002), 39.9 + rng.uniform(0, 0.002))
    points, crowd = [spot() for _ in range(100)], [spot() for _ in range(3000)]
    asked = spark.createDataFrame(points, "lon_deg double, lat_deg double")
    for places in (crowd[:300], crowd):
        held = spark.createDataFrame([(d, *at, ["area"]) for d, at in enumerate(places)],
                                     "doc_id long, lon_deg double, lat_deg double, areas array<string>")
        assert _near_pairs(_on_globe(asked), _on_globe(held)).count() < 1.5 * len(points)
        assert_nearest(nearest_places(asked, held).collect(), points, dict(enumerate(places)))


PLACES = "doc_id long, lon_deg double, lat_deg double, areas array<string>"


def test_crowded_points_add_no_kept_pairs(spark, monkeypatch):
    """What the steps pass on depends on the boxes, not on how many points are in them."""
    rng = random.Random(8)
    spot = lambda: (116.4 + rng.uniform(0, 0.002), 39.9 + rng.uniform(0, 0.002))
    held = spark.createDataFrame([(d, *spot(), ["area"]) for d in range(20)], PLACES)
    corners = [(116.4 + x, 39.9 + y) for x in (0, 0.001, 0.002) for y in (0, 0.001, 0.002)]
    crowd, kept = corners + [spot() for _ in range(1000)], []

    def counted(df, name):
        stored = materialize(df, name)
        kept[-1] += stored.count() if name == "near-boxes" else 0
        return stored

    monkeypatch.setattr(nearest, "materialize", counted)
    for points in (crowd[:200], crowd):
        kept.append(0)
        nearest_places(spark.createDataFrame(points, "lon_deg double, lat_deg double"), held).collect()
    assert kept[0] == kept[1] > 0


def test_places_are_exchanged_once_to_settle_a_point(spark):
    asked = spark.createDataFrame([(116.4, 39.9), (116.5, 39.9)], "lon_deg double, lat_deg double")
    held = spark.createDataFrame([(1, 116.4, 39.8, ["area"])], PLACES)
    plan = nearest_places(asked, held)._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "lon_deg" in x]) == 1


def test_odd_rows(spark):
    """Repeated and missing ids, places at one spot, and points without a position."""
    held = spark.createDataFrame([
        (7, 116.4, 39.9, ["b"]), (7, 116.4, 39.9 + 4e-9, ["a"]), (7, 116.4, 39.9, ["c"]), (9, 116.4, 39.9, ["a"]),
        (None, 10.0, 20.0, ["x"]), (3, 10.0, 20.0 + 4e-9, ["y"])], PLACES)
    asked = spark.createDataFrame([(116.4, 39.9), (116.4, 39.9), (10.0, 20.0), (None, 20.0), (None, None)],
                                  "lon_deg double, lat_deg double")
    found = nearest_places(asked, held).collect()
    assert sorted((r.lon_deg, r.lat_deg, r.doc_id, r.areas) for r in found) == [
        (10.0, 20.0, None, ["x"]), (116.4, 39.9, 7, ["a"])]
    assert nearest_places(asked.limit(0), held).collect() == nearest_places(asked, held.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_events_of_the_log(spark, scale):
    folder = sf_dir(scale)
    areas = {r.doc_id: r.areas for r in q.response_business_areas(spark, folder).collect() if r.areas}
    places = {r.doc_id: (r.lon_deg, r.lat_deg) for r in q._answers(spark, folder).collect()
              if r.doc_id in areas and abs(r.lon_deg) <= 180 and abs(r.lat_deg) <= 90}
    rows = q.nearest_business_areas(spark, folder).collect()
    cells = q.event_geo_cells(spark, folder)
    assert sorted((r.sessionid, r.lon_deg, r.lat_deg) for r in rows) == sorted(
        (r.sessionid, r.lon_deg, r.lat_deg) for r in cells.collect())
    assert_nearest(rows, {(r.lon_deg, r.lat_deg) for r in rows}, places)
    assert all(r.areas == areas[r.doc_id] for r in rows)


def test_without_places(spark):
    log = q._log(spark, sf_dir("sf0.001"))
    rows = nearest_business_areas(log, q._answers(spark, sf_dir("sf0.001")).limit(0)).collect()
    assert rows and {(r.doc_id, r.areas, r.distance_m) for r in rows} == {(None, None, None)}
