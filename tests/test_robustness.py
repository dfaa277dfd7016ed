"""Inputs that once failed: part files, odd JSON, line breaks, empty days."""

from __future__ import annotations

import pytest

from adlens import queries as q
from adlens.operators import responses
from adlens.operators.apps import report_lines
from adlens.plans import workspace
from adlens.plans.history import seed_profile_store
from adlens.sinks.writers import upsert_profiles
from adlens.sources import read_profile_store
from tests.conftest import bag


@pytest.fixture(scope="module")
def parts_dir(spark, sf001, tmp_path_factory):
    """The test tables with the log stored as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    q._log(spark, sf001).repartition(3).write.parquet(f"{folder}/ad_log.parquet")
    for name in ("app_dict_lines", "stopword_lines", "area_cache", "geo_responses"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("body, valid", [
    ('{"status":1,"regeocode":{}}', True), (' {"status":"1","regeocode":{}} \n', True),
    ('{"status":99999999999,"regeocode":{}}', True), ('{"status":1,"regeocode":{},"a":1,"a":2}', True),
    ('{"status":true,"regeocode":{}}', False), ('{"status":0,"regeocode":{}}', False),
    ('{"status":1,"regeocode":{}} garbage', False), ('{"status":1,"regeocode":{}}{"a":1}', False),
    ('{"status":1,"regeocode":{}}]', False), ('{"status":1,"regeocode":{}},{}', False),
    ('[{"status":1,"regeocode":{}}]', False), ("", False), (None, False)])
def test_only_whole_json_objects_are_valid(spark, body, valid):
    docs = spark.createDataFrame([(1, 0.0, 0.0, body)], "doc_id long, lon_deg double, lat_deg double, body string")
    assert responses.valid_geo_responses(docs).count() == valid


def test_an_empty_day_stays_empty_in_the_store(spark, tmp_path):
    rows = [("u", "", "(a,1)"), ("u", "2026-03-14", "(a,1)"), ("v", "2026-03-14", "(a,1)")]
    history = spark.createDataFrame(rows, "user_id string, day string, tags_text string")
    seed_profile_store(spark, history, str(tmp_path / "store"))
    new = spark.createDataFrame([("u", "2026-03-14", "(b,2)")], history.schema)
    upsert_profiles(spark, new, str(tmp_path / "store"), "2026-03-14")
    assert bag(read_profile_store(spark, str(tmp_path / "store")).collect()) == bag([rows[0], rows[2], ("u", "2026-03-14", "(b,2)")])


def test_a_missing_shared_folder_is_named(spark, monkeypatch):
    class Bare:
        conf = type("Conf", (), {"get": staticmethod(lambda key, default=None: default)})
        sparkContext = type("Context", (), {"getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.fresh_dir(Bare, "x")
    assert workspace.fresh_dir(spark, "a").split("/")[-2] == workspace.fresh_dir(spark, "b").split("/")[-2]
