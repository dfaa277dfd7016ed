"""Plan shape: no Python evaluation, one log scan where the job promises one."""

from __future__ import annotations

from adlens import queries as q
from adlens.operators import profiles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _log_scans(plan: str) -> int:
    return plan.count("ad_log.parquet")


def test_no_python_in_plans(spark, sf001):
    for fn in (q.funnel_by_region, q.daily_funnel_reports, q.funnel_by_app, q.event_tags,
               q.user_tag_weights, q.flatten_pois, q.running_poi_type_counts,
               q.cell_cache_coverage, q.approx_users_by_app, q.parse_profile_history):
        plan = _plan(fn(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_single_log_scan(spark, sf001):
    for fn in (q.daily_funnel_reports, q.funnel_by_app_standard, q.user_tag_weights,
               q.event_tags, q.approx_users_by_app, q.cell_cache_coverage):
        assert _log_scans(_plan(fn(spark, sf001))) == 1, fn.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.funnel_by_region(spark, sf001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "keywords" not in schema and "title" not in schema


def test_reports_shuffle_once(spark, sf001):
    for fn in (q.funnel_by_region, q.funnel_by_carrier, q.funnel_by_network,
               q.funnel_by_device_type, q.funnel_by_os, q.funnel_by_media_type,
               q.funnel_by_channel, q.daily_funnel_reports, q.funnel_by_app_raw_names):
        plan = _plan(fn(spark, sf001))
        assert plan.count("Exchange hashpartitioning") == 1, fn.__name__
        assert "BroadcastExchange" not in plan and "SortMergeJoin" not in plan, fn.__name__


def test_nothing_is_shuffled_before_it_must_be(spark, sf001):
    for fn in (q.event_user_ids, q.slot_tags, q.device_tags, q.location_tags, q.valid_geo_responses,
               q.flatten_pois, q.event_geo_cells, q.short_log_lines):
        assert "Exchange" not in _plan(fn(spark, sf001)), fn.__name__


def test_apps_and_cells_are_looked_up_in_one_join(spark, sf001):
    """With side tables too large to broadcast, the summed tags are sent to the lookups once."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(profiles.user_tag_weights(q._log(spark, sf001), q._dict(spark, sf001), None,
                                               q._cache(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 1


def test_sums_and_profile_texts_share_an_exchange(spark, sf001):
    """Tags are exchanged to be summed, to be sorted by slice (the same one) and to join a user's slices."""
    weights = profiles.user_tag_weights(q._log(spark, sf001), None, None, None)
    assert _plan(weights).count("Exchange hashpartitioning") == 2
    assert _plan(profiles.format_profiles(weights, "2026-03-14")).count("Exchange hashpartitioning") == 3
