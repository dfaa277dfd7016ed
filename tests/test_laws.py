"""Laws the results obey on the sf0.01 tables, and brute-force checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens import queries as q
from adlens.operators import funnel, profiles, tags
from adlens.operators.funnel import MEASURES


def _totals(df):
    return df.agg(*[F.sum(m).alias(m) for m in MEASURES]).collect()[0].asDict()


def test_region_counts_sum_to_rows(spark, sf001):
    log = q._log(spark, sf001)
    counts = q.region_counts(spark, sf001)
    assert counts.agg(F.sum("ct")).collect()[0][0] == log.count()


def test_daily_dimensions_agree(spark, sf001):
    reports = q.daily_funnel_reports(spark, sf001)
    by_dim = {}
    for row in reports.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in MEASURES]).collect():
        by_dim[row.dimension] = tuple(round(row[m] or 0, 6) for m in MEASURES)
    assert len(by_dim) == 7
    assert len(set(by_dim.values())) == 1


def test_app_standard_reconciles_with_region(spark, sf001):
    assert _totals(q.funnel_by_app_standard(spark, sf001)) == _totals(q.funnel_by_region(spark, sf001))


def test_requests_narrow_down_the_funnel(spark, sf001):
    for r in q.funnel_by_region(spark, sf001).fillna(0).collect():
        assert r.raw_requests >= r.effective_requests >= r.ad_requests


def test_weights_equal_counted_event_tags(spark, sf001):
    """The pre-aggregated weights equal a brute-force count of every event tag."""
    event = q.event_tags(spark, sf001)
    brute = {(r.user_id, r.tag): r.weight for r in profiles.weights_from_tags(event).collect()}
    fast = {(r.user_id, r.tag): r.weight for r in q.user_tag_weights(spark, sf001).collect()}
    assert fast == brute
    assert sum(fast.values()) == event.count()


def test_every_event_gets_six_tags(spark, sf001):
    event = q.event_tags(spark, sf001)
    per_row = event.filter(F.col("family").isin("slot", "app", "device", "channel")).groupBy(
        "sessionid").count()
    log = q._log(spark, sf001)
    assert per_row.filter("count < 6").count() == 0
    assert per_row.count() == log.select("sessionid").distinct().count()


def test_audience_sizes_sum_up(spark, sf001):
    weights = q.user_tag_weights(spark, sf001)
    sizes = profiles.tag_audience_sizes(weights)
    agg = sizes.agg(F.sum("users"), F.sum("total_weight")).collect()[0]
    assert agg[0] == weights.count()
    assert agg[1] == weights.agg(F.sum("weight")).collect()[0][0]


def test_cell_coverage_splits_add_up(spark, sf001):
    r = q.cell_cache_coverage(spark, sf001).collect()[0]
    assert r.cached_events + r.resolved_events + r.unresolved_events == r.in_box_events
    assert r.cached_cells + r.resolved_cells + r.unresolved_cells == r.cells
    assert r.in_box_events == q.event_geo_cells(spark, sf001).count()


def test_events_with_areas_keeps_rows(spark, sf001):
    assert q.events_with_areas(spark, sf001).count() == q.event_geo_cells(spark, sf001).count()


def test_cache_update_is_idempotent(spark, sf001):
    from adlens.operators import geo

    log, cache, answers = q._log(spark, sf001), q._cache(spark, sf001), q._answers(spark, sf001)
    once = geo.update_area_cache(cache, geo.resolve_missing_cells(log, cache, answers))
    twice = geo.update_area_cache(once, geo.resolve_missing_cells(log, once, answers))
    a = sorted((r.geohash, tuple(r.areas)) for r in once.collect())
    b = sorted((r.geohash, tuple(r.areas)) for r in twice.collect())
    assert a == b
    kept = {r.geohash: tuple(r.areas) for r in cache.collect()}
    assert all(dict(a)[g] == v for g, v in kept.items())


def test_short_lines_and_ingest_partition_the_input(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_ad_lines.parquet").count()
    assert q.short_log_lines(spark, sf001).count() + q.ingest_log(spark, sf001).count() == raw


def test_running_totals_end_at_counts(spark, sf001):
    final = {}
    for r in q.running_poi_area_counts(spark, sf001).collect():
        if r.doc_id >= final.get(r.businessarea, (-1, 0))[0]:
            final[r.businessarea] = (r.doc_id, r.running_ct)
    counts = {r.businessarea: r.ct for r in q.poi_area_counts(spark, sf001).collect()}
    assert {k: v[1] for k, v in final.items()} == counts


def test_poi_counts_ascending(spark, sf001):
    cts = [r.ct for r in q.poi_type_counts(spark, sf001).collect()]
    assert cts == sorted(cts)


def test_approximate_users_within_five_percent(spark, sf001):
    from adlens.operators.users import user_id_column

    log = q._log(spark, sf001).withColumn("user_id", user_id_column())
    exact = {(r.provincename, r.cityname): r.n for r in log.groupBy("provincename", "cityname")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    for r in q.approx_users_by_region(spark, sf001).collect():
        n = exact[(r.provincename, r.cityname)]
        assert abs(r.users_est - n) <= 0.05 * n
    from adlens.operators.lookups import resolve_app_name

    named = resolve_app_name(log, q._dict(spark, sf001))
    exact = {r.app_name: r.n for r in named.groupBy("app_name")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.app_name: r.users_est for r in q.approx_users_by_app(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_repartitioning_changes_nothing(spark, sf001):
    log = q._log(spark, sf001)
    a = sorted(map(str, funnel.daily_funnel_reports(log).collect()))
    b = sorted(map(str, funnel.daily_funnel_reports(log.repartition(13, "appid")).collect()))
    assert a == b
    t1 = tags.event_tags(log, None, None, None).groupBy("tag").count()
    t2 = tags.event_tags(log.repartition(5), None, None, None).groupBy("tag").count()
    assert sorted(map(tuple, t1.collect())) == sorted(map(tuple, t2.collect()))
