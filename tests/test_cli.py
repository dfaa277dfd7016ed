"""The command-line jobs run end to end and store their outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from adlens.cli import main
from adlens.operators import funnel
from adlens.sources.readers import read_ad_log


def test_ingest_then_reports(spark, sf001, tmp_path):
    typed = str(tmp_path / "typed")
    main(["ingest", f"{sf001}/raw_ad_lines.parquet", typed, "--quarantine", str(tmp_path / "short")])
    log = read_ad_log(spark, typed)
    short = spark.read.parquet(str(tmp_path / "short"))
    raw = spark.read.parquet(f"{sf001}/raw_ad_lines.parquet")
    assert log.count() + short.count() == raw.count()
    assert log.filter(F.col("requestmode").isNull()).count() == 0

    main(["daily-reports", typed, str(tmp_path / "reports")])
    reports = spark.read.parquet(str(tmp_path / "reports"))
    assert reports.select("dimension").distinct().count() == 7
    region = reports.filter("dimension = 'region'").agg(F.sum("raw_requests")).collect()[0][0]
    assert region == funnel.funnel_by_region(log).agg(F.sum("raw_requests")).collect()[0][0]


def test_poi_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "poi")
    main(["poi-counts", f"{sf001}/geo_responses.parquet", out])
    assert spark.read.parquet(f"{out}/by_area").count() > 0
    assert spark.read.parquet(f"{out}/by_type").count() > 0


def test_profiles_command(spark, sf001, tmp_path):
    from adlens.sources.readers import read_area_cache, read_profile_store

    store, cache = str(tmp_path / "store"), str(tmp_path / "cache")
    main(["profiles", f"{sf001}/ad_log.parquet", f"{sf001}/app_dict_lines.parquet",
          f"{sf001}/stopword_lines.parquet", f"{sf001}/area_cache.parquet",
          f"{sf001}/geo_responses.parquet", store, "--day", "2026-03-14", "--new-cache", cache])
    stored = read_profile_store(spark, store)
    assert stored.select("day").distinct().collect()[0].day == "2026-03-14"
    from adlens.operators.users import event_user_ids

    users = event_user_ids(read_ad_log(spark, f"{sf001}/ad_log.parquet")).select("user_id").distinct()
    assert stored.count() == users.count()
    assert read_area_cache(spark, cache).count() >= read_area_cache(
        spark, f"{sf001}/area_cache.parquet").count()
