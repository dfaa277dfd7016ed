"""Predicted click rates: totals of common values, and impressions the model has not seen."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens import queries as q
from adlens.operators.bidding import CLICK_FACTORS, predict_click_rates
from tests.conftest import make_log, sf_dir


def fit(shown, clicked, rate):
    return F.sum(F.col(clicked) * F.log(rate) - F.col(shown) * rate)


@pytest.fixture(scope="module")
def log(spark):
    """The log's impressions and clicks, with more clicks on one network and from one app."""
    events = q._log(spark, sf_dir("sf0.1")).where(F.col("requestmode").isin(1, 2, 3))
    liked = (F.col("networkmannername") == "4G") | F.col("appid").endswith("1")
    return events.withColumn("requestmode", F.when(liked & (F.xxhash64("sessionid", "title") % 3 == 0), 3).otherwise(F.col("requestmode")))


def test_common_values_get_their_clicks(log):
    log = log.unionByName(log).unionByName(log)  # so that more values are common
    rates = predict_click_rates(log).cache()
    assert rates.where("click_rate IS NULL OR click_rate <= 0 OR click_rate = double('inf')").isEmpty()
    assert rates.count() == log.select(*CLICK_FACTORS).distinct().count()
    checked = 0
    for column in CLICK_FACTORS:
        for r in rates.groupBy(column).agg(F.sum("impressions").alias("n"), F.sum("clicks").alias("c"),
                                           F.sum(F.col("impressions") * F.col("click_rate")).alias("e")).collect():
            if r.n >= 1000 and r.c >= 1000:
                checked += 1
                assert r.e == pytest.approx(r.c, rel=0.1), (column, r)
    assert checked > 5


def test_unseen_half_is_fitted_no_worse_than_by_the_overall_rate(log):
    half = F.pmod(F.xxhash64("sessionid", "title", "requestdate", F.lit(7)), F.lit(2)) == 0
    rates = predict_click_rates(log.withColumn("requestmode", F.when(half, 1).otherwise(F.col("requestmode"))))
    kept = rates.agg(F.sum("clicks") / F.sum("impressions")).first()[0]
    effective = lambda mode: F.count_if(half & (F.col("iseffective") == 1) & (F.col("requestmode") == mode))
    unseen = log.groupBy(*[F.col(c).alias(f"_{c}") for c in CLICK_FACTORS]).agg(effective(2).alias("shown"), effective(3).alias("clicked"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CLICK_FACTORS]
    model, plain = unseen.join(rates, same).agg(fit("shown", "clicked", F.col("click_rate")), fit("shown", "clicked", F.lit(kept))).first()
    assert model >= plain - 0.01 * abs(plain)


def test_log_without_clicks(spark):
    rows = [{"requestmode": 2, "iseffective": 1, "appid": None}, {"requestmode": 1}, {"requestmode": 4}]
    got = {r.appid: (r.impressions, r.clicks, r.click_rate) for r in predict_click_rates(make_log(spark, rows)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {None: (1, 0), "": (0, 0)} and all(0 < v[2] < 1 for v in got.values())
    assert predict_click_rates(make_log(spark, [])).count() == 0
