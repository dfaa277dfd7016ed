"""What bidders learn from the log: the chance to win at each price and the clicks an impression brings."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.plans.workspace import materialize


def pool_falling(bids: list[int], wins: list[int]) -> list[int]:
    """For each row, in order of price, the first row of its pool.

    Neighbours are pooled as long as a higher price has won less often.  The shares
    of the pools are the rising curve closest to the rows' own shares.
    """
    pools: list[list[int]] = []
    for first, (n, w) in enumerate(zip(bids, wins)):
        pools.append([first, n, w])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, w = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += w
    ends = [p[0] for p in pools[1:]] + [len(bids)]
    return [p[0] for p, end in zip(pools, ends) for _ in range(p[0], end)]


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` in order of price, with the price at which each one's pool starts."""
    prices = rows["from_price"].to_numpy()
    return rows.assign(pool=prices[pool_falling(rows["bids"].tolist(), rows["wins"].tolist())] if len(rows) else prices)


def win_rate_curve(log: DataFrame) -> DataFrame:
    """``[adplatformproviderid, bidprice, bids, wins, win_rate]``.

    ``win_rate`` is the chance to win at that price: within a channel it never falls
    as the price rises, and it is the closest such curve to the observed shares.
    Bids without a price are left out; those without a channel form one of their own.

    A channel's prices are sorted over several tasks.  Each task pools its own
    stretch of prices first, and only the pools meet in one task per channel.
    """
    spark = log.sparkSession
    won = (F.col("iswin") == 1) & (F.col("adorderid") != 0)
    counts = (log.where("iseffective = 1 AND isbilling = 1 AND isbid = 1 AND bidprice IS NOT NULL AND NOT isnan(bidprice)")
              .groupBy(F.col("adplatformproviderid").alias("channel"), F.col("bidprice").alias("from_price"))
              .agg(F.count(F.lit(1)).alias("bids"), F.count_if(won).alias("wins")))
    columns = "channel int, from_price double, bids long, wins long, pool double"

    def pool_stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby("channel", dropna=False, sort=False):
                yield _pooled(rows)

    first = materialize(counts.repartitionByRange("channel", "from_price").sortWithinPartitions("channel", "from_price")
                        .mapInPandas(pool_stretch, columns), "price-pools")
    stretches = first.groupBy("channel", F.col("pool").alias("from_price")).agg(
        F.sum("bids").alias("bids"), F.sum("wins").alias("wins"))
    final = stretches.groupBy("channel").applyInPandas(lambda rows: _pooled(rows.sort_values("from_price")), columns)
    rates = materialize(final, "win-rate-pools")
    rates = rates.join(rates.groupBy(F.col("channel").alias("c"), F.col("pool").alias("p")).agg(
        (F.sum("wins") / F.sum("bids")).alias("win_rate")), F.col("channel").eqNullSafe(F.col("c")) & (F.col("pool") == F.col("p")))
    rates = rates.select(F.col("channel").alias("c"), F.col("from_price").alias("p"), "win_rate")
    return first.join(rates, F.col("channel").eqNullSafe(F.col("c")) & (F.col("pool") == F.col("p"))).select(
        F.col("channel").alias("adplatformproviderid"), F.col("from_price").alias("bidprice"), "bids", "wins", "win_rate")


#: What an impression's clicks are predicted from.
CLICK_FACTORS = ("appid", "adplatformproviderid", "adspacetype", "client", "networkmannername", "provincename")


def predict_click_rates(log: DataFrame, prior_clicks: float = 20.0, sweeps: int = 2) -> DataFrame:
    """``[*CLICK_FACTORS, impressions, clicks, click_rate]`` per combination seen in the log.

    ``click_rate`` is the overall rate times one factor for each column's value, so
    rare combinations borrow from what their app, channel and so on have in common.
    Factors are fitted in turn: each makes the expected clicks of its value, given the
    other factors, meet the observed ones, as if every value had ``prior_clicks`` more
    clicks at the rate of all.  That keeps rarely shown values close to a factor of one.
    """
    effective = F.col("iseffective") == 1
    cells = materialize(log.where(F.col("requestmode").isin(1, 2, 3)).groupBy(*CLICK_FACTORS).agg(
        F.count_if(effective & (F.col("requestmode") == 2)).alias("impressions"),
        F.count_if(effective & (F.col("requestmode") == 3)).alias("clicks")), "click-cells")
    shown, clicks = cells.agg(F.sum("impressions"), F.sum("clicks")).first()
    overall = ((clicks or 0) + 0.5) / ((shown or 0) + 1)
    factors: dict[str, DataFrame] = {}

    def rated(leave_out: str | None = None) -> DataFrame:
        out = cells.withColumn("click_rate", F.lit(overall))
        for column, fitted in factors.items():
            if column != leave_out:
                out = out.join(fitted, F.col(column).eqNullSafe(F.col("value"))).withColumn(
                    "click_rate", F.col("click_rate") * F.col("factor")).drop("value", "factor")
        return out

    for column in CLICK_FACTORS * sweeps:
        expected = F.sum(F.col("impressions") * F.col("click_rate"))
        factors[column] = materialize(rated(leave_out=column).groupBy(F.col(column).alias("value")).agg(
            ((F.sum("clicks") + prior_clicks) / (expected + prior_clicks)).alias("factor")), "click-factors")
    return rated()
