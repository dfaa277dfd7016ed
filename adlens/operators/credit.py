"""Credit for clicks, shared among all channels whose impressions led to them.

A user's impressions of one advertiser form a path that ends with a click or is
lost.  The steps of all paths give a Markov chain over channels.  A channel deserves credit
for the clicks that would be lost if every step into it led nowhere.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.audiences import event_time
from adlens.operators.users import user_id_column
from adlens.schema import ANONYMOUS_USER

#: Ends of the chain, in the place of a channel.
CLICK, LOST = "click", "lost"


def channel_steps(log: DataFrame) -> DataFrame:
    """``[before, after, end, steps]``: how often paths go from one channel to the next.

    ``before`` is NULL at the start of a path; ``end`` is ``click`` or ``lost``
    where the path ends, and ``after`` is then NULL.

    Only neighbouring events matter.  A busy user's events are dealt by
    hour, and each hour also gets the last event of the hours before it.
    """
    keys = ["user_id", "advertisersid"]
    is_click = F.col("requestmode") == 3
    events = log.where((F.col("iseffective") == 1) & F.col("requestmode").isin(2, 3)).select(
        user_id_column().alias("user_id"), "advertisersid", event_time("requestdate").alias("at"), is_click.alias("click"),
        "sessionid", F.when(~is_click, F.col("adplatformproviderid")).alias("channel")).where(
        F.col("at").isNotNull() & F.col("advertisersid").isNotNull() & (F.col("user_id") != ANONYMOUS_USER)
        & (F.col("click") | F.col("channel").isNotNull())).distinct().withColumn("hour", F.substring("at", 1, 13))

    order = ["at", "click", "sessionid", "channel"]
    event = F.struct(*order).alias("event")
    hours = events.groupBy(*keys, "hour").agg(F.min(event).alias("first"), F.max(event).alias("last"))
    around = Window.partitionBy(*keys).orderBy("hour")
    hours = hours.select(*keys, "hour", F.lag("last").over(around).alias("earlier"), F.lead("first").over(around).alias("later"))
    inside = Window.partitionBy(*keys, "hour").orderBy(*order)
    placed = events.select(*keys, "hour", event, F.lag(event).over(inside).alias("previous"), F.lead(event).over(inside).alias("next"))
    placed = placed.join(hours, [*keys, "hour"]).select(
        "event", F.coalesce("previous", "earlier")["channel"].alias("before"),
        F.coalesce("next", "later").isNull().alias("last"))

    # An event before this one without a channel is a click, so a new path starts here.
    into = F.struct("before", F.col("event.channel").alias("after"), F.when(F.col("event.click"), CLICK).alias("end"))
    lost = F.struct(F.col("event.channel").alias("before"), F.lit(None).cast("int").alias("after"), F.lit(LOST).alias("end"))
    steps = F.array_compact(F.array(F.when(~F.col("event.click") | F.col("before").isNotNull(), into),
                                    F.when(F.col("last") & ~F.col("event.click"), lost)))
    return placed.select(F.inline(steps)).groupBy("before", "after", "end").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: dict[tuple, int], channels: list[int]) -> list[float]:
    """For each channel the share of clicks lost when steps into it lead nowhere.

    ``steps`` counts ``(before, after)``, with None for the start and ``CLICK`` or
    ``LOST`` for the ends.
    """
    place = {c: i for i, c in enumerate(channels)}
    start = len(channels)
    between, click = np.zeros((start + 1, start)), np.zeros(start + 1)
    leaving = np.zeros(start + 1)
    for (before, after), n in steps.items():
        row = start if before is None else place[before]
        leaving[row] += n
        if after == CLICK:
            click[row] += n
        elif after != LOST:
            between[row, place[after]] += n
    between, click = between / leaving[:, None], click / leaving

    def reach(without: int | None) -> float:
        """The chance to get from the start to a click."""
        moves = between.copy()
        if without is not None:
            moves[:, without] = 0
        return float(moves[start] @ np.linalg.solve(np.eye(start) - moves[:start], click[:start]))

    whole = reach(None)
    return [1 - reach(i) / whole if whole else 0.0 for i in range(start)]


def channel_click_credit(log: DataFrame) -> DataFrame:
    """``[adplatformproviderid, impressions, effect, credit]``, one row per channel.

    The credits add up to the clicks that impressions came before.  Repeated
    events count once.  The driver sees one count per pair of channels, never events.
    """
    steps, seen, clicks = {}, defaultdict(int), 0
    for before, after, end, n in channel_steps(log).collect():
        steps[before, end or after] = n
        clicks += n * (end == CLICK)
        if end is None:
            seen[after] += n
    channels = sorted(seen)
    effects = removal_effects(steps, channels) if clicks else [0.0] * len(channels)
    total = sum(effects)
    rows = [(c, seen[c], e, e / total * clicks if total else 0.0) for c, e in zip(channels, effects)]
    return log.sparkSession.createDataFrame(rows, "adplatformproviderid int, impressions long, effect double, credit double")
