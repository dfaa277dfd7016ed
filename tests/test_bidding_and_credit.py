"""Click credit, win-rate curves and visits against plain Python over small made-up logs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from adlens.operators.bidding import win_rate_curve
from adlens.operators.credit import channel_click_credit
from tests.conftest import make_log

START = datetime(2026, 3, 14, 21, 0)


def at(seconds: int) -> str:
    return str(START + timedelta(seconds=seconds))


def click_paths(rows):
    """Lists of channels, each with whether a click ended it."""
    events = {(r["imei"], r["advertisersid"], r["requestdate"], r["requestmode"], r["sessionid"],
               r["adplatformproviderid"] or 0) for r in rows
              if r["requestmode"] == 3 or r["adplatformproviderid"] is not None}
    paths = []
    for _, of_user in groupby(sorted(events), key=lambda e: e[:2]):
        path = []
        for *_, mode, _, channel in of_user:
            if mode == 2:
                path.append(channel)
            elif path:
                paths.append((path, True))
                path = []
        if path:
            paths.append((path, False))
    return paths


def chance(paths, without=None):
    """The chance of a click by following the chain for many steps."""
    moves = defaultdict(Counter)
    for path, clicked in paths:
        for a, b in zip(["start", *path], [*path, "click" if clicked else "lost"]):
            moves[a][b] += 1
    here, clicked = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for state, p in here.items():
            for b, n in moves[state].items():
                after[b] += p * n / moves[state].total()
        clicked += after.pop("click", 0)
        here = {s: p for s, p in after.items() if s not in ("lost", without)}
    return clicked


def test_click_credit(spark):
    rng = random.Random(8)
    rows = [{"sessionid": f"s{rng.randrange(60)}", "requestmode": rng.choice([2, 2, 2, 3]), "iseffective": 1,
             "imei": rng.choice("abc"), "advertisersid": rng.choice([1, 2]), "requestdate": at(rng.randrange(40) * 300),
             "adplatformproviderid": rng.choice([7, 8, 8, 9, None])} for _ in range(150)]
    ignored = [rows[0] | {"iseffective": 0}, rows[1] | {"imei": ""}, rows[2] | {"requestdate": "soon"}, rows[3] | {"requestmode": 1}]
    got = {r.adplatformproviderid: r for r in channel_click_credit(make_log(spark, rows + rows[:20] + ignored)).collect()}
    paths = click_paths(rows)
    seen = Counter(c for path, _ in paths for c in path)
    effects = {c: 1 - chance(paths, c) / chance(paths) for c in seen}
    clicks = sum(clicked for _, clicked in paths)
    assert {c: r.impressions for c, r in got.items()} == seen
    assert {c: r.effect for c, r in got.items()} == pytest.approx(effects)
    assert {c: r.credit for c, r in got.items()} == pytest.approx({c: e / sum(effects.values()) * clicks for c, e in effects.items()})
    assert sum(r.credit for r in got.values()) == pytest.approx(clicks)


def test_click_credit_without_clicks(spark):
    seen = {"sessionid": "a", "requestmode": 2, "iseffective": 1, "imei": "a", "requestdate": at(0), "adplatformproviderid": 5}
    assert [tuple(r) for r in channel_click_credit(make_log(spark, [seen])).collect()] == [(5, 1, 0.0, 0.0)]
    assert channel_click_credit(make_log(spark, [seen | {"requestmode": 3}])).collect() == []


def rising_curve(counts):
    """Largest of the smallest means: the closest rising curve, by its definition."""
    mean = lambda part: sum(w for _, w in part) / sum(n for n, _ in part)
    n = len(counts)
    return [max(min(mean(counts[a:b + 1]) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]


def test_win_rate_curve(spark):
    rng = random.Random(2)
    bid = {"iseffective": 1, "isbilling": 1, "isbid": 1, "adorderid": 1}
    rows = [bid | {"adplatformproviderid": None, "bidprice": p, "iswin": w}
            for p, w in ((250.0, 0), (125.0, 0), (125.0, 1), (375.0, 1), (375.0, 1))]
    for channel in (1, 2):
        rows += [bid | {"adplatformproviderid": channel, "bidprice": p, "iswin": int(rng.random() < p / 60)}
                 for p in (float(rng.randrange(40)) for _ in range(200))]
    odd = [bid | {"bidprice": None}, bid | {"bidprice": float("nan")}, bid | {"isbid": 0}, bid | {"isbilling": 0}]
    rows.append(bid | {"adplatformproviderid": 1, "bidprice": 3.0, "iswin": 1, "adorderid": 0})
    got = {(r.adplatformproviderid, r.bidprice): (r.bids, r.wins, r.win_rate) for r in win_rate_curve(make_log(spark, rows + odd)).collect()}
    assert [got[None, p][2] for p in (125.0, 250.0, 375.0)] == pytest.approx([1 / 3, 1 / 3, 1])
    wanted = {}
    for channel in (None, 1, 2):
        own = [r for r in rows if r["adplatformproviderid"] == channel]
        prices = sorted({r["bidprice"] for r in own})
        counts = [(sum(r["bidprice"] == p for r in own), sum(r["bidprice"] == p and r["iswin"] == 1 and r["adorderid"] != 0 for r in own))
                  for p in prices]
        wanted |= {(channel, p): (*c, pytest.approx(rate)) for p, c, rate in zip(prices, counts, rising_curve(counts))}
    assert got == wanted
