"""Property checks over generated batches of values (one Spark job per batch)."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from adlens.functions import jvm_double, jvm_int, with_geohash

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _decode_box(code: str):
    lon, lat = [-180.0, 180.0], [-90.0, 90.0]
    even = True
    for ch in code:
        v = ALPHABET.index(ch)
        for bit in range(4, -1, -1):
            box = lon if even else lat
            mid = (box[0] + box[1]) / 2
            if (v >> bit) & 1:
                box[0] = mid
            else:
                box[1] = mid
            even = not even
    return lon, lat


points = st.tuples(st.floats(-180, 180, allow_nan=False), st.floats(-90, 90, allow_nan=False))


@settings(max_examples=5, deadline=None)
@given(st.lists(points, min_size=1, max_size=200))
def test_geohash_cells_nest_and_contain_their_point(spark, pts):
    df = spark.createDataFrame(pts, "lon double, lat double")
    rows = (with_geohash(with_geohash(df, "lon", "lat", "g6", 6), "lon", "lat", "g5", 5)
            .collect())
    for r in rows:
        assert r.g6.startswith(r.g5)
        (lo0, lo1), (la0, la1) = _decode_box(r.g6)
        assert lo0 <= r.lon <= lo1 or (r.lon == 180.0 and lo1 == 180.0)
        assert la0 <= r.lat <= la1 or (r.lat == 90.0 and la1 == 90.0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(2**40), 2**40), min_size=1, max_size=200))
def test_integers_round_trip_within_32_bits(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "s string")
    got = [r[0] for r in df.select(jvm_int("s")).collect()]
    assert got == [v if -(2**31) <= v < 2**31 else 0 for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=200))
def test_doubles_round_trip(spark, values):
    df = spark.createDataFrame([(repr(v),) for v in values], "s string")
    got = [r[0] for r in df.select(jvm_double("s")).collect()]
    assert all(g == v or (math.isnan(g) and math.isnan(v)) for g, v in zip(got, values))


flag = st.one_of(st.none(), st.sampled_from([0, 1, 2, 3, 4, 5]))
money = st.one_of(st.none(), st.sampled_from([0.0, 125.0, 2000.0, 3375.0]))
events = st.lists(st.tuples(st.sampled_from(["p", "q"]), flag, flag, flag, flag, flag, flag,
                            st.one_of(st.none(), st.sampled_from([0, 7])), money, money),
                  min_size=1, max_size=60)
FLAG_COLUMNS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
                "adorderid", "winprice", "adpayment"]


def _standard(rows):
    out = {}
    for key, rm, pn, eff, bill, bid, win, order, wp, ap in rows:
        acc = out.setdefault(key, [None] * 9)

        def add(i, cond, value=1):
            if cond and value is not None:
                acc[i] = (acc[i] or 0) + value
        billed = eff == 1 and bill == 1
        add(0, rm == 1 and pn is not None and pn >= 1)
        add(1, rm == 1 and pn is not None and pn >= 2)
        add(2, rm == 1 and pn == 3)
        add(3, billed and bid == 1)
        add(4, billed and win == 1 and order is not None and order != 0)
        add(5, rm == 2 and eff == 1)
        add(6, rm == 3 and eff == 1)
        add(7, billed and win == 1, None if wp is None else wp / 1000)
        add(8, billed and win == 1, None if ap is None else ap / 1000)
    return out


def _exclusive(rows):
    out = {}
    for key, rm, pn, eff, bill, bid, win, order, wp, ap in rows:
        rm, pn, eff, bill, bid, win, order = (v or 0 for v in (rm, pn, eff, bill, bid, win, order))
        wp, ap = wp or 0.0, ap or 0.0
        acc = out.setdefault(key, [0, 0, 0, 0, 0, 0, 0, 0.0, 0.0])
        billed = eff == 1 and bill == 1
        bid_branch = billed and bid == 1
        win_branch = not bid_branch and billed and win == 1 and order != 0
        for i, cond in enumerate([rm == 1 and pn in (1, 2, 3), rm == 1 and pn in (2, 3),
                                  rm == 1 and pn == 3, bid_branch or win_branch, win_branch,
                                  rm == 2 and eff == 1, rm == 3 and eff == 1]):
            acc[i] += 1 if cond else 0
        if win_branch:
            acc[7] += wp / 1000
            acc[8] += ap / 1000
    return out


@settings(max_examples=6, deadline=None)
@given(events)
def test_funnel_rules_match_row_by_row_python(spark, rows):
    from adlens.operators import apps, funnel
    from tests.conftest import make_log

    log = make_log(spark, [dict(zip(["provincename"] + FLAG_COLUMNS, r), appname=r[0]) for r in rows])
    std = {r.provincename: [r[m] for m in funnel.MEASURES] for r in funnel.funnel_report(
        log, ["provincename"]).collect()}
    exc = {r.app_name: [r[m] for m in funnel.MEASURES] for r in apps.funnel_by_app(log, None).collect()}
    assert std == _standard(rows)
    assert exc == _exclusive(rows)


# The JVM's white space: ASCII white space, U+001C..U+001F, the space
# separators except no-break spaces, and the line/paragraph separators.
JVM_SPACE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                "\u2006\u2008\u2009\u200a\u2028\u2029\u205f\u3000")
# Blank and non-blank values, including the no-break spaces (U+00A0, U+2007,
# U+202F), which are not white space to the JVM.
id_values = st.one_of(st.none(), st.sampled_from(
    ["", " ", "\t", "\u3000", "\u2028 ", "\x1c", "\u00a0", "\u2007", "\u202f", "x", " y"]))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.lists(id_values, min_size=15, max_size=15), min_size=1, max_size=40))
def test_user_id_matches_python(spark, id_rows):
    from adlens.operators.users import event_user_ids
    from adlens.schema import DEVICE_ID_PRIORITY
    from tests.conftest import make_log

    rows = [{"sessionid": str(i), **{c: v for (c, _), v in zip(DEVICE_ID_PRIORITY, ids)}}
            for i, ids in enumerate(id_rows)]
    got = {r.sessionid: r.user_id for r in event_user_ids(make_log(spark, rows)).collect()}
    for i, ids in enumerate(id_rows):
        expected = "其他"
        for (_, prefix), v in zip(DEVICE_ID_PRIORITY, ids):
            if v is not None and any(ch not in JVM_SPACE for ch in v):
                expected = prefix + v
                break
        assert got[str(i)] == expected


tag_text = st.text(alphabet="ab,()K😀 ", min_size=1, max_size=6).filter(lambda t: "),(" not in t)


@settings(max_examples=5, deadline=None)
@given(st.dictionaries(tag_text, st.integers(1, 10**6), min_size=1, max_size=30))
def test_profile_text_round_trips(spark, weights):
    """Profile text parses back to the same (tag, weight) pairs; tags may hold
    commas and parentheses, but not the item separator '),('."""
    from adlens.operators import profiles

    rows = [("u", t, w) for t, w in weights.items()]
    df = spark.createDataFrame(rows, "user_id string, tag string, weight long")
    text = profiles.format_profiles(df, "d")
    parsed = {(r.tag, r.weight) for r in profiles.parse_profiles(text).collect()}
    assert parsed == set(weights.items())
    stored = text.collect()[0].tags_text
    order = [t for t in sorted(weights, key=lambda t: t.encode("utf-8"))]
    assert stored == ",".join(f"({t},{weights[t]})" for t in order)
