"""Worked edge cases for the operators, on rows built in each test."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from adlens.functions import jvm_double, jvm_int, with_geohash
from adlens.operators import apps, funnel, geo, ingest, lookups, poi, profiles, responses, tags
from adlens.operators.users import event_user_ids
from tests.conftest import lines_df, make_log


def test_int_fields_follow_jvm_rules(spark):
    df = spark.createDataFrame([(v,) for v in ["+7", " 7", "1.0", "", "2147483648", "-12", "7\r", None]],
                               "s string")
    got = [r[0] for r in df.select(jvm_int("s")).collect()]
    assert got == [7, 0, 0, 0, 0, -12, 0, 0]


def test_double_fields_follow_jvm_rules(spark):
    values = [" 1.5 ", "1e3", "inf", "x", "NaN", "1d", "-Infinity", ".5", "2.", "nan", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(jvm_double("s")).collect()]
    assert got[:4] == [1.5, 1000.0, 0.0, 0.0]
    assert math.isnan(got[4])
    assert got[5:] == [1.0, float("-inf"), 0.5, 2.0, 0.0, 0.0, 0.0]


def test_split_keeps_lines_of_85_fields_or_more(spark):
    # Made-up log lines: short, exact, long, all-empty, empty and junk lines.
    base = ",".join(["s1"] + ["7"] * 84)
    lines = [",".join(["x"] * 84), base, base + ",extra", "," * 84, "", "junk"]
    typed = ingest.typed_log(lines_df(spark, lines))
    assert typed.count() == 3
    empty = typed.filter(F.col("sessionid") == "").collect()
    assert len(empty) == 1
    row = empty[0].asDict()
    assert row["requestmode"] == 0 and row["winprice"] == 0.0 and row["appname"] == ""
    short = {(r.line, r.n_fields) for r in ingest.short_log_lines(lines_df(spark, lines)).collect()}
    assert short == {(",".join(["x"] * 84), 84), ("", 1), ("junk", 1)}


def test_parse_failures_count_bad_numbers(spark):
    # A made-up line with two deliberately unreadable numbers.
    fields = ["s"] + ["1"] * 84
    fields[8] = " 7"      # requestmode, an int with a space
    fields[9] = "inf"     # adprice, not a double
    lines = [",".join(fields), ",".join(["s"] + ["1"] * 84), "short,line"]
    report = {r.column_name: r.bad_fields
              for r in ingest.ingest_parse_failures(lines_df(spark, lines)).collect()}
    assert len(report) == 37
    assert report["requestmode"] == 1 and report["adprice"] == 1
    assert sum(report.values()) == 2


def test_dictionary_keeps_greatest_name_per_id(spark):
    # Made-up dictionary lines, some deliberately short or with doubled separators.
    lines = ["1 Beta x x a1", "2 Alpha x x a1", "3 Short x", "4\tTabbed\tx\tx\ta2\t \t",
             "5  Doubled x x a3", ""]
    got = {(r.appid, r.dict_appname) for r in lookups.parse_app_dict(lines_df(spark, lines)).collect()}
    assert ("a1", "Beta") in got
    assert ("a2", "Tabbed") in got
    assert ("x", "") in got  # a doubled separator shifts the fields
    assert len({a for a, _ in got}) == len(got)


def test_app_name_lookup(spark):
    log = make_log(spark, [{"appid": "a1", "appname": " "}, {"appid": "zz", "appname": ""},
                           {"appid": "a1", "appname": "Own"}, {"appid": None, "appname": None}])
    app_dict = spark.createDataFrame([("a1", "Beta")], "appid string, dict_appname string")
    got = sorted(r.app_name for r in lookups.resolve_app_name(log, app_dict).collect())
    assert got == sorted(["Beta", "unknown", "Own", "unknown"])


def test_user_id_priority(spark):
    log = make_log(spark, [
        {"sessionid": "a", "imei": "\t", "androidid": "x", "imeimd5": "y"},
        {"sessionid": "b"},
        {"sessionid": "c", "mac": "　", "idfasha1": "z"},
        {"sessionid": "d", "imei": None, "macmd5": "M"},
        {"sessionid": "e", "openudid": " "},
    ])
    got = {r.sessionid: r.user_id for r in event_user_ids(log).collect()}
    assert got == {"a": "ADx", "b": "其他", "c": "IDz", "d": "MCM", "e": "OD "}


def _textbook_geohash(lon: float, lat: float, precision: int) -> str:
    alphabet = "0123456789bcdefghjkmnpqrstuvwxyz"
    lo = [-180.0, -90.0]
    hi = [180.0, 90.0]
    bits, out, even = [], [], True
    while len(out) < precision:
        i, v = (0, lon) if even else (1, lat)
        mid = (lo[i] + hi[i]) / 2
        if v >= mid:
            bits.append(1)
            lo[i] = mid
        else:
            bits.append(0)
            hi[i] = mid
        even = not even
        if len(bits) == 5:
            out.append(alphabet[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_geohash_vectors(spark):
    pts = [(10.40744, 57.64911, "u4pruy"), (73.0, 3.0, "t8ecj4"), (136.0, 54.0, "z18eny"),
           (90.0, 45.0, "y00000")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "lon double, lat double")
    table = [r.geohash for r in with_geohash(df, "lon", "lat").collect()]
    assert table == [g for _, _, g in pts]


def test_geohash_matches_bisection(spark):
    import random

    rnd = random.Random(7)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(2000)]
    pts += [(73.0, 3.0), (136.0, 54.0), (0.0, 0.0), (-180.0, -90.0), (179.999999, 89.999999)]
    # Points on exact cell edges and a hair below them, where rounding of
    # the quantisation could otherwise pick the neighbouring cell.
    pts += [(-180.0 + k * 360.0 / 32768, -90.0 + k * 180.0 / 32768) for k in range(0, 32768, 997)]
    pts += [(-1.4694513728338006e-27, -1e-300), (1e-300, -1.4694513728338006e-27)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for precision in (5, 6, 7):
        got = [r.g for r in with_geohash(df, "lon", "lat", "g", precision).collect()]
        assert got == [_textbook_geohash(a, b, precision) for a, b in pts]


def test_country_box(spark):
    log = make_log(spark, [{"sessionid": "in1", "long": "73", "lat": "3"},
                           {"sessionid": "in2", "long": " 136 ", "lat": "54"},
                           {"sessionid": "out1", "long": "72.99", "lat": "30"},
                           {"sessionid": "out2", "long": "x", "lat": "30"},
                           {"sessionid": "out3", "long": None, "lat": "30"}])
    got = {r.sessionid for r in geo.event_geo_cells(log).collect()}
    assert got == {"in1", "in2"}


# A made-up geocoder answer with every field the jobs read.
SAMPLE_DOC = {
    "status": "1",
    "regeocode": {
        "addressComponent": {"businessAreas": [{"name": "Harbor"}, [], {"name": "Old Town"},
                                               {"name": " "}, {"id": "9"}]},
        "pois": [{"businessarea": "Harbor", "type": "food|cafe"},
                 {"businessarea": "Harbor", "type": "food"},
                 {"businessarea": [], "type": "bank"}],
    },
}


def _responses(spark, bodies):
    return spark.createDataFrame([(i + 1, 100.0, 30.0, b) for i, b in enumerate(bodies)],
                                 "doc_id long, lon_deg double, lat_deg double, body string")


def test_geocoder_documents(spark):
    # Made-up answers: valid, status 0, no regeocode, a trailing comma, empty, no POIs.
    bodies = [json.dumps(SAMPLE_DOC), '{"status": 0, "regeocode": {}}', '{"status":"1"}',
              '{"status":"1","regeocode":{"pois":[[],]}}', "", '{"status": 1, "regeocode": {"pois": []}}']
    docs = _responses(spark, bodies)
    assert sorted(r.doc_id for r in responses.valid_geo_responses(docs).collect()) == [1, 6]
    areas = {r.doc_id: r.areas for r in responses.response_business_areas(docs).collect()}
    assert areas[1] == ["Harbor", "Old Town"]
    assert all(areas[i] == [] for i in range(2, 7))
    pois = responses.flatten_pois(docs)
    assert {(r.pos, r.businessarea, r.type) for r in pois.collect()} == {
        (0, "Harbor", "food|cafe"), (1, "Harbor", "food"), (2, "[]", "bank")}
    assert [(r.businessarea, r.ct) for r in poi.poi_area_counts(pois).collect()] == [("Harbor", 2)]
    assert [(r.type_tag, r.ct) for r in poi.poi_type_counts(pois).collect()] == [
        ("type_bank", 1), ("type_cafe", 1), ("type_food", 2)]


def test_area_names_keep_commas(spark):
    doc = {"status": 1, "regeocode": {"addressComponent": {"businessAreas": [
        {"name": "a,b"}, {"name": None}, {}, {"name": "c"}]}}}
    got = responses.response_business_areas(_responses(spark, [json.dumps(doc)])).collect()
    assert got[0].areas == ["a,b", "c"]


def test_slot_device_channel_tags(spark):
    log = make_log(spark, [
        {"sessionid": "s9", "adspacetype": 9, "adspacetypename": "banner", "client": 1,
         "networkmannername": "Wifi", "ispname": "移动", "adplatformproviderid": 100001},
        {"sessionid": "s10", "adspacetype": 10, "adspacetypename": "\t", "client": 4,
         "networkmannername": "WIFI", "ispname": " 移动", "adplatformproviderid": None},
        {"sessionid": "s100", "adspacetype": 100, "client": None, "networkmannername": None},
        {"sessionid": "sm1", "adspacetype": -1},
        {"sessionid": "snull", "adspacetype": None},
    ])
    slot = {(r.sessionid, r.tag) for r in tags.family_tags(log, "slot").collect()}
    assert slot == {("s9", "LC09"), ("s9", "LNbanner"), ("s10", "LC10"), ("s100", "LC100"),
                    ("sm1", "LC0-1"), ("snull", "LC00")}
    device = {(r.sessionid, r.tag) for r in tags.family_tags(log, "device").collect()}
    assert {("s9", "D00010001"), ("s9", "D00020001"), ("s9", "D00030001"), ("s10", "D00010004"),
            ("s10", "D00020005"), ("s10", "D00030004"), ("s100", "D00010004"),
            ("s100", "D00020005")} <= device
    channel = {(r.sessionid, r.tag) for r in tags.family_tags(log, "channel").collect()}
    assert ("s9", "CN100001") in channel and ("s10", "CN0") in channel


def test_keyword_tags_and_weights(spark):
    log = make_log(spark, [
        {"sessionid": "k", "imei": "u1", "keywords": "ab|abc|abc|abcdefgh|abcdefghi|stop"},
        {"sessionid": "e", "imei": "u2", "keywords": "😀😀| abc|"},
        {"sessionid": "n", "imei": "u3", "keywords": None},
    ])
    stop = spark.createDataFrame([("stop",)], "word string")
    got = [(r.user_id, r.tag) for r in tags.family_tags(log, "keyword", stopwords=stop).collect()]
    assert sorted(got) == sorted([("IMu1", "Kabc"), ("IMu1", "Kabc"), ("IMu1", "Kabcdefgh"),
                                  ("IMu2", "K abc")])
    weights = profiles.user_tag_weights(log, None, stop, None)
    kw = {(r.user_id, r.tag): r.weight for r in weights.collect() if r.tag.startswith("K")}
    assert kw == {("IMu1", "Kabc"): 2, ("IMu1", "Kabcdefgh"): 1, ("IMu2", "K abc"): 1}


def test_weights_of_odd_lookups(spark):
    """Missing, repeated and unknown ids and cells, with and without either side table."""
    here, there = {"long": "116.4", "lat": "39.9"}, {"long": "121.5", "lat": "31.2"}
    log = make_log(spark, [
        {"imei": "u", "appname": "", "appid": "a1", **here}, {"imei": "u", "appname": None, "appid": "a1", **here},
        {"imei": "u", "appname": "One", "appid": "a2", **there}, {"imei": "u", "appname": " ", "appid": None},
        {"imei": "u", "appname": "", "appid": "wx4g0b", **there}])
    cells = {(r.long, r.geohash) for r in geo.with_location(log).select("long", "geohash").collect()}
    (one,), (two,) = ([c for x, c in cells if x == at["long"]] for at in (here, there))
    app_dict = spark.createDataFrame([("a1", "One"), ("a2", "Two"), (None, "None"), (one, "Cell")],
                                     "appid string, dict_appname string")
    areas = spark.createDataFrame([(one, ["A", "B", "A"]), (one, ["APPOne"]), (two, None), (None, ["N"]), ("a1", ["X"])],
                                  "geohash string, areas array<string>")

    def weights(*sides):
        rows = profiles.user_tag_weights(log, sides[0], None, sides[1]).collect()
        return {r.tag: r.weight for r in rows if r.tag[:3] == "APP" or r.tag in ("A", "B", "N", "X")}

    assert weights(app_dict, areas) == {"APPOne": 5, "APP其他": 2, "A": 4, "B": 2}
    assert weights(app_dict, None) == {"APPOne": 3, "APP其他": 2}
    assert weights(None, areas) == {"APPOne": 3, "APP其他": 4, "A": 4, "B": 2}
    assert weights(None, None) == {"APPOne": 1, "APP其他": 4}


def test_profile_text_of_odd_tags(spark):
    """Short, repeated and missing tags, characters beyond 16 bits, and events without a device id."""
    here = {"long": "116.4", "lat": "39.9"}
    log = make_log(spark, [{"imei": "u", "appid": "a1", **here}, {"imei": "u", "appid": "a1", **here},
                           {"appid": "a2", "keywords": "😀😀😀|😀😀a|😀😀😀", **here}, {"appid": "a3"}])
    cell = geo.with_location(log).first()["geohash"]
    app_dict = spark.createDataFrame([("a1", None), ("a2", "")], "appid string, dict_appname string")
    areas = spark.createDataFrame([(cell, ["", "b", "b,", "b", "CN0", "ｂ", "😀"])], "geohash string, areas array<string>")
    weights = profiles.user_tag_weights(log, app_dict, None, areas)
    found = {r.user_id: r.tags_text for r in profiles.format_profiles(weights, "2026-03-14").collect()}
    assert found == {
        "IMu": ",(,2),(CN0,4),(D00010004,2),(D00020005,2),(D00030004,2),(LC00,2),(b,4),(b,,2),(ｂ,2),(😀,2)",
        "其他": "(,1),(APP,1),(APP其他,1),(CN0,3),(D00010004,2),(D00020005,2),(D00030004,2),"
               "(K😀😀a,1),(K😀😀😀,2),(LC00,2),(b,2),(b,,1),(ｂ,1),(😀,1)"}


def test_location_and_app_tags(spark):
    log = make_log(spark, [
        {"sessionid": "a", "provincename": "P省", "cityname": " ", "appid": "a1", "appname": ""},
        {"sessionid": "b", "provincename": "", "cityname": "C市", "appid": "a9", "appname": "\t"},
        {"sessionid": "c", "appname": "Mine"},
    ])
    loc = {(r.sessionid, r.tag) for r in tags.family_tags(log, "location").collect()}
    assert loc == {("a", "ZPP省"), ("b", "ZCC市")}
    app_dict = spark.createDataFrame([("a1", "")], "appid string, dict_appname string")
    app = {(r.sessionid, r.tag) for r in tags.family_tags(log, "app", app_dict=app_dict).collect()}
    assert app == {("a", "APP"), ("b", "APP其他"), ("c", "APPMine")}


def test_resolve_missing_cell_takes_lowest_doc_with_areas(spark):
    log = make_log(spark, [{"sessionid": "s", "long": "100.0", "lat": "30.0"}])
    cache = spark.createDataFrame([], "geohash string, areas array<string>")

    def doc(names):
        return json.dumps({"status": "1", "regeocode": {"addressComponent": {
            "businessAreas": [{"name": n} for n in names]}}})

    answers = _responses(spark, [doc([]), doc(["A"]), doc(["B"])])
    got = geo.resolve_missing_cells(log, cache, answers).collect()
    assert [(r.areas) for r in got] == [["A"]]
    updated = geo.update_area_cache(cache, geo.resolve_missing_cells(log, cache, answers))
    again = geo.update_area_cache(updated, geo.resolve_missing_cells(log, updated, answers))
    assert sorted(map(tuple, updated.collect())) == sorted(map(tuple, again.collect()))


def test_area_cache_blank_entries_are_misses(spark):
    raw = spark.createDataFrame([("c1", "a, ,b,,"), ("c2", " \t"), ("c3", "x y")],
                                "geohash string, areas_text string")
    got = {r.geohash: r.areas for r in geo.parse_area_cache(raw).collect()}
    assert got == {"c1": ["a", "b"], "c3": ["x y"]}


FUNNEL_CASES = [
    # requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, standard, exclusive
    (1, 1, 0, 0, 0, 0, 0, [1, None, None, None, None, None, None, None, None], [1, 0, 0, 0, 0, 0, 0, 0, 0]),
    (1, 4, 0, 0, 0, 0, 0, [1, 1, None, None, None, None, None, None, None], [0, 0, 0, 0, 0, 0, 0, 0, 0]),
    (1, 3, 1, 1, 1, 1, 7, [1, 1, 1, 1, 1, None, None, 2, 3], [1, 1, 1, 1, 0, 0, 0, 0, 0]),
    (2, 0, 1, 1, 0, 1, 7, [None, None, None, None, 1, 1, None, 2, 3], [0, 0, 0, 1, 1, 1, 0, 2, 3]),
    (3, 0, 1, 1, 0, 1, 0, [None, None, None, None, None, None, 1, 2, 3], [0, 0, 0, 0, 0, 0, 1, 0, 0]),
    (3, 0, 0, 1, 1, 1, 7, [None] * 9, [0] * 9),
]


def test_funnel_rule_cases(spark):
    rows = []
    for i, (rm, pn, eff, bill, bid, win, order, _, _) in enumerate(FUNNEL_CASES):
        rows.append({"sessionid": str(i), "provincename": str(i), "appname": str(i),
                     "requestmode": rm, "processnode": pn, "iseffective": eff, "isbilling": bill,
                     "isbid": bid, "iswin": win, "adorderid": order,
                     "winprice": 2000.0, "adpayment": 3000.0})
    log = make_log(spark, rows)
    std = {r.provincename: [r[m] for m in funnel.MEASURES]
           for r in funnel.funnel_by_region(log).collect()}
    exc = {r.app_name: [r[m] for m in funnel.MEASURES]
           for r in apps.funnel_by_app(log, None).collect()}
    for i, case in enumerate(FUNNEL_CASES):
        assert std[str(i)] == case[7], i
        assert exc[str(i)] == case[8], i


def test_report_line_format(spark):
    log = make_log(spark, [{"appname": "A", "requestmode": 3, "iseffective": 1, "isbilling": 1,
                            "iswin": 1, "adorderid": 0, "winprice": 2000.0}])
    line = apps.report_lines(apps.funnel_by_app(log, None)).collect()[0].line
    assert line == "A:0.0,0.0,0.0,0.0,1.0,0.0,0.0,0.0,0.0"
    big = make_log(spark, [{"appname": "B", "requestmode": 2, "iseffective": 1, "isbilling": 1,
                            "iswin": 1, "adorderid": 5, "winprice": 1.25e10, "adpayment": 125.0}])
    line = apps.report_lines(apps.funnel_by_app(big, None)).collect()[0].line
    assert line == "B:0.0,0.0,0.0,1.0,0.0,1.0,1.0,1.25E7,0.125"


def test_profile_text_round_trip(spark):
    # Made-up tags; the stored text gets two deliberately malformed items.
    weights = spark.createDataFrame(
        [("u", "b,(x)", 2), ("u", "APPz", 1), ("u", "APPa", 3), ("u", "K😀x", 1), ("u", "Ka", 4),
         ("v", "LC09", 1)], "user_id string, tag string, weight long")
    text = {r.user_id: r.tags_text for r in profiles.format_profiles(weights, "d").collect()}
    assert text["u"] == "(APPa,3),(APPz,1),(Ka,4),(K😀x,1),(b,(x),2)"
    history = spark.createDataFrame([("u", "d", text["u"] + ",(bad),(c,x)")],
                                    "user_id string, day string, tags_text string")
    parsed = sorted((r.tag, r.weight) for r in profiles.parse_profiles(history).collect())
    assert parsed == sorted([("APPa", 3), ("APPz", 1), ("K😀x", 1), ("Ka", 4), ("b,(x)", 2)])


def test_running_counts_blocks_match_plain_window(spark):
    items = spark.createDataFrame(
        [(d, k) for d in range(1, 60) for k in ("hot", "cold" if d % 7 == 0 else "hot", f"k{d % 3}")],
        "doc_id long, key string")
    small = {tuple(r) for r in poi.running_counts(items, "key", "doc_id", block_size=4).collect()}
    large = {tuple(r) for r in poi.running_counts(items, "key", "doc_id", block_size=1 << 20).collect()}
    assert small == large
    totals = {r.key: r.n for r in items.groupBy("key").agg(F.count("*").alias("n")).collect()}
    last = {}
    for doc, key, running in small:
        if doc >= last.get(key, (0, 0))[0]:
            last[key] = (doc, running)
    assert {k: v[1] for k, v in last.items()} == totals


def test_upsert_replaces_only_present_users(spark, tmp_path):
    from adlens.sinks.writers import upsert_profiles
    from adlens.sources.readers import read_profile_store

    store = str(tmp_path / "store")
    day = "2026-03-14"
    first = spark.createDataFrame([("a", day, "(x,1)"), ("b", day, "(y,1)")],
                                  "user_id string, day string, tags_text string")
    upsert_profiles(spark, first, store, day)
    other = spark.createDataFrame([("a", "2026-03-13", "(old,5)")],
                                  "user_id string, day string, tags_text string")
    upsert_profiles(spark, other, store, "2026-03-13")
    second = spark.createDataFrame([("a", day, "(z,2)")], "user_id string, day string, tags_text string")
    upsert_profiles(spark, second, store, day)
    got = sorted(map(tuple, read_profile_store(spark, store).collect()))
    assert got == [("a", "2026-03-13", "(old,5)"), ("a", day, "(z,2)"), ("b", day, "(y,1)")]
    upsert_profiles(spark, second, store, day)
    assert sorted(map(tuple, read_profile_store(spark, store).collect())) == got


def test_exclusive_flag_groups_match_the_app_rules(spark):
    rows = []
    for i, (rm, pn, eff, bill, bid, win, order, _, expected) in enumerate(FUNNEL_CASES):
        rows.append({"sessionid": str(i), "requestmode": rm, "processnode": pn, "iseffective": eff,
                     "isbilling": bill, "isbid": bid, "iswin": win, "adorderid": order,
                     "winprice": 2000.0, "adpayment": 3000.0})
    log = make_log(spark, rows)
    flagged = funnel.bid_flags(funnel.engagement_flags(funnel.request_flags(log)))
    for r in flagged.collect():
        assert [r[m] for m in funnel.MEASURES] == FUNNEL_CASES[int(r.sessionid)][8]
    std = funnel.funnel_flags(log)
    for r in std.collect():
        assert [r[m] for m in funnel.MEASURES] == FUNNEL_CASES[int(r.sessionid)][7]


def test_log_view_for_sql(spark, sf001):
    from adlens.sources import register_ad_log

    register_ad_log(spark, f"{sf001}/ad_log.parquet", "adlens_log_view")
    n = spark.sql("SELECT count(*) FROM adlens_log_view").collect()[0][0]
    assert n == spark.read.parquet(f"{sf001}/ad_log.parquet").count()


def test_stopword_anti_join_keeps_repeats(spark):
    words = spark.createDataFrame([(w,) for w in ["abc", "stop", "abc", "stop ", "Stop"]], "word string")
    stop = spark.createDataFrame([("stop",)], "word string")
    kept = sorted(r.word for r in lookups.drop_stopwords(words, stop).collect())
    assert kept == ["Stop", "abc", "abc", "stop "]


def test_with_user_id_adds_a_column(spark):
    from adlens.operators.users import with_user_id

    log = make_log(spark, [{"sessionid": "a", "mac": "aa:bb"}, {"sessionid": "b"}])
    got = {r.sessionid: r.user_id for r in with_user_id(log).collect()}
    assert got == {"a": "MCaa:bb", "b": "其他"}


def test_merge_keeps_copies_of_absent_users(spark):
    day = "2026-03-14"
    schema = "user_id string, day string, tags_text string"
    store = spark.createDataFrame([("a", day, "(x,1)"), ("a", day, "(x,1)"), ("b", day, "(y,1)"),
                                   ("b", day, "(y,1)"), ("a", "2026-03-13", "(o,1)")], schema)
    new = spark.createDataFrame([("a", day, "(z,2)")], schema)
    merged = sorted(map(tuple, profiles.merge_profiles(store, new, day).collect()))
    assert merged == [("a", "2026-03-13", "(o,1)"), ("a", day, "(z,2)"),
                      ("b", day, "(y,1)"), ("b", day, "(y,1)")]
    again = sorted(map(tuple, profiles.merge_profiles(
        spark.createDataFrame(merged, schema), new, day).collect()))
    assert again == merged
