"""Profiles, packing and merging per person."""

from __future__ import annotations

from itertools import product

from adpulse.operators import geo, graph, identity, profiles, tags
from test_measures_and_reports import log_rows


def test_unified_profiles_count_each_event_once(spark):
    # made-up identifiers: events {A, B}, {B, C} and {D}, each with one province tag
    log = log_rows(spark, [{"imei": "A", "mac": "B", "provincename": "t"},
                           {"mac": "B", "androidid": "C", "provincename": "t"},
                           {"imei": "D", "provincename": "t"}])
    events = identity.identified_events(log)
    prof = profiles.user_profiles(events, spark.createDataFrame([], "word string"), None,
                                  generators=(tags.PROVINCE,))
    comps = graph.connected_components(identity.identity_edges(log))
    got = {(r.component, r.tag): r.weight for r in profiles.unified_profiles(prof, comps).collect()}
    assert got == {("AD: C", "ZPt"): 2, ("AD: C", "AD: C"): 0, ("AD: C", "IM: A"): 0,
                   ("AD: C", "MC: B"): 0, ("IM: D", "ZPt"): 1, ("IM: D", "IM: D"): 0}


def test_colliding_strings_stay_apart(spark):
    log = log_rows(spark, [{"imei": "Aa"}, {"imei": "BB"}])
    comps = graph.connected_components(identity.identity_edges(log))
    assert sorted(r.component for r in comps.collect()) == ["IM: Aa", "IM: BB"]


def test_serialize_sorts_by_code_point(spark):
    prof = spark.createDataFrame([("u", "b", 1), ("u", "B", 2), ("u", "a,c", 3), ("u", "一", 1),
                                  ("v", "x", 5)], "user_id string, tag string, weight long")
    got = {r.user_id: r.tags for r in profiles.serialize_profiles(prof).collect()}
    assert got == {"u": "B,2,a,c,3,b,1,一,1", "v": "x,5"}


def test_preview_takes_smallest_keys(spark):
    packed = spark.createDataFrame([("u{:02d}".format(i), "t,1") for i in range(30, 0, -1)],
                                   "user_id string, tags string")
    got = [r.user_id for r in profiles.preview_profiles(packed, n=20).collect()]
    assert got == ["u{:02d}".format(i) for i in range(1, 21)]
    prof = spark.createDataFrame([("u{:02d}".format(i % 30), "t{}".format(i), 1) for i in range(90)],
                                 "user_id string, tag string, weight long")
    chosen = profiles.preview_packed(prof, n=20).collect()
    assert [r.user_id for r in chosen] == ["u{:02d}".format(i) for i in range(20)]
    assert chosen[0].tags == "t0,1,t30,1,t60,1"


def test_profile_totals_match_event_tags(spark):
    from conftest import tables
    from adpulse.plans import profiling
    d = tables("sf0.001")
    total = profiling.user_profiles(spark, d).groupBy().sum("weight").collect()[0][0]
    assert total == profiling.event_tags(spark, d).count()
    assert profiling.user_profiles(spark, d).where("weight < 1").count() == 0


def test_shuffled_area_join_matches_broadcast(spark):
    from collections import Counter
    from conftest import tables
    from adpulse.operators import geo
    from adpulse.plans import profiling, reports as report_jobs
    d = tables("sf0.001")
    inp = profiling.profile_inputs(spark, d, report_jobs.app_dictionary(spark, d))
    shuffled = geo.CellAreas(inp.areas.frame, small=False)
    small = geo.CellAreas(inp.areas.frame, small=True)
    for fn in (profiles.user_profiles, profiles.event_tag_rows):
        a = Counter(tuple(r) for r in fn(inp.events, inp.stopwords, shuffled).collect())
        b = Counter(tuple(r) for r in fn(inp.events, inp.stopwords, small).collect())
        assert a == b and len(a) > 0


def test_odd_areas_and_keys_count_like_other_tags(spark):
    # made-up events: repeated, without a cell, in an unknown cell, without a user
    events = spark.createDataFrame(
        [("u", "p", "c1"), ("u", "p", "c1"), ("u", " ", None), ("v", None, "c2"), ("w", "p", "c3"), (None, "p", "c1")],
        "user_id string, provincename string, geohash string").selectExpr("*", "cast(null as string) keywords")
    frame = spark.createDataFrame([("c1", ["x", "x", " ", None, "ZPp"]), ("c2", [None])],
                                  "geohash string, areas array<string>")
    words = spark.createDataFrame([], "word string")
    for small, together in product((True, False), repeat=2):
        got = profiles.user_profiles(events, words, geo.CellAreas(frame, small), generators=(tags.PROVINCE,),
                                     together=together)
        assert {(r.user_id, r.tag): r.weight for r in got.collect()} == {
            ("u", "ZPp"): 4, ("u", "x"): 4, ("w", "ZPp"): 1, (None, "ZPp"): 2, (None, "x"): 2}
