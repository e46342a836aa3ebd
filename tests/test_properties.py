"""Properties: partitioning independence, equal totals across reports and profiles, parsing."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adpulse.functions.text import parse_int
from adpulse.operators import graph, reports
from adpulse.plans import people, profiling
from conftest import tables


def _rows(df):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_reports_do_not_depend_on_partitioning(spark):
    log = spark.read.parquet(tables("sf0.001") + "/ad_log.parquet")
    a = _rows(reports.location_report(log))
    b = _rows(reports.location_report(log.repartition(7, "sessionid")))
    c = _rows(reports.location_report(log.coalesce(1)))
    assert a == b == c


def test_unified_weight_equals_profile_weight(spark):
    d = tables("sf0.001")
    prof = profiling.user_profiles(spark, d)
    unified = people.unified_profiles(spark, d)
    total = lambda df: df.agg(F.sum("weight")).collect()[0][0]
    assert total(prof) == total(unified)
    comps = people.connected_components(spark, d)
    members = unified.join(comps.select(F.col("id").alias("tag"), "component"), ["component", "tag"], "inner")
    assert members.count() == comps.count()


def test_components_label_every_profile_user(spark):
    d = tables("sf0.001")
    prof = profiling.user_profiles(spark, d)
    comps = people.connected_components(spark, d)
    assert graph.attach_component(prof, comps).count() == prof.count()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-(2 ** 40), max_value=2 ** 40), min_size=1, max_size=20))
def test_integer_text_round_trips_within_range(spark, values):
    texts = [str(v) for v in values]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_int(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == [v if -(2 ** 31) <= v < 2 ** 31 else 0 for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find_on_random_graphs(spark, pairs):
    from test_graph import union_find
    edges = [("v{:02d}".format(a), "v{:02d}".format(b)) for a, b in pairs]
    verts = {x for e in edges for x in e}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in graph.connected_components(df).collect()}
    assert got == union_find(verts, edges)
