"""Funnel and spend measures, and the reports that sum them."""

from __future__ import annotations

from pyspark.sql import Row

from adpulse.operators import measures, reports
from adpulse.schema import LOG_SCHEMA


def log_rows(spark, rows):
    """Build full 85-column log rows from partial dicts (other columns '' or 0)."""
    full = []
    for r in rows:
        values = {}
        for f in LOG_SCHEMA.fields:
            default = "" if f.dataType.simpleString() == "string" else (
                0 if f.dataType.simpleString() == "int" else 0.0)
            values[f.name] = r.get(f.name, default)
        full.append(Row(**values))
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_request_flags_by_process_node(spark):
    log = log_rows(spark, [{"sessionid": str(n), "requestmode": 1, "processnode": n} for n in range(5)])
    got = {r.sessionid: (r.raw_requests, r.valid_requests, r.ad_requests)
           for r in measures.request_measures(log).collect()}
    assert got == {"0": (0, 0, 0), "1": (1, 0, 0), "2": (1, 1, 0), "3": (1, 1, 1), "4": (0, 0, 0)}


def test_bid_and_win_rules(spark):
    base = {"iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "winprice": 2500.0,
            "adpayment": 1500.0}
    log = log_rows(spark, [dict(base, sessionid="a", adorderid=7),
                           dict(base, sessionid="b", adorderid=0),
                           dict(base, sessionid="c", adorderid=7, isbid=0)])
    got = {r.sessionid: (r.bids, r.wins, r.ad_spend, r.ad_cost)
           for r in measures.bid_measures(log).collect()}
    assert got == {"a": (1, 1, 2.5, 1.5), "b": (1, 0, 0.0, 0.0), "c": (0, 0, 0.0, 0.0)}


def test_delivery_flags(spark):
    log = log_rows(spark, [{"sessionid": "i", "requestmode": 2, "iseffective": 1},
                           {"sessionid": "c", "requestmode": 3, "iseffective": 1},
                           {"sessionid": "n", "requestmode": 3, "iseffective": 0}])
    got = {r.sessionid: (r.impressions, r.clicks) for r in measures.delivery_measures(log).collect()}
    assert got == {"i": (1, 0), "c": (0, 1), "n": (0, 0)}


def test_location_groups_are_exact_and_keep_nulls(spark):
    log = log_rows(spark, [{"provincename": "P", "cityname": "C"}, {"provincename": "P", "cityname": "C"},
                           {"provincename": "", "cityname": "C"}, {"provincename": None, "cityname": "C"},
                           {"provincename": "　", "cityname": "C"}])
    got = {(r.provincename, r.cityname): r.ct for r in reports.count_by_location(log).collect()}
    assert got == {("P", "C"): 2, ("", "C"): 1, (None, "C"): 1, ("　", "C"): 1}
    rep = reports.location_report(log).collect()
    assert len(rep) == 4 and all(r.raw_requests == 0 for r in rep)


def test_app_names_resolve_from_dictionary_then_label(spark):
    log = log_rows(spark, [{"sessionid": "own", "appid": "a1", "appname": "Own"},
                           {"sessionid": "dict", "appid": "a1", "appname": " "},
                           {"sessionid": "empty", "appid": "a2", "appname": ""},
                           {"sessionid": "unknown", "appid": "a9", "appname": ""},
                           {"sessionid": "none", "appid": "", "appname": None}])
    dictionary = spark.createDataFrame([("a1", "Dict"), ("a2", "")], "appid string, appname string")
    got = {r.sessionid: r.appname for r in reports.resolve_app_name(log, dictionary).collect()}
    assert got == {"own": "Own", "dict": "Dict", "empty": "", "unknown": "unknow", "none": "unknow"}


def test_app_and_location_totals_agree(spark):
    from conftest import tables
    from adpulse.plans import reports as jobs
    d = tables("sf0.001")
    loc = jobs.location_report(spark, d).groupBy().sum().collect()[0]
    app = jobs.app_report(spark, d).groupBy().sum().collect()[0]
    assert [round(x, 6) for x in loc] == [round(x, 6) for x in app]
    for r in jobs.location_report(spark, d).collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests and r.bids >= r.wins


def test_distinct_user_estimates_are_close(spark):
    from conftest import tables
    from pyspark.sql import functions as F
    from adpulse.functions.ids import primary_user_id
    from adpulse.plans import reports as jobs
    d = tables("sf0.01")
    log = spark.read.parquet(d + "/ad_log.parquet")
    exact = {(r.provincename, r.cityname): r.n for r in log.select(
        "provincename", "cityname", primary_user_id().alias("u")).where(F.col("u").isNotNull())
        .groupBy("provincename", "cityname").agg(F.countDistinct("u").alias("n")).collect()}
    est = {(r.provincename, r.cityname): r.users for r in jobs.approx_users_by_location(spark, d).collect()}
    assert set(est) == set(exact)
    within = sum(abs(est[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(abs(est[k] - n) <= max(3, 0.15 * n) for k, n in exact.items())


def test_distinct_user_estimates_per_app_are_close(spark):
    from conftest import tables
    from pyspark.sql import functions as F
    from adpulse.functions.ids import primary_user_id
    from adpulse.plans import reports as jobs
    d = tables("sf0.01")
    log = spark.read.parquet(d + "/ad_log.parquet").select("appid", "appname", primary_user_id().alias("u"))
    named = reports.resolve_app_name(log.where("u IS NOT NULL"), jobs.app_dictionary(spark, d), keep=("u",))
    exact = {r.appname: r.n for r in named.groupBy("appname").agg(F.countDistinct("u").alias("n")).collect()}
    est = {r.appname: r.users for r in jobs.approx_users_by_app(spark, d).collect()}
    assert set(est) == set(exact)
    assert sum(abs(est[k] - n) <= max(2, 0.05 * n) for k, n in exact.items()) >= 0.95 * len(exact)
    assert all(abs(est[k] - n) <= max(3, 0.15 * n) for k, n in exact.items())


def test_daily_active_users(spark):
    dates = [("a", "2026-06-01 10:00:00"), ("a", "2026/06/01 11:00:00"), ("b", "2026-06-01"), ("a", "2026-06-02"),
             ("", "2026-06-03"), ("c", "n/a"), ("d", "2026-13-01"), ("e", "")]
    log = log_rows(spark, [{"imei": i, "requestdate": d} for i, d in dates])
    got = {str(r.day): (r.users, r.users_sketched) for r in reports.daily_active_users(log).collect()}
    assert got == {"2026-06-01": (2, 2), "2026-06-02": (1, 1), "None": (3, 3)}
