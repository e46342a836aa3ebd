"""Upserts of the daily profile store and the app-name store."""

from __future__ import annotations

import os

from adpulse.__main__ import main
from adpulse.operators import profiles
from adpulse.plans import profiling
from adpulse.plans import stores as store_jobs
from adpulse.sinks import stores
from conftest import tables


def _packed(spark, rows):
    return spark.createDataFrame(rows, "user_id string, tags string")


def _store(spark, path):
    return sorted(tuple(r) for r in stores.read_profile_store(spark, path).collect())


def test_daily_upsert_replaces_only_present_users_of_the_day(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    assert _store(spark, path) == []
    stores.upsert_daily_profiles(spark, path, _packed(spark, [("A", "t,1"), ("B", "t,2")]), "20240101")
    stores.upsert_daily_profiles(spark, path, _packed(spark, [("A", "t,3")]), "20240102")
    stores.upsert_daily_profiles(spark, path, _packed(spark, [("A", "t,9")]), "20240101")
    expected = [("A", "20240101", "t,9"), ("A", "20240102", "t,3"), ("B", "20240101", "t,2")]
    assert _store(spark, path) == expected
    stores.upsert_daily_profiles(spark, path, _packed(spark, [("A", "t,9")]), "20240101")
    assert _store(spark, path) == expected


def test_app_dict_upsert(spark):
    store = spark.createDataFrame([("a", "old"), ("b", None), ("c", "keep")], "appid string, appname string")
    updates = spark.createDataFrame([("a", ""), ("d", "new")], "appid string, appname string")
    once = stores.upsert_app_dict(store, updates)
    got = sorted(tuple(r) for r in once.collect())
    assert got == [("a", ""), ("b", None), ("c", "keep"), ("d", "new")]
    assert sorted(tuple(r) for r in stores.upsert_app_dict(once, updates).collect()) == got


def test_daily_jobs_share_a_store(spark, scratch_dir):
    path = os.path.join(scratch_dir, "store")
    for day in ("20260601", "20260602"):
        assert main(["upsert_daily_profiles", tables("sf0.001"), "--set", "day=" + day, "--set", "store=" + path]) == 0
    stored = stores.read_profile_store(spark, path)
    users = profiling.serialize_profiles(spark, tables("sf0.001")).count()
    assert {r["day"]: r["count"] for r in stored.groupBy("day").count().collect()} == {
        "20260601": users, "20260602": users}


def test_backfill_equals_one_run_per_day(spark, scratch_dir):
    source, single = tables("odd"), os.path.join(scratch_dir, "tables")
    log = spark.read.parquet(source + "/ad_log.parquet")
    for name in ("app_catalog", "stop_words", "area_cache", "geocode_responses"):
        spark.read.parquet("{}/{}.parquet".format(source, name)).write.parquet("{}/{}.parquet".format(single, name))
    log.where("replace(left(requestdate, 10), '/', '-') = '2026-06-02'").write.parquet(single + "/ad_log.parquet")
    path = os.path.join(scratch_dir, "store")
    once = _rows(store_jobs.profile_backfill_job(spark, source, store=path))
    day = [r for r in once if r[1] == "20260602"]
    assert day and day == [(u, "20260602", t) for u, t in _rows(profiling.serialize_profiles(spark, single))]
    assert len({r[1] for r in once}) > 1
    assert _rows(store_jobs.profile_backfill_job(spark, source, store=path)) == once


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_packed_profiles_are_read_back(spark):
    texts = ["a,b,3,798,3,1,2,left", "5,5", ",,7", "x,1234567890,2", "x", "", None, "n," * 20000 + "4",
             "n," * 20000 + "z"]
    packed = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "user_id string, tags string")
    got = _rows(profiles.unpack_profiles(packed))
    assert got == [("0", "1", 2), ("0", "798", 3), ("0", "a,b", 3), ("1", "5", 5), ("2", ",", 7),
                   ("3", "x,1234567890", 2), ("7", ",".join("n" * 20000), 4)]
