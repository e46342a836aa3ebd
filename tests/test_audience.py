"""Audiences that resemble the users who clicked."""

from __future__ import annotations

from adpulse.operators.audience import lookalike_audience


def _profiles(spark, tags_by_user):
    rows = [(u, t, 1) for u, tags in tags_by_user.items() for t in tags]
    return spark.createDataFrame(rows, "user_id string, tag string, weight long")


def test_users_sharing_the_tags_of_seeds_come_first(spark):
    people = {"s%d" % i: ["golf", "city"] for i in range(5)}
    people |= {"o%d" % i: ["chess", "city"] for i in range(20)}
    people |= {"close": ["golf"], "half": ["golf", "chess"]}
    seeds = spark.createDataFrame([("s%d" % i,) for i in range(5)], "user_id string")
    got = {r.user_id: (r.score, r.n_tags) for r in lookalike_audience(_profiles(spark, people), seeds).collect()}
    assert max(got, key=got.get) == "close" and got["close"][1] == 1
    assert not any(u.startswith(("s", "o")) for u in got)


def test_without_seeds_nobody_resembles_them(spark):
    nobody = spark.createDataFrame([], "user_id string")
    assert lookalike_audience(_profiles(spark, {"a": ["x"], "b": ["x", "y"]}), nobody).count() == 0
    assert lookalike_audience(_profiles(spark, {}), nobody).count() == 0
