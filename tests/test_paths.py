"""Credit along paths against a plain version that removes one advertiser after the other."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions.dates import request_second
from adpulse.functions.ids import primary_user_id
from adpulse.operators.measures import click, impression
from adpulse.operators.paths import path_attribution
from adpulse.sources.tables import read_ad_log
from conftest import tables


def plain_credit(events):
    steps, clicks, users = Counter(), 0, defaultdict(list)
    for user, second, clicked, who in events:
        users[user].append((second, clicked, who))
    for own in users.values():
        at = "start"
        for _, clicked, who in sorted(own):
            if not clicked:
                steps[at, who] += 1
                at = who
            elif at != "start":
                steps[at, "click"] += 1
                at, clicks = "start", clicks + 1
        if at != "start":
            steps[at, "none"] += 1
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n

    def chance(without=None):
        reach = Counter({"click": 1.0})
        while True:
            new = Counter({"click": 1.0})
            for (a, b), n in steps.items():
                new[a] += 0.0 if b == without else n / leaving[a] * reach[b]
            if max(abs(new[a] - reach[a]) for a in new) < 1e-13:
                return new["start"]
            reach = new

    whole = chance()
    seen = {a for a in leaving if a != "start"}
    effects = {a: 1 - chance(a) / whole if whole else 0.0 for a in seen}
    total = sum(effects.values()) or 1.0
    return {a: (e, clicks * e / total) for a, e in effects.items()}


def check(log):
    events = (log.where(impression() | click())
              .select(primary_user_id().alias("u"), request_second().alias("s"), click(), "advertisersid")
              .where("u is not null and s is not null").collect())
    want = plain_credit([tuple(r) for r in events])
    got = {r.advertisersid: (r.removal_effect, r.credit) for r in path_attribution(log).collect()}
    assert got.keys() == want.keys()
    for who, pair in want.items():
        assert got[who] == pytest.approx(pair, abs=1e-8)
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_credit_matches_plain_version(spark, folder):
    assert check(read_ad_log(spark, tables(folder)))


def test_paths_with_ties_and_several_clicks(spark):
    """One user whose events share seconds; the rows are made up."""
    base = read_ad_log(spark, tables("sf0.001")).limit(1).drop("imei", "requestdate", "requestmode", "iseffective",
                                                               "isbilling", "iswin", "isbid", "advertisersid")
    rows = [("1", 10, 2, 7), ("1", 10, 2, 5), ("1", 10, 2, 5), ("1", 10, 3, 5), ("1", 10, 3, 5), ("1", 11, 2, 5),
            ("1", 12, 3, 9), ("1", 13, 3, 9), ("1", 14, 2, 7), ("2", 10, 3, 7), ("2", 11, 2, 9)]
    made = spark.createDataFrame(rows, "imei string, s int, requestmode int, advertisersid int").select(
        "imei", "requestmode", "advertisersid", F.format_string("2026-06-01 10:00:%02d", "s").alias("requestdate"),
        *(F.lit(1).alias(c) for c in ("iseffective", "isbilling", "iswin", "isbid")))
    assert sum(c for _, c in check(base.crossJoin(made)).values()) == pytest.approx(2)


def test_no_events(spark):
    assert path_attribution(read_ad_log(spark, tables("sf0.001")).where("false")).collect() == []
