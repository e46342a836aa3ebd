"""Daily summaries: within their error of exact figures, and continued from the store."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from adpulse.functions.dates import request_day
from adpulse.functions.ids import primary_user_id
from adpulse.operators.measures import bid, impression
from adpulse.operators.reports import resolve_app_name
from adpulse.plans import reports
from adpulse.sources.tables import read_ad_log
from conftest import tables


def test_reach_is_close_to_exact(spark):
    d = tables("sf0.01")
    log = read_ad_log(spark, d).where(impression())
    days = defaultdict(lambda: defaultdict(set))
    for who, day, user in log.select("advertisersid", request_day(), primary_user_id()).collect():
        if day is not None and user is not None:
            days[who][day].add(user)
    got = {(r.advertisersid, r.day): (r.users, r.new_users) for r in reports.new_reach_by_day(spark, d).collect()}
    assert len(got) == sum(map(len, days.values()))
    for who, own in days.items():
        known = set()
        for day in sorted(own):
            n, m = len(own[day]), len(own[day] - known)
            known |= own[day]
            users, new_users = got[who, day]
            assert abs(users - n) <= max(3, 0.1 * n) and abs(new_users - m) <= max(3, 0.1 * (m * len(known)) ** 0.5)


def test_prices_are_close_to_exact_quantiles(spark):
    d = tables("sf0.01")
    bids = resolve_app_name(read_ad_log(spark, d).where(bid()), reports.app_dictionary(spark, d), keep=("bidprice",))
    prices = defaultdict(list)
    for r in bids.where(~F.isnan("bidprice")).collect():
        prices[r.appname].append(r.bidprice)
    got = {r.appname: r for r in reports.bid_price_quantiles(spark, d).collect()}
    assert got.keys() == prices.keys()
    for name, own in prices.items():
        assert got[name].bids == len(own)
        for q, price in ((0.1, got[name].p10), (0.5, got[name].p50), (0.9, got[name].p90)):
            assert price in own
            assert sum(p < price for p in own) <= (q + 0.03) * len(own)
            assert sum(p <= price for p in own) >= (q - 0.03) * len(own)


def test_a_further_day_needs_only_its_own_log(spark, scratch_dir):
    """The log split by day and summarised one day after the other gives the same report as in one go."""
    log = read_ad_log(spark, tables("sf0.001"))
    days = [r.day for r in log.select(request_day().alias("day")).where("day is not null").distinct()
            .orderBy("day").collect()][-4:]
    whole, store = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "store")
    log.where(request_day().isin(days)).write.parquet(os.path.join(whole, "ad_log.parquet"))
    # The last day comes twice, as after a failed run.
    for i, day in enumerate([*days, days[-1]]):
        part = os.path.join(scratch_dir, str(i))
        log.where(request_day() == F.lit(day)).write.parquet(os.path.join(part, "ad_log.parquet"))
        step = reports.new_reach_by_day(spark, part, store)
    assert sorted(step.collect()) == sorted(reports.new_reach_by_day(spark, whole).collect())
