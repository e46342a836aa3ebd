"""Predicted clicks: no worse than the common rate, blind to later days, and stored."""

from __future__ import annotations

import math
import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from adpulse.operators import click_model
from adpulse.plans import reports
from adpulse.sources.tables import read_ad_log
from conftest import tables

DAY = "2026-06-07"


def test_held_out_day(spark, scratch_dir):
    d, model = tables("sf0.1"), os.path.join(scratch_dir, "model")
    rows = reports.click_prediction(spark, d, DAY, model).collect()
    before = click_model.impressions(read_ad_log(spark, d), DAY).where(F.col("second") < DAY)
    rate = before.agg(F.avg(F.col("clicked_before").cast("int"))).collect()[0][0]

    def loss(chance):
        return sum(-math.log(chance(r) if r.clicked else 1 - chance(r)) for r in rows) / len(rows)

    assert len(rows) > 500 and loss(lambda r: r.click_probability) < 1.03 * loss(lambda r: rate)
    again = reports.score_clicks(spark, d, DAY, model).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_later_days_teach_nothing(spark):
    log = read_ad_log(spark, tables("sf0.01"))
    day = "2026-06-05"
    shown = click_model.impressions(log, day)
    cut = click_model.impressions(log.where(F.translate("requestdate", "/", "-") < day), day)
    target = shown.where(F.col("second") >= day)
    one, other = ({(r.sessionid, r.click_probability) for r in click_model.predict_clicks(
        target, click_model.learn_clicks(rows, day), day).collect()} for rows in (shown, cut))
    assert one and {s for s, _ in one} == {s for s, _ in other}
    assert max(abs(a[1] - b[1]) for a, b in zip(sorted(one), sorted(other))) < 1e-6


def test_nothing_to_learn_from(spark):
    shown = click_model.impressions(read_ad_log(spark, tables("sf0.001")), "2026-01-01")
    model = click_model.learn_clicks(shown, "2026-01-01")
    assert all(0 < r.click_probability < 1 for r in click_model.predict_clicks(shown, model, "2026-01-01").collect())


def test_predicts_after_an_observed_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    shown = spark.createDataFrame(
        [("a", DAY + " 10:00:00", 1, 2, 3, 1, "Wifi", "10", False, False)],
        "sessionid string, second string, advertisersid int, adplatformproviderid int, adspacetype int, "
        "client int, networkmannername string, hour string, clicked boolean, clicked_before boolean")
    rows = click_model.predict_clicks(shown, click_model.learn_clicks(shown, DAY), DAY).collect()
    assert [r.sessionid for r in rows] == ["a"] and 0 < rows[0].click_probability < 1
