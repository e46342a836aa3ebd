"""Daily summaries that combine over any days without the log: sketches of users and of prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import request_day
from adpulse.functions.ids import has_device_id, primary_user_id
from adpulse.operators.measures import bid, impression
from adpulse.operators.reports import resolve_app_name

# A Theta sketch is exact up to 2 ** this many users and about 1.6 % off beyond.
USER_SKETCH_SIZE = 12
# Ranks in a KLL sketch of this size are about 0.7 % off.
PRICE_SKETCH_SIZE = 400
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

REACH_SUMMARY = "advertisersid int, users binary, day date"
PRICE_SUMMARY = "appname string, bids long, prices binary, day date"


def reach_summaries(log: DataFrame) -> DataFrame:
    """``[advertisersid, users, day]``: a sketch of the users who saw an advertiser's ads that day."""
    shown = (log.where(impression() & has_device_id())
             .select("advertisersid", request_day().alias("day"), primary_user_id().alias("user_id"))
             .where("day is not null and user_id is not null"))
    sketch = F.theta_sketch_agg("user_id", USER_SKETCH_SIZE)
    return shown.groupBy("advertisersid", "day").agg(sketch.alias("users")).select("advertisersid", "users", "day")


def new_reach(summaries: DataFrame) -> DataFrame:
    """``[advertisersid, day, users, new_users]``: users of each day, and those not reached on an earlier one."""
    before = (Window.partitionBy("advertisersid").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow - 1))
    known = F.theta_union_agg("users", USER_SKETCH_SIZE).over(before)
    users, fresh = (F.theta_sketch_estimate(sketch).cast("long")
                    for sketch in (F.col("users"), F.theta_difference("users", "known")))
    first = F.row_number().over(Window.partitionBy("advertisersid").orderBy("day")) == 1
    return (summaries.select("advertisersid", "day", "users", known.alias("known"), first.alias("first"))
            .select("advertisersid", "day", users.alias("users"),
                    F.when(F.col("first"), users).otherwise(fresh).alias("new_users")))


def price_summaries(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """``[appname, bids, prices, day]``: a sketch of each app's bid prices per day; no valid date is a day too."""
    bids = (log.where(bid() & ~F.isnan("bidprice"))
            .select("appid", "appname", "bidprice", request_day().alias("day")))
    named = resolve_app_name(bids, app_dict, keep=("bidprice", "day"))
    return (named.groupBy("appname", "day")
            .agg(F.count(F.lit(1)).alias("bids"), F.kll_sketch_agg_double("bidprice", PRICE_SKETCH_SIZE).alias("prices"))
            .select("appname", "bids", "prices", "day"))


def price_quantiles(summaries: DataFrame) -> DataFrame:
    """``[appname, bids, p10, p50, p90]`` over all days of the summaries."""
    merged = summaries.groupBy("appname").agg(
        F.sum("bids").alias("bids"), F.kll_merge_agg_double("prices", PRICE_SKETCH_SIZE).alias("prices"))
    return merged.select("appname", "bids", *(F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name)
                                              for name, q in QUANTILES.items()))
