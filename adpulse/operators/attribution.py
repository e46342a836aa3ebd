"""Advertiser reports: reach and frequency per person, and clicks credited to impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import request_second
from adpulse.functions.ids import has_device_id, primary_user_id
from adpulse.operators.joins import join_unique
from adpulse.operators.measures import click, impression


def reach_frequency(log: DataFrame, components: DataFrame) -> DataFrame:
    """``[advertisersid, frequency, people]``: persons who saw an advertiser's ads that many times.

    ``components`` gives the person of each device ID.  Impressions are counted
    per device first, so a placeholder ID shared by millions of events brings
    one row per advertiser to the join.
    """
    seen = (log.where(impression() & has_device_id())
            .select("advertisersid", primary_user_id().alias("id"))
            .where(F.col("id").isNotNull())
            .groupBy("id", "advertisersid").agg(F.count(F.lit(1)).alias("_n")))
    persons = join_unique(seen, components.select("id", "component"), ["id"], ["advertisersid"], "inner")
    return (persons.groupBy("component", "advertisersid").agg(F.sum("_n").alias("frequency"))
            .groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("people")))


def _credited_clicks(log: DataFrame) -> DataFrame:
    """``[advertisersid, clicks]`` by the latest impression of the session at or before the click.

    Events are first merged to one row per session and second, so the ordered
    pass over a session is bounded by the seconds the log spans, not by its rows.
    """
    second = F.col("_second")
    shown = F.min(F.when(impression() & second.isNotNull(), F.col("advertisersid")))
    moments = (log.where(impression() | click())
               .withColumn("_second", request_second())
               .groupBy("sessionid", "_second")
               .agg(shown.alias("_shown"), F.count_if(click()).alias("_clicks")))
    so_far = (Window.partitionBy("sessionid").orderBy(second.asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = moments.select(F.last("_shown", ignorenulls=True).over(so_far).alias("advertisersid"),
                            "_clicks")
    return (latest.where(F.col("_clicks") > 0)
            .groupBy("advertisersid").agg(F.sum("_clicks").alias("clicks")))


def click_attribution(log: DataFrame) -> DataFrame:
    """``[advertisersid, impressions, clicks, click_rate]`` per advertiser with impressions.

    A click counts for the advertiser shown last in its session, the smallest
    ID when several were shown in that second.  Clicks without such an
    impression, or without a readable time, are reported under NULL.
    """
    log = log.select("sessionid", "requestdate", "advertisersid", "requestmode", "iseffective")
    shown = (log.where(impression()).groupBy("advertisersid")
             .agg(F.count(F.lit(1)).alias("impressions")))
    none: Column = F.lit(0).cast("long")
    both = (shown.withColumn("clicks", none)
            .unionByName(_credited_clicks(log).withColumn("impressions", none)))
    return (both.groupBy("advertisersid")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
            .withColumn("click_rate", F.when(F.col("impressions") > 0,
                                             F.col("clicks") / F.col("impressions"))))
