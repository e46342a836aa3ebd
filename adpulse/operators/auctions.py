"""What bids must pay to win, learned from won and lost auctions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.measures import bid, win


def bid_landscape(log: DataFrame) -> DataFrame:
    """``[adplatformproviderid, price, win_rate]``: how likely a bid at a price wins, per ad platform.

    A won bid shows the price to beat; a lost one only shows that it was higher
    than the bid.  Leaving lost bids out would make every price look too good, so
    they count as auctions still open up to their own price (the Kaplan-Meier
    estimate).  Bids are counted per platform and price before they are ordered.
    """
    won = win()
    known = F.when(won, F.col("winprice")).otherwise(F.col("bidprice"))
    prices = (log.where(bid()).select("adplatformproviderid", known.alias("price"), won.alias("won"))
              .where(~F.isnan("price"))
              .groupBy("adplatformproviderid", "price")
              .agg(F.count_if("won").alias("beaten"), F.count(F.lit(1)).alias("bids")))
    platform = Window.partitionBy("adplatformproviderid")
    still_open = F.sum("bids").over(platform.orderBy(F.desc("price")))
    steps = prices.withColumn("open", still_open).where(F.col("beaten") > 0)
    # A step that ends every open auction leaves none to lose: its logarithm would be minus infinity.
    lost = F.when(F.col("beaten") < F.col("open"), F.log1p(-F.col("beaten") / F.col("open")))
    so_far = platform.orderBy("price")
    return steps.select(
        "adplatformproviderid", "price",
        F.when(F.col("beaten") == F.col("open"), 1.0)
        .otherwise(-F.expm1(F.sum(lost).over(so_far))).alias("win_rate"))
