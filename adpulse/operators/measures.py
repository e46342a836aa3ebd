"""Per-row funnel and spend measures of the ad log.

Each measure is a 0/1 flag or an amount per row; reports sum them.  Prices
are stored in thousandths of a currency unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICE_UNIT = 1000.0


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _is_request() -> Column:
    return F.col("requestmode") == 1


def raw_request() -> Column:
    """A request that reached processing node 1, 2 or 3."""
    return _is_request() & F.col("processnode").isin(1, 2, 3)


def valid_request() -> Column:
    return _is_request() & F.col("processnode").isin(2, 3)


def ad_request() -> Column:
    return _is_request() & (F.col("processnode") == 3)


def impression() -> Column:
    return (F.col("requestmode") == 2) & (F.col("iseffective") == 1)


def click() -> Column:
    return (F.col("requestmode") == 3) & (F.col("iseffective") == 1)


def bid() -> Column:
    """Effective, billed and bid, whatever the request mode and order."""
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("isbid") == 1)


def win() -> Column:
    """A bid that was won for a real ad order."""
    return bid() & (F.col("iswin") == 1) & (F.col("adorderid") != 0)


def request_measures(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, raw_requests, valid_requests, ad_requests]`` as 0/1 ints."""
    return log.select(*keep, _flag(raw_request()).alias("raw_requests"),
                      _flag(valid_request()).alias("valid_requests"),
                      _flag(ad_request()).alias("ad_requests"))


def delivery_measures(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, impressions, clicks]`` as 0/1 ints."""
    return log.select(*keep, _flag(impression()).alias("impressions"),
                      _flag(click()).alias("clicks"))


def bid_measures(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, bids, wins, ad_spend, ad_cost]``; amounts in currency units."""
    won = win()
    return log.select(
        *keep, _flag(bid()).alias("bids"), _flag(won).alias("wins"),
        F.when(won, F.col("winprice") / F.lit(PRICE_UNIT)).otherwise(F.lit(0.0)).alias("ad_spend"),
        F.when(won, F.col("adpayment") / F.lit(PRICE_UNIT)).otherwise(F.lit(0.0)).alias("ad_cost"),
    )


# What the win measures of a row known to be a win read.
WIN_INPUTS = ("winprice", "adpayment")


def win_aggregates() -> list[Column]:
    """``wins``, ``ad_spend`` and ``ad_cost`` summed over rows that are all wins."""
    return [F.count(F.lit(1)).alias("wins"),
            (F.sum("winprice") / F.lit(PRICE_UNIT)).alias("ad_spend"),
            (F.sum("adpayment") / F.lit(PRICE_UNIT)).alias("ad_cost")]


def measure_aggregates() -> list[Column]:
    """The nine summed measures; amounts are summed first and divided once."""
    won = win()
    return [
        F.count_if(raw_request()).alias("raw_requests"),
        F.count_if(valid_request()).alias("valid_requests"),
        F.count_if(ad_request()).alias("ad_requests"),
        F.count_if(impression()).alias("impressions"),
        F.count_if(click()).alias("clicks"),
        F.count_if(bid()).alias("bids"),
        F.count_if(won).alias("wins"),
        (F.coalesce(F.sum(F.when(won, F.col("winprice"))), F.lit(0.0))
         / F.lit(PRICE_UNIT)).alias("ad_spend"),
        (F.coalesce(F.sum(F.when(won, F.col("adpayment"))), F.lit(0.0))
         / F.lit(PRICE_UNIT)).alias("ad_cost"),
    ]
