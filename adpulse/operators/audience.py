"""Audiences: users whose tags resemble those of a given group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id, primary_user_id
from adpulse.operators.joins import join_lookup
from adpulse.operators.measures import click


def clicking_users(log: DataFrame) -> DataFrame:
    """``[user_id]``: distinct users with an effective click."""
    return (log.where(click() & has_device_id()).select(primary_user_id().alias("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())


def lookalike_audience(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """``[user_id, score, n_tags]``: users outside ``seeds`` who resemble them.

    ``profiles`` has one row per (user_id, tag); it is read several times, so pass
    a written table.  A tag's lift is the logarithm of its share among seed
    users over its share among all users, with one user added to each count's
    expectation so that rare tags say little.  A user's score is the sum of
    their tags' lifts over the square root of the number of tags: the cosine
    of their tag set and the lifts, up to a constant.  Users with a score above
    zero are returned; without seed users nobody is.
    """
    marked = profiles.select("user_id", "tag").join(
        seeds.select("user_id", F.lit(1).alias("_seed")), "user_id", "left")
    users = marked.groupBy("user_id").agg(F.max("_seed").alias("_seed"))
    totals = users.agg(F.count(F.lit(1)).alias("users"), F.count("_seed").alias("seeds")).first()
    # The share of seed users is the expected share of every tag.  Without any,
    # every lift below is negative, whatever the share.
    share = F.lit(max(totals["seeds"], 1) / max(totals["users"], 1))
    lifts = (marked.groupBy("tag").agg(F.count(F.lit(1)).alias("_n"), F.count("_seed").alias("_s"))
             .select("tag", F.ln((F.col("_s") + share) / ((F.col("_n") + 1) * share)).alias("_lift")))
    others = marked.where(F.col("_seed").isNull()).select("user_id", "tag")
    return (join_lookup(others, lifts, "tag").groupBy("user_id")
            .agg((F.sum("_lift") / F.sqrt(F.count(F.lit(1)))).alias("score"),
                 F.count(F.lit(1)).alias("n_tags"))
            .where(F.col("score") > 0))
