"""Keywords that many users share."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.operators.identity import identified_events
from adpulse.operators.joins import join_unique
from adpulse.operators.tags import keyword_tags
from adpulse.session import saved

FEWEST_USERS = 5
USERS_PER_THOUSAND = 2


def keyword_sets(log: DataFrame, stopwords: DataFrame, fewest_users: int = FEWEST_USERS,
                 per_thousand: int = USERS_PER_THOUSAND) -> DataFrame:
    """``[keywords, users]``: sets of two or more keywords that enough users have in common.

    Enough are ``fewest_users`` and also ``per_thousand`` in 1,000 of the users
    with any keyword.  Rarer keywords are in no such set and go first, so even a
    placeholder user brings only common ones to the search.
    """
    events = identified_events(log).select("user_id", "keywords")
    owned = saved(keyword_tags(events, ["user_id"], stopwords)
                  .select("user_id", F.substr("tag", F.lit(2)).alias("keyword")).distinct(), "keywords")
    everyone = owned.select("user_id").distinct().count()
    least = max(fewest_users, -(-everyone * per_thousand // 1000))
    common = owned.groupBy("keyword").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select("keyword")
    baskets = saved(join_unique(owned, common, ["keyword"], ["user_id"], "inner")
                    .groupBy("user_id").agg(F.collect_list("keyword").alias("items"))
                    .where(F.size("items") > 1), "baskets")
    # Half a user less than the limit, so that rounding the share cannot ask for one more.
    share = min(1.0, (least - 0.5) / max(1, baskets.count()))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    return (found.where((F.size("items") > 1) & (F.col("freq") >= least))
            .select(F.sort_array("items").alias("keywords"), F.col("freq").alias("users")))
