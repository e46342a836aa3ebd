"""Location and app reports: row counts and the nine measures per group.

Every report is one keyed aggregation.  Spark computes partial aggregates in
each task before the shuffle, so a hot group (one app can hold a tenth of the
log) costs one partial row per task, not a skewed shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import request_day
from adpulse.functions.ids import primary_user_id
from adpulse.functions.text import not_blank
from adpulse.operators.joins import join_lookup
from adpulse.operators.measures import measure_aggregates
from adpulse.operators.tags import keyword_tags
from adpulse.schema import LOCATION_KEYS, MEASURE_INPUT_COLUMNS

# Report label for an app whose name is blank and whose id the dictionary lacks.
UNKNOWN_APP_LABEL = "unknow"

# Relative standard deviation of the distinct-user sketches.  At 0.02 the
# allowed 5% error is 2.5 standard deviations and 15% is 7.5.
USERS_SKETCH_RSD = 0.02

COUNT_BY_LOCATION_SQL = (
    "SELECT provincename, cityname, count(*) AS ct FROM {view} GROUP BY provincename, cityname"
)


def count_by_location(log: DataFrame) -> DataFrame:
    """``[provincename, cityname, ct]``; names compare exactly, NULL is its own group."""
    return log.groupBy(*LOCATION_KEYS).agg(F.count(F.lit(1)).alias("ct"))


def count_by_location_sql(spark: SparkSession, log: DataFrame, view: str = "log") -> DataFrame:
    """The same count written in SQL over the log exposed as a temporary view."""
    log.createOrReplaceTempView(view)
    return spark.sql(COUNT_BY_LOCATION_SQL.format(view=view))


def location_report(log: DataFrame) -> DataFrame:
    """The nine measures per (provincename, cityname); all-zero groups are kept."""
    return (log.select(*LOCATION_KEYS, *MEASURE_INPUT_COLUMNS)
            .groupBy(*LOCATION_KEYS).agg(*measure_aggregates()))


def resolve_app_name(log: DataFrame, app_dict: DataFrame,
                     unknown_label: str = UNKNOWN_APP_LABEL,
                     keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """Give every row a report app name.

    A non-blank ``appname`` stays; else the dictionary name of ``appid``
    (even when empty); else ``unknown_label``.  The dictionary is one row per
    id and joins by broadcast when proven small.  Extra ``keep`` columns and
    ``appid`` pass through.
    """
    names = app_dict.select("appid", F.col("appname").alias("_dict_name"))
    joined = join_lookup(log, names, "appid")
    resolved = (F.when(not_blank(F.col("appname")), F.col("appname"))
                .when(F.col("_dict_name").isNotNull(), F.col("_dict_name"))
                .otherwise(F.lit(unknown_label)))
    others = [c for c in keep if c not in ("appid", "appname")]
    return joined.select(*others, "appid", resolved.alias("appname"))


def app_report(log: DataFrame, app_dict: DataFrame,
               unknown_label: str = UNKNOWN_APP_LABEL) -> DataFrame:
    """The nine measures per resolved app name; apps sharing a name merge."""
    named = resolve_app_name(log.select("appid", "appname", *MEASURE_INPUT_COLUMNS), app_dict,
                             unknown_label, keep=tuple(MEASURE_INPUT_COLUMNS))
    return named.groupBy("appname").agg(*measure_aggregates())


def approx_users_by_location(log: DataFrame, rsd: float = USERS_SKETCH_RSD) -> DataFrame:
    """Estimated distinct primary users per location (HyperLogLog++ sketches).

    Rows without a user are ignored, so only groups with a user appear.
    """
    users = (log.select(*LOCATION_KEYS, primary_user_id().alias("user_id"))
             .where(F.col("user_id").isNotNull()))
    return users.groupBy(*LOCATION_KEYS).agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))


def approx_users_by_app(log: DataFrame, app_dict: DataFrame,
                        unknown_label: str = UNKNOWN_APP_LABEL,
                        rsd: float = USERS_SKETCH_RSD) -> DataFrame:
    """Estimated distinct primary users per resolved app name."""
    with_user = (log.select("appid", "appname", primary_user_id().alias("user_id"))
                 .where(F.col("user_id").isNotNull()))
    named = resolve_app_name(with_user, app_dict, unknown_label, keep=("user_id",))
    return named.groupBy("appname").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users"))


def daily_active_users(log: DataFrame, rsd: float = USERS_SKETCH_RSD) -> DataFrame:
    """``[day, users, users_sketched]``: distinct primary users per day, exact and estimated.

    Rows without a user are ignored; rows without a valid date share the day NULL.
    """
    seen = (log.select(request_day().alias("day"), primary_user_id().alias("user_id"))
            .where(F.col("user_id").isNotNull()).distinct())
    return seen.groupBy("day").agg(
        F.count(F.lit(1)).alias("users"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users_sketched"))


def keyword_report(log: DataFrame, app_dict: DataFrame, stopwords: DataFrame,
                   unknown_label: str = UNKNOWN_APP_LABEL) -> DataFrame:
    """``[day, appname, keyword, occurrences]``: keywords per day and resolved app name.

    Keywords are the pieces that tags are made of; repeats within an event
    count each time, and events without a valid date share the day NULL.
    """
    events = log.select("appid", "appname", "keywords", request_day().alias("day"))
    named = resolve_app_name(events, app_dict, unknown_label, keep=("day", "keywords"))
    found = keyword_tags(named, ["day", "appname"], stopwords)
    # A keyword's tag is the keyword after one letter.
    return (found.groupBy("day", "appname", F.substr("tag", F.lit(2)).alias("keyword"))
            .agg(F.count(F.lit(1)).alias("occurrences")))
