"""When users come back: visits within a day and returns on later days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import request_day, request_second
from adpulse.functions.ids import has_device_id, primary_user_id

# A visit goes on while events are this many seconds apart at most; half an hour ends it.
VISIT_GAP_SECONDS = 30 * 60 - 1


def user_visits(log: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """``[user_id, visit_start, visit_end, events]``: each user's events split where they pause.

    Events without a user or a readable time are left out.  They are counted per
    user and second first, so a placeholder user shared by most of the log is
    ordered by the seconds that the log spans, not by its rows.
    """
    moments = (log.where(has_device_id())
               .select(primary_user_id().alias("user_id"), F.to_timestamp_ntz(request_second()).alias("second"))
               .where("user_id is not null and second is not null")
               .groupBy("user_id", "second").agg(F.count(F.lit(1)).alias("n")))
    visit = F.session_window("second", "{} seconds".format(gap_seconds))
    return (moments.groupBy("user_id", visit)
            .agg(F.min("second").alias("visit_start"), F.max("second").alias("visit_end"), F.sum("n").alias("events"))
            .drop("session_window"))


def user_retention(log: DataFrame) -> DataFrame:
    """``[first_day, days_later, users, retention]``: users of each first day who return later.

    A user is reduced to the set of its active days, which tasks merge before
    anything is shuffled; rows without a user or a valid date are left out.
    """
    active = (log.where(has_device_id())
              .select(primary_user_id().alias("user_id"), request_day().alias("day"))
              .where("user_id is not null and day is not null")
              .groupBy("user_id").agg(F.min("day").alias("first_day"), F.collect_set("day").alias("days")))
    later = (active.select("first_day", F.explode("days").alias("day"))
             .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("users")))
    # Every user is active on the first day, so that day's row has them all.
    everyone = F.max("users").over(Window.partitionBy("first_day"))
    return later.withColumn("retention", F.col("users") / everyone)
