"""Credit for clicks, shared by all advertisers a user saw on the way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import request_second
from adpulse.functions.ids import has_device_id, primary_user_id
from adpulse.operators.measures import click, impression
from adpulse.session import saved

# The chain is solved as one matrix with a row and a column per advertiser: 800 MB at this number.
MOST_ADVERTISERS = 10_000
SMALLEST_EFFECT = 1e-12
RESULT = "advertisersid int, removal_effect double, credit double"


def path_steps(log: DataFrame) -> DataFrame:
    """``[origin, target, clicked, n]``: steps between the advertisers of all users' paths to a click.

    ``origin`` is NULL at the start of a path.  At its end ``target`` is NULL and
    ``clicked`` tells whether a click ended it.  Within a second impressions come
    before clicks, by advertiser.  Events are merged to one row per user and
    second first, so a placeholder user shared by much of the log is ordered by
    the seconds that the log spans, not by its rows.
    """
    events = (log.where((impression() | click()) & has_device_id())
              .select(primary_user_id().alias("user_id"), request_second().alias("second"),
                      F.when(impression(), F.col("advertisersid")).alias("shown"))
              .where("user_id is not null and second is not null")
              .groupBy("user_id", "second", "shown").agg(F.count(F.lit(1)).alias("n")))
    shown = F.sort_array(F.collect_list(F.when(F.col("shown").isNotNull(), F.struct("shown", "n"))))
    moments = (events.groupBy("user_id", "second")
               .agg(shown.alias("seen"), F.bool_or(F.col("shown").isNull()).alias("clicked"))
               .withColumn("last", F.try_element_at("seen", F.lit(-1))["shown"]))
    # What a second leaves behind: an open path, or none after a click.
    after = F.when(F.col("clicked"), F.struct(F.lit(None).cast("int").alias("at")))
    after = after.when(F.col("last").isNotNull(), F.struct(F.col("last").alias("at")))
    by_time = Window.partitionBy("user_id").orderBy("second")
    before = F.last("after", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))["at"]
    moments = moments.withColumn("after", after).select(
        "seen", "clicked", before.alias("before"), F.lead("second").over(by_time).isNull().alias("final"), "last")

    def step(origin, target, n=F.lit(1), clicked=F.lit(None)):
        return F.struct(origin.cast("int").alias("origin"), target.cast("int").alias("target"),
                        clicked.cast("boolean").alias("clicked"), n.cast("long").alias("n"))

    nobody = F.lit(None)
    entered = F.transform("seen", lambda s, i: step(
        F.when(i == 0, F.col("before")).otherwise(F.get("seen", i - 1)["shown"]), s["shown"]))
    stayed = F.transform("seen", lambda s: step(s["shown"], s["shown"], s["n"] - 1))
    open_at = F.coalesce("last", "before")
    ended = F.when(open_at.isNotNull() & (F.col("clicked") | F.col("final")),
                   F.array(step(open_at, nobody, clicked=F.col("clicked")))).otherwise(F.array())
    return (moments.select(F.explode(F.concat(entered, stayed, ended)).alias("step")).select("step.*")
            .where("n > 0").groupBy("origin", "target", "clicked").agg(F.sum("n").alias("n")))


def removal_effects(steps: np.ndarray, start: np.ndarray, to_click: np.ndarray, leaving: np.ndarray) -> np.ndarray:
    """For each advertiser the share of clicks that would be lost without it.

    ``steps`` counts steps between advertisers, ``start`` those into them from the
    start, ``to_click`` those into a click and ``leaving`` all steps out of each.
    A click is lost when its path meets the advertiser at all, so the effect is
    the chance to meet it times the chance to reach a click from there.
    """
    visits = np.linalg.inv(np.eye(len(leaving)) - steps / leaving[:, None])
    click_from = visits @ (to_click / leaving)
    share = start / start.sum()
    chance = share @ click_from
    if chance <= 0:
        return np.zeros(len(leaving))
    effects = (share @ visits) / np.diag(visits) * click_from / chance
    return np.where(effects < SMALLEST_EFFECT, 0.0, effects)


def path_attribution(log: DataFrame) -> DataFrame:
    """``[advertisersid, removal_effect, credit]`` of every advertiser on a path.

    Users' paths become a Markov chain over advertisers.  Only the numbers of
    steps between them, which do not grow with the log, reach the driver; more
    than ``MOST_ADVERTISERS`` advertisers are an error.
    """
    steps = saved(path_steps(log), "path-steps")
    spark = log.sparkSession
    ids = [r.target for r in steps.where("target is not null").select("target").distinct()
           .orderBy("target").limit(MOST_ADVERTISERS + 1).collect()]
    if len(ids) > MOST_ADVERTISERS:
        raise ValueError("paths lead over more than {} advertisers".format(MOST_ADVERTISERS))
    if not ids:
        return spark.createDataFrame([], RESULT)
    rows = steps.toPandas()
    place = {who: i for i, who in enumerate(ids)}
    origin, target = (rows[c].map(place).fillna(-1).astype(int).to_numpy() for c in ("origin", "target"))
    n = rows["n"].to_numpy(float)
    clicked = rows["clicked"].eq(True).to_numpy()
    between = np.zeros((len(ids), len(ids)))
    inner = (origin >= 0) & (target >= 0)
    between[origin[inner], target[inner]] = n[inner]

    def counted(at, chosen):
        return np.bincount(at[chosen], n[chosen], len(ids))

    to_click = counted(origin, clicked)
    effects = removal_effects(between, counted(target, origin < 0), to_click, counted(origin, origin >= 0))
    credit = to_click.sum() * effects / (effects.sum() or 1.0)
    return spark.createDataFrame(list(zip(ids, effects.tolist(), credit.tolist())), RESULT)
