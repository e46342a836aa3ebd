"""Users and the identity graph: which device IDs belong to an event.

Every non-blank device ID of an event is a vertex; the event's primary ID is
linked to each of its IDs (a star, never all pairs), so the edge count grows
with the IDs per event, not with its square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import ids
from adpulse.schema import USER_ID_COLUMNS


def primary_user_id(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, user_id]``; NULL when every ID is blank."""
    return log.select(*keep, ids.primary_user_id().alias("user_id"))


def all_user_ids(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, ids]``: non-blank IDs, prefixed, in priority order."""
    return log.select(*keep, ids.all_user_ids().alias("ids"))


def identified_events(log: DataFrame) -> DataFrame:
    """Events with at least one non-blank device ID, with ``user_id`` added.

    A literal "some ID is not empty" test goes first so it reaches the
    Parquet scan as a pushed filter; the exact blank test follows.
    """
    return (log.where(ids.has_device_id())
            .withColumn("user_id", ids.primary_user_id())
            .where(F.col("user_id").isNotNull()))


def identity_vertices(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, id, pos, is_primary]``: one row per ID of each identified event."""
    listed = (log.select(*keep, *USER_ID_COLUMNS).where(ids.has_device_id())
              .select(*keep, ids.all_user_ids().alias("_ids")))
    return (listed.select(*keep, F.posexplode("_ids").alias("pos", "id"))
            .select(*keep, "id", F.col("pos").cast("int").alias("pos"),
                    (F.col("pos") == 0).alias("is_primary")))


def identity_edges(log: DataFrame) -> DataFrame:
    """``[src, dst]``: the primary ID of each event to each of its IDs, itself included; distinct."""
    listed = log.where(ids.has_device_id()).select(ids.all_user_ids().alias("_ids"))
    # An event without IDs has an empty list, which the explode drops.
    return (listed.select(F.get("_ids", 0).alias("src"), F.explode("_ids").alias("dst"))
            .distinct())
