"""User profiles: tag weights per user, packed per user, merged per person.

A profile is a long table ``[user_id, tag, weight]``; the packed text form
``tag,weight,tag,weight`` exists only for storage and display.  Merging is a
``sum`` keyed by (user, tag) with partial aggregation before the shuffle, so
a placeholder ID shared by millions of events stays one row per tag and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank
from adpulse.operators import geo, tags
from adpulse.operators.joins import is_small
from adpulse.operators.graph import attach_component

PREVIEW_ROWS = 20


def _join_areas(rows: DataFrame, areas: geo.CellAreas, cell_col: str, spread: list[str]) -> DataFrame:
    """Left-join ``areas`` on ``cell_col``; rows without a cell keep ``areas`` NULL.

    A proven-small area table is broadcast.  Otherwise both sides shuffle on
    the cell, and rows without one get a join key that matches nothing and
    hashes by ``spread``, so they spread over all partitions instead of
    piling up under a single NULL key.
    """
    side = areas.frame.select(F.col("geohash").alias("_cellkey"), "areas")
    if areas.small:
        keyed = rows.withColumn("_cellkey", F.col(cell_col))
        return keyed.join(F.broadcast(side), "_cellkey", "left").drop("_cellkey")
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*spread).cast("string"))
    keyed = rows.withColumn("_cellkey", F.coalesce(F.col(cell_col), salt))
    return keyed.join(side, "_cellkey", "left").drop("_cellkey")


def event_tag_rows(events: DataFrame, stopwords: DataFrame, areas: geo.CellAreas | None,
                   key: str = "user_id", generators=tags.DEFAULT_GENERATORS) -> DataFrame:
    """``[key, tag, weight]``: every tag occurrence of every event, weight 1.

    ``events`` carries ``key``, the generator inputs and ``geohash`` (NULL
    outside the box).  Each event's cell areas are joined to the event, then
    exploded together with its other tags, so the events are read once.
    """
    if areas is None:
        return tags.event_tags(events, [key], stopwords, generators=generators)
    joined = _join_areas(events, areas, "geohash", spread=events.columns)
    items = tags.event_items(joined, [key], stopwords, generators,
                             extra=F.col("areas"), extra_name="_area")
    return (items.where(F.col("tag").isNotNull() | not_blank(F.col("_area")))
            .select(key, F.coalesce("tag", "_area").alias("tag"), F.lit(1).alias("weight")))


def user_profiles(events: DataFrame, stopwords: DataFrame, areas: geo.CellAreas | None,
                  key: str = "user_id", generators=tags.DEFAULT_GENERATORS, together: bool = False) -> DataFrame:
    """``[key, tag, weight]``: occurrences summed per key and tag.

    The events are read once: each event's tags and its map cell are
    exploded together and counted per (key, tag or cell) with partial
    aggregation.  Only then are cell counts joined to the cell areas, so the
    join sees distinct (key, cell) pairs instead of every event; a second
    keyed sum merges area tags with equal tag texts.

    With ``together``, that sum moves each key's counts to one task, so packing
    the profiles moves nothing again.  By then a key has one count per tag and
    map cell, however many events it had.
    """
    extra = F.array(F.col("geohash")) if areas is not None else None
    items = tags.event_items(events, [key], stopwords, generators, extra=extra, extra_name="_cell")
    counted = items.groupBy(key, "tag", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    if areas is None:
        return counted.select(key, "tag", F.col("_n").alias("weight"))
    joined = _join_areas(counted, areas, "_cell", spread=[key, "tag"])
    names = F.when(F.col("tag").isNotNull(), F.array(F.col("tag"))).otherwise(F.col("areas"))
    named = joined.select(key, "_n", F.explode(names).alias("tag")).where(not_blank(F.col("tag")))
    if together:
        named = named.repartition(key)
    return named.groupBy(key, "tag").agg(F.sum("_n").cast("long").alias("weight"))


def serialize_profiles(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """``[key, tags]``: each key's (tag, weight) pairs sorted by tag, as
    ``tag,weight,tag,weight``; no escaping, so commas inside tags stay."""
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    packed = F.array_join(
        F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))),
        ",")
    return profiles.groupBy(key).agg(packed.alias("tags"))


# A packed profile, with a comma added at its end, is a row of pairs: a tag of
# one or more items, then the first item of 1 to 9 digits, its weight.
_PACKED_PAIR = r"\G([^,]*+,(?:(?![0-9]{1,9},)[^,]*+,)*+)([0-9]{1,9}),"


def unpack_profiles(packed: DataFrame) -> DataFrame:
    """One row per ``[tag, weight]`` pair of the text column ``tags``; other columns stay.

    Commas inside a tag stay, items after the last weight are ignored, and
    NULL or empty text has no pairs.
    """
    text = F.concat(F.col("tags"), F.lit(","))
    found = [F.regexp_extract_all(text, F.lit(_PACKED_PAIR), F.lit(g)) for g in (1, 2)]
    others = [c for c in packed.columns if c != "tags"]
    return (packed.select(*others, F.explode(F.arrays_zip(found[0].alias("tag"), found[1].alias("weight")))
                          .alias("_pair"))
            .select(*others, F.expr("left(_pair.tag, length(_pair.tag) - 1)").alias("tag"),
                    F.col("_pair.weight").cast("long").alias("weight")))


def profile_history(store: DataFrame) -> DataFrame:
    """``[user_id, tag, weight, days, last_day]`` over all stored days of a user.

    Days are merged first, so a tag repeated within a day adds its weights but
    counts that day once.
    """
    daily = (unpack_profiles(store.select("user_id", "day", "tags"))
             .groupBy("user_id", "tag", "day").agg(F.sum("weight").alias("weight")))
    return daily.groupBy("user_id", "tag").agg(
        F.sum("weight").alias("weight"), F.count("day").alias("days"), F.max("day").alias("last_day"))


def preview_profiles(packed: DataFrame, key: str = "user_id", n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` whole packed profiles with the smallest keys (a top-k, not a sort)."""
    return packed.orderBy(key).limit(n)


def smallest_keys(df: DataFrame, key: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The ``n`` smallest distinct values of ``key`` (a top-k, at most ``n`` rows)."""
    return df.select(key).distinct().orderBy(key).limit(n)


def restrict_to(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``keys``: a broadcast semi join when ``keys`` is
    proven small, else a shuffled one (AQE splits a hot key's partition)."""
    side = keys.select(key)
    if is_small(side):
        side = F.broadcast(side)
    return rows.join(side, key, "left_semi")


def preview_packed(profiles: DataFrame, key: str = "user_id", n: int = PREVIEW_ROWS) -> DataFrame:
    """Pack only the ``n`` profiles with the smallest keys.

    The keys are chosen first (a top-k over distinct keys), then only their
    rows are packed, so the other profiles are never gathered into strings.
    The chosen key list has at most ``n`` rows by construction and is
    broadcast for the semi join.
    """
    chosen = smallest_keys(profiles, key, n)
    rows = profiles.join(F.broadcast(chosen), key, "left_semi")
    return serialize_profiles(rows, key).orderBy(key)


def unified_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """``[component, tag, weight]``: tag weights summed over each person's IDs.

    Every member ID of a component is also a tag of weight 0, added to any
    real tag of the same text.  Each event counts once, through its primary ID.
    """
    labelled = attach_component(profiles, components, "user_id").select("component", "tag", "weight")
    members = components.select("component", F.col("id").alias("tag"),
                                F.lit(0).cast("long").alias("weight"))
    return (labelled.select("component", "tag", F.col("weight").cast("long"))
            .unionByName(members)
            .groupBy("component", "tag").agg(F.sum("weight").cast("long").alias("weight")))
