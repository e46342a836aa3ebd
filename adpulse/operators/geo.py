"""Positions, map cells and business areas.

Events inside the national box are bucketed into 8-character geohash cells.
Business areas are looked up per cell, first in the area cache, then in
stored reverse-geocoding answers.  All lookups work on the distinct cells
(bounded by the map, not by the log) and join back to events by cell key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geo import in_bounding_box, with_geohash
from adpulse.functions.text import not_blank, parse_double
from adpulse.operators.joins import is_small

AREAS_PATH = "$.regeocode.addressComponent.businessAreas"


def filter_geo_bbox(log: DataFrame, keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, longitude, latitude]`` of events inside the bounding box.

    ``long`` and ``lat`` are read as numbers (unparsable text counts as 0 and
    so fails); swapped coordinates are not repaired.
    """
    lon, lat = parse_double(F.col("long")), parse_double(F.col("lat"))
    return (log.select(*keep, lon.alias("longitude"), lat.alias("latitude"))
            .where(in_bounding_box(F.col("longitude"), F.col("latitude"))))


def assign_geo_cells(located: DataFrame) -> DataFrame:
    """Add ``geohash``, the 8-character cell of each in-box point."""
    return with_geohash(located)


def with_cells(events: DataFrame) -> DataFrame:
    """Add ``geohash`` to every event: its cell when inside the box, else NULL.

    Unlike :func:`filter_geo_bbox` no event is dropped, so tag jobs can read
    the log once and treat the cell as one more item of the event.
    """
    lon, lat = parse_double(F.col("long")), parse_double(F.col("lat"))
    parsed = events.withColumns({"_lon": lon, "_lat": lat})
    inside = in_bounding_box(F.col("_lon"), F.col("_lat"))
    boxed = parsed.withColumns({"_lon": F.when(inside, F.col("_lon")),
                                "_lat": F.when(inside, F.col("_lat"))})
    return with_geohash(boxed, "_lon", "_lat", "geohash").drop("_lon", "_lat")


def lookup_business_areas(cells: DataFrame, area_cache: DataFrame,
                          keep: tuple[str, ...] = ("sessionid",)) -> DataFrame:
    """``[*keep, geohash, areas]``: the cached areas of each event's cell, unchanged.

    NULL when the cell is absent.  The cache is joined by shuffle unless
    proven small; it is keyed by cell, so it never multiplies event rows.
    """
    cache = area_cache.select("geohash", "areas")
    if is_small(cache):
        cache = F.broadcast(cache)
    return cells.select(*keep, "geohash").join(cache, "geohash", "left").select(*keep, "geohash", "areas")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _area_name(v: Column) -> Column:
    """The ``name`` of an area object when it is a non-blank JSON string."""
    name = F.try_variant_get(v, "$.name", "string")
    is_text = F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, "$.name", "variant")) == F.lit("STRING"),
        F.lit(False))
    return F.when(_is_object(v) & is_text & not_blank(name), name)


def extract_business_areas(responses: DataFrame) -> DataFrame:
    """``[geohash, areas]`` parsed from stored reverse-geocoding answers.

    Takes ``name`` of each object of ``regeocode.addressComponent.businessAreas``
    in order, skipping non-objects and blank or non-string names; a comma
    inside a name stays.  Invalid JSON, a missing ``status`` or one whose
    value is the number 0 (``"0"`` or ``0``), or a missing level give ``[]``.
    """
    doc = F.try_parse_json(F.col("body"))
    status = F.try_variant_get(doc, "$.status", "string")
    ok = status.isNotNull() & F.coalesce(status.try_cast("double") != F.lit(0.0), F.lit(True))
    items = F.try_variant_get(doc, AREAS_PATH, "array<variant>")
    names = F.filter(F.transform(items, _area_name), lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    areas = F.when(ok, F.coalesce(names, empty)).otherwise(empty)
    return responses.select("geohash", areas.alias("areas"))


def _missing(areas: Column) -> Column:
    """A cache entry that must be resolved: absent, NULL or ``[]``."""
    return areas.isNull() | (F.size(areas) == F.lit(0))


def used_cells(cells: DataFrame) -> DataFrame:
    """Distinct cells used by events, each with its smallest point (by longitude, then latitude).

    The smallest latitude is taken per cell and longitude first: minima of
    plain numbers are hashed, a minimum of pairs would sort every event.
    """
    lows = cells.groupBy("geohash", "longitude").agg(F.min("latitude").alias("latitude"))
    return lows.groupBy("geohash").agg(F.min("longitude").alias("longitude"),
                                       F.min_by("latitude", "longitude").alias("latitude"))


def area_cache_missing_cells(cells: DataFrame, area_cache: DataFrame) -> DataFrame:
    """``[geohash, longitude, latitude]``: used cells the cache lacks or holds empty."""
    cache = area_cache.select("geohash", F.col("areas").alias("_cached"))
    return (used_cells(cells).join(cache, "geohash", "left")
            .where(_missing(F.col("_cached")))
            .select("geohash", "longitude", "latitude"))


def refresh_area_cache(cells: DataFrame, area_cache: DataFrame, extracted: DataFrame) -> DataFrame:
    """``[geohash, areas]``: the cache with used, missing cells resolved from answers.

    Cells used by events that are absent, NULL or ``[]`` in the cache and
    have an answer take the answer's areas (possibly ``[]``); every other
    cache row stays unchanged.  Applying it to its own output changes nothing.
    """
    cache = area_cache.select("geohash", "areas")
    missing = area_cache_missing_cells(cells, cache).select("geohash")
    resolved = missing.join(extracted.select("geohash", "areas"), "geohash", "inner")
    kept = cache.join(resolved.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(resolved)


class CellAreas:
    """Business areas per map cell, with a size bound known without scanning the log.

    Every row comes from a cache row or a stored answer, so the table is no
    larger than those two together; ``small`` says whether that bound fits a
    broadcast.
    """

    def __init__(self, frame: DataFrame, small: bool):
        self.frame = frame
        self.small = small


def cell_areas(area_cache: DataFrame, extracted: DataFrame) -> CellAreas:
    """``[geohash, areas]``: the non-empty cached list of a cell, else the
    stored answer's list; cells with neither, or with only empty lists, are
    left out.  Built from the cache and the answers alone.
    """
    cache = area_cache.select("geohash", F.col("areas").alias("_cached"))
    answers = extracted.select("geohash", F.col("areas").alias("_answer"))
    small = is_small(cache.unionByName(answers.withColumnRenamed("_answer", "_cached")))
    areas = F.when(~_missing(F.col("_cached")), F.col("_cached")).otherwise(F.col("_answer"))
    frame = (cache.join(answers, "geohash", "full")
             .select("geohash", areas.alias("areas"))
             .where(F.col("areas").isNotNull() & (F.size("areas") > 0)))
    return CellAreas(frame, small)


def _join_cells(rows: DataFrame, areas: CellAreas) -> DataFrame:
    side = F.broadcast(areas.frame) if areas.small else areas.frame
    return rows.join(side, "geohash", "inner")


def business_area_tags(cells: DataFrame, areas: CellAreas, keys: list[str]) -> DataFrame:
    """``[*keys, tag, weight]``: one row per non-blank area of each event's cell."""
    joined = _join_cells(cells.select(*keys, "geohash"), areas)
    return (joined.select(*keys, F.explode("areas").alias("tag"))
            .where(not_blank(F.col("tag")))
            .withColumn("weight", F.lit(1)))
