"""The nearest cell with business areas, for cells that have none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.geo import geohash_axes
from adpulse.functions.text import not_blank
from adpulse.operators.joins import join_lookup
from adpulse.session import saved

EARTH_RADIUS = 6_371_000
# Tiles of the map by the bits they leave open per axis: at most 256 in the world, then cut by 8 each way.
TILE_BITS = (16, 13, 10, 7, 4, 2, 0)


def _degrees(cells: Column, span: float) -> Column:
    """Position of a cell's centre along an axis of 2^20 cells, from the middle of the map."""
    return (cells + 0.5) * (span / (1 << 20)) - span / 2


def _metres(lat: Column, other_cos: Column, lat_gap: Column, lon_gap: Column) -> Column:
    """Great-circle distance for gaps in degrees, ``other_cos`` being the cosine of the other latitude."""
    half = (F.pow(F.sin(F.radians(lat_gap) / 2), 2)
            + F.cos(F.radians(lat)) * other_cos * F.pow(F.sin(F.radians(lon_gap) / 2), 2))
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_RADIUS)


def _around(gap: Column) -> Column:
    """Degrees of longitude the shorter way round."""
    return F.least(F.abs(gap), 360 - F.abs(gap))


def _reach(tile: Column, bits: int) -> tuple[Column, Column]:
    """Bounds of the distance from the cell ``(lon, lat)`` to the centres in a tile."""
    lon, lat = F.col("lon"), F.col("lat")
    last = (1 << bits) - 1
    west, east = (_degrees(F.shiftleft(tile["x"], bits) + i, 360.0) for i in (0, last))
    south, north = (_degrees(F.shiftleft(tile["y"], bits) + i, 180.0) for i in (0, last))
    cosines = [F.cos(F.radians(south)), F.cos(F.radians(north))]
    equator = F.when((south <= 0) & (north >= 0), 1.0)
    near = _metres(lat, F.least(*cosines),
                   F.greatest(south - lat, lat - north, F.lit(0.0)),
                   F.when(lon.between(west, east), 0.0).otherwise(F.least(_around(lon - west), _around(lon - east))))
    far = _metres(lat, F.coalesce(equator, F.greatest(*cosines)),
                  F.greatest(F.abs(lat - south), F.abs(lat - north)),
                  F.least(F.greatest(F.abs(lon - west), F.abs(lon - east)), F.lit(180.0)))
    return near, far


def _tiles(donors: DataFrame, bits: int, parent_bits: int | None) -> DataFrame:
    """``[parent, tiles]``: the tiles that hold a donor, listed by the larger tile around them."""
    tile = F.struct(F.shiftright("x", bits).alias("x"), F.shiftright("y", bits).alias("y"))
    tiles = donors.select(tile.alias("tile")).distinct()
    return tiles.groupBy(_key(F.col("tile"), bits, parent_bits).alias("parent")).agg(F.collect_list("tile").alias("tiles"))


def _key(tile: Column, bits: int, parent_bits: int | None) -> Column:
    if parent_bits is None:
        return F.lit(0).cast("long")
    up = parent_bits - bits
    return F.shiftleft(F.shiftright(tile["x"], up), 20).bitwiseOR(F.shiftright(tile["y"], up))


def nearest_areas(cells: DataFrame, cell_areas: DataFrame) -> DataFrame:
    """``[geohash, nearest_geohash, distance_m, areas]`` for every cell without areas of its own.

    ``cells`` has the cells in use and ``cell_areas`` a list of areas per cell;
    lists of blank names count as none.  The search goes from large map tiles to
    small ones and at each size keeps only tiles that may hold the nearest cell,
    so no cell is compared with all others.  Distances are whole metres between
    centres; of equally near cells the first one by geohash is taken.
    """
    x, y = geohash_axes(F.col("geohash"))
    named = F.exists("areas", lambda a: F.coalesce(not_blank(a), F.lit(False)))
    donors = saved(cell_areas.where(named).select("geohash", "areas", x.alias("x"), y.alias("y"))
                   .where("x is not null"), "area-cells")
    wanted = saved(cells.select("geohash").distinct().join(donors.select("geohash"), "geohash", "left_anti")
                   .select("geohash", _degrees(x, 360.0).alias("lon"), _degrees(y, 180.0).alias("lat")), "bare-cells")

    found = wanted.withColumn("parent", F.lit(0).cast("long"))
    parent_bits = None
    for bits in TILE_BITS:
        tiles = join_lookup(found, _tiles(donors, bits, parent_bits), "parent").drop("parent")
        near, far = _reach(F.col("tile"), bits)
        reached = (tiles.select("geohash", "lon", "lat", F.explode("tiles").alias("tile"))
                   .withColumns({"near": near, "far": far}))
        # Cells less than a metre apart may round to the same distance.
        limit = F.min("far").over(Window.partitionBy("geohash")) + 1
        found = reached.withColumn("limit", limit).where(F.col("near") <= F.col("limit"))
        if bits:
            found = saved(found.select("geohash", "lon", "lat", _key(F.col("tile"), 0, 0).alias("parent")), "tiles")
            parent_bits = bits
    at = donors.select(_key(F.struct("x", "y"), 0, 0).alias("parent"), F.col("geohash").alias("nearest_geohash"), "areas")
    ends = found.select("geohash", _key(F.col("tile"), 0, 0).alias("parent"),
                        F.round("near").cast("long").alias("distance_m"))
    best = (join_lookup(ends, at.drop("areas"), "parent").groupBy("geohash")
            .agg(F.min(F.struct("distance_m", "nearest_geohash")).alias("best")).select("geohash", "best.*"))
    with_areas = join_lookup(best, at.drop("parent"), "nearest_geohash")
    return (wanted.select("geohash").join(with_areas, "geohash", "left")
            .select("geohash", "nearest_geohash", "distance_m", "areas"))
