"""The nearest cell with areas against measuring the way to every one."""

from __future__ import annotations

import math

from adpulse.functions.geo import GEOHASH_ALPHABET
from adpulse.operators.nearest import nearest_areas
from adpulse.plans import profiling
from conftest import tables


def centre(cell):
    bits = "".join("{:05b}".format(GEOHASH_ALPHABET.index(c)) for c in cell)
    return ((int(bits[1::2], 2) + 0.5) / 2 ** 20 * 180 - 90, (int(bits[::2], 2) + 0.5) / 2 ** 20 * 360 - 180)


def metres(a, b):
    (p, l), (q, m) = (map(math.radians, centre(c)) for c in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h))) + 0.5)


def plain(cells, areas):
    out = {}
    for cell in set(cells) - set(areas):
        near = min(((metres(cell, d), d) for d in areas), default=(None, None))
        out[cell] = (near[1], near[0], areas.get(near[1]))
    return out


def found(df):
    return {r.geohash: (r.nearest_geohash, r.distance_m, r.areas) for r in df.collect()}


def test_given_tables(spark):
    d = tables("sf0.01")
    cells = [r.geohash for r in profiling.assign_geo_cells(spark, d).select("geohash").distinct().collect()]
    areas = {r.geohash: r.areas for r in profiling.refreshed_area_cache(spark, d).collect()
             if len(r.geohash) == 8 and any((a or "").strip() for a in r.areas or [])}
    got = found(profiling.nearest_business_area(spark, d))
    assert got and got == plain(cells, areas)


def test_around_the_world(spark):
    """Cells on both sides of the date line, near a pole, side by side and equally far away."""
    cells = ["xbpbpbpb", "80000000", "wtw3sjq6", "wtw3sjq7", "bpbpbpbp", "s0000000", "zzzzzzzz"]
    areas = {"8000000b": ["a"], "wtw3sjqd": ["b", " "], "upbpbpbp": ["c"], "s0000001": ["d"], "s0000002": ["e"]}
    rows = [*areas.items(), ("wtw3sjq6", [" "]), ("s0000000", None), ("not-a-cell", ["x"]), ("WTW3SJQ6", ["y"])]
    known = spark.createDataFrame(rows, "geohash string, areas array<string>")
    used = spark.createDataFrame([(c,) for c in cells * 2], "geohash string")
    assert found(nearest_areas(used, known)) == plain(cells, areas)
    assert found(nearest_areas(used, known.where("false"))) == dict.fromkeys(cells, (None, None, None))
