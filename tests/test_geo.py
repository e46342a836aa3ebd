"""Bounding box, geohash cells and business areas."""

from __future__ import annotations

import json
import random

from adpulse.operators import geo
from test_measures_and_reports import log_rows

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisect_geohash(lon: float, lat: float, length: int = 8) -> str:
    """Geohash by interval halving, independent of the bit arithmetic."""
    lo_lon, hi_lon, lo_lat, hi_lat = -180.0, 180.0, -90.0, 90.0
    bits, out, even = [], [], True
    while len(out) < length:
        if even:
            mid = (lo_lon + hi_lon) / 2
            bits.append(1 if lon >= mid else 0)
            lo_lon, hi_lon = (mid, hi_lon) if lon >= mid else (lo_lon, mid)
        else:
            mid = (lo_lat + hi_lat) / 2
            bits.append(1 if lat >= mid else 0)
            lo_lat, hi_lat = (mid, hi_lat) if lat >= mid else (lo_lat, mid)
        even = not even
        if len(bits) == 5:
            out.append(BASE32[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def test_bounding_box(spark):
    pts = [("a", "73", "3"), ("b", "135", "54"), ("c", "72.999", "30"), ("d", "", "30"),
           ("e", "NaN", "30"), ("f", " 100.5d ", "30"), ("g", "n/a", "n/a"), ("h", None, "30")]
    log = log_rows(spark, [{"sessionid": s, "long": lo, "lat": la} for s, lo, la in pts])
    kept = sorted(r.sessionid for r in geo.filter_geo_bbox(log).collect())
    assert kept == ["a", "b", "f"]


def test_geohash_known_cells(spark):
    pts = [(116.310003, 39.991957, "wx4ew8q6"), (73.0, 3.0, "t8ecj4hu"), (135.0, 54.0, "z1850n2h"),
           (90.0, 45.0, "y0000000")]
    df = spark.createDataFrame([(str(i), lo, la) for i, (lo, la, _) in enumerate(pts)],
                               "sessionid string, longitude double, latitude double")
    got = {r.sessionid: r.geohash for r in geo.assign_geo_cells(df).collect()}
    assert got == {str(i): h for i, (_, _, h) in enumerate(pts)}


def test_geohash_matches_bisection(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(73, 135), rnd.uniform(3, 54)) for _ in range(500)]
    df = spark.createDataFrame([(str(i), lo, la) for i, (lo, la) in enumerate(pts)],
                               "sessionid string, longitude double, latitude double")
    got = {r.sessionid: r.geohash for r in geo.assign_geo_cells(df).collect()}
    assert all(got[str(i)] == bisect_geohash(lo, la) for i, (lo, la) in enumerate(pts))


def _responses(spark, bodies):
    return spark.createDataFrame([("g{}".format(i), b) for i, b in enumerate(bodies)],
                                 "geohash string, body string")


def test_extract_business_areas_shapes(spark):
    def doc(areas, status="1"):
        d = {"regeocode": {"addressComponent": {"businessAreas": areas}}}
        if status is not None:
            d["status"] = status
        return json.dumps(d)
    bodies = [doc([{"name": "A"}], status="0"), doc([]), doc([[]]), '{"status":"1","regeocode":{',
              doc([[], {"name": "A"}]), doc([{"name": "A,B"}, {"id": 3}, {"name": " "}, {"name": 5}]),
              doc([{"name": "X"}], status=0), doc([{"name": "Y"}], status=None), None,
              json.dumps({"status": 1, "regeocode": {}}), doc([{"name": "Z"}], status=2),
              doc([{"name": "W"}], status="0.0"), doc([{"name": "V"}], status="ok")]
    got = {r.geohash: r.areas for r in geo.extract_business_areas(_responses(spark, bodies)).collect()}
    assert [got["g{}".format(i)] for i in range(len(bodies))] == [
        [], [], [], [], ["A"], ["A,B"], [], [], [], [], ["Z"], [], ["V"]]


def test_refresh_and_missing_cells(spark):
    cells = spark.createDataFrame(
        [("s1", 100.0, 30.0, "filled"), ("s2", 101.0, 31.0, "empty"), ("s3", 102.0, 32.0, "new"),
         ("s4", 102.5, 31.0, "new"), ("s5", 103.0, 33.0, "noanswer")],
        "sessionid string, longitude double, latitude double, geohash string")
    cache = spark.createDataFrame([("filled", ["F"]), ("empty", []), ("unused", ["U"])],
                                  "geohash string, areas array<string>")
    answers = spark.createDataFrame([("filled", ["Other"]), ("empty", ["E"]), ("new", ["N"])],
                                    "geohash string, areas array<string>")
    missing = {r.geohash: (r.longitude, r.latitude) for r in geo.area_cache_missing_cells(cells, cache).collect()}
    assert missing == {"empty": (101.0, 31.0), "new": (102.0, 32.0), "noanswer": (103.0, 33.0)}
    refreshed = geo.refresh_area_cache(cells, cache, answers)
    got = {r.geohash: r.areas for r in refreshed.collect()}
    assert got == {"filled": ["F"], "empty": ["E"], "new": ["N"], "unused": ["U"]}
    again = {r.geohash: r.areas for r in geo.refresh_area_cache(cells, refreshed, answers).collect()}
    assert again == got
    tags = sorted((r.sessionid, r.tag) for r in geo.business_area_tags(
        cells, geo.cell_areas(cache, answers), ["sessionid"]).collect())
    assert tags == [("s1", "F"), ("s2", "E"), ("s3", "N"), ("s4", "N")]
