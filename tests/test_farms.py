"""Core numbers and device farms against removing the least linked vertices one by one."""

from __future__ import annotations

import random
from collections import defaultdict

from adpulse.operators.farms import device_farms
from adpulse.operators.graph import core_numbers
from adpulse.schema import USER_ID_COLUMNS


def peeled(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    cores, k = {}, 0
    left = {v: len(n) for v, n in near.items()}
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        cores[v] = k
        for w in near[v] & left.keys():
            left[w] -= 1
    return cores


def test_core_numbers_match_peeling(spark):
    rnd = random.Random(4)
    edges = [(rnd.randint(0, 25), rnd.randint(0, 60)) for _ in range(300)]
    edges += [(0, i) for i in range(200, 320)] + [(i, i + 1) for i in range(400, 406)] + edges[:20]
    found = core_numbers(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert dict(map(tuple, found)) == peeled(edges)


def test_farms_of_made_up_devices(spark):
    seen = [(d, "10.0.{}.{}".format(n, d)) for d in ("b", "a", "c") for n in (1, 2)]
    seen += [("x", "10.9.9.1"), ("x", "10.0.1.7"), ("y", "none"), ("y", None), ("", "10.0.1.1")] + seen[:2]
    seen += [("p", "2.1"), ("q", "2.2"), ("p", "3.1"), ("q", "3.9")]
    log = spark.createDataFrame([(d, ip, *[""] * (len(USER_ID_COLUMNS) - 1)) for d, ip in seen],
                                ["imei", "ip", *(c for c in USER_ID_COLUMNS if c != "imei")])
    got = {(r.farm, r.kind, r.member, r.core) for r in device_farms(log).collect()}
    assert got == ({("IM: a", "device", "IM: " + d, 2) for d in "abc"} | {("IM: a", "network", n, 2) for n in ("10.0.1", "10.0.2")}
                   | {("IM: p", "device", "IM: " + d, 2) for d in "pq"} | {("IM: p", "network", n, 2) for n in "23"})
    assert device_farms(log.limit(0)).collect() == []
