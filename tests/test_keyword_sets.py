"""Shared keyword sets against counting every set of users' keywords in turn."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adpulse.operators.identity import identified_events
from adpulse.operators.keyword_sets import keyword_sets
from adpulse.operators.tags import keyword_tags
from adpulse.plans import profiling
from adpulse.sources.tables import read_ad_log
from conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sets_match_plain_search(spark, folder):
    d = tables(folder)
    log, stop = read_ad_log(spark, d), profiling.stopword_set(spark, d)
    users = defaultdict(set)
    for r in keyword_tags(identified_events(log).select("user_id", "keywords"), ["user_id"], stop).collect():
        users[r.tag[1:]].add(r.user_id)
    least = max(5, 0.002 * len(set().union(*users.values())))
    single = {k: u for k, u in users.items() if len(u) >= least}
    level, want = {(k,): u for k, u in single.items()}, {}
    while level:
        level = {(*s, k): both for s, u in level.items() for k, v in single.items()
                 if k > s[-1] and len(both := u & v) >= least}
        want |= {s: len(u) for s, u in level.items()}
    got = [(tuple(r.keywords), r.users) for r in profiling.keyword_sets(spark, d).collect()]
    assert len(got) == len(want) and dict(got) == want


def test_no_events(spark):
    d = tables("sf0.001")
    assert keyword_sets(read_ad_log(spark, d).where("false"), profiling.stopword_set(spark, d)).collect() == []
