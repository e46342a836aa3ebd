"""User ids, identifier lists and the identity graph inputs."""

from __future__ import annotations

import pytest

from adpulse.operators import identity
from adpulse.schema import USER_ID_PRIORITY
from test_measures_and_reports import log_rows


@pytest.mark.parametrize("column,prefix", USER_ID_PRIORITY)
def test_each_id_alone_gets_its_prefix(spark, column, prefix):
    log = log_rows(spark, [{column: "v1"}])  # made-up identifier value
    assert identity.primary_user_id(log).collect()[0].user_id == prefix + ": v1"


def test_priority_and_lists(spark):
    # made-up identifiers
    log = log_rows(spark, [{"sessionid": "a", "idfa": "F", "openudid": "O"},
                           {"sessionid": "b", "idfa": "F", "imeimd5": "M"},
                           {"sessionid": "c", "mac": " "},
                           {"sessionid": "d", "imei": "X", "mac": "X"}])
    users = {r.sessionid: r.user_id for r in identity.primary_user_id(log).collect()}
    ids = {r.sessionid: r.ids for r in identity.all_user_ids(log).collect()}
    assert users == {"a": "OD: O", "b": "ID: F", "c": None, "d": "IM: X"}
    assert ids == {"a": ["OD: O", "ID: F"], "b": ["ID: F", "IMM: M"], "c": [], "d": ["IM: X", "MC: X"]}


def test_whitespace_only_ids_pass_the_literal_filter_but_give_no_user(spark):
    from adpulse.functions.ids import has_device_id
    log = log_rows(spark, [{"mac": " "}])
    assert log.where(has_device_id()).count() == 1
    assert identity.identified_events(log).count() == 0


def test_vertices_and_star_edges(spark):
    log = log_rows(spark, [{"sessionid": "s", "imei": "A", "mac": "B", "idfa": "C"},
                           {"sessionid": "t", "imei": "A", "mac": "B"}])
    verts = sorted((r.sessionid, r.id, r.pos, r.is_primary) for r in identity.identity_vertices(log).collect())
    assert ("s", "IM: A", 0, True) in verts and ("s", "ID: C", 2, False) in verts and len(verts) == 5
    edges = sorted(tuple(r) for r in identity.identity_edges(log).collect())
    assert edges == [("IM: A", "ID: C"), ("IM: A", "IM: A"), ("IM: A", "MC: B")]
