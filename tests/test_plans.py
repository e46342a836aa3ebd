"""Physical plan checks: pruned scans, pushed filters, broadcasts and no Python."""

from __future__ import annotations

import re

from adpulse.operators import profiles
from adpulse.plans import profiling, reports
from conftest import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_location_report_reads_only_needed_columns(spark):
    plan = _plan(reports.location_report(spark, tables("sf0.001")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all(len(s.split(",")) == 11 for s in scans), scans


def test_dictionary_join_is_broadcast(spark):
    plan = _plan(reports.app_report(spark, tables("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_identified_events_push_id_filter_to_scan(spark):
    plan = _plan(profiling.user_profiles_no_geo(spark, tables("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*Or\(", plan)


def test_profiles_run_without_python(spark):
    for df in (profiling.user_profiles(spark, tables("sf0.001")),
               reports.app_report(spark, tables("sf0.001"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_packing_moves_no_counts_again(spark):
    inp = profiling.profile_inputs(spark, tables("sf0.001"), reports.app_dictionary(spark, tables("sf0.001")))
    counts = profiles.user_profiles(inp.events, inp.stopwords, inp.areas, together=True)
    plan = _plan(profiles.serialize_profiles(counts))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 2


def test_missing_cells_are_found_without_sorting_events(spark):
    plan = _plan(profiling.area_cache_missing_cells(spark, tables("sf0.001")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
