"""Plan checks: no nested-loop or cartesian joins and no Python evaluation in the library's jobs."""

import pytest

from eltkit.plans import devices, feeds, game_logs, incidents, sensors, stores, toll_files

QUERIES = [
    game_logs.typed_view_query, game_logs.agent_view_query, game_logs.enrich_query, game_logs.ip_range_lookup_query,
    game_logs.session_lengths_query, game_logs.gamer_cities_query, game_logs.tod_tally_query, game_logs.checks_query,
    game_logs.reconcile_query, game_logs.pending_changes_query, feeds.ingest_stall_check_query,
    stores.store_as_of_query, sensors.last_60_query, sensors.rolling_60_query,
     devices.rv_split_query,
    incidents.row_validation_query, incidents.escaped_extract_query, toll_files.consolidate_query,
]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"]


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__module__.rsplit(".", 1)[-1] + "." + f.__name__ for f in QUERIES])
def test_plan_has_no_nested_loops_or_python(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, found


def test_range_join_is_an_equi_join(spark, sf0001):
    plan = game_logs.enrich_query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
