import pytest

from eltkit.plans import game_logs as G

CASES = [
    ("typed_view_query", "game_logs_typed"),
    ("agent_view_query", "game_logs_agent"),
    ("enrich_query", "game_logs_enriched"),
    ("ip_range_lookup_query", "ip_range_lookup"),
    ("session_lengths_query", "game_session_lengths"),
    ("session_tod_counts_query", "game_session_tod_counts"),
    ("gamer_cities_query", "gamer_cities"),
    ("tod_tally_query", "tod_tally"),
    ("reconcile_query", "game_log_reconcile"),
    ("checks_query", "game_log_checks"),
    ("rescan_merge_query", "game_log_rescan_merge"),
    ("delete_where_query", "game_log_delete_where"),
    ("pending_changes_query", "game_log_pending_changes"),
]


def test_views_never_share_a_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/game_logs.parquet")
    keys = ["log_file_name", "log_file_row_id"]
    both = G.typed_view(raw).select(*keys).intersect(G.agent_view(raw).select(*keys))
    assert both.count() == 0


def test_enrich_does_not_depend_on_session_zone(spark, sf001):
    base = G.enrich_query(spark, sf001).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = G.enrich_query(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, base), key=repr) == sorted(map(tuple, shifted), key=repr)


def test_tod_tally_is_ordered(spark, sf001):
    tallies = [r.tally for r in G.tod_tally_query(spark, sf001).collect()]
    assert tallies == sorted(tallies, reverse=True)


def test_checks_report(spark, sf001):
    rows = {r.step: r for r in G.checks_query(spark, sf001).collect()}
    assert set(rows) == {"valid_time", "old_feed", "gamer_slot"}
    for r in rows.values():
        assert r.passed == (r.actual == r.expected)
