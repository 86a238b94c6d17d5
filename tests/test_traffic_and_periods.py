"""Traffic counts, gamers online and validity periods: against DuckDB statements and on rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from eltkit.operators.history import as_of
from eltkit.operators.ordered import running_totals
from eltkit.plans import expected_sql, gamer_online, stores
from eltkit.streaming import toll
from tests.helpers import assert_same, rows

BASE = dt.datetime(2024, 3, 9, 22, 0)


@pytest.mark.parametrize("query, sql", [
    (toll.plaza_traffic_query, "toll_plaza_traffic"), (gamer_online.online_peaks_query, "gamer_online_peaks"),
    (stores.store_dimension_query, "store_dimension_history")])
def test_queries_match_their_statements(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), expected_sql(sql), root)


def message(offset, minute, vehicle, kind="car", plaza=7):
    text = f"{(BASE + dt.timedelta(minutes=minute)):%a %b %e %H:%M:%S %Y},{vehicle},{kind},{plaza}"
    return (offset, offset % 3, BASE, text.encode())


def test_redelivered_messages_count_once_in_any_order_and_after_restarts(spark, tmp_path):
    messages = [message(i, i * 7 % 300, i % 40, "car" if i % 3 else "truck") for i in range(120)]
    messages += [(1000 + i, 0, BASE, m[3]) for i, m in enumerate(messages[::4])]
    messages += [(2000, 0, BASE, b"broken"), (2001, 0, BASE, b"\xff,1,car,7"), (2002, 0, None, None)]
    results = []
    for seed in (1, 2):
        order = random.Random(seed).sample(messages, len(messages))
        folder = str(tmp_path / str(seed))
        for run in range(3):
            part = spark.createDataFrame(order[run::3], toll.MESSAGE_SCHEMA)
            part.repartition(2).write.parquet(f"{folder}/messages/run={run}")
            for _ in range(2):
                toll.count_traffic(toll.message_files(spark, f"{folder}/messages", "*.parquet", max_files=1), f"{folder}/traffic", f"{folder}/state")
        results.append(rows(toll.traffic_table(spark, f"{folder}/traffic")))
    assert results[0] == results[1]
    assert sum(r[3] for r in results[0].elements()) == len({m[3] for m in messages}) - 3


def test_message_table_may_be_a_file_or_a_folder(spark, tmp_path, sf001):
    messages = spark.read.parquet(f"{sf001}/toll_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/toll_messages.parquet")
    for query in (toll.stream_parse_query, toll.plaza_traffic_query):
        found = rows(query(spark, str(tmp_path)))
        assert found and found == rows(query(spark, sf001))


def log(i, gamer, event, minutes):
    at = None if minutes is None else (BASE + dt.timedelta(minutes=minutes)).isoformat(timespec="milliseconds")
    return ("f", i, json.dumps({"user_login": gamer, "user_event": event, "datetime_iso8601": at}))


def online(spark, events):
    raw = spark.createDataFrame([log(i, *e) for i, e in enumerate(events)], "log_file_name string, log_file_row_id long, raw_log string")
    return {((r.hour - BASE) // dt.timedelta(hours=1)): (r.gamers, r.peak) for r in gamer_online.online_peaks(gamer_online.sessions(raw.unionByName(raw))).collect()}


def test_hours_carry_open_sessions_and_leave_out_their_ends(spark):
    events = [("a", "login", 10), ("a", "logout", 240), ("b", "login", 50), ("b", "logout", 60), ("b", "login", 61), ("b", "logout", 70),
              ("b", "login", 70), ("b", "logout", 75), ("c", "login", 5), ("c", "login", 6), ("c", None, 7), (None, "login", 8), ("d", "logout", 9),
              ("e", "login", None), ("f", "login", 100), ("f", "logout", 100)]
    assert online(spark, events) == {0: (2, 2), 1: (2, 2), 2: (1, 1), 3: (1, 1)}
    assert online(spark, [("a", "login", 1)]) == {}


def test_online_counts_equal_brute_force(spark):
    draw = random.Random(5)
    events = [(draw.choice("aaaabcdefgh"), draw.choice(["login", "logout"]), draw.randrange(0, 5000)) for _ in range(500)]
    per_gamer = {}
    for g, e, t in set(events):
        per_gamer.setdefault(g, []).append((t, e == "login"))
    sessions = [(g, x[0], y[0]) for g, held in per_gamer.items() for x, y in zip(sorted(held), sorted(held)[1:]) if x[1] and not y[1]]
    expected = {}
    for hour in range(90):
        minutes = [[g for g, s, e in sessions if s <= m < e] for m in range(hour * 60, hour * 60 + 60)]
        if any(minutes):
            expected[hour] = (len({g for held in minutes for g in held}), max(map(len, minutes)))
    assert online(spark, events) == expected


def test_periods_are_the_table_at_any_time(spark, odd):
    day = lambda n: BASE + dt.timedelta(days=n)
    made = [(1, "x", day(0), False), (1, "x", day(1), False), (1, None, day(2), False), (1, None, day(3), False), (1, None, day(4), True),
            (1, None, day(5), True), (1, None, day(6), False), (2, "y", day(1), True), (3, "z", day(2), False), (3, "z", day(2), False)]
    history = spark.createDataFrame(
        [(k, "id", "name", m, "city", 5, t, gone) for k, m, t, gone in made],
        "s_store_sk long, s_store_id string, s_store_name string, s_manager string, s_city string, s_floor_space long, changed_at timestamp_ntz, is_deleted boolean")
    periods = stores.validity_periods(history, ["s_store_sk"], stores.STORE_COLUMNS[1:-1])
    assert sorted((r.s_store_sk, r.valid_from, r.valid_to, r.s_manager, r.is_current) for r in periods.collect()) == [
        (1, day(0), day(2), "x", False), (1, day(2), day(4), None, False), (1, day(6), None, None, True), (3, day(2), None, "z", True)]
    stored = spark.read.parquet(f"{odd}/store_history.parquet")
    periods = stores.validity_periods(stored, ["s_store_sk"], stores.STORE_COLUMNS[1:-1]).cache()
    for at in [r.changed_at for r in stored.select("changed_at").distinct().orderBy(F.rand(1)).limit(3).collect()]:
        open_then = periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert rows(open_then.select(*stores.STORE_COLUMNS[:-1])) == rows(as_of(stored, ["s_store_sk"], at).select(*stores.STORE_COLUMNS[:-1]))


def test_running_totals_over_chunks(spark):
    made = [(BASE + dt.timedelta(minutes=i * i), i) for i in range(40)]
    frame = spark.createDataFrame(made, "at timestamp_ntz, n long")
    assert [r.n for r in running_totals(frame, "at", ["n"], 60).orderBy("at").collect()] == [i * (i + 1) // 2 for i in range(40)]
