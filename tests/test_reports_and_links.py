"""Audit trails, party strength, crime reports and linked accounts: against DuckDB statements and on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eltkit.operators.history import as_of, change_log
from eltkit.plans import gamer_accounts, incidents

DAY = dt.datetime(2024, 3, 9)
HISTORY = "k long, a string, n long, changed_at timestamp_ntz, is_deleted boolean"


def test_change_log_names_each_changed_value(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    made = [(1, "x", 5, day(0), False), (1, "x", 5, day(0), False), (1, None, 5, day(1), False), (1, None, 5, day(2), False),
            (1, "left over", 5, day(3), True), (1, "x", None, day(4), False), (2, None, None, day(0), False), (2, "y", None, day(1), False)]
    log = change_log(spark.createDataFrame(made, HISTORY), ["k"], ["a", "n"])
    assert sorted(((r.k, (r.changed_at - DAY).days, r.action, r.column_name, r.old_value, r.new_value) for r in log.collect())) == [
        (1, 0, "insert", "a", None, "x"), (1, 0, "insert", "n", None, "5"), (1, 1, "update", "a", "x", None),
        (1, 3, "delete", "n", "5", None), (1, 4, "insert", "a", None, "x"), (2, 1, "update", "a", None, "y")]


def test_change_log_leads_to_the_table_at_any_time(spark, odd):
    history = spark.read.parquet(f"{odd}/store_history.parquet")
    at = DAY + dt.timedelta(days=20)
    log = change_log(history, ["s_store_sk"], ["s_manager"]).where(F.col("changed_at") <= at)
    last = {r.s_store_sk: r.v for r in log.groupBy("s_store_sk").agg(F.max_by("new_value", "changed_at").alias("v")).collect()}
    then = as_of(history, ["s_store_sk"], at).collect()
    assert then and all(last.get(r.s_store_sk) == r.s_manager for r in then)


def test_crime_report_of_no_incidents_and_of_one_in_two_groups(spark):
    schema = "incident_number string, district string, offense_code_group string, occurred_on_date timestamp_ntz"
    none = incidents.crime_report(spark.createDataFrame([], schema)).collect()
    assert [tuple(r) for r in none] == [("all", None, None, None, 0, 0)]
    made = [("i", None, "Theft", DAY), ("i", None, "Fraud", DAY), ("i", None, "Fraud", DAY), ("j", "A", "Fraud", DAY)]
    found = {tuple(r)[0:1] + tuple(r)[2:] for r in incidents.crime_report(spark.createDataFrame(made, schema)).collect()}
    assert found == {("offense", None, "Theft", 1, 1), ("offense", None, "Fraud", 2, 1), ("offense", "A", "Fraud", 1, 1),
                     ("district", None, None, 3, 1), ("district", "A", None, 1, 1), ("month", None, None, 4, 2), ("all", None, None, 4, 2)}


def test_linked_accounts_equal_a_plain_search(spark):
    draw = random.Random(3)
    used = {(f"g{draw.randrange(60):02}", draw.randrange(70)) for _ in range(75)} | {(f"h{i}", 1000) for i in range(40)} | {("alone", 2000)}
    groups = {g: {g} for g, _ in used}
    for a, x in used:
        for b, y in used:
            if x == y and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for g in groups[a]:
                    groups[g] = groups[a]
    found = gamer_accounts.linked_accounts(spark.createDataFrame(sorted(used), "gamer_name string, ip long")).collect()
    assert {tuple(r) for r in found} == {(g, min(m), len(m), sum(x == g for x, _ in used)) for g, m in groups.items()}
    assert len(found) == len(groups)
