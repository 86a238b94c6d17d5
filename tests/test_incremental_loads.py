"""Incremental loads when files come late, runs stop half way and steps run in between."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from eltkit.plans import cards, game_log_ingest, game_logs, incidents, toll_files
from eltkit.functions.ip import ip_to_int
from eltkit.operators.sizing import broadcast_if_small
from eltkit.session import job_dir

DAY = 86400


class Stopped(Exception):
    pass


def stop_after(monkeypatch, module, name):
    """Let the function finish its work and then fail, once, as if the run was stopped there."""
    real, calls = getattr(module, name), []

    def wrapped(*args, **kwargs):
        out = real(*args, **kwargs)
        calls.append(1)
        if len(calls) == 1:
            raise Stopped
        return out

    monkeypatch.setattr(module, name, wrapped)


def stage_cards(folder, name, rows, age_days=0):
    # Card elements made up for the test.
    path = folder / f"cc_trans_{name}.json"
    path.write_text(json.dumps([{"transaction": {"id": i, "amount": 1.5}} for i in range(rows)]))
    os.utime(path, (time.time() - age_days * DAY,) * 2)


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "stage").mkdir()
    base = job_dir(spark, "test_incremental")
    return tmp_path / "stage", lambda name: f"{base}/{name}"


def load_cards(spark, stage, at):
    cards.load_card_files(spark, str(stage), at("landing"), at("audit"), at("ck_load"))


def test_file_much_older_than_the_newest_is_loaded(spark, run):
    stage, at = run
    stage_cards(stage, "new", 2)
    load_cards(spark, stage, at)
    stage_cards(stage, "old", 3, age_days=30)
    load_cards(spark, stage, at)
    assert cards.landing_variants(spark, at("landing")).count() == 5


def test_a_second_checkpoint_on_a_table_is_an_error(spark, run):
    stage, at = run
    stage_cards(stage, "a", 2)
    load_cards(spark, stage, at)
    with pytest.raises(Exception, match="another checkpoint"):
        cards.load_card_files(spark, str(stage), at("landing"), at("audit"), at("ck_other"))
    load_cards(spark, stage, at)
    assert cards.landing_variants(spark, at("landing")).count() == 2


def test_refine_between_a_stopped_load_and_its_restart_neither_loses_nor_repeats(spark, run, monkeypatch):
    stage, at = run
    stage_cards(stage, "a", 5)
    stop_after(monkeypatch, cards, "land_batch")
    with pytest.raises(Exception):
        load_cards(spark, stage, at)
    for _ in range(2):
        cards.refine(spark, at("landing"), at("refined"), at("ck_refine"))
        load_cards(spark, stage, at)
    assert cards.refined_table(spark, at("refined")).count() == 5


def test_nothing_is_pending_after_one_refine_of_two_loads(spark, run):
    stage, at = run
    for name, rows in (("a", 3), ("b", 4)):
        stage_cards(stage, name, rows)
        load_cards(spark, stage, at)
    cards.refine(spark, at("landing"), at("refined"), at("ck_refine"))
    pending = cards.pending_changes(cards.landing_variants(spark, at("landing")), cards.refined_table(spark, at("refined")))
    assert tuple(pending.first()) == (0, False)


def test_archive_restarted_at_another_time_holds_a_file_once(spark, run, monkeypatch):
    stage, at = run
    stage_cards(stage, "a", 3)
    real = cards.run_available

    def stopped(stream, checkpoint, process):
        def fail(files, batch_id):
            process(files, batch_id)
            raise Stopped
        real(stream, checkpoint, fail)

    monkeypatch.setattr(cards, "run_available", stopped)
    with pytest.raises(Exception):
        cards.archive_arrivals(spark, str(stage), at("archive"), at("ck"), dt.datetime(2024, 3, 1))
    monkeypatch.setattr(cards, "run_available", real)
    cards.archive_arrivals(spark, str(stage), at("archive"), at("ck"), dt.datetime(2024, 3, 2))
    rows = cards.archive_table(spark, at("archive")).collect()
    assert [r.run_folder for r in rows] == ["2024-03-01-00-00-00"] * 3


def stage_logs(stage, name, logins, mtime):
    # Game-log lines made up for the test.
    path = stage / name
    path.write_text("".join(json.dumps({"datetime_iso8601": "2024-03-01 10:00:00", "ip_address": "1.2.3.4",
                                        "user_event": "login", "user_login": x}) + "\n" for x in logins))
    os.utime(path, (mtime, mtime))


@pytest.fixture
def ranges(spark):
    return spark.createDataFrame(
        [(0, 4294967295, 0, "C", "R", "US", "UTC")],
        "start_ip_int bigint, end_ip_int bigint, join_key bigint, city string, region string, country string, timezone string")


def test_merge_stopped_after_its_insert_is_not_repeated(spark, run, ranges, monkeypatch):
    stage, at = run
    stage_logs(stage, "a.json", ["ann", "bo"], 2e9)
    game_log_ingest.load_raw(spark, str(stage), at("raw"), at("ck_load"))
    stop_after(monkeypatch, game_log_ingest, "append_target")
    with pytest.raises(Exception):
        game_log_ingest.consume_changes(spark, at("raw"), ranges, at("target"), at("ck"))
    game_log_ingest.consume_changes(spark, at("raw"), ranges, at("target"), at("ck"))
    assert game_log_ingest.target_table(spark, at("target")).count() == 2


def test_key_of_an_earlier_load_is_not_inserted_again_from_an_older_file(spark, run, ranges):
    stage, at = run
    for name, logins, mtime in (("a.json", ["ann", "bo"], 2e9), ("b.json", ["ann"], 1.9e9)):
        stage_logs(stage, name, logins, mtime)
        game_log_ingest.load_raw(spark, str(stage), at("raw"), at("ck_load"))
        game_log_ingest.consume_changes(spark, at("raw"), ranges, at("target"), at("ck"))
    assert game_log_ingest.target_table(spark, at("target")).count() == 2


def test_toll_lines_keep_their_order(spark, run):
    _, at = run
    rows = [("toll/batch_1", i, *[str(i)] * 9) for i in range(50)]
    table = spark.createDataFrame(rows, ["batch", "line_no", *toll_files.CONSOLIDATED_COLUMNS]).repartition(8)
    toll_files.write_consolidated(table, at("toll"))
    lines = [r[0].split(",")[0] for r in spark.read.text(at("toll")).select("value").collect()]
    assert lines == [str(i) for i in range(50)]


def test_incident_lines(spark):
    # Incident lines made up for the test.
    good = "1,2,a,b,c,N,1/2/2024 3:04,2024,2,Thu,3,Part,Street"
    rows = [("incidents/a.csv", 1, "header"), ("incidents/b.csv", 1, "header"), ("incidents/b.csv", 2, good),
            ("incidents/b.csv", 3, good[1:]), ("incidents/b.csv", 4, "," + good)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = incidents.parse_rows(lines)
    assert [r.reason for r in parsed.orderBy("line_no").collect()] == [None, "required", "columns"]
    history = {r.file_name: (r.rows_parsed, r.status) for r in incidents.load_history(parsed, lines).collect()}
    assert history == {"incidents/a.csv": (0, "LOADED"), "incidents/b.csv": (3, "LOAD_FAILED")}
    long = spark.createDataFrame([("incidents_extract/a.csv", 1, "x" * 100_000 + ",b")], "file_name string, line_no long, line string")
    assert incidents.escaped_extract(long).count() == 1


def test_values_are_read_exactly(spark):
    records = ['{"card":{"number":12.5},"transaction":{"amount":true}}', '{"card":{"number":"7"},"transaction":{"amount":"12d"}}',
               '{"card":{"number":7},"transaction":{"amount":"12.5"}}']
    typed = cards.typed_view(spark.createDataFrame([(x,) for x in records], "record string")).collect()
    assert sorted([(r.card_id, r.amount) for r in typed], key=str) == [("12.5", None), ("7", 12.5), (None, None)]
    assert spark.range(1).select(ip_to_int(F.lit("1.2.3.4\n"))).first()[0] is None
    raw = spark.createDataFrame([("a\\b",), ("ab",)], "raw_log string")
    assert [r[0] for r in game_logs.delete_matching(raw, "a\\b").collect()] == ["ab"]


def test_a_table_that_has_grown_is_no_longer_broadcast(spark, tmp_path):
    path = str(tmp_path / "lookup")
    hinted = lambda: "broadcast" in broadcast_if_small(spark.read.parquet(path), 5)._jdf.queryExecution().logical().toString()
    spark.range(3).write.parquet(path)
    assert hinted()
    spark.range(1000).write.mode("append").parquet(path)
    assert not hinted()
