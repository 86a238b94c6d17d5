"""Event-driven ingest over JSON-lines files the test writes, with controlled arrival order."""

import json
import os

from eltkit.plans import game_log_ingest as GI
from eltkit.session import job_dir


def _write(path, rows, mtime):
    # Game-log lines made up for the test.
    path.write_text("".join(json.dumps(r) + "\n" for r in rows))
    os.utime(path, (mtime, mtime))


def _row(login, minute, event="login"):
    return {"datetime_iso8601": f"2024-03-01 10:{minute:02d}:00", "ip_address": "1.2.3.4",
            "user_event": event, "user_login": login}


def test_changes_merge_by_arrival_order(spark, tmp_path):
    stage = tmp_path / "stage"
    stage.mkdir()
    ranges = spark.createDataFrame([(0, 4294967295, 0, "C", "R", "US", "UTC")],
                                   "start_ip_int bigint, end_ip_int bigint, join_key bigint, city string, region string, country string, timezone string")
    base = job_dir(spark, "test_event_ingest")
    raw, target, ck_load, ck_changes = f"{base}/raw", f"{base}/target", f"{base}/ck_load", f"{base}/ck_changes"
    _write(stage / "b_late.json", [_row("ann", 1), _row("cy", 3)], 2_000_000_000)
    _write(stage / "a_early.json", [_row("ann", 1), _row("ann", 1), _row("bo", 2)], 1_900_000_000)
    GI.load_raw(spark, str(stage), raw, ck_load)
    GI.consume_changes(spark, raw, ranges, target, ck_changes)
    _write(stage / "c_later.json", [_row("bo", 2), _row(None, 4)], 2_100_000_000)
    GI.load_raw(spark, str(stage), raw, ck_load)
    GI.consume_changes(spark, raw, ranges, target, ck_changes)
    GI.load_raw(spark, str(stage), raw, ck_load)
    GI.consume_changes(spark, raw, ranges, target, ck_changes)
    got = sorted((r.gamer_name or "", r.game_event_utc.minute) for r in GI.target_table(spark, target).collect())
    assert got == [("", 4), ("ann", 1), ("ann", 1), ("bo", 2), ("cy", 3)]
    lineage = {(r.log_file_name, r.log_file_row_id) for r in GI.raw_table(spark, raw).collect()}
    assert lineage == {("a_early.json", 1), ("a_early.json", 2), ("a_early.json", 3), ("b_late.json", 1),
                       ("b_late.json", 2), ("c_later.json", 1), ("c_later.json", 2)}


def test_service_stops_resumes_and_keeps_its_target_compact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(GI.compact, "__defaults__", (3,))
    stage, folder = tmp_path / "stage", job_dir(spark, "test_service")
    stage.mkdir()
    ranges = spark.createDataFrame([(0, 4294967295, 0, "C", "R", "US", "UTC")],
                                   "start_ip_int bigint, end_ip_int bigint, join_key bigint, city string, region string, country string, timezone string")
    open_reader, sizes = None, []
    for run in range(2):
        left = list(range(run * 6, run * 6 + 6))

        def stop():
            if not left:
                return True
            n = left.pop(0)
            _write(stage / f"{n:02d}.json", [_row("ann", n), _row("ann", n), _row("bo", n // 2), _row(None, 5)], 1_900_000_000 + n)
            return False

        GI.serve(spark, str(stage), ranges, folder, stop, interval=0)
        sizes.append(len(GI.live_merges(spark, f"{folder}/target")))
        if open_reader is None:
            open_reader = GI.target_table(spark, f"{folder}/target")
            assert open_reader.count() == 6 * 3 + 3
    assert max(sizes) <= 5
    assert GI.target_table(spark, f"{folder}/target").count() == 12 * 3 + 6
    account = {r.log_file_name: tuple(r)[1:] for r in GI.account_table(spark, f"{folder}/account").collect()}
    assert account == {f"{n:02d}.json": (4, 4, n % 2, 4 - n % 2) for n in range(12)}
