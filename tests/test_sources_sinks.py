"""Readers and writers over small files and databases the tests build."""

import datetime as dt
import gzip
import json


from eltkit.functions import json as J
from eltkit.sources.files import (
    read_delimited, read_json, read_json_variant, read_space_aligned, select_paths,
)


def test_delimited_and_aligned_readers(spark, tmp_path):
    # Lines made up for the test.
    (tmp_path / "acc").mkdir()
    (tmp_path / "acc" / "passwd").write_text("ann:x:1000:1000:Ann,,,:/home/ann:/bin/sh\nbob:x:1001\n")
    got = [(r.user, r.uid, r.home) for r in
           read_delimited(spark, str(tmp_path / "acc"), ":", {"user": 1, "uid": 3, "home": 6}).orderBy("file_row_number").collect()]
    assert got == [("ann", "1000", "/home/ann"), ("bob", "1001", "")]
    (tmp_path / "pay").mkdir()
    (tmp_path / "pay" / "p.txt.gz").write_bytes(gzip.compress(b"1   Fri Mar  1 03:07:44 2024  99  car  4001  PC1   PTC  VC2\n 2  x\n"))
    aligned = read_space_aligned(spark, str(tmp_path / "pay"), {"first": 1, "code": 11, "veh": 12}).orderBy("file_row_number").collect()
    assert [(r.first, r.code, r.veh) for r in aligned] == [("1", "PTC", "VC2"), ("", "", "")]


def test_json_readers(spark, tmp_path):
    docs = [{"device_type": "a", "events": [{"f": 1}]}, {"device_type": "b", "version": 3.1}]
    path = tmp_path / "docs.json"
    path.write_text("\n".join(json.dumps(d) for d in docs) + "\n")
    inferred = read_json(spark, str(path))
    assert set(inferred.columns) == {"device_type", "events", "version"}
    variant = read_json_variant(spark, str(path), "src")
    got = sorted((r.t, r.f) for r in variant.select(J.get_string("src", "$.device_type").alias("t"),
                                                     J.get_decimal("src", "$.events[0].f").alias("f")).collect())
    assert got == [("a", 1), ("b", None)]


def test_select_paths(spark, tmp_path):
    for name in ["toll/b1/vehicle-data.csv", "toll/b1/payment-data.txt", "web/a.txt"]:
        p = tmp_path / name
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("x\n")
    chosen = {r.file_path for r in select_paths(spark, str(tmp_path), prefix="toll/", pattern=r"\.csv$").collect()}
    assert chosen == {"toll/b1/vehicle-data.csv"}
    listed = {r.file_path for r in select_paths(spark, str(tmp_path), files=["web/a.txt"]).collect()}
    assert listed == {"web/a.txt"}


def test_variant_type_test(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1),)], "t timestamp_ntz")
    assert df.select(J.is_of_type("t", "TIMESTAMP_NTZ").alias("ok")).first().ok


def test_replayed_micro_batch_replaces_its_output(spark, tmp_path):
    # Files made up for the test; the first run fails after writing, as if the job died before
    # committing the batch.
    from eltkit.streaming.loads import read_batches, run_available, whole_file_stream, write_batch

    stage = tmp_path / "stage"
    stage.mkdir()
    for i in range(3):
        (stage / f"f{i}.txt").write_text(f"file {i}\n")
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")

    def failing(batch, batch_id):
        write_batch(batch, table, batch_id)
        raise RuntimeError("lost before commit")

    try:
        run_available(whole_file_stream(spark, str(stage)), checkpoint, failing)
        failed = False
    except Exception:
        failed = True
    assert failed
    run_available(whole_file_stream(spark, str(stage)), checkpoint, lambda b, i: write_batch(b, table, i))
    rows = read_batches(spark, table).collect()
    assert sorted(r.file_path for r in rows) == ["f0.txt", "f1.txt", "f2.txt"]
    run_available(whole_file_stream(spark, str(stage)), checkpoint, lambda b, i: write_batch(b, table, i))
    assert read_batches(spark, table).count() == 3
