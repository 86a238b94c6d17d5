"""Device documents and toll messages against DuckDB statements, plus hand-written edge cases."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from eltkit.plans import devices, expected_sql
from eltkit.streaming import toll
from tests.helpers import assert_same


def canonical_json(text):
    if text is None:
        return None
    value = json.loads(text, parse_float=Decimal, parse_int=Decimal)
    return json.dumps(value, sort_keys=True, default=lambda d: format(d.normalize(), "f"))


CASES = [
    (devices.shred_query, "device_event_shred"),
    (devices.rv_split_query, "device_rv_split"),
    (toll.stream_parse_query, "toll_stream_parse"),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, fn, sql):
    root = request.getfixturevalue(scale)
    assert_same(fn(spark, root), expected_sql(sql), root, json_cols={"rv": canonical_json})


def test_device_edge_cases(spark):
    docs = [
        ('{"device_type":"Gateway","version":3.1,"events":[{"f":2.5,"t":-2.5,"rv":"1,,2","v":{"achz":1,"ACV":7}}]}',),
        ('{"device_type":"x","version":"1","events":[]}',),
        ('{"device_type":"x","version":"1","events":null}',),
        ('{"device_type":"x","version":"1"}',),
        ('{"device_type":null,"events":[{"rv":{"a":1}},{"rv":null},{}]}',),
    ]
    df = spark.createDataFrame(docs, "src string")
    rows = devices.shred(df).collect()
    assert len(rows) == 4
    first = rows[0]
    assert (first.device_type, first.version, first.f, first.t) == ("Gateway", "3.1", Decimal(3), Decimal(-3))
    assert first.achz is None and first.acv == Decimal(7)
    assert {r.rv for r in rows[1:]} == {'{"a":1}', "null", None}
    pieces = [(r["index"], r.value) for r in devices.rv_pieces(df).collect()]
    assert pieces == [(0, "1"), (1, ""), (2, "2")]


def test_toll_message_rules(spark):
    # Messages made up for the test.
    msgs = [
        (1, b"Fri Mar  1 03:07:44 2024,123,car,4001"),
        (2, b"Fri Mar 15 23:59:59 2024,9,truck,4010"),
        (3, b"Fri Mar  1 03:07:44 2024,123,car"),
        (4, b"Fri Mar  1 03:07:44 2024,123,car,4001,x"),
        (5, b"\xff\xfe,1,car,4001"),
        (6, b"Fri Mar 1 03:07:44 2024,123,car,4001"),
        (7, b"Fri Mar  1 03:07:44 2024, 123,car,4001"),
        (8, b"Fri Feb 30 03:07:44 2024,123,car,4001"),
        (9, b"Fri Mar  1 03:07:44 2024,123,car,99999"),
    ]
    df = spark.createDataFrame([(o, 0, dt.datetime(2024, 3, 1), bytearray(v)) for o, v in msgs], toll.MESSAGE_SCHEMA)
    parsed = toll.parse_messages(df)
    good = {r.msg_offset: r for r in toll.accepted(parsed).collect()}
    assert set(good) == {1, 2}
    assert good[1].timestamp == dt.datetime(2024, 3, 1, 3, 7, 44) and good[1].toll_plaza_id == 4001
    assert {r.msg_offset for r in toll.rejected(parsed).collect()} == {3, 4, 5, 6, 7, 8, 9}


def test_toll_consumer_command_line(spark, sf001, tmp_path):
    out = tmp_path / "out"
    args = ["--messages", str(tmp_path / "msgs"), "--passages", str(out / "passages"),
            "--rejects", str(out / "rejects"), "--checkpoint", str(out / "checkpoint"), "--once"]
    spark.read.parquet(f"{sf001}/toll_messages.parquet").write.parquet(str(tmp_path / "msgs"))
    assert toll.main(args) == 0
    assert toll.main(args) == 0  # a restart with nothing new adds nothing
    passages = toll.passages_table(spark, str(out / "passages"))
    rejects = spark.read.parquet(str(out / "rejects"))
    total = spark.read.parquet(f"{sf001}/toll_messages.parquet").count()
    assert passages.count() + rejects.count() == total and rejects.count() > 0
