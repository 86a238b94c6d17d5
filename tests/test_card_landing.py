"""Card landing and audit over file contents the test builds."""

import bz2
import gzip
import io
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from eltkit.plans import cards
from eltkit.session import job_dir, local_path


def test_land_batch_reports_every_file(spark):
    # File contents made up for the test.
    files = spark.createDataFrame([
        ("cc/2024/03/01/cc_trans_1.json.gz", '[{"card":{"number":4468166026751995039},"transaction":{"amount":"12.50"}},{"a":1}]'),
        ("cc/2024/03/01/cc_trans_2.json.gz", "[]"),
        ("cc/2024/03/01/cc_trans_3.json.gz", '{"not": "an array"'),
        ("cc/uploads/manual_1.json.gz", '[{"a":1},{"a":2},{"a":3}]'),
    ], "file_path string, content string")
    base = job_dir(spark, "test_card_landing")
    cards.land_batch(files, 0, f"{base}/landing", f"{base}/audit", f"{base}/quarantine")
    audit = {r.file_name: (r.rows_parsed, r.rows_loaded, r.errors, r.status) for r in cards.audit_table(spark, f"{base}/audit").collect()}
    assert audit == {
        "cc/2024/03/01/cc_trans_1.json.gz": (2, 2, 0, "LOADED"),
        "cc/2024/03/01/cc_trans_2.json.gz": (0, 0, 0, "LOADED"),
        "cc/2024/03/01/cc_trans_3.json.gz": (0, 0, 1, "LOAD_FAILED"),
        "cc/uploads/manual_1.json.gz": (3, 0, 0, "SKIPPED"),
    }
    landing = cards.landing_variants(spark, f"{base}/landing")
    assert cards.landing_table(spark, f"{base}/landing").schema["record"].dataType.simpleString() == "string"
    typed = cards.typed_view(landing).collect()
    assert sorted(((r.card_id, r.amount) for r in typed), key=repr) == sorted([(None, None), ("4468166026751995039", 12.5)], key=repr)


def test_one_broken_element_loses_no_other(spark):
    # File contents made up for the test.
    name = "cc_trans_1.json"
    contents = {
        name: '\n\t[\n{"a":{"b":1}},\n{"a":{"b":2},\n {"a": 3, "a": 4} , {"a":"]},\\"{"},5,\n{"n": NaN},\n{"last":[1]\n]\n',
        "cc_trans_2.json": '[{"n":12345678901234567890123456789012345678901234.5}, {"x":1,,}]',
        "cc_trans_3.json": " [ ] ", "cc_trans_4.json": "", "cc_trans_5.json": '[{"a":1}', "cc_trans_6.json": "[" * 200_000}
    files = spark.createDataFrame([*contents.items(), ("cc_trans_7.json", None)], "file_path string, content string")
    base = job_dir(spark, "test_quarantine")
    for _ in range(2):
        cards.land_batch(files, 0, f"{base}/landing", f"{base}/audit", f"{base}/quarantine")
    good = {(r.file_name[9], r.element_index): r.record for r in cards.landing_table(spark, f"{base}/landing").collect()}
    assert good == {("1", 0): '{"a":{"b":1}}', ("1", 2): '{"a": 3, "a": 4}', ("1", 3): '{"a":"]},\\"{"}', ("5", 0): '{"a":1}',
                    ("2", 0): '{"n":12345678901234567890123456789012345678901234.5}'}
    bad = {(r.file_name[9], r.element_index): r.text for r in cards.quarantine_table(spark, f"{base}/quarantine").collect()}
    assert bad.pop(("6", 0)).startswith("[[[")
    assert bad == {("1", 1): '{"a":{"b":2}', ("1", 4): "5", ("1", 5): '{"n": NaN}', ("1", 6): '{"last":[1]', ("2", 1): '{"x":1,,}'}
    audit = {r.file_name[9]: (r.rows_parsed, r.rows_loaded, r.errors, r.status) for r in cards.audit_table(spark, f"{base}/audit").collect()}
    assert audit == {"1": (7, 3, 4, "LOADED"), "2": (2, 1, 1, "LOADED"), "3": (0, 0, 0, "LOADED"), "4": (0, 0, 1, "LOAD_FAILED"),
                     "5": (1, 1, 0, "LOADED"), "6": (1, 0, 1, "LOADED"), "7": (0, 0, 1, "LOAD_FAILED")}
    assert cards.landing_variants(spark, f"{base}/landing").where("try_variant_get(record, '$.a', 'int') = 4").count() == 1


def test_large_files_leave_a_task_in_parts():
    text = "[" + ",".join(f'{{"a":{i}}}' for i in range(25_000)) + "]"
    parts = list(cards.split_files(iter([pa.record_batch({"file_path": ["cc_trans_1.json"], "content": [text]})])))
    assert max(p.num_rows for p in parts) <= cards.ELEMENTS_PER_BATCH
    found = pa.Table.from_batches(parts)
    assert found["element_index"].to_pylist() == [None, *range(25_000)]
    assert found["text"].to_pylist()[1:] == [f'{{"a":{i}}}' for i in range(25_000)]


def test_numbers_keep_their_text(spark):
    values = ["1e3", "2.0", "4468166026751995039", "12345678901234567890123456789012345678901234", '"7"', "null", "-1.50E-2", "true"]
    texts = ['{"x": "\\"9.0", "card": {"number": %s}}' % v for v in values]
    landing = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, record string")
    typed = cards.typed_view(landing).select("card_id").collect()
    assert [r.card_id for r in typed] == ["1000", "2.0", "4468166026751995039", values[3], None, None, "-0.015", None]


def test_typed_columns_fit_a_method_that_the_jvm_compiles(spark, capsys):
    base = job_dir(spark, "test_typed_method")
    # File contents made up for the test.
    files = spark.createDataFrame([("cc_trans_1.json", '[{"card":{"number":1}}]')], "file_path string, content string")
    cards.land_batch(files, 0, f"{base}/landing", f"{base}/audit", f"{base}/quarantine")
    cards.typed_view(cards.landing_variants(spark, f"{base}/landing")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_landed_variants_are_stored_whole(spark):
    base = job_dir(spark, "test_whole_variants")
    # File contents made up for the test.
    text = "[" + ",".join(f'{{"a":{i}}}' for i in range(100)) + "]"
    files = spark.createDataFrame([("cc_trans_1.json", text)], "file_path string, content string")
    cards.land_batch(files, 0, f"{base}/landing", f"{base}/audit", f"{base}/quarantine")
    parts = list(Path(local_path(f"{base}/landing")).rglob("*.parquet"))
    assert parts and not any("typed_value" in str(pq.read_metadata(part).schema) for part in parts)


def test_files_are_split_the_same_in_parts_of_any_size(monkeypatch):
    # File contents made up for the test.
    contents = ['\n\t[\n{"a":{"b":1}},\n{"a":{"b":2},\n {"a": 3, "é€😀": 4} , {"a":"]},\\"{"},5,\n{"n": NaN},\n{"last":[1]\n]\n',
                '[12345 , 1.5e10,-7,{"x":1,,}]', " [ ] ", "", "   ", '[{"a":1}', '[{"a":1}] [', '{"a":1}', '[{"a":1},{"b":\r\n2}]\r\n', "[tru,\ntrue]"]
    whole = [list(cards.split_array(io.StringIO(text))) for text in contents]
    assert whole[1] == [(None, True), ("12345", False), ("1.5e10", False), ("-7", False), ('{"x":1,,}', False)]
    for size in (1, 2, 3, 7, 20):
        monkeypatch.setattr(cards, "PART", size)
        assert [list(cards.split_array(io.StringIO(text))) for text in contents] == whole


def test_compressed_files_reach_the_load_as_stored(spark, monkeypatch):
    base = job_dir(spark, "test_stored_files")
    stage = Path(local_path(base)) / "stage"
    stage.mkdir(parents=True)
    # File contents made up for the test.
    text = "[" + ",".join(f'{{"a":{i},"note":"{"ö" * 100}"}}' for i in range(5000)) + "]"
    data = text.encode()
    packed = {"cc_trans_1.json.gz": gzip.compress(data[:1000]) + gzip.compress(data[1000:]), "cc_trans_2.json.bz2": bz2.compress(data),
              "cc_trans_3.json.deflate": zlib.compress(data), "cc_trans_4.json.zst": pa.compress(data, "zstd", asbytes=True), "cc_trans_5.json": data}
    for name, content in packed.items():
        (stage / name).write_bytes(content)
    sizes, land = [], cards.land_batch

    def watched(files, *rest):
        sizes.extend(map(tuple, files.selectExpr("file_path", "length(content)").collect()))
        land(files, *rest)

    monkeypatch.setattr(cards, "land_batch", watched)
    cards.load_card_files(spark, str(stage), f"{base}/landing", f"{base}/audit", f"{base}/checkpoint")
    assert dict(sizes) == {name: len(content) for name, content in packed.items()}
    landed = cards.landing_table(spark, f"{base}/landing").groupBy("file_name").agg({"element_index": "max", "record": "count"}).collect()
    assert {tuple(row) for row in landed} == {(name, 4999, 5000) for name in packed}
