"""Jobs over staged text lines against DuckDB statements."""

import pytest

from eltkit.plans import incidents


def test_incident_rules_on_hand_written_lines(spark):
    header = "INCIDENT_NUMBER,OFFENSE_CODE,OFFENSE_CODE_GROUP,OFFENSE_DESCRIPTION,DISTRICT,SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET"
    good = 'I1,001,Larceny," A, B ",B3,, 5/3/2024 7:05 ,2024,3,Tuesday,7,Part One, MAIN ST '
    rows = [
        ("incidents/a.csv", 1, header), ("incidents/a.csv", 2, good),
        ("incidents/b.csv", 1, header), ("incidents/b.csv", 2, good), ("incidents/b.csv", 3, "I2,002,Fraud"),
        ("incidents/c.csv", 1, header), ("incidents/c.csv", 2, good.replace("I1,", "NULL,", 1)),
        ("incidents/d.csv", 1, header), ("incidents/d.csv", 2, good.replace("I1,", "I" + "9" * 15 + ",", 1)),
        ("incidents/e.csv", 1, header), ("incidents/e.csv", 2, good.replace("5/3/2024 7:05", "31/2/2024 7:05")),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    good_rows, bad_rows = incidents.validate_rows(lines)
    reasons = {(r.file_name, r.line_no): r.reason for r in bad_rows.collect()}
    assert reasons == {("incidents/b.csv", 3): "columns", ("incidents/c.csv", 2): "required",
                       ("incidents/d.csv", 2): "length", ("incidents/e.csv", 2): "type"}
    loaded = incidents.good_file_rows(incidents.parse_rows(lines)).collect()
    assert len(loaded) == 1
    assert loaded[0].offense_description == " A, B " and loaded[0].street == "MAIN ST"
    assert str(loaded[0].occurred_on_date) == "2024-03-05 07:05:00"


def test_incident_command_line_load(spark, tmp_path, capsys):
    # Incident files made up for the test: one good file, one with a short row.
    header = "INCIDENT_NUMBER,OFFENSE_CODE,OFFENSE_CODE_GROUP,OFFENSE_DESCRIPTION,DISTRICT,SHOOTING,OCCURRED_ON_DATE,YEAR,MONTH,DAY_OF_WEEK,HOUR,UCR_PART,STREET"
    good = "I1,001,Larceny,DESC,B3,,5/3/2024 7:05,2024,3,Tuesday,7,Part One,MAIN ST"
    stage = tmp_path / "stage" / "incidents"
    stage.mkdir(parents=True)
    (stage / "good.csv").write_text(f"{header}\n{good}\n{good.replace('I1', 'I2')}\n")
    (stage / "bad.csv").write_text(f"{header}\n{good}\nI3,002\n")
    target, history = tmp_path / "table", tmp_path / "history"
    args = ["--stage", str(tmp_path / "stage"), "--target", str(target), "--history", str(history), "--truncate"]
    assert incidents.main(args) == 0
    out = capsys.readouterr().out
    assert "incidents/bad.csv\tLOAD_FAILED" in out and "incidents/good.csv\tLOADED" in out
    assert sorted(r.incident_number for r in spark.read.parquet(str(target)).collect()) == ["I1", "I2"]
    assert incidents.main(args) == 0
    assert spark.read.parquet(str(target)).count() == 2
    assert spark.read.parquet(str(history)).count() == 4
