"""Declared file formats on files made up for the tests."""
from eltkit.sources.formats import FileFormat, load_formats

PLAIN = FileFormat("plain", "logs/*/a.txt", "|", ("x", "y"))
QUOTED = FileFormat("quoted", "csv/*", ",", ("x", "y", "z"), header=1, quotes=True, nulls=("NULL", "-"))
ABSENT = FileFormat("absent", "none/*", ";", ("x",))


def stage(folder):
    for path, text in {
        "logs/1/a.txt": ' a | "b\n|\none\na|b|c\n\nlast|é\r\n',
        "logs/1/b.txt": "not|read\n",
        "logs/deep/er/a.txt": "not|read\n",
        "csv/one.csv": 'x,y,z\n1," a, ""b",c\n1, " a,b " ,NULL\r\n"",-,"NULL"\n"a"b,c,d\n"open,2,3\n1,2\n,,\n',
        "csv/empty.csv": "",
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text, newline="")
    return str(folder)


def test_rows_land_by_format_and_the_rest_is_kept(spark, tmp_path):
    root, target = stage(tmp_path / "stage"), str(tmp_path / "tables")
    load_formats(spark, root, [PLAIN, QUOTED, ABSENT], target)
    held = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{target}/{name}").orderBy("file_name", "line_no").select(*columns).collect()]
    assert held("plain", "file_name", "line_no", "x", "y") == [
        ("logs/1/a.txt", 1, "a", '"b'), ("logs/1/a.txt", 2, None, None), ("logs/1/a.txt", 6, "last", "é")]
    assert held("quoted", "line_no", "x", "y", "z") == [
        (3, "1", " a,b ", None), (4, None, None, None), (5, '"a"b', "c", "d"), (6, '"open', "2", "3"), (8, None, None, None)]
    assert held("rejected", "format", "line_no", "line", "found") == [
        ("quoted", 2, '1," a, ""b",c', 4), ("quoted", 7, "1,2", 2), ("plain", 3, "one", 1), ("plain", 4, "a|b|c", 3), ("plain", 5, "", 1)]
    assert held("absent", "x") == []
    load_formats(spark, root, [PLAIN], target)
    assert len(held("plain", "x")) == 6
