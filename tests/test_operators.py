"""Operators against brute-force versions on small inputs the tests build, with odd rows."""

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from eltkit.functions.ip import ip_join_key, ip_to_int
from eltkit.functions.times import dow_name, minutes_between, parse_ctime, parse_iso_ntz, to_local_time
from eltkit.operators.joins import ip_range_join
from eltkit.operators.nested import dense_ids, flatten_split
from eltkit.operators.ordered import last_n, rolling_stats, with_next, with_row_number
from eltkit.plans.game_logs import merge_insert_only
from eltkit.sources.files import list_files, read_lines


def _events(spark, n=600, seed=7):
    """A hot key with most rows, a few small keys, a null key, ties and gaps of many hours."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 9, 20, 0)
    rows = []
    for i in range(n):
        key = "hot" if i % 10 < 7 else rnd.choice(["a", "b", None, "c"])
        ts = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 60))
        rows.append((i, key, ts, float(rnd.randrange(-50, 50)) if i % 13 else None))
    rows.append((n, "single", base, 1.0))
    rows.append((n + 1, "hot", rows[0][2], 3.0))  # a tie on the ordering time
    return spark.createDataFrame(rows, "id int, k string, ts timestamp_ntz, v double")


@pytest.mark.parametrize("chunk", [60, 7])
def test_with_next_equals_lead(spark, chunk):
    df = _events(spark)
    got = with_next(df, ["k"], "ts", "nxt", chunk_minutes=chunk)
    want = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("k").orderBy("ts")))
    assert sorted((r.id, r.nxt) for r in got.collect()) == sorted((r.id, r.nxt) for r in want.collect())


@pytest.mark.parametrize("chunk", [120, 5])
def test_row_number_equals_window(spark, chunk):
    df = _events(spark)
    got = with_row_number(df, ["k"], ["ts", "id"], "rn", chunk_minutes=chunk)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy("ts", "id")))
    assert sorted((r.id, r.rn) for r in got.collect()) == sorted((r.id, r.rn) for r in want.collect())


@pytest.mark.parametrize("chunk", [60, 3])
def test_rolling_and_last_n_equal_windows(spark, chunk):
    df = _events(spark).where(F.col("k").isNotNull()).dropDuplicates(["k", "ts"])
    n = 7
    got = rolling_stats(df, ["k"], "ts", "v", n, chunk_minutes=chunk)
    w = Window.partitionBy("k").orderBy("ts").rowsBetween(-(n - 1), 0)
    want = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.min("v").over(w).alias("min_value"),
                     F.max("v").over(w).alias("max_value"), F.avg("v").over(w).alias("mean_value"))

    def key(r):
        return (r.id, r.n, r.min_value, r.max_value, None if r.mean_value is None else round(r.mean_value, 9))

    assert sorted(map(key, got.collect()), key=repr) == sorted(map(key, want.collect()), key=repr)
    newest = last_n(df, ["k"], "ts", n, chunk_minutes=chunk)
    ranked = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(F.col("ts").desc())))
    assert sorted(r.id for r in newest.collect()) == sorted(r.id for r in ranked.where("r <= 7").collect())


def test_ip_to_int_rules(spark):
    cases = {
        "1.2.3.4": 16909060, "255.255.255.255": 4294967295, "0.0.0.0": 0, "01.002.3.4": 16909060,
        "256.1.1.1": None, " 1.2.3.4": None, "1.2.3.4 ": None, "1.2.3": None, "1.2.3.4.5": None,
        "::1": None, "1..2.3": None, "a.b.c.d": None, "1.2.3.0004": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: (r.n, r.b) for r in df.select("ip", ip_to_int("ip").alias("n"), ip_join_key("ip").alias("b")).collect()}
    for ip, n in cases.items():
        assert got[ip][0] == n, ip
        assert got[ip][1] == (None if n is None else n >> 16), ip


def test_range_join_equals_nested_loop(spark):
    rnd = random.Random(3)
    ranges, start = [], 0
    for i in range(60):
        span = rnd.choice([5, 70_000, 300_000, 2_000_000])
        ranges.append((start, start + span, f"c{i}"))
        start += span + rnd.choice([1, 10, -3])  # gaps and a few overlaps
    r = spark.createDataFrame(ranges, "start_ip_int bigint, end_ip_int bigint, city string")
    probes = [(p,) for p in {x for lo, hi, _ in ranges for x in (lo, hi, lo - 1, hi + 1, (lo + hi) // 2)}]
    p = spark.createDataFrame(probes, "ip bigint")
    got = sorted((row.ip, row.city) for row in ip_range_join(p, "ip", r).collect())
    want = sorted((row.ip, row.city) for row in p.join(r, F.col("ip").between(F.col("start_ip_int"), F.col("end_ip_int"))).collect())
    assert got == want and len(want) > len(probes) // 2


def test_time_functions(spark):
    rows = [("2024-03-10 06:30:00.123456789", "America/New_York"), ("2024-03-10T07:30:00", "America/New_York"),
            ("2024-02-30 10:00:00", "UTC"), ("2024-03-10 10:00", "UTC"), ("2024-11-03 05:59:59", "America/New_York")]
    df = spark.createDataFrame(rows, "s string, z string").select("s", parse_iso_ntz("s").alias("t"), "z")
    df = df.withColumn("l", to_local_time("t", "z"))
    got = {r.s: (r.t, r.l) for r in df.collect()}
    assert got["2024-03-10 06:30:00.123456789"] == (dt.datetime(2024, 3, 10, 6, 30, 0, 123456), dt.datetime(2024, 3, 10, 1, 30, 0, 123456))
    assert got["2024-03-10T07:30:00"][1] == dt.datetime(2024, 3, 10, 3, 30)
    assert got["2024-02-30 10:00:00"] == (None, None) and got["2024-03-10 10:00"] == (None, None)
    assert got["2024-11-03 05:59:59"][1] == dt.datetime(2024, 11, 3, 1, 59, 59)
    pairs = spark.createDataFrame([(dt.datetime(2024, 3, 9, 23, 59, 59), dt.datetime(2024, 3, 10, 0, 0)),
                                   (dt.datetime(2024, 3, 9, 10, 0), dt.datetime(2024, 3, 9, 10, 40, 59))],
                                  "a timestamp_ntz, b timestamp_ntz")
    assert [r.m for r in pairs.select(minutes_between("a", "b").alias("m")).collect()] == [1, 40]
    assert pairs.select(dow_name("a").alias("d")).first().d == "Sat"
    ct = spark.createDataFrame([("Fri Mar  1 03:07:44 2024",), ("Sun Mar 10 23:00:00 2024",), ("Fri Mar 01 03:07:44 2024",)], "s string")
    assert [r.t for r in ct.select(parse_ctime("s").alias("t")).collect()] == [
        dt.datetime(2024, 3, 1, 3, 7, 44), dt.datetime(2024, 3, 10, 23, 0), None]


def test_dense_ids_follow_the_key(spark):
    keys = [5, 3, 9, 1, 3, 7, 2] + [4] * 300  # one key holds most rows
    df = spark.createDataFrame([(k,) for k in keys], "k int").repartition(3)
    numbered = dense_ids(df, ["k"])
    rows = sorted((r._id, r.k) for r in numbered.collect())
    assert [i for i, _ in rows] == list(range(1, len(keys) + 1))
    assert [k for _, k in rows] == sorted(keys)


def test_flatten_split_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("a,,b,",), ("",)], "s string")
    assert [(r["index"], r.value) for r in flatten_split(df, "s", ",").collect()] == [
        (0, "a"), (1, ""), (2, "b"), (3, ""), (0, "")]


def test_merge_twice_equals_merge_once_for_non_null_keys(spark):
    keys = ["gamer_name", "game_event_utc", "game_event_name"]
    t0 = dt.datetime(2024, 3, 1)
    src = spark.createDataFrame([("a", t0, "login"), ("a", t0, "login"), (None, t0, "login"), ("b", t0, None)],
                                "gamer_name string, game_event_utc timestamp_ntz, game_event_name string")
    first = merge_insert_only(src.limit(0), src, keys)
    target = first
    second = merge_insert_only(target, src, keys)
    assert first.count() == 4
    assert sorted(map(repr, second.collect())) == sorted(map(repr, src.where("gamer_name IS NULL OR game_event_name IS NULL").collect()))


def test_read_lines_numbers_lines_across_splits(spark, tmp_path):
    # Files made up for the test: CRLF endings, empty lines, a gzip file and a nested folder.
    import gzip
    stage = tmp_path / "stage"
    (stage / "a").mkdir(parents=True)
    lines_a = [f"row {i}" + ("\r" if i % 3 == 0 else "") for i in range(400)] + ["", "last"]
    (stage / "a" / "one.txt").write_text("\n".join(lines_a) + "\n")
    (stage / "two.csv.gz").write_bytes(gzip.compress(("x\n" * 50).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_lines(spark, str(stage), now=dt.datetime(2024, 5, 1, 12, 0, 0, 500000))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    one = sorted((r.file_row_number, r.value) for r in rows if r.file_path == "a/one.txt")
    assert one == list(enumerate(lines_a, start=1))
    assert sorted(r.file_row_number for r in rows if r.file_name == "two.csv.gz") == list(range(1, 51))
    assert {r.load_time for r in rows} == {dt.datetime(2024, 5, 1, 12, 0, 0)}
    listing = {r.file_name: (r.bytes, r.lines) for r in list_files(spark, str(stage)).collect()}
    assert listing["a/one.txt"] == (len(("\n".join(lines_a) + "\n").encode()), len(lines_a))


def test_last_n_and_next_keep_null_and_date_keys(spark):
    rows = [(None, dt.datetime(2024, 3, 1, h), float(h)) for h in range(5)] + \
           [("x", dt.datetime(2024, 3, 1, h), float(h)) for h in range(3)]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, v double")
    newest = sorted((r.k or "", r.v) for r in last_n(df, ["k"], "ts", 2, chunk_minutes=60).collect())
    assert newest == [("", 3.0), ("", 4.0), ("x", 1.0), ("x", 2.0)]
    dated = df.withColumn("d", F.to_date("ts")).withColumn("d", F.when(F.col("k").isNull(), None).otherwise(F.col("d")))
    nxt = with_next(dated, ["d"], "ts", "n", chunk_minutes=60)
    assert sum(1 for r in nxt.collect() if r.n is None) == 2


def test_relationalize_recurses_into_nested_arrays(spark):
    from eltkit.operators.nested import relationalize

    rows = [
        ("p1", [("home", ["a", "b"]), ("work", None)], [[1, 2], [], [3]]),
        ("p2", None, [[4]]),
        ("p3", [("x", [])], None),
    ]
    df = spark.createDataFrame(rows, "id string, links array<struct<note:string,urls:array<string>>>, tags array<array<int>>")
    t = relationalize(df, "root", ["id"])
    assert set(t) == {"root", "root_links", "root_links_urls", "root_tags", "root_tags_val"}
    root = {r["id"]: r for r in t["root"].collect()}
    links = t["root_links"].collect()
    urls = t["root_links_urls"].collect()
    # Rebuild every person's links with their urls from the tables alone.
    by_link = {}
    for u in urls:
        by_link.setdefault(u["id"], []).append((u["index"], u["links.val.urls.val"]))
    rebuilt = {}
    for link in links:
        owner = next(k for k, r in root.items() if r["links"] == link["id"])
        items = [v for _, v in sorted(by_link.get(link["links.val.urls"], []))]
        rebuilt.setdefault(owner, []).append((link["index"], link["links.val.note"], items))
    assert {k: [(n, u) for _, n, u in sorted(v)] for k, v in rebuilt.items()} == {
        "p1": [("home", ["a", "b"]), ("work", [])], "p3": [("x", [])]}
    tag_rows = t["root_tags"].collect()
    vals = t["root_tags_val"].collect()
    p1 = root["p1"]["tags"]
    inner = {r["tags.val"]: r for r in tag_rows if r["id"] == p1}
    assert len(inner) == 3
    assert sorted(v["tags.val.val"] for v in vals if v["id"] in inner) == [1, 2, 3]


def test_relationalize_arrays_inside_struct_columns(spark):
    from eltkit.operators.nested import relationalize

    df = spark.createDataFrame([("a", ("x", [1, 2])), ("b", ("y", None))], "k string, s struct<n:string,vals:array<int>>")
    t = relationalize(df, "r", ["k"])
    assert set(t) == {"r", "r_s.vals"}
    assert t["r"].columns == ["k", "s.n", "s.vals"]
    root = {r["k"]: r["s.vals"] for r in t["r"].collect()}
    vals = sorted((r["id"], r["index"], r["s.vals.val"]) for r in t["r_s.vals"].collect())
    assert vals == [(root["a"], 0, 1), (root["a"], 1, 2)]


def test_read_lines_decodes_unusual_file_names(spark, tmp_path):
    folder = tmp_path / "x y"
    folder.mkdir()
    (folder / "a b+c%d.txt").write_text("q\n")
    rows = read_lines(spark, str(tmp_path)).collect()
    assert [(r.file_path, r.file_name) for r in rows] == [("x y/a b+c%d.txt", "a b+c%d.txt")]
    assert [r.file_name for r in list_files(spark, str(tmp_path)).collect()] == ["x y/a b+c%d.txt"]
