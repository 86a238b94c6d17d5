"""Store history, sensors, athletes, legislators and feed health against DuckDB statements."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eltkit.plans import feeds, sensors, stores


def test_as_of_modes_around_a_change(spark):
    rows = [
        (1, "a", dt.datetime(2024, 3, 1), False),
        (1, "b", dt.datetime(2024, 3, 5), False),
        (1, None, dt.datetime(2024, 3, 9), True),
        (1, "c", dt.datetime(2024, 3, 12), False),
        (2, "x", dt.datetime(2024, 3, 5), False),
        (2, "x", dt.datetime(2024, 3, 5), False),
    ]
    h = spark.createDataFrame(rows, "k bigint, v string, changed_at timestamp_ntz, is_deleted boolean")
    from eltkit.operators.history import as_of

    def state(at, mode):
        return sorted((r.k, r.v) for r in as_of(h, ["k"], at, mode).collect())

    assert state(dt.datetime(2024, 3, 5), "at") == [(1, "b"), (2, "x")]
    assert state(dt.datetime(2024, 3, 5), "before") == [(1, "a")]
    assert state(dt.datetime(2024, 3, 10), "at") == [(2, "x")]
    assert state(dt.datetime(2024, 3, 12), "at") == [(1, "c"), (2, "x")]
    assert state(dt.datetime(2024, 2, 1), "at") == []
    back = as_of(h, ["k"], seconds_back=86400 * 2, now=dt.datetime(2024, 3, 7))
    assert sorted((r.k, r.v) for r in back.collect()) == [(1, "b"), (2, "x")]


def test_clone_is_independent_of_later_history(spark, sf001, tmp_path):
    history = spark.read.parquet(f"{sf001}/store_history.parquet")
    copy_path = str(tmp_path / "history")
    history.write.parquet(copy_path)
    cloned = stores.clone(spark.read.parquet(copy_path), str(tmp_path / "clone"))
    before = sorted(map(tuple, cloned.collect()))
    extra = spark.read.parquet(copy_path).limit(3).withColumn("changed_at", F.col("changed_at") + F.expr("INTERVAL 400 DAYS"))
    extra.withColumn("s_manager", F.lit("someone new")).write.mode("append").parquet(copy_path)
    after = sorted(map(tuple, spark.read.parquet(str(tmp_path / "clone")).collect()))
    assert before == after


def test_rolling_windows_of_59_60_61_readings(spark):
    base = dt.datetime(2024, 3, 1)
    rows = []
    for sensor, count in ((1, 59), (2, 60), (3, 61)):
        rows += [(sensor, base + dt.timedelta(minutes=37 * i), float(i), base) for i in range(count)]
    rows.append((3, base + dt.timedelta(minutes=37 * 5), 5.0, base))  # a repeated delivery
    df = spark.createDataFrame(rows, "sensor_id bigint, ts timestamp_ntz, value double, received_at timestamp_ntz")
    last = {r.sensor_id: r for r in sensors.last_n_stats(df).collect()}
    assert (last[1].n, last[1].min_value, last[1].max_value) == (59, 0.0, 58.0)
    assert (last[2].n, last[2].min_value) == (60, 0.0)
    assert (last[3].n, last[3].min_value, last[3].max_value) == (60, 1.0, 60.0)
    roll = {(r.sensor_id, r.value): r for r in sensors.rolling(df).collect()}
    assert len(roll) == 59 + 60 + 61
    assert roll[(3, 60.0)].n == 60 and roll[(3, 60.0)].min_value == 1.0
    assert roll[(3, 59.0)].n == 60 and roll[(3, 59.0)].min_value == 0.0
    assert roll[(1, 10.0)].n == 11


def test_time_parameters_do_not_depend_on_session_zone(spark, sf001):
    from eltkit.plans import game_logs

    fns = [stores.store_as_of_query, feeds.ingest_stall_check_query, game_logs.pending_changes_query,
           sensors.last_60_query]
    base = [sorted(map(repr, fn(spark, sf001).collect())) for fn in fns]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = [sorted(map(repr, fn(spark, sf001).collect())) for fn in fns]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted
