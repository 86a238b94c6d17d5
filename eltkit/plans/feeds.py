"""Feed health: stalled feeds, how late events arrive, and a first look at landed documents."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.functions import json as J
from eltkit.functions.times import epoch_micros, instant_literal, parse_iso_ntz, parse_zulu_ntz
from eltkit.session import read_table
from eltkit.sources.files import values_table
from eltkit.streaming.toll import parse_messages

STALL_MINUTES = 10


def stall_check(feeds: dict[str, tuple[DataFrame, str]], now, stall_minutes: int = STALL_MINUTES) -> DataFrame:
    """One row per feed: newest load time, whole minutes since it (toward zero) and whether it is
    more than ``stall_minutes`` old at ``now``."""
    now_col = instant_literal(now)
    rows = [
        df.agg(F.max(col).alias("last_load")).select(F.lit(name).alias("feed"), "last_load")
        for name, (df, col) in feeds.items()
    ]
    stacked = reduce(DataFrame.unionByName, rows)
    gap_us = F.unix_micros(now_col) - F.unix_micros(F.col("last_load"))
    return stacked.select(
        "feed",
        "last_load",
        F.when(gap_us >= 0, F.floor(gap_us / 60_000_000))
        .otherwise(F.ceil(gap_us / 60_000_000))
        .cast("bigint")
        .alias("minutes_since"),
        (gap_us > stall_minutes * 60_000_000).alias("stalled"),
    )


# Clock used by the stall-check query: 2024-05-01 00:00 UTC, after the last landed file.
CHECK_TIME = _dt.datetime(2024, 5, 1, tzinfo=_dt.timezone.utc)


def ingest_stall_check_query(spark: SparkSession, root: str) -> DataFrame:
    return stall_check(
        {
            "game_logs": (read_table(spark, root, "game_logs"), "load_ltz"),
            "card_feed": (read_table(spark, root, "card_feed"), "landed_at"),
        },
        CHECK_TIME,
    )


def preview(feeds: dict[str, tuple[DataFrame, str, str]], n: int = 10) -> DataFrame:
    """Any ``n`` documents of each feed as they landed, or all of a smaller one, for a first look. ``feeds`` gives each
    feed's table and the columns that hold the file's name and the document."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("feed"), F.col(file).alias("file_name"), F.col(doc).alias("document")).limit(n)
        for name, (df, file, doc) in feeds.items()])


# Shares of the events, in thousandths, whose longest delay is reported.
DELAY_SHARES = {"p50": 500, "p99": 990, "p999": 999}


def arrival_delays(feeds: dict[str, DataFrame]) -> DataFrame:
    """How long events take to arrive in each feed, in whole seconds: what 50%, 99% and 99.9% of them don't exceed, and
    the longest. ``feeds`` gives each feed's rows as ``event`` (null if unreadable) and ``arrived``.

    Rows are counted for each delay first, so only one row for each second of delay is put in order. A feed without
    events has nulls.
    """
    late = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("feed"), F.floor((epoch_micros("arrived", df) - epoch_micros("event", df)) / F.lit(1_000_000)).alias("delay"))
        for name, df in feeds.items()])
    counts = late.groupBy("feed", "delay").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("delay").isNotNull()
    feed = Window.partitionBy("feed")
    ordered = counts.withColumns({
        "timed": F.sum(F.when(known, F.col("n"))).over(feed),
        "upto": F.sum("n").over(feed.orderBy(F.col("delay").asc_nulls_last()))})
    measured = ordered.groupBy("feed").agg(
        F.sum(F.when(known, F.col("n"))).alias("timed"), F.sum(F.when(~known, F.col("n"))).alias("untimed"),
        *[F.min(F.when(known & (F.col("upto") * 1000 >= F.col("timed") * share), F.col("delay"))).alias(name) for name, share in DELAY_SHARES.items()],
        F.max("delay").alias("longest"))
    names = values_table(late.sparkSession, [(name,) for name in feeds], "feed string")
    return names.join(measured, "feed", "left").na.fill(0, ["timed", "untimed"])


JSON_FEEDS = {"card_feed": ("file_name", "doc"), "game_logs": ("log_file_name", "raw_log"), "device_docs": ("file_name", "src")}


def landing_preview_query(spark: SparkSession, root: str) -> DataFrame:
    return preview({name: (read_table(spark, root, name), *columns) for name, columns in JSON_FEEDS.items()})


def arrival_delay_query(spark: SparkSession, root: str) -> DataFrame:
    """Delays of all feeds that carry event times. A landed row counts once, a redelivered message each time."""
    cards = J.with_parsed(read_table(spark, root, "card_feed").dropDuplicates(["file_name", "file_row"]), "doc")
    logs = J.with_parsed(read_table(spark, root, "game_logs").dropDuplicates(["log_file_name", "log_file_row_id"]), "raw_log")
    readings = read_table(spark, root, "sensor_readings").dropDuplicates(["sensor_id", "ts"])
    messages = parse_messages(read_table(spark, root, "toll_messages"), ("msg_ts",))
    return arrival_delays({
        "card_feed": cards.select(parse_zulu_ntz(J.get_string("_v", "$.transaction.timestamp")).alias("event"), F.col("landed_at").alias("arrived")),
        "game_logs": logs.select(parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).alias("event"), F.col("load_ltz").alias("arrived")),
        "sensor_readings": readings.select(F.col("ts").alias("event"), F.col("received_at").alias("arrived")),
        "toll_messages": messages.select(F.when(F.col("ok"), F.col("timestamp")).alias("event"), F.col("msg_ts").alias("arrived")),
    })
