"""Sensor reading statistics over each sensor's most recent 60 readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.operators.ordered import last_n, rolling_stats
from eltkit.session import read_table

WINDOW = 60


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per (sensor_id, ts); repeated deliveries of a reading count once."""
    return readings.select("sensor_id", "ts", "value").dropDuplicates(["sensor_id", "ts"])


def last_n_stats(readings: DataFrame, n: int = WINDOW) -> DataFrame:
    """Per sensor: count, min, max and mean of its ``n`` newest readings, and the newest time."""
    recent = last_n(distinct_readings(readings), ["sensor_id"], "ts", n)
    return recent.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.max("ts").alias("newest_ts"),
    )


def rolling(readings: DataFrame, n: int = WINDOW) -> DataFrame:
    """For every reading: statistics over it and the ``n - 1`` readings of its sensor before it."""
    out = rolling_stats(distinct_readings(readings), ["sensor_id"], "ts", "value", n)
    return out.select("sensor_id", "ts", "value", "n", "min_value", "max_value", "mean_value")


def last_60_query(spark: SparkSession, root: str) -> DataFrame:
    return last_n_stats(read_table(spark, root, "sensor_readings"))


def rolling_60_query(spark: SparkSession, root: str) -> DataFrame:
    return rolling(read_table(spark, root, "sensor_readings"))
