"""How many gamers are online in each hour, and the most at one moment, for sizing game servers.

A session runs from a login to the gamer's next event, if that is a logout. Sessions are counted by a sweep over
their starts and ends: each minute is swept by itself, minutes are added up within their hour, and every hour begins
with the sessions that earlier ones left open. So no task sees more than one minute's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.functions import json as J
from eltkit.functions.times import cut_to_minutes, parse_iso_ntz
from eltkit.operators.ordered import running_totals, with_next
from eltkit.session import cut_lineage, job_dir, read_table
from eltkit.sinks.tables import overwrite

LOGIN, LOGOUT = "login", "logout"


def cut_to_hour(time: str | Column) -> Column:
    return cut_to_minutes(time, 60)


def sessions(raw: DataFrame, chunk_minutes: int = 60) -> DataFrame:
    """Every closed session of the game logs: ``gamer``, ``start`` and ``end``, which is no longer part of it.

    Both feeds count, a landed row once. At one instant a logout comes before a login, and equal events count once.
    Rows without a time or gamer, or with another event, are left out.
    """
    events = J.with_parsed(raw.dropDuplicates(["log_file_name", "log_file_row_id"]), "raw_log").select(
        J.get_string("_v", "$.user_login").alias("gamer"), J.get_string("_v", "$.user_event").alias("event"),
        parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).alias("start"))
    instants = events.where(F.col("event").isin(LOGIN, LOGOUT) & F.col("gamer").isNotNull() & F.col("start").isNotNull()).groupBy(
        "gamer", "start").agg(F.max(F.col("event") == LOGIN).alias("login"), F.max(F.col("event") == LOGOUT).alias("logout"))
    following = instants.withColumn("next", F.struct(F.col("start").alias("at"), "logout"))
    following = with_next(following, ["gamer"], "start", "next", chunk_minutes, take="next")
    return following.where("login and next.logout").select("gamer", "start", F.col("next.at").alias("end"))


def online_peaks(closed: DataFrame, chunk_minutes: int = 1440) -> DataFrame:
    """For each hour in which one of the ``closed`` sessions is open: ``gamers``, how many gamers have one open in it,
    and ``peak``, the most sessions open at one moment."""
    hour = F.expr("interval 1 hour")
    # Sessions begun and ended at each instant, then the sum within each minute and each hour and its highest point.
    steps = closed.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                           F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
    swept = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("minute", cut_to_minutes("at", 1))
    swept = swept.withColumn("high", F.sum("step").over(Window.partitionBy("minute").orderBy("at")))
    minutes = swept.groupBy("minute").agg(F.sum("step").alias("step"), F.max("high").alias("high"), F.min("at").alias("first"))
    minutes = minutes.withColumn("hour", cut_to_hour("minute"))
    earlier = F.sum("step").over(Window.partitionBy("hour").orderBy("minute")) - F.col("step")
    hours = minutes.withColumn("high", F.col("high") + earlier).groupBy("hour").agg(
        F.sum("step").alias("step"), F.max("high").alias("high"), F.min("first").alias("first"))
    # What was open before counts as well, unless it changes at the very start of the hour.
    hours = hours.select("hour", "step", F.when(F.col("first") > F.col("hour"), F.greatest("high", F.lit(0))).otherwise(F.col("high")).alias("high"))

    # A gamer is in every hour from a session's first to its last; one hour shared with the next session counts once.
    spans = with_next(closed, ["gamer"], "start", "next", chunk_minutes).select(
        cut_to_hour("start").alias("first"), cut_to_hour(F.col("end") - F.expr("interval 1 microsecond")).alias("last"), cut_to_hour("next").alias("next"))
    shared = F.when(F.col("next") == F.col("last"), 1).otherwise(0)
    present = spans.select(F.inline(F.array(
        F.struct(F.col("first").alias("hour"), F.lit(1).alias("come")), F.struct(F.col("last").alias("hour"), (-shared).alias("come")),
        F.struct((F.col("last") + hour).alias("hour"), (shared - 1).alias("come"))))).groupBy("hour").agg(F.sum("come").alias("come"))
    # One row an hour, which the steps below read several times.
    both = cut_lineage(hours.join(present, "hour", "full").na.fill(0, ["step", "high", "come"]))
    summed = running_totals(both.withColumns({"open": F.col("step"), "gamers": F.col("come")}), "hour", ["open", "gamers"], chunk_minutes * 30)
    summed = with_next(summed, [], "hour", "until", chunk_minutes * 30)
    # Hours in which nothing starts or ends have what the last one left open.
    quiet = summed.where((F.col("open") > 0) & (F.col("until") > F.col("hour") + hour)).select(
        F.explode(F.sequence(F.col("hour") + hour, F.col("until") - hour, hour)).alias("hour"), "gamers", F.col("open").alias("peak"))
    busy = summed.select("hour", "gamers", (F.col("open") - F.col("step") + F.col("high")).alias("peak"))
    return busy.unionByName(quiet).where("peak > 0")


def online_peaks_query(spark: SparkSession, root: str) -> DataFrame:
    path = job_dir(spark, "gamer_sessions")
    overwrite(sessions(read_table(spark, root, "game_logs")), path)
    return online_peaks(spark.read.parquet(path))
