"""Game-log jobs: typed views over landed JSON logs, IP geolocation, local time of day, session
lengths, reports, data-quality checks and insert-only merges into the enriched table.

Raw rows carry ``log_file_name``, ``log_file_row_id``, ``load_ltz`` and ``raw_log`` (one JSON
object). The new feed sends ``ip_address``; the old feed sends a browser ``agent`` instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions import json as J
from eltkit.functions.ip import ip_to_int
from eltkit.functions.times import dow_name, instant_literal, minutes_between, parse_iso_ntz, to_local_time
from eltkit.operators.history import delete_where
from eltkit.operators.joins import anti_join, ip_range_join, lookup_join
from eltkit.operators.ordered import with_next
from eltkit.operators.quality import Check, check_expectations, reconcile_counts
from eltkit.session import job_dir, read_table
from eltkit.sinks.tables import append, overwrite, read_or_empty
from eltkit.sources.files import values_table

# Local hour ranges (inclusive) and their time-of-day names.
TIME_OF_DAY = [
    (0, 2, "Late at night"),
    (3, 5, "Toward morning"),
    (6, 8, "Early morning"),
    (9, 10, "Mid-morning"),
    (11, 12, "Late morning"),
    (13, 14, "Early afternoon"),
    (15, 16, "Mid-afternoon"),
    (17, 18, "Late afternoon"),
    (19, 20, "Early evening"),
    (21, 23, "Late evening"),
]

# Session-gap buckets: (upper bound in minutes, exclusive; label). The last bucket has no bound.
SESSION_BUCKETS = [(10, "< 10 mins"), (20, "10 to 19 mins"), (30, "20 to 29 mins"), (40, "30 to 39 mins")]
LONG_SESSION = "> 40 mins"

ENRICHED_COLUMNS = [
    "ip_address", "gamer_name", "game_event_name", "game_event_utc", "city", "region", "country",
    "timezone", "gamer_ltz_name", "dow_name", "tod_name",
]
MERGE_KEYS = ["gamer_name", "game_event_utc", "game_event_name"]


def time_of_day_table(spark: SparkSession) -> DataFrame:
    """The 24-row lookup of local hour to time-of-day name, as a literal table."""
    rows = [(h, name) for lo, hi, name in TIME_OF_DAY for h in range(lo, hi + 1)]
    return values_table(spark, rows, "hour int, tod_name string")


# ---------------------------------------------------------------- typed views

def _parsed(raw: DataFrame) -> DataFrame:
    return J.with_parsed(raw, "raw_log")


def typed_view(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """New-feed rows (``ip_address`` is a JSON string) with their JSON fields as typed columns;
    columns named in ``carry`` pass through."""
    p = _parsed(raw)
    return p.where(J.json_type("_v", "$.ip_address") == "STRING").select(
        "log_file_name",
        "log_file_row_id",
        J.get_string("_v", "$.ip_address").alias("ip_address"),
        J.get_string("_v", "$.user_event").alias("user_event"),
        J.get_string("_v", "$.user_login").alias("user_login"),
        parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).alias("datetime_iso8601"),
        *carry,
    )


def agent_view(raw: DataFrame) -> DataFrame:
    """Old-feed rows: ``agent`` is a JSON string and ``ip_address`` is absent or JSON null."""
    p = _parsed(raw)
    ip_type = J.json_type("_v", "$.ip_address")
    keep = (J.json_type("_v", "$.agent") == "STRING") & (ip_type.isNull() | (ip_type == "VOID"))
    return p.where(keep).select(
        "log_file_name",
        "log_file_row_id",
        J.get_string("_v", "$.agent").alias("agent"),
        J.get_string("_v", "$.user_event").alias("user_event"),
        J.get_string("_v", "$.user_login").alias("user_login"),
        parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).alias("datetime_iso8601"),
    )


def valid_time_count(raw: DataFrame) -> DataFrame:
    """Rows of either feed whose ``datetime_iso8601`` is a valid time."""
    p = _parsed(raw)
    return p.agg(F.count_if(parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).isNotNull()).alias("n"))


def register_typed_view(spark: SparkSession, raw: DataFrame, name: str = "logs") -> DataFrame:
    """Register the typed view over the landing table as a temporary view ``name``."""
    view = typed_view(raw)
    view.createOrReplaceTempView(name)
    return spark.table(name)


# ---------------------------------------------------------------- enrichment

def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that can place an event: a null time zone cannot give a local time."""
    return ranges.select("start_ip_int", "end_ip_int", "city", "region", "country", "timezone").where(
        F.col("timezone").isNotNull()
    )


def enrich(typed: DataFrame, ranges: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Place, zone, local time, weekday and time of day for every typed event.

    Rows with an invalid address, no matching range, a null zone or a null time are dropped;
    overlapping ranges give one row each. Columns named in ``carry`` pass through unchanged.
    """
    spark = typed.sparkSession
    events = typed.where(F.col("datetime_iso8601").isNotNull()).select(
        "ip_address",
        F.col("user_login").alias("gamer_name"),
        F.col("user_event").alias("game_event_name"),
        F.col("datetime_iso8601").alias("game_event_utc"),
        ip_to_int(F.col("ip_address")).alias("_ip"),
        *carry,
    ).where(F.col("_ip").isNotNull())
    placed = ip_range_join(events, "_ip", usable_ranges(ranges))
    local = placed.withColumn("gamer_ltz_name", to_local_time("game_event_utc", "timezone"))
    local = local.withColumn("dow_name", dow_name("gamer_ltz_name")).withColumn("hour", F.hour("gamer_ltz_name"))
    return lookup_join(local, time_of_day_table(spark), "hour").select(*ENRICHED_COLUMNS, *carry)


def ip_range_lookup(typed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every distinct valid address of the typed view with each range that contains it."""
    addrs = typed.select("ip_address").distinct().withColumn("ip_int", ip_to_int(F.col("ip_address")))
    addrs = addrs.where(F.col("ip_int").isNotNull())
    r = ranges.select("start_ip_int", "end_ip_int", "city", "region", "country", "timezone")
    return ip_range_join(addrs, "ip_int", r).select(
        "ip_address", "ip_int", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone"
    )


# ---------------------------------------------------------------- sessions and reports

def session_bucket(minutes: Column) -> Column:
    expr = None
    for bound, label in SESSION_BUCKETS:
        expr = F.when(minutes < bound, label) if expr is None else expr.when(minutes < bound, label)
    return expr.otherwise(LONG_SESSION)


def session_lengths(enriched: DataFrame, chunk_minutes: int = 60) -> DataFrame:
    """Gap from each gamer's event to their next event (in local time), bucketed, with the time of
    day of the earlier event; every event type counts and the last event of a gamer gives no row."""
    paired = with_next(enriched.select("gamer_name", "gamer_ltz_name", "tod_name"),
                       ["gamer_name"], "gamer_ltz_name", "_next_ltz", chunk_minutes)
    paired = paired.where(F.col("_next_ltz").isNotNull())
    return paired.select(
        session_bucket(minutes_between("gamer_ltz_name", "_next_ltz")).alias("session_length"), "tod_name"
    )


def session_tod_counts(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("session_length", "tod_name").agg(F.count(F.lit(1)).alias("sessions"))


def gamer_cities(enriched: DataFrame) -> DataFrame:
    return enriched.select("gamer_name", "city").distinct()


def tod_tally(enriched: DataFrame) -> DataFrame:
    """Events per time of day, largest first."""
    t = enriched.groupBy(F.col("tod_name").alias("time_of_day")).agg(F.count(F.lit(1)).alias("tally"))
    return t.orderBy(F.col("tally").desc(), "time_of_day")


def checks(
    raw: DataFrame,
    ranges: DataFrame,
    e1: int,
    e2: int,
    e3: int,
    gamer: str,
    weekday: str,
    time_of_day: str,
) -> DataFrame:
    """Quality report over the layers: valid times, rows of the old feed, and one gamer's events in
    a weekday and time-of-day slot, each against its expected count."""
    typed = typed_view(raw)
    enriched = enrich(typed, ranges)
    old_feed = _difference(raw, typed)
    slot = enriched.where(
        (F.col("gamer_name") == gamer) & (F.col("dow_name") == weekday) & (F.col("tod_name") == time_of_day)
    ).agg(F.count(F.lit(1)).alias("n"))
    return check_expectations([
        Check("valid_time", valid_time_count(raw), e1, "rows with a valid event time, both feeds"),
        Check("old_feed", old_feed, e2, "raw rows not in the typed view (old feed and rows without an address)"),
        Check("gamer_slot", slot, e3, f"events of {gamer} on {weekday} in the {time_of_day} slot"),
    ])


def _difference(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Row count of ``raw`` minus row count of ``typed`` as one row, from one pass over ``raw``."""
    tagged = raw.select(F.lit(1).alias("_w")).unionByName(typed.select(F.lit(-1).alias("_w")))
    return tagged.agg(F.sum("_w").cast("bigint").alias("n"))


def reconcile(raw: DataFrame, ranges: DataFrame) -> DataFrame:
    """Row counts of the file, raw, view and enhanced layers with the rows lost at each step."""
    typed = typed_view(raw)
    return reconcile_counts([
        ("files", raw.select("log_file_name").distinct(), False),
        ("raw", raw, False),
        ("view", typed, True),
        ("enhanced", enrich(typed, ranges), True),
    ])


def pending_changes(raw: DataFrame, consumed_through) -> DataFrame:
    """Distinct raw rows loaded after ``consumed_through`` (not yet consumed), whether there are any,
    and the latest load time; reading consumes nothing."""
    c = instant_literal(consumed_through)
    pending = raw.where(F.col("load_ltz") > c).select("log_file_name", "log_file_row_id").distinct()
    counts = pending.agg(F.count(F.lit(1)).alias("pending_rows"))
    last = raw.agg(F.max("load_ltz").alias("last_load"))
    tagged = counts.select("pending_rows", F.lit(None).cast("timestamp").alias("last_load")).unionByName(
        last.select(F.lit(None).cast("bigint").alias("pending_rows"), "last_load")
    )
    out = tagged.agg(F.max("pending_rows").alias("pending_rows"), F.max("last_load").alias("last_load"))
    return out.select("pending_rows", (F.col("pending_rows") > 0).alias("has_data"), "last_load")


def delete_matching(raw: DataFrame, pattern: str) -> DataFrame:
    """Raw rows whose whole record does not match the SQL LIKE ``pattern`` (case-sensitive,
    no escape character)."""
    return delete_where(raw, F.col("raw_log").like(pattern.replace("\\", "\\\\")))


# ---------------------------------------------------------------- merges

def merge_insert_only(target: DataFrame, source: DataFrame, keys: list[str] = MERGE_KEYS) -> DataFrame:
    """Rows of ``source`` to insert: those whose key has no equal in ``target``.

    Existing rows never change; source rows are not compared with each other; a null key part
    never matches, so such rows are inserted on every run.
    """
    return anti_join(source, target, keys)


def rescan_merge(spark: SparkSession, raw: DataFrame, ranges: DataFrame, target_path: str, runs: int = 1) -> DataFrame:
    """Full-rescan merge: enrich all raw logs and append the rows whose key is not yet in the target
    table at ``target_path``; repeated ``runs`` model the schedule firing on unchanged input."""
    enriched = enrich(typed_view(raw), ranges)
    for _ in range(runs):
        target = read_or_empty(spark, target_path, enriched.schema)
        append(merge_insert_only(target, enriched), target_path)
    return spark.read.parquet(target_path)


# ---------------------------------------------------------------- queries over the landed tables

def _raw(spark, root):
    return read_table(spark, root, "game_logs")


def _ranges(spark, root):
    return read_table(spark, root, "ip_ranges")


def typed_view_query(spark: SparkSession, root: str) -> DataFrame:
    return register_typed_view(spark, _raw(spark, root), "game_logs_typed")


def agent_view_query(spark: SparkSession, root: str) -> DataFrame:
    return agent_view(_raw(spark, root))


def enrich_query(spark: SparkSession, root: str) -> DataFrame:
    return enrich(typed_view(_raw(spark, root)), _ranges(spark, root))


def ip_range_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return ip_range_lookup(typed_view(_raw(spark, root)), _ranges(spark, root))


def enhanced_layer(spark: SparkSession, root: str) -> DataFrame:
    """Write the enriched events once as the enhanced table of this run and read it back, so the
    reports built on it scan only the columns they need instead of re-parsing the raw logs."""
    path = job_dir(spark, "game_logs_enhanced")
    overwrite(enrich_query(spark, root), path)
    return spark.read.parquet(path)


def session_lengths_query(spark: SparkSession, root: str) -> DataFrame:
    return session_lengths(enhanced_layer(spark, root))


def session_tod_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return session_tod_counts(session_lengths_query(spark, root))


def gamer_cities_query(spark: SparkSession, root: str) -> DataFrame:
    return gamer_cities(enrich_query(spark, root))


def tod_tally_query(spark: SparkSession, root: str) -> DataFrame:
    return tod_tally(enrich_query(spark, root))


def checks_query(spark: SparkSession, root: str) -> DataFrame:
    """Report with the worksheet's expectations: 250 valid times, 250 old-feed rows and two events
    of the most active gamer on Saturday in the early evening."""
    return checks(_raw(spark, root), _ranges(spark, root), 250, 250, 2, "qorvanth_prime", "Sat", "Early evening")


def reconcile_query(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(_raw(spark, root), _ranges(spark, root))


def rescan_merge_query(spark: SparkSession, root: str) -> DataFrame:
    """Run the scheduled rescan merge twice on unchanged input into a new, empty target."""
    return rescan_merge(spark, _raw(spark, root), _ranges(spark, root), job_dir(spark, "game_log_rescan_merge"), runs=2)


def delete_where_query(spark: SparkSession, root: str) -> DataFrame:
    """Delete the rows mentioning gamer qorvanth_prime; the cleaned table is written to a new path."""
    out = job_dir(spark, "game_log_delete_where")
    overwrite(delete_matching(_raw(spark, root), "%qorvanth_prime%"), out)
    return spark.read.parquet(out)


# Consumer position used by the pending-changes query: files loaded through the end of March 2024.
PENDING_CONSUMED_THROUGH = _dt.datetime(2024, 4, 1, tzinfo=_dt.timezone.utc)


def pending_changes_query(spark: SparkSession, root: str) -> DataFrame:
    return pending_changes(_raw(spark, root), PENDING_CONSUMED_THROUGH)
