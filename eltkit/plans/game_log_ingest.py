"""Game-log ingestion from staged JSON-lines files: a raw table loaded once per file with lineage,
a chained load-then-merge schedule, and an event-driven ingest whose change stream enriches only new
raw rows and merges them into the enriched table.

The enriched target is partitioned by event date, and each merge reads only the target partitions
of the dates it is inserting, so a merge costs in proportion to its batch, not to the table.

Every merge writes a folder of its own. Change consumers number theirs and, as these add up, write runs of them
again as one folder with all their rows. Readers take the widest finished folders, so compaction never changes what
they see, and the number of folders stays small however many merges there have been.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import math
import os
import re
import sys
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.functions import json as J
from eltkit.functions.times import load_time, parse_iso_ntz
from eltkit.plans.game_logs import ENRICHED_COLUMNS, MERGE_KEYS, enrich, typed_view
from eltkit.session import build_session, remove_folder
from eltkit.sinks.files import salted_by
from eltkit.sinks.tables import exists
from eltkit.sources.files import matching, number_lines
from eltkit.streaming.loads import BATCH_COL, MAX_FILE_AGE, line_stream, read_batches, run_available, write_batch

RAW_SCHEMA = T.StructType([
    T.StructField("log_file_name", T.StringType()),
    T.StructField("log_file_row_id", T.LongType()),
    T.StructField("load_ltz", T.TimestampType()),
    T.StructField("raw_log", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField(BATCH_COL, T.LongType()),
])
LINEAGE_COLUMNS = ["log_file_name", "log_file_row_id", "load_ltz", "datetime_iso8601", "user_event", "user_login",
                   "ip_address"]
DATE_COL = "event_date"
ARRIVAL_COL = "_arrival"
# Partition of the target that one merge wrote, so that a repeated merge can replace it.
MERGE_COL = "merge"
# Merge folders of similar size from which one is made.
MOST_MERGES = 20


def raw_rows(lines: DataFrame, now=None) -> DataFrame:
    """Lines of one micro-batch of staged files to raw rows with file lineage: file name, 1-based
    line number, the load time (whole seconds, one per load) and the file's modification time."""
    scanned = lines.withColumn("_mid", F.monotonically_increasing_id())
    numbered = number_lines(scanned, "file_path", "_split", "_mid", "log_file_row_id")
    return numbered.select(
        F.col("file_path").alias("log_file_name"),
        "log_file_row_id",
        load_time(now).alias("load_ltz"),
        F.col("line").alias("raw_log"),
        "file_modified",
    )


def with_lineage_fields(raw: DataFrame) -> DataFrame:
    """Raw rows with their JSON fields read as in the typed view (ip_address null for the old feed)."""
    v = J.with_parsed(raw, "raw_log")
    return v.select(
        "log_file_name", "log_file_row_id", "load_ltz",
        parse_iso_ntz(J.get_string("_v", "$.datetime_iso8601")).alias("datetime_iso8601"),
        J.get_string("_v", "$.user_event").alias("user_event"),
        J.get_string("_v", "$.user_login").alias("user_login"),
        J.get_string("_v", "$.ip_address").alias("ip_address"),
    )


def load_raw(spark: SparkSession, stage: str, raw: str, checkpoint: str, now=None) -> None:
    """``COPY INTO`` the raw table: every staged file not loaded before, with lineage columns and
    one load time for all (``now``, or else the start of the load)."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    run_available(line_stream(spark, stage), checkpoint,
                  lambda lines, batch_id: write_batch(raw_rows(lines, now), raw, batch_id))


def raw_table(spark: SparkSession, raw: str) -> DataFrame:
    return read_batches(spark, raw, RAW_SCHEMA)


# ---------------------------------------------------------------- merging into the enriched target

def _target_schema() -> T.StructType:
    string, ntz = T.StringType(), T.TimestampNTZType()
    types = {"game_event_utc": ntz, "gamer_ltz_name": ntz}
    fields = [T.StructField(c, types.get(c, string)) for c in ENRICHED_COLUMNS]
    return T.StructType(fields + [T.StructField(ARRIVAL_COL, T.StructType([
        T.StructField("batch", T.LongType()), T.StructField("modified", T.TimestampType()), T.StructField("file", string)])),
        T.StructField(DATE_COL, T.DateType()), T.StructField(MERGE_COL, string)])


def _span(merge: str) -> tuple[int, int] | None:
    """First and last change batch that a merge folder holds; None for scheduled merges."""
    found = re.fullmatch(r"changes-(\d+)(?:-(\d+))?", merge)
    return found and (int(found[1]), int(found[2] or found[1]))


def live_merges(spark: SparkSession, target: str) -> list[str]:
    """The merge folders that make up the target: finished ones that no other holds, the oldest change batches first."""
    finished = [x.rsplit("/", 2)[1].removeprefix(f"{MERGE_COL}=") for x in matching(spark, f"{target}/{MERGE_COL}=*/_SUCCESS")]
    live, end = [x for x in finished if not _span(x)], -1
    for merge in sorted(filter(_span, finished), key=lambda x: (_span(x)[0], -_span(x)[1])):
        if _span(merge)[1] > end:
            live.append(merge)
            end = _span(merge)[1]
    return live


def _read_merges(spark: SparkSession, target: str, merges: list[str]) -> DataFrame:
    if not merges:
        return spark.createDataFrame([], _target_schema())
    return spark.read.schema(_target_schema()).option("basePath", target).parquet(*[f"{target}/{MERGE_COL}={x}" for x in merges])


def target_table(spark: SparkSession, target: str) -> DataFrame:
    """The enriched target's rows (its 11 columns)."""
    return _read_merges(spark, target, live_merges(spark, target)).select(*ENRICHED_COLUMNS)


def compact(spark: SparkSession, target: str, before: int, most: int = MOST_MERGES) -> list[str]:
    """Write ``most`` or more folders of similar width again as one, of change batches below ``before``; later ones may
    yet be replaced. Returns the folders that readers no longer take. Rows are rewritten once for each time that the
    number of merges grows by the factor ``most``."""
    width = lambda x: math.floor(math.log(_span(x)[1] - _span(x)[0] + 1, most) + 1e-9)
    merges = [x for x in live_merges(spark, target) if _span(x) and _span(x)[1] < before]
    for tier in sorted({width(x) for x in merges}):
        held = [x for x in merges if width(x) == tier]
        if len(held) >= most:
            append_target(_read_merges(spark, target, held), target, f"changes-{_span(held[0])[0]}-{_span(held[-1])[1]}")
            return held
    return []


def _target_for_dates(spark: SparkSession, target: str, rows: DataFrame, merge: str) -> DataFrame:
    """Target rows of only the event dates present in ``rows`` (partition pruning), without those that
    an unfinished attempt of the same merge left."""
    dates = [r[0] for r in rows.select(DATE_COL).distinct().collect()]
    return _read_merges(spark, target, [x for x in live_merges(spark, target) if x != merge]).where(F.col(DATE_COL).isin(dates))


def typed_with_arrival(raw_rows_: DataFrame) -> DataFrame:
    """The typed view of raw rows carrying each row's arrival (load batch, then file
    modification time and name)."""
    arrival = F.struct(F.col(BATCH_COL).alias("batch"), F.col("file_modified").alias("modified"), F.col("log_file_name").alias("file"))
    keyed = raw_rows_.select("log_file_name", "log_file_row_id", "raw_log", arrival.alias(ARRIVAL_COL))
    return typed_view(keyed, carry=(ARRIVAL_COL,))


def rows_to_insert(spark: SparkSession, candidates: DataFrame, target: str, merge: str, earlier_only: bool) -> DataFrame:
    """Candidate rows to insert into the target at ``target``.

    A key with a null part never matches. Without ``earlier_only`` a candidate is dropped when the
    target, as it was before this merge, holds its key, and candidates are not compared with each
    other. With ``earlier_only`` a key counts only when held by a row of an earlier-arriving file
    (in the target or among the candidates); rows of the same file are never compared.
    """
    keyed = candidates.withColumn(DATE_COL, F.to_date("game_event_utc"))
    existing = _target_for_dates(spark, target, keyed, merge)
    if not earlier_only:
        cond = [keyed[k] == existing[k] for k in MERGE_KEYS]
        return keyed.join(existing.select(*MERGE_KEYS), cond, "left_anti")
    non_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in MERGE_KEYS])
    pool = existing.select(*MERGE_KEYS, ARRIVAL_COL).unionByName(
        keyed.where(non_null).select(*MERGE_KEYS, ARRIVAL_COL)
    )
    first = pool.groupBy(*MERGE_KEYS).agg(F.min(ARRIVAL_COL).alias("_first"))
    joined = keyed.join(first, MERGE_KEYS, "left")
    return joined.where(F.col("_first").isNull() | (F.col(ARRIVAL_COL) == F.col("_first"))).drop("_first")


def append_target(rows: DataFrame, target: str, merge: str) -> None:
    """Insert the rows of one merge into the enriched target, in place of what an earlier attempt of the
    same merge inserted. The target is partitioned by merge and event date; rows are clustered by date
    first so each date gets a few files per merge, not one per task."""
    out = salted_by(rows.select(*ENRICHED_COLUMNS, ARRIVAL_COL, DATE_COL), [DATE_COL])
    out.write.mode("overwrite").partitionBy(DATE_COL).parquet(f"{target}/{MERGE_COL}={merge}")


def merge_task(spark: SparkSession, raw: str, ranges: DataFrame, target: str) -> None:
    """Scheduled merge: enrich every raw row and insert those whose key the target lacks."""
    candidates = enrich(typed_with_arrival(raw_table(spark, raw)), ranges, carry=(ARRIVAL_COL,))
    merge = f"task-{uuid.uuid4().hex}"
    append_target(rows_to_insert(spark, candidates, target, merge, earlier_only=False), target, merge)


def consume_changes(spark: SparkSession, raw: str, ranges: DataFrame, target: str, checkpoint: str, account: str | None = None) -> None:
    """Change consumer: raw rows not consumed before (a stream over the raw table with its own
    checkpoint) are enriched and inserted unless an earlier-arriving file holds their key. Reading
    the raw table elsewhere consumes nothing; a run with no new raw rows does no work.

    With ``account``, a table of that path gets the rows landed, enriched and inserted of every file.
    """
    stream = spark.readStream.schema(RAW_SCHEMA).option("basePath", raw).option("maxFileAge", MAX_FILE_AGE).parquet(raw)
    made, replaced = set(), []

    def process(batch: DataFrame, batch_id: int) -> None:
        nonlocal replaced
        merge = f"changes-{batch_id}"
        candidates = enrich(typed_with_arrival(batch), ranges, carry=(ARRIVAL_COL,)).cache()
        try:
            append_target(rows_to_insert(spark, candidates, target, merge, earlier_only=True), target, merge)
            if account:
                write_batch(_file_account(batch, candidates, _read_merges(spark, target, [merge])), account, batch_id)
        finally:
            candidates.unpersist()
        made.add(merge)
        # Readers may still hold what this compaction replaces, so that goes with the next one.
        if found := compact(spark, target, batch_id):
            for old in made.intersection(replaced):
                remove_folder(spark, f"{target}/{MERGE_COL}={old}")
            replaced = found

    run_available(stream, checkpoint, process)


# ---------------------------------------------------------------- running service

ACCOUNT_COUNTS = ["landed", "enriched", "inserted"]


def _file_account(raw: DataFrame, enriched: DataFrame, inserted: DataFrame) -> DataFrame:
    """Rows of each file at every step."""
    count = lambda rows, file, step: rows.groupBy(file.alias("log_file_name")).agg(F.count(F.lit(1)).alias("n")).select(
        "log_file_name", *[(F.col("n") if x == step else F.lit(0).cast("long")).alias(x) for x in ACCOUNT_COUNTS])
    file = F.col(f"{ARRIVAL_COL}.file")
    return count(raw, F.col("log_file_name"), "landed").unionByName(count(enriched, file, "enriched")).unionByName(
        count(inserted, file, "inserted")).groupBy("log_file_name").agg(*[F.sum(x).alias(x) for x in ACCOUNT_COUNTS])


def account_table(spark: SparkSession, account: str) -> DataFrame:
    """What became of every file: rows ``landed``, ``enriched``, already ``present`` from an earlier file, and ``inserted``."""
    schema = "log_file_name string, landed long, enriched long, inserted long, load_batch long"
    totals = read_batches(spark, account, T.StructType.fromDDL(schema)).groupBy("log_file_name").agg(*[F.sum(x).alias(x) for x in ACCOUNT_COUNTS])
    return totals.select("log_file_name", "landed", "enriched", (F.col("enriched") - F.col("inserted")).alias("present"), "inserted")


def serve(spark: SparkSession, stage: str, ranges: DataFrame, folder: str, stop: Callable[[], bool], interval: float = 10.0) -> None:
    """Load, enrich and merge arriving files every ``interval`` seconds until ``stop()`` is true.

    ``folder`` holds the tables ``raw``, ``target`` and ``account`` and the checkpoints. Started again on it, the
    service goes on where it stopped, also in the middle of a batch.
    """
    while not stop():
        started = time.monotonic()
        load_raw(spark, stage, f"{folder}/raw", f"{folder}/checkpoints/load")
        if exists(spark, f"{folder}/raw"):
            consume_changes(spark, f"{folder}/raw", ranges, f"{folder}/target", f"{folder}/checkpoints/changes", f"{folder}/account")
        while time.monotonic() < started + interval and not stop():
            time.sleep(min(1.0, interval))


def main(argv: list[str] | None = None) -> int:
    """Keep game logs ingested: ``--stage`` is the folder in which files arrive, ``--ranges`` the Parquet table of address
    ranges and ``--folder`` where the tables are kept. Runs until interrupted or until the file ``--stop-file`` exists."""
    p = argparse.ArgumentParser(prog="eltkit-game-logs", description=main.__doc__)
    for name in ("stage", "ranges", "folder"):
        p.add_argument(f"--{name}", required=True)
    p.add_argument("--stop-file")
    p.add_argument("--interval", type=float, default=10.0)
    args = p.parse_args(argv)
    spark = build_session(os.environ.get("ELTKIT_MASTER", "local[*]"), "eltkit-game-logs")
    try:
        serve(spark, args.stage, spark.read.parquet(args.ranges), args.folder,
              lambda: bool(args.stop_file) and exists(spark, args.stop_file), args.interval)
    except KeyboardInterrupt:
        pass
    return 0


if __name__ == "__main__":
    sys.exit(main())
