"""Incident CSV loads: validated load of staged files into a typed table, skipping every file that
holds a bad row, with a per-file load result and a per-row verdict; plus the backslash-escaped
extract dialect.

Jobs take staged lines as (file_name, line_no, line). ``main`` is the command-line entry point that
reads the files of a stage folder.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions.times import parse_day_first, parse_plain_ntz
from eltkit.operators.quality import ColumnRule, first_failed_rule
from eltkit.operators.sizing import broadcast_if_small
from eltkit.session import build_session, job_dir, read_table
from eltkit.sinks.tables import append, overwrite
from eltkit.sources.files import as_stage_lines, read_lines

# Declared table: column, type, NOT NULL, VARCHAR limit.
INCIDENT_COLUMNS = [
    ColumnRule("incident_number", "string", True, 15),
    ColumnRule("offense_code", "string", True, 10),
    ColumnRule("offense_code_group", "string", True, 255),
    ColumnRule("offense_description", "string", False, 255),
    ColumnRule("district", "string", False, 10),
    ColumnRule("shooting", "string", False, 2),
    ColumnRule("occurred_on_date", "timestamp_ntz", True),
    ColumnRule("year", "decimal(38,0)", True),
    ColumnRule("month", "decimal(38,0)", True),
    ColumnRule("day_of_week", "string", True, 20),
    ColumnRule("hour", "decimal(38,0)", True),
    ColumnRule("ucr_part", "string", False, 10),
    ColumnRule("street", "string", False, 255),
]
NAMES = [r.name for r in INCIDENT_COLUMNS]

# Declared file format: header line skipped, comma fields, optional double quotes, values trimmed,
# the text NULL (or an empty field) is null, day-first timestamps.
NULL_TEXT = "NULL"
_FIELD = r',(\s*"[^"]*"\s*|[^,]*)'
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def incident_files(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").rlike(r"^incidents/[^/]*\.csv$"))


def _typed(text: dict[str, Column], parse_time) -> dict[str, Column]:
    out = {}
    for r in INCIDENT_COLUMNS:
        t = text[r.name]
        if r.dtype == "timestamp_ntz":
            out[r.name] = parse_time(t)
        elif r.dtype.startswith("decimal"):
            out[r.name] = F.when(t.rlike(_WHOLE_NUMBER), t.try_cast(r.dtype))
        else:
            out[r.name] = t
    return out


def parse_rows(lines: DataFrame) -> DataFrame:
    """Data lines of the incident files split and checked: the 13 typed columns, the number of
    fields, the first field as text and ``reason`` (null for a valid row)."""
    data = incident_files(lines).where(F.col("line_no") > 1)
    tokens = data.select("file_name", "line_no", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), 1).alias("_t"))
    # One lambda cleans every field (trim, unquote, null markers), which keeps the generated code small.
    cleaned = tokens.select("file_name", "line_no", F.size("_t").alias("_nf"),
                            F.transform("_t", lambda x: _unquote_null(F.trim(x))).alias("_s"))
    text = {n: F.get(F.col("_s"), i) for i, n in enumerate(NAMES)}
    typed = _typed(text, parse_day_first)
    checked = cleaned.select("file_name", "line_no", "_nf", "_s", *[typed[n].alias(n) for n in NAMES])
    reason = first_failed_rule(text, {n: F.col(n) for n in NAMES}, INCIDENT_COLUMNS, F.col("_nf"), len(NAMES))
    return checked.select(
        "file_name", "line_no", *NAMES, text["incident_number"].alias("_first"), reason.alias("reason"),
    )


def _unquote_null(raw: Column) -> Column:
    unquoted = F.when(raw.rlike(r'^".*"$'), F.substr(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)
    return F.when((unquoted == "") | (unquoted == NULL_TEXT), None).otherwise(unquoted)


def validate_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Good rows and rejected rows as two outputs, each with file_name, line_no, incident_number,
    valid and reason."""
    parsed = parse_rows(lines).select(
        "file_name", "line_no", F.col("_first").alias("incident_number"),
        F.col("reason").isNull().alias("valid"), "reason",
    )
    return parsed.where("valid"), parsed.where(~F.col("valid"))


def load_history(parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file of ``lines``: data lines parsed, bad rows, rows loaded and status. A file with just a
    header has loaded no rows."""
    results = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_parsed"), F.count_if(F.col("reason").isNotNull()).alias("errors")
    )
    files = incident_files(lines).select("file_name").distinct()
    per_file = files.join(results, "file_name", "left").na.fill(0, ["rows_parsed", "errors"])
    return per_file.select(
        "file_name",
        "rows_parsed",
        F.when(F.col("errors") == 0, F.col("rows_parsed")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.col("errors").cast("bigint"),
        F.when(F.col("errors") == 0, "LOADED").otherwise("LOAD_FAILED").alias("status"),
    )


def good_file_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the files without a bad row; a file with one is skipped whole."""
    bad_files = parsed.where(F.col("reason").isNotNull()).select("file_name").distinct()
    kept = parsed.join(broadcast_if_small(bad_files), "file_name", "left_anti")
    return kept.select(*NAMES)


def load(lines: DataFrame, target: str, truncate: bool = False, history_target: str | None = None) -> dict[str, DataFrame]:
    """Load the good files into the typed table at ``target`` (emptied first when ``truncate``),
    append the per-file results to ``history_target`` and return both."""
    parsed = parse_rows(lines).cache()
    try:
        rows = good_file_rows(parsed)
        (overwrite if truncate else append)(rows, target)
        history = load_history(parsed, lines)
        if history_target:
            append(history, history_target)
        spark = lines.sparkSession
        return {
            "table": spark.read.parquet(target),
            "history": spark.read.parquet(history_target) if history_target else history,
        }
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- escaped extract dialect

# Possessive, so that a long field needs no deep recursion.
_ESCAPED_FIELD = r"((?:[^,\\]++|\\.)*+),"
ESCAPED_NULL = "\\N"


def escaped_extract(lines: DataFrame) -> DataFrame:
    """Lines of incidents_extract/ files: commas not preceded by a backslash separate fields, a
    backslash makes the next character literal, a field of exactly \\N is null. Lines with other
    than 13 fields or an unreadable time or number give nulls in every data column."""
    data = lines.where(F.col("file_name").startswith("incidents_extract/"))
    tokens = data.select(
        "file_name", "line_no",
        F.regexp_extract_all(F.concat("line", F.lit(",")), F.lit(_ESCAPED_FIELD), 1).alias("_t"),
        (F.length("line") + 1).alias("_len"),
    )
    unescaped = tokens.withColumn(
        "_s", F.transform("_t", lambda x: F.when(x == ESCAPED_NULL, None).otherwise(F.regexp_replace(x, r"\\(.)", "$1")))
    )
    text = {n: F.get(F.col("_s"), i) for i, n in enumerate(NAMES)}
    typed = _typed(text, parse_plain_ntz)
    consumed = F.aggregate(F.col("_t"), F.lit(0), lambda acc, t: acc + F.length(t) + 1)
    unreadable = F.lit(False)
    for r in INCIDENT_COLUMNS:
        if r.dtype != "string":
            unreadable = unreadable | (text[r.name].isNotNull() & typed[r.name].isNull())
    ok = (F.size("_t") == len(NAMES)) & (consumed == F.col("_len")) & ~unreadable
    return unescaped.select("file_name", "line_no", *[F.when(ok, typed[n]).alias(n) for n in NAMES])


# ---------------------------------------------------------------- monthly report

REPORT_LEVELS = ["offense", "district", "month"]
REPORT_GROUPS = ["month", "district", "offense_code_group"]


def crime_report(incidents: DataFrame) -> DataFrame:
    """Incidents by month, district and offense group, with subtotals for each district, each month and all.

    ``reports`` counts rows and ``incidents`` distinct incident numbers, each once in every group it occurs in, so a
    subtotal may be less than the sum of its parts. Rows are first summed up for each incident, which keeps the
    levels' shuffles small. An empty table gives one row of zeros, for all.
    """
    rows = incidents.select(F.trunc("occurred_on_date", "month").alias("month"), *REPORT_GROUPS[1:], "incident_number")
    once = rows.groupBy(*REPORT_GROUPS, "incident_number").agg(F.count(F.lit(1)).alias("n"))
    counts = [F.coalesce(F.sum("n"), F.lit(0)).alias("reports"), F.count_distinct("incident_number").alias("incidents")]
    # The grouping id has a bit for each column that a row does not group by.
    level = F.element_at(F.array(*map(F.lit, REPORT_LEVELS)), (F.bit_count("_left_out") + 1).cast("int"))
    parts = once.rollup(*REPORT_GROUPS).agg(F.grouping_id().alias("_left_out"), *counts).where(F.col("_left_out") < 7)
    parts = parts.select(level.alias("level"), *REPORT_GROUPS, "reports", "incidents")
    total = once.agg(*counts).select(
        F.lit("all").alias("level"), *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in REPORT_GROUPS], "reports", "incidents")
    return parts.unionByName(total)


# ---------------------------------------------------------------- queries and command line

def _lines(spark, root):
    return read_table(spark, root, "stage_lines")


def csv_load_query(spark: SparkSession, root: str) -> DataFrame:
    out = job_dir(spark, "incidents")
    return load(_lines(spark, root), f"{out}/table", truncate=True, history_target=f"{out}/history")["table"]


def load_history_query(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    return load_history(parse_rows(lines), lines)


def row_validation_query(spark: SparkSession, root: str) -> DataFrame:
    good, bad = validate_rows(_lines(spark, root))
    return good.unionByName(bad)


def escaped_extract_query(spark: SparkSession, root: str) -> DataFrame:
    return escaped_extract(_lines(spark, root))


def crime_report_query(spark: SparkSession, root: str) -> DataFrame:
    return crime_report(csv_load_query(spark, root))


def main(argv: list[str] | None = None) -> int:
    """Load staged incident files: ``--stage`` folder, ``--target`` table path, ``--history`` path
    and ``--truncate``; each falls back to ELTKIT_STAGE, ELTKIT_TARGET, ELTKIT_HISTORY and
    ELTKIT_TRUNCATE."""
    p = argparse.ArgumentParser(prog="eltkit-incidents", description=main.__doc__)
    p.add_argument("--stage", default=os.environ.get("ELTKIT_STAGE"))
    p.add_argument("--target", default=os.environ.get("ELTKIT_TARGET"))
    p.add_argument("--history", default=os.environ.get("ELTKIT_HISTORY"))
    p.add_argument("--truncate", action="store_true",
                   default=os.environ.get("ELTKIT_TRUNCATE", "").lower() in ("1", "true", "yes"))
    args = p.parse_args(argv)
    if not args.stage or not args.target:
        p.error("--stage and --target (or ELTKIT_STAGE and ELTKIT_TARGET) are required")
    spark = build_session(os.environ.get("ELTKIT_MASTER", "local[*]"), "eltkit-incidents")
    lines = as_stage_lines(read_lines(spark, args.stage))
    result = load(lines, args.target, args.truncate, args.history)
    for row in result["history"].orderBy("file_name").collect():
        print(f"{row.file_name}\t{row.status}\tparsed={row.rows_parsed}\tloaded={row.rows_loaded}\terrors={row.errors}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
