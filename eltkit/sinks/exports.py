"""Dated exports: a table as one gzip CSV file under a run-time folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from eltkit.sinks.files import quoted_csv_line, quoted_header


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def export_snapshot(df: DataFrame, root: str, table: str, run_ts: _dt.datetime) -> str | None:
    """Write ``df`` as ``<root>/rds_extraction/yyyy/MM/dd/HH/mm/ss/<table>.csv.gz``.

    UTF-8 CSV with a quoted header, numeric columns bare, other values quoted. An empty table
    writes nothing and returns None. A single file has a single writer, so the lines are produced
    in parallel and only the final write runs in one task.
    """
    if df.isEmpty():
        return None
    spark = df.sparkSession
    folder = f"{root}/rds_extraction/{run_ts:%Y/%m/%d/%H/%M/%S}"
    parts = f"{folder}/_{table}_parts"
    header = spark.createDataFrame([(quoted_header(df),)], "line string")
    lines = header.unionByName(quoted_csv_line(df)).coalesce(1)
    lines.write.mode("errorifexists").option("compression", "gzip").text(parts)
    fs, parts_path = _fs(spark, parts)
    written = [s.getPath() for s in fs.listStatus(parts_path) if s.getPath().getName().startswith("part-")]
    if len(written) != 1:
        raise RuntimeError(f"expected one part file in {parts}, found {len(written)}")
    target = f"{folder}/{table}.csv.gz"
    _, target_path = _fs(spark, target)
    if not fs.rename(written[0], target_path):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(parts_path, True)
    return target
