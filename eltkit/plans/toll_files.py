"""Toll batches: cut fields from each batch's CSV, TSV and space-aligned files, zip them by line
number and write one consolidated comma-delimited file per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions.text import field, squeeze_blanks
from eltkit.operators.joins import positional_join
from eltkit.session import job_dir, read_table

CONSOLIDATED_COLUMNS = [
    "row_id", "ts", "vehicle_id", "vehicle_type", "axles", "plaza_id", "plaza_code", "payment_code", "vehicle_code",
]


def _family(lines: DataFrame, file: str) -> DataFrame:
    batch = F.regexp_extract("file_name", r"^(toll/batch_[^/]*)/[^/]*$", 1)
    return lines.where(F.col("file_name").rlike(r"^toll/batch_[^/]*/" + file.replace(".", r"\.") + "$")).withColumn(
        "batch", batch
    )


def consolidate(lines: DataFrame) -> DataFrame:
    """One row per batch and line number present in any of the batch's three files."""
    csv = _family(lines, "vehicle-data.csv").select(
        "batch", "line_no", *[field("line", ",", i + 1).alias(n) for i, n in enumerate(["row_id", "ts", "vehicle_id", "vehicle_type"])]
    )
    tsv = _family(lines, "tollplaza-data.tsv").select(
        "batch", "line_no", *[field("line", "\t", i + 5).alias(n) for i, n in enumerate(["axles", "plaza_id", "plaza_code"])]
    )
    aligned = _family(lines, "payment-data.txt").withColumn("_sq", squeeze_blanks("line")).select(
        "batch", "line_no", field("_sq", " ", 11).alias("payment_code"), field("_sq", " ", 12).alias("vehicle_code")
    )
    zipped = positional_join({"csv": csv, "tsv": tsv, "aligned": aligned}, ["batch"])
    return zipped.select("batch", "line_no", *CONSOLIDATED_COLUMNS).withColumn("vehicle_type", F.upper("vehicle_type"))


def write_consolidated(consolidated: DataFrame, path: str) -> None:
    """Comma-delimited lines in their order, one folder with one file per batch."""
    line = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in CONSOLIDATED_COLUMNS])
    ordered = consolidated.repartition("batch").sortWithinPartitions("batch", "line_no")
    ordered.select("batch", line.alias("value")).write.mode("overwrite").partitionBy("batch").text(path)


def consolidate_query(spark: SparkSession, root: str) -> DataFrame:
    out = consolidate(read_table(spark, root, "stage_lines"))
    write_consolidated(out, job_dir(spark, "toll_consolidated"))
    return out
