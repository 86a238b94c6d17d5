"""Device documents: shred each document's events array into one typed row per event, and split
each event's comma-separated reading into indexed values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions import json as J
from eltkit.operators.nested import flatten_array, flatten_split
from eltkit.session import job_dir, read_table
from eltkit.sinks.tables import overwrite

# Numeric event fields, and the keys of the event's v object (matched with exact case).
EVENT_NUMBERS = ["f", "t", "vd", "z"]
READING_KEYS = ["ACHZ", "ACV", "DCA", "DCV", "ENJR", "ERRS", "MXEC", "TMPI"]
SHRED_COLUMNS = ["device_type", "version", "f", "rv", "t", "achz", "acv", "dca", "dcv", "enjr", "errs", "mxec",
                 "tmpi", "vd", "z"]


def events(docs: DataFrame) -> DataFrame:
    """One row per element of each document's events array, with the document's variant."""
    parsed = J.with_parsed(docs.select("src"), "src", "_doc")
    return flatten_array(parsed, "_doc", "$.events", "_i", "_e")


def shred(docs: DataFrame) -> DataFrame:
    """Device type, version and the event's numbers as decimal(38,0) (half away from zero), with rv
    as JSON text."""
    ev = events(docs)
    cols = {
        "device_type": J.original_text("_doc", "$.device_type", "src"),
        "version": J.original_text("_doc", "$.version", "src"),
        "rv": J.get_json("_e", "$.rv"),
    }
    for n in EVENT_NUMBERS:
        cols[n] = J.get_decimal("_e", f"$.{n}")
    for k in READING_KEYS:
        cols[k.lower()] = J.get_decimal("_e", f"$.v.{k}")
    return ev.select(*[cols[c].alias(c) for c in SHRED_COLUMNS])


def rv_pieces(docs: DataFrame) -> DataFrame:
    """For events whose rv is a JSON string: one row per comma-separated piece with its index."""
    ev = events(docs).where(J.json_type("_e", "$.rv") == "STRING").select(
        J.get_string("_doc", "$.device_type").alias("device_type"),
        J.get_decimal("_e", "$.t").alias("t"),
        J.get_string("_e", "$.rv").alias("_rv"),
    )
    return flatten_split(ev, "_rv", ",").select("device_type", "t", F.col("index").cast("int"), "value")


def shred_to_table(docs: DataFrame, path: str) -> DataFrame:
    """Create or replace the typed events table at ``path``."""
    overwrite(shred(docs), path)
    return docs.sparkSession.read.parquet(path)


def shred_query(spark: SparkSession, root: str) -> DataFrame:
    return shred_to_table(read_table(spark, root, "device_docs"), job_dir(spark, "device_events"))


def rv_split_query(spark: SparkSession, root: str) -> DataFrame:
    return rv_pieces(read_table(spark, root, "device_docs"))
