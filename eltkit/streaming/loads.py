"""Incremental file loads on Structured Streaming.

A file-source stream with a checkpoint remembers which files it has read, so every file is loaded
exactly once however often the job runs or restarts. Each micro-batch is written by ``foreachBatch``
into its own folder ``<table>/load_batch=<id>``: a batch replayed after a failure adds nothing to it, and the batch id stamps every row so later steps
can tell old rows from new ones without consuming anything.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.sinks.tables import exists
from eltkit.sources.files import qualified, relative_path

BATCH_COL = "load_batch"
# Upper bound on files per micro-batch, so one run over a large backlog is split into batches.
MAX_FILES_PER_BATCH = 1000
# File streams skip files much older than the newest one; this age makes sure that none is.
MAX_FILE_AGE = "36500d"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COL}={batch_id}"


# The checkpoint of the load that is running, set while it processes a batch.
_checkpoint: ContextVar[str | None] = ContextVar("checkpoint", default=None)


def _claim(spark: SparkSession, table: str) -> None:
    """Note in ``table`` which stream loads it, and refuse any other: batches of the two would share their numbers."""
    if _checkpoint.get() is None:
        return
    stream, owner = spark.read.text(f"{_checkpoint.get()}/metadata"), f"{table}/_loaded_by"
    if not exists(spark, f"{owner}/_SUCCESS"):
        stream.coalesce(1).write.mode("overwrite").text(owner)
    elif spark.read.text(owner).first() != stream.first():
        raise ValueError(f"{table} is loaded from another checkpoint than {_checkpoint.get()}; load into a new table")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an unfinished attempt of the same batch.

    A finished one stays: its files may have been read since, and new files would count as new rows.
    A table therefore belongs to one checkpoint, and a load with another one is an error; to load everything again,
    load into a new table.
    """
    _claim(df.sparkSession, table)
    if exists(df.sparkSession, f"{batch_folder(table, batch_id)}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """All batches of a batch-foldered table, with the ``load_batch`` column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", table).parquet(table)


# Columns of Spark's binary-file source.
STORED_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def whole_file_stream(spark: SparkSession, stage: str, glob: str | None = None,
                      max_files: int = MAX_FILES_PER_BATCH, stored: bool = False) -> DataFrame:
    """New files under ``stage`` as (file_path relative to the stage, content) rows. The content is the file's text or,
    with ``stored``, its bytes just as they are stored: a compressed file then takes much less memory."""
    base = qualified(spark, stage)
    reader = spark.readStream.format("binaryFile").schema(STORED_SCHEMA) if stored else spark.readStream.format("text").option("wholetext", "true")
    reader = reader.option("recursiveFileLookup", "true").option("maxFilesPerTrigger", max_files).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(stage).select(
        relative_path(F.col("_metadata.file_path"), base).alias("file_path"),
        F.col("content" if stored else "value").alias("content"),
    )


def line_stream(spark: SparkSession, stage: str, max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """New files under ``stage`` as lines: relative path, modification time, split start and line
    text. Inside ``foreachBatch``, take a scan-order id and number the lines with
    ``eltkit.sources.files.number_lines``."""
    base = qualified(spark, stage)
    return (
        spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files).option("maxFileAge", MAX_FILE_AGE).load(stage)
        .select(
            relative_path(F.col("_metadata.file_path"), base).alias("file_path"),
            F.col("_metadata.file_modification_time").alias("file_modified"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("value").alias("line"),
        )
    )


def run_available(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop; a later run resumes from the
    checkpoint and does no work when nothing new has arrived.

    Each micro-batch is persisted while ``process`` runs, so the several outputs and summaries it
    derives read the new files once. A ``process`` that reads the batch only once may unpersist it first.
    """
    def persisted(batch: DataFrame, batch_id: int) -> None:
        batch, before = batch.persist(), _checkpoint.set(checkpoint)
        try:
            process(batch, batch_id)
        finally:
            _checkpoint.reset(before)
            batch.unpersist()

    query = (
        stream.writeStream.foreachBatch(persisted).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
