"""Card-transaction feed: staged gzip JSON-array files landed once each, a typed view, an
incrementally refined table, a per-file load audit, change gates and an arrival archive.

Layers: the landing table (one row per array element, kept as a variant and stamped with its load
batch), the typed view over it, and the refined table appended from it batch by batch.
"""

from __future__ import annotations

import bz2
import datetime as _dt
import gzip
import io
import json
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, count, islice
from typing import TextIO

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.functions import json as J
from eltkit.functions.times import parse_zulu_ntz
from eltkit.operators.sizing import broadcast_if_small
from eltkit.session import read_table, setting
from eltkit.sinks.tables import exists
from eltkit.streaming.loads import (
    BATCH_COL, MAX_FILE_AGE, read_batches, run_available, whole_file_stream, write_batch,
)

# Base names of card files that the landing load accepts.
CARD_FILE_PATTERN = r"(^|/)cc_trans_[^/]*$"

# The landing table keeps each element as a variant, parsed once when its file lands, and its exact text.
LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("element_index", T.LongType()),
    T.StructField("record", T.VariantType()),
    T.StructField("text", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("element_index", T.LongType()),
    T.StructField("text", T.StringType()),
])
AUDIT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("rows_parsed", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("errors", T.LongType()),
    T.StructField("status", T.StringType()),
])
# In the refined table, the load batch of the landing table that a row came from.
LANDING_BATCH_COL = "landing_batch"
REFINED_COLUMNS = ["card_id", "merchant_id", "transaction_id", "amount", "currency", "approved", "type", "timestamp"]


# Numbers stay text, so that none is too long or rounded.
DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=J.reject_constant)
BLANKS = re.compile(r"[ \t\r\n]*")
LINE_BREAK = re.compile(r",?\r?\n")
ARRAY_END = re.compile(r"[ \t\r\n]*(?:\][ \t\r\n]*)?\Z")
# Elements that leave a task at a time.
ELEMENTS_PER_BATCH = 10_000
# Files may be large, so a task takes them one by one.
ONE_FILE_AT_A_TIME = ("spark.sql.execution.arrow.maxRecordsPerBatch", "1")


# Characters of a file that are read at a time.
PART = 1 << 20
# How files are decompressed, by the ending of their name; others are read as they are.
DECOMPRESS = {
    ".gz": gzip.open, ".bz2": bz2.open, ".deflate": lambda packed: io.BytesIO(zlib.decompress(packed.read())),
    ".zst": lambda packed: pa.CompressedInputStream(packed, "zstd"),
}


def open_text(name: str, content: str | bytes | None) -> TextIO:
    """A file's content to read from: text, or the bytes of the file, which are decompressed bit by bit."""
    if not isinstance(content, bytes):
        return io.StringIO(content or "")
    ending = os.path.splitext(name)[1]
    if ending in (".lz4", ".snappy"):
        raise ValueError(f"{name}: card files may be compressed as {', '.join(DECOMPRESS)}, not as {ending}")
    packed = io.BytesIO(content)
    return io.TextIOWrapper(DECOMPRESS[ending](packed) if ending in DECOMPRESS else packed, "utf-8", newline="")


def split_array(file: TextIO) -> Iterator[tuple[str | None, bool]]:
    """First None and whether the file holds a JSON array at all, then the text of every element and whether it is an
    object.

    Each element is read by itself. One that can't be read ends with its line, or with the file if no line follows.
    The file is read in parts, and only from a broken element on is all of it kept in memory.
    """
    text, at = "", 0

    def more() -> bool:
        nonlocal text, at
        # At least as much as is left, so that a long element isn't begun again for every part.
        part = file.read(max(PART, len(text) - at))
        if part:
            text, at = text[at:] + part, 0
        return bool(part)

    while (at := BLANKS.match(text, at).end()) == len(text) and more():
        pass
    is_array = text.startswith("[", at)
    yield None, is_array
    at += 1
    while is_array:
        at = BLANKS.match(text, at).end()
        if ARRAY_END.match(text, at):
            if more():
                continue
            return
        try:
            value, end = DECODER.raw_decode(text, at)
            after = BLANKS.match(text, end).end()
            clean = text[after:after + 1] in (",", "]", "")
            good = clean and isinstance(value, dict)
        except (ValueError, RecursionError):
            good = clean = False
        # What ends with the part, or seems broken, may go on in the next one.
        if (not clean or after == len(text)) and more():
            continue
        if not clean:
            broken = LINE_BREAK.search(text, at) or ARRAY_END.search(text, at)
            end, after = broken.start(), broken.end() - 1
        yield text[at:end], good
        at = after + 1


def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``elements``, a bounded number at a time however large a file is."""
    for batch in batches:
        for name, content in zip(batch["file_path"].to_pylist(), batch["content"].to_pylist()):
            found = split_array(open_text(name, content))
            rows = ((i, *x) for i, x in zip(chain([None], count()), found))
            while part := list(islice(rows, ELEMENTS_PER_BATCH)):
                index, texts, good = zip(*part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(part), pa.string()), pa.array(index, pa.int64()), pa.array(texts, pa.string()), pa.array(good)],
                    ["file_name", "element_index", "text", "good"])


def elements(files: DataFrame) -> DataFrame:
    """(file_path, content) rows of JSON-array files, with their text or their bytes as stored, to one row per element:
    ``file_name``, ``element_index`` (0-based), its exact ``text`` and whether it is a good one, a JSON object. Each file has one row more, without an index,
    whose ``good`` tells whether it holds an array at all. Run it under the setting ``ONE_FILE_AT_A_TIME``."""
    return files.select("file_path", "content").mapInArrow(split_files, "file_name string, element_index long, text string, good boolean")


def array_elements(files: DataFrame) -> DataFrame:
    """(file_path, content) rows of JSON-array files to one row per element: file_name,
    element_index (0-based) and record (the element's JSON text). Broken elements are left out, and a file that is not
    a JSON array gives no rows (the load's audit and quarantine report them)."""
    return elements(files).where("good and element_index is not null").select("file_name", "element_index", F.col("text").alias("record"))


def land_batch(files: DataFrame, batch_id: int, landing: str, audit: str, quarantine: str, pattern: str = CARD_FILE_PATTERN) -> None:
    """Land the matching files of one micro-batch and append one audit row per file of the batch.

    Elements that are no JSON objects go to the ``quarantine`` table with their place and text, and count as the
    file's errors. A matching file whose content is not a JSON array lands nothing and is reported as
    'LOAD_FAILED' with one error, so no file disappears silently.
    """
    with setting(files.sparkSession, *ONE_FILE_AT_A_TIME):
        # Kept on disk, as the elements of a few large files would fill an executor's heap.
        _land(elements(files).persist(StorageLevel.DISK_ONLY), batch_id, landing, audit, quarantine, pattern)


def _land(found: DataFrame, batch_id: int, landing: str, audit: str, quarantine: str, pattern: str) -> None:
    try:
        match = F.col("file_name").rlike(pattern)
        rows = found.where(match & F.col("element_index").isNotNull())
        # Of a key that occurs twice in an object the last value counts. Variants are stored whole: to part their fields
        # into columns takes longer than to parse them.
        with (setting(found.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"),
              setting(found.sparkSession, "spark.sql.variant.inferShreddingSchema", "false")):
            write_batch(rows.where("good").select("file_name", "element_index", J.parse("text").alias("record"), "text"), landing, batch_id)
        write_batch(rows.where("not good").drop("good"), quarantine, batch_id)
        per_file = found.groupBy("file_name").agg(
            F.count("element_index").alias("rows_parsed"), F.count_if(F.col("element_index").isNotNull() & F.col("good")).alias("n_good"),
            F.max(F.when(F.col("element_index").isNull(), F.col("good"))).alias("is_array"))
        report = per_file.select(
            "file_name",
            "rows_parsed",
            F.when(match, F.col("n_good")).otherwise(0).cast("bigint").alias("rows_loaded"),
            F.when(match, F.when(F.col("is_array"), F.col("rows_parsed") - F.col("n_good")).otherwise(1)).otherwise(0).cast("bigint").alias("errors"),
            F.when(~match, "SKIPPED").when(F.col("is_array"), "LOADED").otherwise("LOAD_FAILED").alias("status"),
        )
        write_batch(report, audit, batch_id)
    finally:
        found.unpersist()


def load_card_files(spark: SparkSession, stage: str, landing: str, audit: str, checkpoint: str, quarantine: str | None = None) -> None:
    """``COPY INTO``: land every staged file not loaded before; rerunning adds nothing. Broken elements go to
    ``quarantine``, by default beside the landing table."""
    stream = whole_file_stream(spark, stage, stored=True)
    run_available(stream, checkpoint, lambda df, batch_id: land_batch(df.unpersist(), batch_id, landing, audit, quarantine or f"{landing}_quarantine"))


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COL, T.LongType())])


def landing_variants(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table as stored: records as variants, with their load batch."""
    return read_batches(spark, landing, with_batch(LANDING_SCHEMA))


def landing_table(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table with each record as JSON text, just as it came."""
    return landing_variants(spark, landing).withColumn("record", F.col("text")).drop("text")


def quarantine_table(spark: SparkSession, quarantine: str) -> DataFrame:
    """The broken elements, with their file and their place in it."""
    return read_batches(spark, quarantine, with_batch(QUARANTINE_SCHEMA)).drop(BATCH_COL)


def audit_table(spark: SparkSession, audit: str) -> DataFrame:
    return read_batches(spark, audit, with_batch(AUDIT_SCHEMA)).drop(BATCH_COL)


def typed_view(landing: DataFrame, more: tuple[Column, ...] = ()) -> DataFrame:
    """The eight typed columns of each landing row; unreadable values are null. Records stored as
    variants are read directly; JSON text is parsed once per row. Columns in ``more`` are added; they may read the
    record, ``_v``, and its ``text``."""
    if isinstance(landing.schema["record"].dataType, T.VariantType):
        v = landing.withColumn("_v", F.col("record"))
    else:
        v = J.with_parsed(landing.withColumn("text", F.col("record")), "record")
    return v.select(
        J.get_number_text("_v", "$.card.number", "text").alias("card_id"),
        J.get_number_text("_v", "$.merchant.id", "text").alias("merchant_id"),
        J.get_number_text("_v", "$.transaction.id", "text").alias("transaction_id"),
        J.get_double("_v", "$.transaction.amount").alias("amount"),
        J.get_string("_v", "$.transaction.currency").alias("currency"),
        J.get_boolean("_v", "$.transaction.approved").alias("approved"),
        J.get_string("_v", "$.transaction.type").alias("type"),
        parse_zulu_ntz(J.get_string("_v", "$.transaction.timestamp")).alias("timestamp"),
        *[c for c in landing.columns if c == BATCH_COL],
        *more,
    )


MONEY = "decimal(38,2)"


def merchant_settlement(landing: DataFrame) -> DataFrame:
    """What each merchant is due for each UTC day and currency: approved purchases less approved refunds, exact to the
    cent, with the number of declined transactions. Groups with none of these have no row; a null merchant, day or
    currency is a group of its own."""
    cents = J.get_exact_decimal("_v", "$.transaction.amount", "text", 38, 2).alias("cents")
    rows = typed_view(landing, (cents,)).withColumn("kind", F.upper("type"))
    counts, sums = [], []
    for name, kind in (("purchase", "PURCHASE"), ("refund", "REFUND")):
        settled = F.col("approved") & (F.col("kind") == kind)
        counts.append(F.count_if(settled).alias(f"{name}s"))
        sums.append(F.coalesce(F.sum(F.when(settled, F.col("cents"))), F.lit(0)).cast(MONEY).alias(f"{name}_amount"))
    groups = rows.groupBy("merchant_id", F.to_date("timestamp").alias("day"), "currency").agg(
        *counts, F.count_if(~F.col("approved")).alias("declined"), *sums)
    return groups.where("purchases + refunds + declined > 0").withColumn(
        "net_amount", (F.col("purchase_amount") - F.col("refund_amount")).cast(MONEY))


def merchant_settlement_query(spark: SparkSession, root: str) -> DataFrame:
    feed = read_table(spark, root, "card_feed").where(F.col("file_name").rlike(CARD_FILE_PATTERN))
    return merchant_settlement(feed.dropDuplicates(["file_name", "file_row"]).select(F.col("doc").alias("record")))


def register_view(spark: SparkSession, landing: str, name: str = "card_transactions") -> DataFrame:
    """Register the typed view over the landing table as the temporary view ``name``."""
    typed_view(landing_variants(spark, landing)).createOrReplaceTempView(name)
    return spark.table(name)


def refine_batch(rows: DataFrame, batch_id: int, refined: str) -> None:
    write_batch(typed_view(rows).withColumnRenamed(BATCH_COL, LANDING_BATCH_COL), refined, batch_id)


def refine(spark: SparkSession, landing: str, refined: str, checkpoint: str) -> None:
    """Append the typed rows of landing batches not refined before (a stream over the landing
    table's files with its own checkpoint); a run with no new landing rows does nothing."""
    stream = (
        spark.readStream.schema(with_batch(LANDING_SCHEMA)).option("basePath", landing)
        .option("maxFilesPerTrigger", 1000).option("maxFileAge", MAX_FILE_AGE).parquet(landing)
    )
    run_available(stream, checkpoint, lambda df, batch_id: refine_batch(df.unpersist(), batch_id, refined))


def refined_table(spark: SparkSession, refined: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("card_id", T.StringType()), T.StructField("merchant_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()), T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()), T.StructField("approved", T.BooleanType()),
        T.StructField("type", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField(LANDING_BATCH_COL, T.LongType()), T.StructField(BATCH_COL, T.LongType()),
    ])
    return read_batches(spark, refined, schema)


def pending_changes(landing: DataFrame, refined: DataFrame) -> DataFrame:
    """Landing rows in batches the refine has not consumed: their number and whether there are any.
    Reading consumes nothing."""
    consumed = refined.select(F.col(LANDING_BATCH_COL).alias("_done")).distinct()
    pending = landing.join(broadcast_if_small(consumed), F.col(BATCH_COL) == F.col("_done"), "left_anti")
    n = pending.agg(F.count(F.lit(1)).alias("pending_rows"))
    return n.select("pending_rows", (F.col("pending_rows") > 0).alias("has_data"))


def latest_transactions(refined: DataFrame) -> DataFrame:
    """Every refined row whose timestamp equals the greatest one."""
    newest = refined.agg(F.max("timestamp").alias("_max"))
    return refined.join(F.broadcast(newest), F.col("timestamp") == F.col("_max")).select(*REFINED_COLUMNS)


def small_amounts(typed: DataFrame, limit: float = 600.0) -> DataFrame:
    """Typed transactions with an amount below ``limit``; null amounts are left out."""
    return typed.where(F.col("amount") < F.lit(limit)).select(*REFINED_COLUMNS)


# ---------------------------------------------------------------- arrival archive

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("run_folder", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("base_name", T.StringType()),
    T.StructField("element_index", T.LongType()),
    T.StructField("record", T.StringType()),
])


def archive_arrivals(spark: SparkSession, stage: str, archive: str, checkpoint: str, run_ts: _dt.datetime) -> None:
    """Land the records of every file not archived before under ``run=<yyyy-MM-dd-HH-mm-ss>``, the
    run time's own clock fields, keeping each file's full source path and base name."""
    def process(files: DataFrame, batch_id: int) -> None:
        # A batch replayed by a later run goes to the folder that its first attempt chose.
        chosen = f"{archive}/_runs/{batch_id}"
        if not exists(spark, f"{chosen}/_SUCCESS"):
            name = spark.createDataFrame([(run_ts.strftime("%Y-%m-%d-%H-%M-%S"),)], "value string")
            name.write.mode("overwrite").text(chosen)
        folder = spark.read.text(chosen).first()[0]
        rows = array_elements(files.unpersist()).select(
            F.lit(folder).alias("run_folder"),
            F.col("file_name").alias("source_path"),
            F.element_at(F.split("file_name", "/"), -1).alias("base_name"),
            "element_index",
            "record",
        )
        with setting(files.sparkSession, *ONE_FILE_AT_A_TIME):
            rows.write.mode("overwrite").parquet(f"{archive}/run={folder}/batch={batch_id}")

    run_available(whole_file_stream(spark, stage, stored=True), checkpoint, process)


def archive_table(spark: SparkSession, archive: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).option("recursiveFileLookup", "true").parquet(archive)
