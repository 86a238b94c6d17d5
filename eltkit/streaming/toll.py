"""Toll-plaza messages: decode queue messages into typed passages on Structured Streaming, routing
messages that do not parse to a reject output, and insert passages into a database table.

A message value is UTF-8 text '<ctime time>,<vehicle_id>,<vehicle_type>,<plaza_id>'. Any frame with
``msg_offset`` and binary ``value`` columns works as input: a Kafka topic (where the connector is
installed), or files of landed messages.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.functions.times import cut_to_minutes, parse_ctime
from eltkit.session import build_session, job_dir, setting
from eltkit.sinks.jdbc import write_jdbc
from eltkit.streaming.loads import MAX_FILE_AGE, read_batches, run_available, write_batch

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])
PASSAGE_COLUMNS = ["timestamp", "vehicle_id", "vehicle_type", "toll_plaza_id"]
_INTEGER = r"^-?[0-9]+\z"


def parse_messages(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its parsed fields and ``ok`` (exactly four readable fields); columns named in ``carry`` pass
    through."""
    text = F.col("value").cast("string")
    decoded = messages.select("msg_offset", "value", F.when(F.is_valid_utf8(text), text).alias("_text"), *carry)
    parts = decoded.withColumn("_p", F.split("_text", ",", -1))
    f = [F.get(F.col("_p"), i) for i in range(4)]
    parsed = parts.select(
        "msg_offset", "value", *carry, F.size("_p").alias("_n"),
        parse_ctime(f[0]).alias("timestamp"),
        F.when(f[1].rlike(_INTEGER), f[1].try_cast("int")).alias("vehicle_id"),
        f[2].alias("vehicle_type"),
        F.when(f[3].rlike(_INTEGER), f[3].try_cast("smallint")).alias("toll_plaza_id"),
    )
    ok = (
        F.col("_n") == 4
    ) & F.col("timestamp").isNotNull() & F.col("vehicle_id").isNotNull() & F.col("vehicle_type").isNotNull() & F.col(
        "toll_plaza_id"
    ).isNotNull()
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False))).drop("_n")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where("ok").select("msg_offset", *PASSAGE_COLUMNS)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("ok")).select("msg_offset", "value")


def message_files(spark: SparkSession, folder: str, glob: str | None = None, max_files: int = 1000) -> DataFrame:
    """Stream of landed message files (Parquet with the message schema) under ``folder``."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files).option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def message_table(spark: SparkSession, root: str) -> DataFrame:
    """Stream of the message table under ``root``, be it one Parquet file or a folder of them."""
    # A pattern may match either; a stream takes a plain path for a folder.
    return message_files(spark, f"{root}/{{toll_messages.parquet}}")


def kafka_messages(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream of a Kafka topic in the message shape (needs the Kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                      F.col("timestamp").alias("msg_ts"), "value")


def _to_tables(passages: str, rejects: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).cache()
        try:
            write_batch(accepted(parsed), passages, batch_id)
            write_batch(rejected(parsed), rejects, batch_id)
        finally:
            parsed.unpersist()

    return process


def consume_to_tables(messages: DataFrame, passages: str, rejects: str, checkpoint: str) -> None:
    """Parse every new message; accepted passages and rejects go to two batch-foldered tables."""
    run_available(messages, checkpoint, _to_tables(passages, rejects))


def run_consumer(messages: DataFrame, passages: str, rejects: str, checkpoint: str, interval: str = "10 seconds"):
    """Start the long-running consumer: a micro-batch every ``interval`` until stopped; a restart on
    the same checkpoint resumes after the last committed batch. Returns the streaming query."""
    return (
        messages.writeStream.foreachBatch(_to_tables(passages, rejects)).option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval).start()
    )


def main(argv: list[str] | None = None) -> int:
    """Consume toll messages: from Kafka (``--servers`` and ``--topic``) or from landed message files
    (``--messages``), into ``--passages`` and ``--rejects`` with ``--checkpoint``; ``--once``
    processes what is available and stops, otherwise it runs until interrupted."""
    p = argparse.ArgumentParser(prog="eltkit-toll", description=main.__doc__)
    p.add_argument("--servers", default=os.environ.get("ELTKIT_KAFKA_SERVERS"))
    p.add_argument("--topic", default=os.environ.get("ELTKIT_KAFKA_TOPIC"))
    p.add_argument("--messages", default=os.environ.get("ELTKIT_MESSAGES"))
    p.add_argument("--passages", required=True)
    p.add_argument("--rejects", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--interval", default="10 seconds")
    p.add_argument("--once", action="store_true")
    args = p.parse_args(argv)
    spark = build_session(os.environ.get("ELTKIT_MASTER", "local[*]"), "eltkit-toll")
    if args.servers and args.topic:
        stream = kafka_messages(spark, args.servers, args.topic)
    elif args.messages:
        stream = message_files(spark, args.messages)
    else:
        p.error("give --servers and --topic, or --messages")
    if args.once:
        consume_to_tables(stream, args.passages, args.rejects, args.checkpoint)
    else:
        run_consumer(stream, args.passages, args.rejects, args.checkpoint, args.interval).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())


def consume_to_jdbc(messages: DataFrame, url: str, table: str, checkpoint: str) -> None:
    """Insert the passages of every new message into a database table (at least once: a batch
    interrupted before its commit is written again on restart)."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_jdbc(accepted(parse_messages(batch)).select(*PASSAGE_COLUMNS), url, table, "append")

    run_available(messages, checkpoint, process)


def passages_table(spark: SparkSession, passages: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("msg_offset", T.LongType()), T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("vehicle_id", T.IntegerType()), T.StructField("vehicle_type", T.StringType()),
        T.StructField("toll_plaza_id", T.ShortType()), T.StructField("load_batch", T.LongType()),
    ])
    return read_batches(spark, passages, schema).drop("load_batch")


TRAFFIC_KEYS = ["toll_plaza_id", "hour", "vehicle_type"]
# Passages seen so far are state that grows with the traffic, so it is kept on disk and not in the executors' heap.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def count_traffic(messages: DataFrame, traffic: str, checkpoint: str) -> None:
    """Count the passages of every new message by plaza, hour and vehicle type, in the table ``traffic``.

    A passage that the queue delivers again is recognised however late it comes and whatever its offset, so the counts
    depend neither on the order of messages nor on stops and restarts. Each micro-batch adds what it changes to its
    own folder; ``traffic_table`` adds these up.
    """
    spark = messages.sparkSession
    fresh = accepted(parse_messages(messages)).select(*PASSAGE_COLUMNS).dropDuplicates(PASSAGE_COLUMNS)

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("toll_plaza_id", cut_to_minutes("timestamp", 60).alias("hour"), "vehicle_type")
        write_batch(counts.agg(F.count(F.lit(1)).alias("passages")), traffic, batch_id)

    with setting(spark, *STATE_STORE):
        run_available(fresh, checkpoint, add)


def traffic_table(spark: SparkSession, traffic: str) -> DataFrame:
    """The passages counted so far."""
    schema = "toll_plaza_id smallint, hour timestamp_ntz, vehicle_type string, passages bigint, load_batch bigint"
    return read_batches(spark, traffic, T.StructType.fromDDL(schema)).groupBy(*TRAFFIC_KEYS).agg(F.sum("passages").alias("passages"))


def plaza_traffic_query(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed toll messages as a stream and return the traffic of every plaza and hour."""
    out = job_dir(spark, "toll_traffic")
    count_traffic(message_table(spark, root), f"{out}/traffic", f"{out}/checkpoint")
    return traffic_table(spark, f"{out}/traffic")


def stream_parse_query(spark: SparkSession, root: str) -> DataFrame:
    """Consume the landed toll messages as a stream and return the accepted passages."""
    out = job_dir(spark, "toll_stream")
    consume_to_tables(message_table(spark, root), f"{out}/passages", f"{out}/rejects", f"{out}/checkpoint")
    return passages_table(spark, f"{out}/passages")
