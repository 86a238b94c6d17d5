"""Near duplicates by SimHash, with pivot distance tables to discard pairs.

Texts become 64-bit fingerprints. Fingerprints that differ in at most three bits agree on two of five
blocks of bits, so each goes to the ten buckets of its block pairs. Within a bucket, the distances of
every fingerprint to fixed reference fingerprints (pivots) are computed once: two fingerprints whose
distances to any pivot differ by more than the limit are farther apart than the limit, and only pairs that
pass all pivots are compared. A bucket yields a spanning set of links, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import keyed, text_or_empty, unpacked
from eltkit.operators.components import connected_components
from eltkit.session import cut_lineage, read_table

MAX_BITS = 3
SHINGLE_WORDS = 3
# First bit and width of the blocks; with three differing bits, at least two blocks are equal.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], np.uint64)
SMALL_BUCKET = 64
# Buckets beyond this many fingerprints are spread over several tasks.
BUCKET_PART = 8192


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS, chunk: int = 1 << 16) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half of the shingles' hashes set it. ASCII letters
    are lower-cased; a text shorter than a shingle is one shingle, and one without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(42)), np.uint64)
    counts = sum(np.unpackbits(hashes[i:i + chunk].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), chunk))
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of every row's whole text as a signed long; null counts as empty."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py()) for x in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], prints], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().cast("binary").alias("text")).mapInArrow(
        of, f"doc_id {kind}, fingerprint long")


def small_bucket_links(keys: np.ndarray, prints: np.ndarray, table: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Link rows of equal key at distance 1, 2, ... in the sorted arrays, for all small buckets at once."""
    found, step = [], 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        i = at
        for pivot in table:
            i = i[np.abs(pivot[i] - pivot[i + step]) <= MAX_BITS]
        i = i[np.bitwise_count(prints[i] ^ prints[i + step]) <= MAX_BITS]
        found.append(np.stack([prints[i], prints[i + step]]))
    return found


def large_bucket_links(prints: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    """Link a large bucket by visiting from each reached row only the rows not yet reached."""
    found, left, reached = [], np.arange(len(prints)), []
    while len(left) or reached:
        if not reached:
            reached, left = [left[-1]], left[:-1]
        i = reached.pop()
        near = left
        for pivot in table:
            near = near[np.abs(pivot[near] - pivot[i]) <= MAX_BITS]
        near = near[np.bitwise_count(prints[near] ^ prints[i]) <= MAX_BITS]
        if len(near):
            found.append(np.stack([np.full(len(near), prints[i]), prints[near]]))
            left = np.setdiff1d(left, near, assume_unique=True)
            reached.extend(near)
    return found


def bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket of rows that come sorted by ``bucket`` and ``part``."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        # Equal buckets stand together; numbering them makes the pair of keys one.
        keys = np.stack([rows["bucket"].to_numpy(), rows["part"].to_numpy()])
        change = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        starts = np.concatenate([[0], change]).astype(np.int64)
        sizes = np.diff(np.append(starts, len(rows)))
        number = np.repeat(np.arange(len(starts)), sizes)
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        table = np.bitwise_count(prints[None, :] ^ PIVOTS[:, None]).astype(np.int8)
        found = small_bucket_links(number, prints, table, np.flatnonzero(np.repeat(sizes <= SMALL_BUCKET, sizes)))
        for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
            found += large_bucket_links(prints[start:start + size], table[:, start:start + size])
        a, b = np.concatenate([*found, np.empty((2, 0), np.uint64)], axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        # The last bucket may go on in the next batch.
        last = (rows["bucket"].to_numpy() == rows["bucket"][-1].as_py()) & (rows["part"].to_numpy() == rows["part"][-1].as_py())
        cut = int(np.argmax(last))
        if cut:
            yield links(rows.slice(0, cut))
            held = rows.slice(cut).to_batches()
    if held:
        yield links(pa.Table.from_batches(held))


def fingerprint_links(prints: DataFrame, bucket_part: int = BUCKET_PART) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``MAX_BITS`` of each other.

    A bucket of more than ``bucket_part`` fingerprints is cut into parts by hash, and each pair of parts is
    searched in a task of its own, so a crowded bucket is shared out and no link is lost.
    """
    bits = lambda start, width: F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << width) - 1)
    keys = [F.lit(n << 26) + F.shiftleft(bits(*x), 13) + bits(*y) for n, (x, y) in enumerate(combinations(BLOCKS, 2))]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("bucket"))
    crowded = rows.groupBy("bucket").count().where(F.col("count") > bucket_part).select(
        "bucket", F.ceil(F.col("count") / bucket_part).alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
                        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other))
    return (
        rows.join(crowded, "bucket", "left")
        .select("fingerprint", "bucket", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part"))
        .repartition("bucket", "part").sortWithinPartitions("bucket", "part")
        .mapInArrow(bucket_links, "a long, b long")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``MAX_BITS`` differing bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id of the group, for every row.
    Empty and null texts have fingerprint 0 and are linked like others; repeated rows stay. A group whose
    ids are all null has a null ``component_id``.
    """
    each = cut_lineage(fingerprints(docs))
    distinct = each.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint")))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return each.join(groups.select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id, in the columns it came
    with. Different texts may share an id or have none; each is judged by itself, and of equal rows one stays."""
    rows = keyed(docs)
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text")))
    groups = cut_lineage(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key")).count())
    kept = rows.join(groups.select("key"), "key", "left_semi")
    repeated = groups.where("count > 1").select("key")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "key", "left_anti").unionByName(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return unpacked(kept, docs.columns)


def near_duplicate_query(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
