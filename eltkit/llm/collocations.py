"""Phrases whose words stand together more often than their parts suggest, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle. A scan counts phrases of every length at once: words
from the first shard on, and a longer phrase as soon as the phrases it has without its last and without its first
word have both been seen ``least`` times. Each phrase is counted for one full cycle, whatever shard it starts with.

A phrase that occurs ``least`` times has more than its even share of them in at least one shard. So only phrases above
that share are carried from one scan to the next, and of the others their share counts: no count comes out too low.
Counts are kept under hashes of ``KEY_BITS`` bits, and which of them may have reached ``least`` in a table of
``2 ** SLOT_BITS`` bytes, the same at every size of the corpus. Phrases that share a hash or a slot, or are counted too
high, can only be counted needlessly: a last cycle spells out the phrases found and counts each exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.llm.texts import text_or_empty
from eltkit.operators.sizing import broadcast_if_small
from eltkit.session import cut_lineage, job_dir, read_table, remove_folder

SHARDS = 2
SLOT_BITS = 24
# Text that a task counts at a time; more means fewer rows to shuffle and more memory.
BLOCK_BYTES = 4 << 20
# Short keys make small rows to shuffle. The lowest bits of a key tell the length of its phrase.
KEY_BITS, SIZE_BITS = 40, 3

COUNTED = ["key", "first", "a"]
SPELLED = ["lang", "size", "phrase", "a"]
MIX = np.uint64(0xD6E8FEB86659FD93)

WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The lower-cased words of all texts, the text each belongs to, and whether the next word is in the same piece."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    # Of bytes, lower() changes only A to Z.
    lowered = memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]].tobytes().lower()
    held, kinds = np.frombuffer(lowered, np.uint8), np.frombuffer(lowered.translate(KINDS.tobytes()), np.uint8)
    ends = ends - ends[0]
    inside, edge = kinds == WORD, np.zeros(len(held) + 1, bool)
    edge[ends] = True
    first = np.flatnonzero(inside & (edge[:-1] | ~np.r_[False, inside[:-1]]))
    last = np.flatnonzero(inside & (edge[1:] | ~np.r_[inside[1:], False]))
    words = pa.StringArray.from_buffers(
        len(first), pa.py_buffer(np.r_[0, np.cumsum(last - first + 1)].astype(np.int32)), pa.py_buffer(held[inside]))
    ended, parted = np.searchsorted(first, ends), np.zeros(len(first) + 1, bool)
    parted[ended] = parted[np.searchsorted(first, np.flatnonzero(kinds == BREAK))] = True
    return words, np.repeat(np.arange(len(texts)), np.diff(ended)), ~parted[1:]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.StringArray]]:
    """Join and cut batches of ``lang`` and ``text`` to blocks of about ``BLOCK_BYTES`` of text, in whole texts."""
    held, size = [], 0
    for batch in batches:
        ends = np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset:][:len(batch) + 1].astype(np.int64)
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES - size, side="right")) - 1)
            held.append(batch.slice(start, end - start))
            size += ends[end] - ends[start]
            start = end
            if size >= BLOCK_BYTES or start < len(batch):
                yield tuple(pa.concat_arrays([x[c] for x in held]) for c in ("lang", "text"))
                held, size = [], 0
    if held:
        yield tuple(pa.concat_arrays([x[c] for x in held]) for c in ("lang", "text"))


def count_phrases(langs: pa.Array, texts: pa.StringArray, seen: np.ndarray, longest: int, scan: int, spell: bool) -> Iterator[pa.RecordBatch]:
    """Count the phrases of one block that are due in a ``scan`` (from 1), by hash. ``seen`` holds, for each slot, the
    scan by whose end its phrase had been seen often enough, or 0. To ``spell`` them, count also the phrases in ``seen``,
    give their words instead of a hash, and count all words under size 0."""
    words, text, goes_on = split_words(texts)
    if not len(words):
        return
    spelled, named = words.dictionary_encode(), langs.dictionary_encode()
    lang = named.indices.to_numpy()[text]
    ids, unique = pd.factorize(spelled.indices.to_numpy().astype(np.int64) * len(named.dictionary) + lang)
    word_of, lang_of = unique // len(named.dictionary), unique % len(named.dictionary)
    hashed = lambda x: pd.util.hash_array(x.to_numpy(zero_copy_only=False), categorize=False)
    word_hash = hashed(spelled.dictionary)[word_of]
    hashes = hashed(named.dictionary)[lang_of] * MIX + word_hash
    at, spelling, last = np.arange(len(ids)), [word_of], np.arange(len(unique))
    due = np.full(len(unique), scan <= SHARDS)
    parts_since = np.zeros(len(unique), np.uint8)
    if spell:
        total = np.bincount(lang, minlength=len(named.dictionary))
        yield pa.RecordBatch.from_arrays(
            [named.dictionary, pa.array(np.zeros(len(total), np.int32)), pa.array([""] * len(total)), pa.array(total)], SPELLED)
    for size in range(1, longest + 1):
        since = seen[hashes >> np.uint64(64 - SLOT_BITS)]
        # A shared slot may be older than the phrase's parts, and before them the phrase can't be met.
        since = np.maximum(since, parts_since) * (since > 0)
        if spell:
            due = due | (since > 0)
        if due.any():
            counts = pa.array(np.bincount(ids, minlength=len(due))[due])
            if spell:
                parts = [spelled.dictionary.take(pa.array(x[due])) for x in spelling]
                yield pa.RecordBatch.from_arrays(
                    [named.dictionary.take(pa.array(lang_of[due])), pa.array(np.full(len(counts), size, np.int32)),
                     pc.binary_join_element_wise(*parts, " "), counts], SPELLED)
            else:
                keys = hashes[due] >> np.uint64(64 - KEY_BITS + SIZE_BITS) << np.uint64(SIZE_BITS) | np.uint64(size)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(parts_since[due] + np.int32(1)), counts], COUNTED)
        # Two phrases seen often enough that start one word apart make one that is a word longer.
        known = since[ids] > 0
        at, ids = at[known], ids[known]
        both = at[1:] == at[:-1] + 1
        joined = np.flatnonzero(both & goes_on[at[:-1]] if size == 1 else both)
        at, (ids, unique) = at[joined], pd.factorize(ids[joined] * len(since) + ids[joined + 1])
        left, right = unique // len(since), unique % len(since)
        parts_since = np.maximum(since[left], since[right])
        due = parts_since.astype(int) + SHARDS >= scan
        spelling = [x[left] for x in spelling] + [spelling[-1][right]]
        lang_of, last = lang_of[left], last[right]
        hashes = hashes[left] * MIX + word_hash[last]


def counted(texts: DataFrame, seen: np.ndarray, longest: int, scan: int, schema: str, spell: bool = False) -> DataFrame:
    """``count_phrases`` over all rows of ``texts`` (``lang``, ``text``)."""
    sent = zlib.compress(seen, 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(sent), np.uint8)
        for langs, held in blocks(batches):
            yield from count_phrases(langs, held, table, longest, scan, spell)

    return texts.select("lang", "text").mapInArrow(count, schema)


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """How often every phrase of up to ``longest`` words that occurs at least ``least`` times does so in its language
    (``lang``, ``size``, ``phrase``, ``a``), and under size 0 the number of all words."""
    spark = docs.sparkSession
    folder = job_dir(spark, "collocations")
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"),
                (F.monotonically_increasing_id() % SHARDS).alias("shard")).write.partitionBy("shard").parquet(f"{folder}/shards")
    shards = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")
    seen = np.zeros(1 << SLOT_BITS, np.uint8)
    size = F.col("key").bitwiseAND((1 << SIZE_BITS) - 1)
    share = (least - 1) // SHARDS
    # A cycle for each length finds all frequent phrases of it. Those of the greatest length that are still to be counted
    # when the shorter ones are known are few, and need no scans of their own: they are counted as they are spelled out.
    cycles = min(longest, max(longest - 1, 2))
    state, goes_on = None, 0
    for scan in range(1, SHARDS * cycles + 1):
        found = counted(shards.where(F.col("shard") == scan % SHARDS), seen, longest, scan, "key long, first int, a long").withColumn(
            "since", F.lit(None).cast("int"))
        # ``a`` is what a phrase has above its share of the scans since its ``first``; one that isn't carried on has none.
        merged = (found if state is None else state.unionByName(found)).groupBy("key", "first").agg(
            (F.sum("a") - share).alias("a"), F.min("since").alias("since"))
        most = F.col("a") + share * (scan + 1 - F.col("first"))
        merged.withColumn("since", F.coalesce("since", F.when(most >= least, scan))).where(
            (F.col("since") == scan) | (F.col("a") > 0) & (F.col("first") + SHARDS - 1 > scan)).write.parquet(f"{folder}/{scan}")
        state = spark.read.parquet(f"{folder}/{scan}")
        remove_folder(spark, f"{folder}/{scan - 1}")
        new = state.where(F.col("since") == scan).groupBy(F.shiftright("key", KEY_BITS - SLOT_BITS).cast("int").alias("slot")).agg(
            F.min(size).alias("size")).toArrow()
        fresh = new.filter(pa.array(seen[new["slot"].to_numpy()] == 0))
        seen[fresh["slot"].to_numpy()] = scan
        # Also a phrase whose slot was taken before may have longer ones that are still to be counted.
        if (pc.min(new["size"]).as_py() or longest) < cycles:
            goes_on = scan
        if scan >= SHARDS and goes_on + SHARDS <= scan:
            break
    spelled = counted(shards, seen, longest, scan + 1, "lang string, size int, phrase string, a long", spell=True).groupBy("lang", "size", "phrase").agg(F.sum("a").alias("a"))
    return cut_lineage(spelled.where((F.col("a") >= least) | (F.col("size") == 0)))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of each ``lang`` whose words belong together.

    A phrase of 2 to ``longest`` words that occurs at least ``least`` times (``a``) is cut in two where its parts
    (``l`` and ``r`` times) fit worst: ``score`` is the least ``2,000,000 * a / (l + r)``, rounded down. Phrases that
    stand inside a longer one in ``covered`` percent of their places are left out. ``n`` is the number of all words.

    Words are parted by blanks and lose the case of A to Z; phrases don't cross ``.,;:!?`` or line ends. A null
    text is empty, a null language ``und``. Rows may repeat, and each counts. An empty table gives no rows.
    """
    counts = phrase_counts(docs, least, longest)
    known = broadcast_if_small(counts.where("size > 0").select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("a").alias("_n")))
    candidates = counts.where("size > 1")
    word = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(word, start, size), " ")
    # Each part of each cut asks for its own count.
    halves = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumn("part", F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), part(F.lit(1), F.col("k")).alias("text")),
        F.struct(F.lit(False).alias("is_first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("text")))))
    scored = (
        halves.join(known, (F.col("lang") == F.col("_lang")) & (F.col("part.text") == F.col("_part")))
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("part.is_first"), F.col("_n"))).alias("l"), F.max(F.when(~F.col("part.is_first"), F.col("_n"))).alias("r"))
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)"))
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = candidates.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(F.array_distinct(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: part(i, n)))))).alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return (
        scored.join(inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer")), ["lang", "phrase"], "left")
        .where(F.col("longer").isNull() | F.expr(f"100 * cast(longer as decimal(20, 0)) < {covered} * cast(a as decimal(20, 0))"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .join(broadcast_if_small(totals), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def document_phrases_query(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents, 2,000 for each language."""
    return collocations(read_table(spark, root, "documents"))
