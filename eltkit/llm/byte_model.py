"""Score texts by prediction by partial matching over bytes, beside a plain word-frequency score.

The model is a trie of contexts: which bytes followed each run of up to four bytes in the training texts, and
how often. A byte is predicted from the four before it. If it never followed them, it escapes to the last three
and so on, with an escape estimate of distinct bytes over occurrences, and bytes that the longer context could
have coded are excluded there.

The trie grows with the corpus and is never held whole. Texts are read in blocks, and each block asks only for
the distinct runs and words that it holds. Contexts that end in the same three bytes form a branch, which one
task can work out by itself with the counts of runs of three bytes, of which there can't be more than 2 to
the 24th.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.llm.texts import held_out, text_or_empty
from eltkit.session import cut_lineage, job_dir, read_table

# Never a byte of UTF-8: stands before and after every text.
EDGE = b"\xff"
BLOCK_BYTES = 32 << 20
FOLDS = 10
ORDER = 4
# Contexts up to this length are shared by all branches.
SHARED_ORDER = 2
BRANCH_RUNS = 500_000


def blocks(batch: pa.RecordBatch, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into stretches of rows with about ``most`` bytes of text."""
    ends = np.cumsum([len(x.as_buffer()) for x in batch["text"]])
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_runs(text: bytes, chunk: int = 1 << 22) -> Iterator[np.ndarray]:
    """For every byte of a text and its end, the byte and the four before it as one number."""
    data = np.frombuffer(EDGE * ORDER + text + EDGE, np.uint8)
    for start in range(0, len(data) - ORDER, chunk):
        part = data[start:start + chunk + ORDER]
        run = np.zeros(len(part) - ORDER, np.int64)
        for i in range(ORDER + 1):
            run <<= 8
            run |= part[i:i + len(run)]
        yield run


def summed(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order, with the sums of their counts."""
    distinct, at = np.unique(runs, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def count_runs(texts: Iterable[bytes], most: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of the texts and their counts, taking about ``most`` runs at a time."""
    found, held, size = [], [], 0
    for run in (x for text in texts for x in text_runs(text)):
        held.append(run)
        size += len(run)
        if size >= most:
            found.append(np.unique(np.concatenate(held), return_counts=True))
            held, size = [], 0
    found.append(np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True))
    return summed(*map(np.concatenate, zip(*found)))


class Contexts:
    """The contexts of one length, and through ``shorter`` those of every length below.

    ``runs`` are contexts with the byte that followed, distinct and in order. Of each context are kept its
    occurrences, its number of distinct bytes, and how often these follow the next shorter context.
    """

    def __init__(self, order: int, runs: np.ndarray, counts: np.ndarray, shared: Contexts | None = None):
        self.order, self.runs, self.counts = order, runs, np.append(counts, 0)
        tail = runs & 256**order - 1
        if order and not (shared and shared.order == order - 1):
            shared = Contexts(order - 1, *summed(tail, counts), shared)
        self.shorter = shared
        self.contexts, at = np.unique(runs >> 8, return_inverse=True)
        below = shared.counts[self.find(shared.runs, tail)] if order else counts
        # The last entry stands for contexts never seen.
        self.total, self.symbols, self.below = (
            np.bincount(at, x, len(self.contexts) + 1) for x in (counts, np.ones(len(runs)), below))

    @staticmethod
    def find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Where each wanted number stands in ``known``, or -1."""
        at = np.searchsorted(known, wanted)
        return np.where(np.append(known, -1)[at] == wanted, at, -1)

    def log_chances(self, runs: np.ndarray) -> np.ndarray:
        """log10 of the probability of each run's last byte after the bytes before it."""
        found, weight = np.zeros(len(runs)), np.zeros(len(runs))
        open_, gone, gone_symbols = np.ones(len(runs), bool), 0, 0
        level = self
        while level:
            own = runs & 256**(level.order + 1) - 1
            context = self.find(level.contexts, own >> 8)
            count, symbols = level.counts[self.find(level.runs, own)], level.symbols[context]
            # With no byte left to escape to, the seen ones share everything.
            escape = np.where(symbols < 256, symbols - gone_symbols, 0)
            total = level.total[context] - gone + escape
            hit = open_ & (count > 0)
            found[hit] = weight[hit] + np.log10(count[hit] / total[hit])
            open_ &= ~hit
            # A context without bytes of its own passes on everything.
            on = open_ & (total > 0)
            weight[on] += np.log10(escape[on] / total[on])
            gone, gone_symbols, level = level.below[context], symbols, level.shorter
        found[open_] = weight[open_] - np.log10(256 - gone_symbols[open_])
        return found


def run_chances(runs: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of its last byte, for distinct runs (``key``) with their number
    of occurrences in training (``trained``, 0 for those only asked for)."""
    low = runs.where("trained > 0").groupBy(F.col("key").bitwiseAND(256**(SHARED_ORDER + 1) - 1).alias("key")).agg(
        F.sum("trained").alias("trained")).orderBy("key").toPandas()
    shared = Contexts(SHARED_ORDER, low["key"].to_numpy(np.int64), low["trained"].to_numpy(np.int64))

    def score(branches: pa.Table) -> pa.Table:
        key, trained = (branches[x].to_numpy() for x in ("key", "trained"))
        seen = np.flatnonzero(trained)
        seen = seen[np.argsort(key[seen])]
        return pa.table({"key": key, "value": Contexts(ORDER, key[seen], trained[seen], shared).log_chances(key)})

    # A group holds whole branches.
    branch = F.shiftright("key", 8).bitwiseAND(256**(SHARED_ORDER + 1) - 1)
    groups = 256 + runs.count() // BRANCH_RUNS
    return runs.groupBy(F.pmod(F.xxhash64(branch), F.lit(groups))).applyInArrow(score, "key long, value double")


class Numbers(dict):
    """Numbers its keys in the order of their first use."""

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return self[key]

    def of(self, text: bytes) -> np.ndarray:
        """Numbers of a text's words in lower case and of its end, the empty word."""
        return np.array([*map(self.__getitem__, text.lower().split()), self[b""]], np.int64)


def score_documents(docs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Score every document's whole text with models of all documents outside one fold of ``folds``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency) and ``score`` (by the
    byte model). A null text is empty: it has the end alone. Repeated rows count as often as they occur.

    A block is a stretch of documents that one task read together. Each of its distinct words and runs is
    one row, so common ones cost a row per block rather than one per document.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    folder = job_dir(spark, "text-scores")
    texts = docs.select("doc_id", held_out("doc_id", folds).alias("held_out"), text_or_empty().cast("binary").alias("text"))
    schema = f"block long, row long, doc_id {kind}, held_out boolean, text binary, word binary, key long, trained long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            kinds = {"block": pa.int64(), "row": pa.int64(), **{x.name: x.type for x in batch.schema},
                     "word": pa.binary(), "key": pa.int64(), "trained": pa.int64()}

            def rows(n: int, **columns) -> pa.RecordBatch:
                columns["block"] = np.full(n, number)
                return pa.RecordBatch.from_arrays(
                    [pa.array(columns[x], y) if x in columns else pa.nulls(n, y) for x, y in kinds.items()], [*kinds])

            for block in blocks(batch):
                number += 1
                yield rows(len(block), row=np.arange(len(block)), **{x: block[x] for x in batch.schema.names})
                own, learns = [x.as_py() for x in block["text"]], [not x.as_py() for x in block["held_out"]]
                words = Numbers()
                numbers = [words.of(x) for x in own]
                learnt = np.concatenate([np.empty(0, np.int64), *[x for x, y in zip(numbers, learns) if y]])
                yield rows(len(words), word=list(words), key=np.arange(len(words)), trained=np.bincount(learnt, minlength=len(words)))
                run, count = count_runs(x for x, y in zip(own, learns) if y)
                other = count_runs(x for x, y in zip(own, learns) if not y)[0]
                run, count = summed(np.concatenate([run, other]), np.concatenate([count, np.zeros(len(other), np.int64)]))
                yield rows(len(run), key=run, trained=count)

    texts.mapInArrow(read, schema).write.parquet(f"{folder}/blocks")
    stored = spark.read.schema(schema).parquet(f"{folder}/blocks")

    same = Window.partitionBy("word")
    stored.where("word is not null").select(
        "block", "key", F.sum("trained").over(same).alias("count"), "trained",
        (F.row_number().over(same.orderBy("block")) == 1).alias("first")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    n, distinct = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("first") & (F.col("count") > 0))).first()

    runs = stored.where("word is null and text is null").select("block", "key", "trained")
    chances = run_chances(cut_lineage(runs.groupBy("key").agg(F.sum("trained").alias("trained"))))
    asked = words.select("block", F.lit(True).alias("is_word"), "key", F.col("count").cast("double").alias("value")).unionByName(
        runs.join(chances, "key").select("block", F.lit(False).alias("is_word"), "key", "value"))

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.sort_by("row")
        is_word, key, value = (found[x].to_numpy() for x in ("is_word", "key", "value"))
        count = value[is_word][np.argsort(key[is_word])]
        order = np.argsort(key[~is_word])
        run, chance, part = key[~is_word][order], value[~is_word][order], np.log10(count + 0.1)
        words, scores = Numbers(), []
        for text in texts["text"]:
            own = words.of(text.as_py())
            scores.append((len(own), int((count[own] > 0).sum()), float(part[own].sum()),
                           sum(float(chance[np.searchsorted(run, x)].sum()) for x in text_runs(text.as_py()))))
        return pa.table([texts["doc_id"], texts["held_out"], *map(pa.array, zip(*scores))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "word_score", "score"])

    scored = stored.where("text is not null").select("block", "row", "doc_id", "held_out", "text").groupBy("block").cogroup(
        asked.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, word_score double, score double")
    per_token = F.log10(F.lit(n + 0.1 * (distinct + 1)))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         (F.col("word_score") - F.col("n_tokens") * per_token).alias("base_score"), "score")


def text_probability_query(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under the corpus models."""
    return score_documents(read_table(spark, root, "documents"))
