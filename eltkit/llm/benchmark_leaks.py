"""Find benchmark items in documents, word for word or paraphrased.

A document holds an item if enough of the item's words stand in it in order, close together, and carry enough of
the item's weight, which comes from document frequencies over the whole corpus. An index of each item's rarer
words names the stretches of text to compare; it passes over no stretch that could hold the item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import keyed, text_or_empty, unpacked
from eltkit.session import read_table

# Items searched for in one pass over the corpus; more are taken in further passes, which changes no result.
ITEMS_PER_PASS = 20_000
# Shorter items must stand word for word.
MIN_WORDS = 6
MIN_COSINE = 0.5
MIN_COMMON = 0.6
MIN_ANSWER = 0.5
# An item's words may be spread over a stretch of this many times its length.
SPREAD = 3
# ASCII letters, digits and bytes of longer characters stay, other signs part words.
SIGNS = bytes(x if chr(x).isalnum() or x > 127 else 32 for x in range(256))
# Longer signs in UTF-8: Latin and general punctuation, that of Chinese and Japanese, and full-width signs.
LONG_SIGNS = re.compile(
    rb"\xc2[\xa0-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf]|\xe2[\x80\x81][\x80-\xbf]|\xe3\x80[\x80-\x84\x88-\xbf]"
    rb"|\xe3\x83\xbb|\xef\xbc[\x80-\x8f\x9a-\xa0\xbb-\xbf]|\xef\xbd[\x80\x9b-\xa5]")
# Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile(
    rb"(?:\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xe3[\x80-\x83\x90-\xbf]|[\xe4-\xe9][\x80-\xbf]|\xef[\xa4-\xab])[\x80-\xbf]"
    rb"|\xf0[\xa0-\xb3][\x80-\xbf]{2}")
# All bytes but the first ones of these signs and characters.
OTHER_BYTES = bytes({*range(256)} - {0xC2, *range(0xE0, 0xEA), 0xEF, 0xF0})


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text; where a script has no spaces, every character is one."""
    if not text.isascii() and text.translate(None, OTHER_BYTES):
        text = UNSPACED.sub(rb" \g<0> ", LONG_SIGNS.sub(b" ", text))
    return text.translate(SIGNS).split()


def numbers(words: list[bytes], terms: dict[bytes, int]) -> np.ndarray:
    """The words' numbers among the benchmark's terms; every other word is number 0."""
    return np.fromiter(map(terms.get, words, repeat(0)), np.int32, len(words))


def document_frequency(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and how many documents there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[[0, *{*map(terms.get, split_words(text.as_buffer().to_pybytes()), repeat(0))} - {0}]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "count"])

    rows = docs.mapInArrow(count, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toPandas()
    found = np.zeros(len(terms) + 1)
    found[rows["term"].to_numpy(np.int64)] = rows["count"]
    return found, int(found[0])


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, one row of the table at a time as the bits of a number."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    row = full = (1 << len(a)) - 1
    for x in b:
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


class Items:
    """Benchmark items as numbers of their words, with an index of their rarer words.

    A text that holds ``least`` of an item's words lacks at most the others, so of any larger group of them it
    holds some. The index has such a group for each item, the rarest words, of which ``hits`` must be there.
    """

    def __init__(self, ids: list, words: list[np.ndarray], answers: list[np.ndarray | None], weight: np.ndarray):
        self.ids, self.words, self.answers, self.weight = ids, words, answers, weight
        size = np.array([len(x) for x in words], np.int64)
        short = size < MIN_WORDS
        self.least = np.where(short, size, np.ceil(MIN_COMMON * size - 1e-9)).astype(np.int64)
        self.reach = np.where(short, size, SPREAD * size)
        self.hits = np.zeros(len(words), np.int64)
        pairs = [np.empty((2, 0), np.int64)]
        for item in np.flatnonzero(size):
            term, n = np.unique(words[item], return_counts=True)
            order = np.argsort(-weight[term], kind="stable")
            held, spare = np.cumsum(n[order]), size[item] - self.least[item]
            last = np.searchsorted(held, spare + 1 + size[item] // 5)
            self.hits[item] = held[last] - spare
            pairs.append(np.stack([term[order[:last + 1]], np.full(last + 1, item)]))
        term, item = np.concatenate(pairs, axis=1)
        self.listed = item[np.argsort(term, kind="stable")]
        self.count = np.bincount(term, minlength=len(weight))
        self.first = np.cumsum(self.count) - self.count

    def near(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the stretches of a text that may hold them: item, start, end."""
        at = np.flatnonzero(self.count[words])
        n = self.count[words[at]]
        item = self.listed[np.arange(n.sum()) + np.repeat(self.first[words[at]] - np.cumsum(n) + n, n)]
        order = np.argsort(item, kind="stable")
        item, at = item[order], np.repeat(at, n)[order]
        # The last of the words needed from each one on; it must be of the same item and within reach.
        last = np.arange(len(item)) + self.hits[item] - 1
        i = np.flatnonzero(last < len(item))
        last = last[i]
        i, last = (x[(item[i] == item[last]) & (at[last] - at[i] < self.reach[item[i]])] for x in (i, last))
        held: tuple[int, int, int] | None = None
        for own, start, end in zip(item[i].tolist(), (at[last] - self.reach[item[i]] + 1).tolist(), (at[i] + self.reach[item[i]]).tolist()):
            if held and held[0] == own and start <= held[2]:
                held = own, held[1], end
                continue
            if held:
                yield held
            held = own, max(0, start), end
        if held:
            yield held

    def best_stretch(self, item: int, words: list[int]) -> tuple[int, int]:
        """The most words of an item that stand in order within its reach, and where that stretch starts."""
        own, reach = self.words[item].tolist(), int(self.reach[item])
        most, best, known = common_words(own, words), (0, 0), set(own)
        if most < self.least[item]:
            return best
        for start in (i for i, x in enumerate(words) if x in known):
            found = common_words(own, words[start:start + reach])
            if found > best[0]:
                best = found, start
            if found == most:
                break
        return best

    def cosine(self, item: int, words: np.ndarray) -> float:
        """Cosine of an item's word weights and those of its words that a stretch holds; other words count nothing."""
        term, n = np.unique(self.words[item], return_counts=True)
        own = n * self.weight[term]
        held = np.minimum(n, (words[:, None] == term).sum(0)) * self.weight[term]
        return float(own @ held / max(np.sqrt((own @ own) * (held @ held)), 1e-9))

    def leaks(self, words: np.ndarray) -> Iterator[tuple[int, float, float]]:
        """Items that a text holds: item, cosine and share of the item's words found in order."""
        best: dict[int, tuple[float, float]] = {}
        for item, start, end in self.near(words):
            common, at = self.best_stretch(item, words[start:end].tolist())
            if not common or common < self.least[item]:
                continue
            start, size, answer = start + at, len(self.words[item]), self.answers[item]
            cosine = self.cosine(item, words[start:start + self.reach[item]])
            if answer is not None:
                margin = size + len(answer)
                around = words[max(0, start - margin):start + self.reach[item] + margin]
                if np.isin(answer, around).sum() < MIN_ANSWER * len(answer):
                    continue
            if cosine >= MIN_COSINE:
                best[item] = max(best.get(item, (0.0, 0.0)), (common / size, cosine))
        for item, (share, cosine) in best.items():
            yield item, cosine, share


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it holds: ``doc_id``, ``item_id``, ``cosine`` and
    ``common``, the share of the item's words that stand in the document in order.

    Where an item has an ``answer``, half of the answer's words must stand nearby too. Items of fewer than
    ``MIN_WORDS`` words are found word for word, so an item of one word is found wherever that word stands. Null
    texts match nothing. Repeated documents and items give repeated rows.
    """
    lowered = lambda text: F.lower(text).cast("binary")
    texts = docs.select("doc_id", lowered(text_or_empty()).alias("text"))
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.where("text is not null").select("item_id", lowered(F.col("text")).alias("text"), lowered(answer).alias("answer"))
    passes = 1 + items.count() // ITEMS_PER_PASS
    kinds = {**dict(benchmark.dtypes), **dict(docs.dtypes)}

    def search(part: DataFrame) -> DataFrame:
        rows = part.collect()
        terms: dict[bytes, int] = {}
        number = lambda text: np.array([terms.setdefault(x, len(terms) + 1) for x in split_words(bytes(text))], np.int32)
        words = [number(x.text) for x in rows]
        answers = [None if x.answer is None else np.unique(number(x.answer)) for x in rows]
        found, total = document_frequency(texts.select("text"), terms)
        # Words of every document keep some weight, so that a passage copied everywhere is still found.
        weight = np.log((total + 1) / (np.append(0, found[1:]) + 1)) + 1
        known = Items([x.item_id for x in rows], words, answers, weight)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                got = [(row, known.ids[item], *scores) for row, text in enumerate(batch["text"])
                       for item, *scores in known.leaks(numbers(split_words(text.as_buffer().to_pybytes()), terms))]
                row, item, cosine, common = zip(*got) if got else ([], [], [], [])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array(item), pa.array(cosine, pa.float64()), pa.array(common, pa.float64())]
                    if got else [pa.array([], x) for x in (batch["doc_id"].type, pa.int64(), pa.float64(), pa.float64())],
                    ["doc_id", "item_id", "cosine", "common"])

        return texts.mapInArrow(read, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, cosine double, common double")

    return reduce(DataFrame.unionByName, [
        search(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)) for n in range(passes)])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, in the columns they came with. Rows that share an id, or have
    none, are judged each by its own text."""
    rows = keyed(docs)
    leaked = find(rows.select(F.col("key").alias("doc_id"), F.col("doc.text").alias("text")), benchmark).select(F.col("doc_id").alias("key")).distinct()
    return unpacked(rows.join(leaked, "key", "left_anti"), docs.columns)


def benchmark_leak_query(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
