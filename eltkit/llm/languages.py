"""Language proportions of documents by expectation maximisation over letter n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import held_out, text_or_empty
from eltkit.session import read_table

FOLDS = 5
# About as many texts at most teach each language; of a rarer one, all do.
TRAINING_ROWS = 20_000
GRAM_BYTES = 4
BUCKETS = 1 << 16
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
# ASCII signs and digits become spaces, so that only letters tell languages apart.
LETTERS = bytes(x if chr(x).isalpha() or x > 127 else 32 for x in range(256))


def gram_counts(text: str, chunk: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's n-grams of ``GRAM_BYTES`` UTF-8 bytes, and how often each occurs."""
    data = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8)
    total = np.zeros(BUCKETS, np.int64) if len(data) > chunk else None
    for start in range(0, max(1, len(data) - GRAM_BYTES + 1), chunk):
        part = data[start:start + chunk + GRAM_BYTES - 1]
        last = len(part) - GRAM_BYTES + 1
        code = np.zeros(max(last, 0), np.uint32)
        for i in range(GRAM_BYTES):
            code = code * np.uint32(257) + part[i:i + last]
        # Runs of spaces hold no letter.
        code = (code[code != np.uint32(32 * (257**3 + 257**2 + 257 + 1) % 2**32)] * np.uint32(2654435761)) >> np.uint32(16)
        if total is None:
            return np.unique(code, return_counts=True)
        total += np.bincount(code, minlength=BUCKETS)
    grams = np.flatnonzero(total)
    return grams, total[grams]


def mixture(chances: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the languages (rows of ``chances``) that make the counted n-grams likeliest, and the log
    likelihood. Expectation shares each n-gram out among the languages, maximisation adds the shares."""
    share = np.full(len(chances), 1 / len(chances))
    total = counts.sum()
    for _ in range(rounds if len(chances) > 1 else 0):
        new = share * (chances @ (counts / (share @ chances))) / total
        moved, share = np.abs(new - share).max(), new
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(share @ chances))


class LanguageModel:
    """N-gram chances per language; ``penalty`` is what a further language must gain in log likelihood, for
    each doubling of the text's n-grams."""

    def __init__(self, languages: list[str], counts: np.ndarray, penalty: float = 2.0):
        self.languages, self.penalty = np.array(languages, object), penalty
        self.chances = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)

    def proportions(self, text: str) -> dict[str, float]:
        """Languages of a text and their shares, largest first; none for a text without letters."""
        if not len(self.languages) or not LETTER.search(text):
            return {}
        grams, counts = gram_counts(text)
        chances = self.chances[:, grams]
        share, fit = mixture(chances, counts)
        cost = self.penalty * np.log2(counts.sum() + 1)
        # The set of all languages fits best; drop the least while that costs less than it saves.
        order = np.argsort(-share, kind="stable")
        single = np.log(chances) @ counts
        if single.max() >= fit - cost:
            return {self.languages[single.argmax()]: 1.0}
        best = (fit - cost * len(order), order, share[order])
        for size in range(len(order) - 1, 0, -1):
            share, fit = mixture(chances[order[:size]], counts)
            if fit - cost * size >= best[0]:
                best = (fit - cost * size, order[:size], share)
        found = sorted(zip(-best[2], best[1]))
        return {self.languages[n]: float(-x) for x, n in found}


def train(docs: DataFrame, most_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn n-gram chances from rows with ``text`` and ``lang``: all rows of a language that has at most
    ``most_rows``, and about ``most_rows`` of any other, chosen by the hash of the text, so that copies are chosen
    together. Rows with a null in either teach nothing."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    steps = labelled.groupBy("lang").agg(F.ceil(F.count("*") / most_rows).alias("step"))
    sample = labelled.join(F.broadcast(steps), "lang").where(F.pmod(F.xxhash64("text"), "step") == 0).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                grams, counts = gram_counts(text.as_py())
                totals.setdefault(lang.as_py(), np.zeros(BUCKETS, np.int64))[grams] += counts
        for lang, total in totals.items():
            grams = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams), pa.array(total[grams])], ["lang", "gram", "count"])

    # At most BUCKETS rows a language reach the driver.
    rows = sample.mapInArrow(count, "lang string, gram long, count long").groupBy("lang", "gram").agg(
        F.sum("count").alias("count")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object)) if languages else [], rows["gram"]] = rows["count"]
    return LanguageModel(languages, counts)


def detect(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``languages`` (a map from language to its share of the whole text), ``lang_pred`` (the largest) and
    ``score`` (its share) to ``doc_id``. A text that is null or has no letters gets ``und`` with score 0."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.proportions(x.as_py()) for x in batch["text"]]
            first = [next(iter(x.items()), (UNKNOWN, 0.0)) for x in found]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([[*x.items()] for x in found], pa.map_(pa.string(), pa.float64())),
                pa.array([x[0] for x in first], pa.string()), pa.array([min(x[1], 1.0) for x in first], pa.float64()),
            ], ["doc_id", "languages", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        read, f"doc_id {kind}, languages map<string,double>, lang_pred string, score double")


def document_language_query(spark: SparkSession, root: str) -> DataFrame:
    """Main language of every document, by a model of the documents outside one fold of five."""
    docs = read_table(spark, root, "documents")
    model = train(docs.where(~held_out("doc_id", FOLDS)))
    return detect(docs, model).select("doc_id", held_out("doc_id", FOLDS).alias("held_out"), "lang_pred", "score", "languages")
