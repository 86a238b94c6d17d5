"""Secrets in text: known forms by pattern, others by comparing two character models.

One Markov model has learnt random strings, the other ordinary identifiers and words. A token is a secret if
the first makes it likelier by enough.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import text_or_empty
from eltkit.session import read_table

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
# Shorter runs are dropped, so a least length finds the same ones sooner.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# Tokens that the models judge. Shorter ones have too few characters to tell a key from a name.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# Names of variables and constants, such as ``user_name`` and ``USER_NAME``, for each word of the text: they join words
# by one of these characters where texts have a blank.
NAMES = 0.05
JOINTS = "_-/"
TRAINING_ROWS = 20_000
SPAN = "array<struct<kind:string,start:int,end:int,score:double>>"


LETTERS = string.ascii_letters + string.digits
# Characters that services draw their keys from.
ALPHABETS = [string.hexdigits[:16], string.ascii_uppercase + string.digits, LETTERS, LETTERS + "+/_-", string.ascii_letters, string.ascii_lowercase]


def random_strings(n: int = 6000, seed: int = 7, shortest: int = 16, longest: int = 48) -> list[str]:
    """Labelled samples of the random class: keys as services issue them, from each alphabet in turn."""
    draw = random.Random(seed)
    return ["".join(draw.choices(ALPHABETS[i % len(ALPHABETS)], k=draw.randint(shortest, longest))) for i in range(n)]


class MarkovRatio:
    """How much likelier a token's characters follow each other in random strings than in ordinary ones, as the log
    ratio of the whole token. Two characters that follow each other again tell nothing new, so they count once; a line
    of dashes is no key. A token is a secret above ``threshold``: e to the 10th, or 22,000, to one."""

    def __init__(self, ordinary: np.ndarray, threshold: float = 10.0):
        ordinary = ordinary.astype(float)
        for joint in map(ord, JOINTS):
            ordinary[joint] += NAMES * ordinary[ord(" ")]
            ordinary[:, joint] += NAMES * ordinary[:, ord(" ")]
        capital = np.array([ord(chr(x).upper()) for x in range(128)])
        np.add.at(ordinary, (capital[:, None], capital), NAMES * ordinary)
        chances = lambda x: np.log((x + 0.1) / (x + 0.1).sum(1, keepdims=True))
        self.ratio, self.threshold = chances(self.count(random_strings())) - chances(ordinary), threshold

    @staticmethod
    def count(tokens: Iterable[str]) -> np.ndarray:
        """How often each ASCII character follows each other one."""
        data = np.frombuffer(" ".join(tokens).encode("ascii", "replace"), np.uint8) & 127
        return np.bincount(data[:-1].astype(np.int64) << 7 | data[1:], minlength=1 << 14).reshape(128, 128)

    def score(self, token: str) -> float:
        data = np.frombuffer(token.encode(), np.uint8).astype(np.int64)
        return float(self.ratio.ravel()[np.unique(data[:-1] << 7 | data[1:])].sum())


def train(docs: DataFrame, most_rows: int = TRAINING_ROWS) -> MarkovRatio:
    """Learn ordinary strings from the words and identifiers of about ``most_rows`` documents, chosen by the hash
    of the text; tokens in a known form of secret are left out, which labels the rest as ordinary."""
    step = 1 + docs.count() // most_rows
    sample = docs.select(text_or_empty().alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(step)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((128, 128), np.int64)
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py()
                for pattern in (ASSIGN, ACCESS, HEX):
                    text = pattern.sub(" ", text)
                total += MarkovRatio.count(re.findall(r"[A-Za-z0-9_/+=-]{4,}", text))
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total.ravel()[pair])], ["pair", "count"])

    rows = sample.mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toPandas()
    ordinary = np.zeros(1 << 14)
    ordinary[rows["pair"].to_numpy(np.int64)] = rows["count"]
    return MarkovRatio(ordinary.reshape(128, 128))


def spans(text: str, model: MarkovRatio) -> list[tuple[str, int, int, float]]:
    """Secrets of a text by start, then kind: ``assign`` (a value given to a password or key), ``access`` (an access
    key id), ``hex`` and ``random`` (found by the models, clear of the others). Positions count code points."""
    found = []
    low = text.lower()
    if any(x in low for x in KEYWORDS):
        found += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    known = iter(sorted(x[1:3] for x in found))
    start, end = next(known, (len(text) + 1, 0))
    more = []
    for m in CANDIDATE.finditer(text):
        while end <= m.start() and end:
            start, end = next(known, (len(text) + 1, 0))
        if m.end() <= start and (score := model.score(m[0])) > model.threshold:
            more.append(("random", *m.span(), score))
    order = {"assign": 0, "access": 1, "hex": 2, "random": 3}
    return sorted(found + more, key=lambda x: (x[1], order[x[0]]))


def find(docs: DataFrame, model: MarkovRatio) -> DataFrame:
    """``doc_id`` and ``spans`` of every row's whole text. A null text is empty; equal rows get equal spans."""
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), y)) for y in spans(x.as_py(), model)] for x in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        read, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPAN}")


def joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    docs = read_table(spark, root, "documents")
    base = ["assign", "access", "hex"]
    n = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return find(docs, train(docs)).select(
        "doc_id", *map(n, base), F.sha2(joined(F.filter("spans", lambda x: x.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
