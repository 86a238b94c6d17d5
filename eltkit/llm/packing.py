"""Tokenise documents and pack them into training sequences by bounded-space online best fit."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from eltkit.llm.texts import text_or_empty
from eltkit.session import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
OPEN_BINS = 1024
DOCUMENTS_PER_TASK = 50_000


class WordIds(dict):
    """Token ids by stretch of text without a space, for a byte-pair tokenizer with word ends, whose tokens
    never reach across spaces.

    Most stretches of a corpus are rare words, so what counts is the time for a new one. The merges are
    given to tiktoken, which applies them five times as fast as tokenizers does; the end of a word becomes a
    byte that UTF-8 lacks. Stretches beyond Latin letters and ASCII signs, where normalisation could
    matter, go to tokenizers itself.
    """

    WORD_END = b"\xff"
    PLAIN = re.compile("[!-~¡-ɏ]+")
    PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, model: str, most: int = 300_000):
        self.tokenizer, self.most = Tokenizer.from_str(model), most
        # The names of special tokens are ordinary text when they stand in a document.
        self.tokenizer.encode_special_tokens = True
        bpe = json.loads(model)["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(x): x for x in printable} | {chr(256 + n): x for n, x in enumerate(sorted({*range(256)} - {*printable}))}
        merged = ["".join(x if isinstance(x, list) else x.split(" ")) for x in bpe["merges"]]
        # In order of rank: single bytes, bytes that end a word, then the merges.
        tokens = [*sorted(signs, key=signs.get), *[x + "</w>" for x in sorted(signs, key=signs.get)], *merged]
        to_bytes = lambda x: bytes(map(signs.get, x.removesuffix("</w>"))) + self.WORD_END * x.endswith("</w>")
        self.ids = [bpe["vocab"][x].to_bytes(4, "little") for x in tokens]
        self.merge = tiktoken._tiktoken.CoreBPE({to_bytes(x): n for n, x in enumerate(tokens)}, {}, r"\S+").encode_single_piece

    def __missing__(self, part: str) -> bytes:
        if part.isascii() or self.PLAIN.fullmatch(part):
            word = part.lower()
            words = [word] if word.isalpha() else self.PARTS.findall(word)
            ids = b"".join([self.ids[n] for x in words for n in self.merge(x.encode() + self.WORD_END)])
        else:
            ids = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document, followed by ``END_OF_DOCUMENT`` and cut into pieces of ``longest``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). A null or empty text is one piece with the end id alone. The tokenizer
    file is read once and sent along, so executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(model.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows, pieces = [], []
                for row, text in enumerate(batch["text"][at:at + 1000], at):
                    ids = words.encode(text.as_py()) + end
                    for n, start in enumerate(range(0, len(ids), 4 * longest)):
                        rows.append(row)
                        pieces.append((n, start // 4, min(longest, (len(ids) - start) // 4), ids[start:start + 4 * longest]))
                piece, start, length, ids = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenBins:
    """A fixed number of open sequences, found by their free space through a bitset.

    Bit ``n`` of ``spaces`` is set while a sequence with ``n`` free tokens is open. A piece goes where the
    least space is left over; if it fits nowhere and all bins are open, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.spaces, self.bins, self.open, self.made = 0, [[] for _ in range(capacity + 1)], 0, 0

    def take(self, free: int) -> int:
        bin_ = self.bins[free].pop()
        if not self.bins[free]:
            self.spaces ^= 1 << free
        self.open -= 1
        return bin_

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece."""
        fits = self.spaces >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            bin_ = self.take(free)
        else:
            if self.open >= self.most:
                self.take((self.spaces & -self.spaces).bit_length() - 1)
            free, bin_, self.made = self.capacity, self.made, self.made + 1
        left = free - length
        if left:
            self.bins[left].append(bin_)
            self.spaces |= 1 << left
            self.open += 1
        return bin_, self.capacity - free


def pack(pieces: DataFrame, tasks: int = 1, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (column ``length``).

    Pieces are dealt to ``tasks`` tasks by the hash of document and piece, and each packs its own
    sequences, so at most ``open_bins`` sequences a task end up partly filled.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(capacity, open_bins), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])], [*batch.schema.names, "sequence_id", "offset"])

    schema = StructType(list(pieces.schema.fields)).add("sequence_id", LongType()).add("offset", LongType())
    return pieces.repartition(tasks, F.xxhash64("doc_id", "piece")).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenise documents and place every piece in a training sequence. The token ids stay with their piece, so
    a sequence is its pieces' ``ids`` joined in the order of ``offset``."""
    return pack(token_pieces(docs, tokenizer_file), 1 + docs.count() // DOCUMENTS_PER_TASK)


def packed_sequences_query(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 4096, with the CRC-32 of their ids."""
    packed = pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
