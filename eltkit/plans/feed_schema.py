"""The schema of JSON feeds as their documents have it: every path, the types found there and how often.

Comparing two runs shows when a feed gains, loses or retypes a field.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions.json import reject_constant
from eltkit.session import read_table

# Landed JSON feeds: the table and its column of documents.
FEEDS = {"card_feed": "doc", "game_logs": "raw_log", "device_docs": "src"}
TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


class Members(dict):
    """A JSON object whose ``items`` keep keys that occur more than once."""

    def __init__(self, pairs: list[tuple[str, object]]):
        self.pairs = pairs


# Numbers only need to be told from other values, so none is converted.
DECODER = json.JSONDecoder(object_pairs_hook=Members, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0, parse_constant=reject_constant)


def values(text: str) -> Iterator[tuple[str, str]]:
    """Path and type of every value inside a JSON document, at any depth."""
    try:
        left = [("", DECODER.decode(text))]
    except (ValueError, RecursionError):
        yield "", "invalid"
        return
    while left:
        path, value = left.pop()
        if isinstance(value, Members):
            inner = [(f"{path}.{key}" if path else key, x) for key, x in value.pairs]
        elif isinstance(value, list):
            inner = [(f"{path}[]", x) for x in value]
        else:
            continue
        for at, x in inner:
            yield at, "object" if isinstance(x, Members) else TYPES[type(x)]
        left += inner


def json_schema(docs: DataFrame, column: str) -> DataFrame:
    """Every ``path`` and ``type`` in the JSON texts of ``column``: the ``documents`` that hold such a value and its
    ``occurrences``.

    A path is made of keys joined by dots, with ``[]`` for each step into an array. Text that isn't JSON, or is nested
    too deeply to be read (thousands of levels), counts as one value of type ``invalid`` with an empty path. Null
    texts are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, occurrences = Counter(), Counter()
            for text in batch[0].to_pylist():
                found = Counter(values(text))
                occurrences.update(found)
                documents.update(found.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in documents], pa.string()), pa.array([x[1] for x in documents], pa.string()),
                 pa.array(documents.values(), pa.int64()), pa.array([occurrences[x] for x in documents], pa.int64())],
                ["path", "type", "documents", "occurrences"])

    counted = docs.select(column).where(F.col(column).isNotNull()).mapInArrow(count, "path string, type string, documents long, occurrences long")
    return counted.groupBy("path", "type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def feed_schema_query(spark: SparkSession, root: str) -> DataFrame:
    """The schema of every landed feed."""
    first, *others = [json_schema(read_table(spark, root, name), column).select(F.lit(name).alias("feed"), "*") for name, column in FEEDS.items()]
    for other in others:
        first = first.unionByName(other)
    return first
