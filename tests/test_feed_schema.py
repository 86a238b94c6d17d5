"""Feed schemas against a plain recursive walk. The documents are made up for the tests, or those of the feeds."""

import json
from collections import Counter

from eltkit.plans.feed_schema import FEEDS, feed_schema_query, json_schema

NAMES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def walk(value, path):
    inner = value.items() if isinstance(value, dict) else [("[]", x) for x in value] if isinstance(value, list) else []
    for key, x in inner:
        at = path + key if key == "[]" and isinstance(value, list) else f"{path}.{key}" if path else key
        yield at, NAMES[type(x)]
        yield from walk(x, at)


def schema(frame, *keys):
    return {tuple(r[k] for k in (*keys, "path", "type")): (r.documents, r.occurrences) for r in frame.collect()}


def test_paths_and_types_of_odd_documents(spark):
    texts = ['{"a": [1, 2.5, "3", null, [true], {"b": {}}], "A": 1e400, "a.b": ""}', '{"a": 1, "a": "x"}', "[[], [0]]", "7", "null", "{}", "",
             "{'a': 1}", '{"a": 1} x', '{"a": NaN}', '{"a": 1', None, "[" * 100_000, ' {"a" : 1 }\n', '{"a": 1}']
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, path int")
    assert schema(json_schema(frame, "text")) == {
        ("a", "array"): (1, 1), ("a[]", "number"): (1, 2), ("a[]", "string"): (1, 1), ("a[]", "null"): (1, 1), ("a[]", "array"): (1, 1),
        ("a[][]", "boolean"): (1, 1), ("a[]", "object"): (1, 1), ("a[].b", "object"): (1, 1), ("A", "number"): (1, 1), ("a.b", "string"): (1, 1),
        ("a", "number"): (3, 3), ("a", "string"): (1, 1), ("[]", "array"): (1, 2), ("[][]", "number"): (1, 1), ("", "invalid"): (6, 6)}
    assert json_schema(frame.where("false"), "text").count() == 0


def test_feeds_equal_a_recursive_walk(spark, odd):
    expected = {}
    for feed, column in FEEDS.items():
        for (text,) in spark.read.parquet(f"{odd}/{feed}.parquet").select(column).collect():
            try:
                found = Counter(walk(json.loads(text), ""))
            except ValueError:
                found = Counter([("", "invalid")])
            for key, n in found.items():
                documents, occurrences = expected.get((feed, *key), (0, 0))
                expected[feed, *key] = documents + 1, occurrences + n
    assert len(expected) > 30 and schema(feed_schema_query(spark, odd), "feed") == expected
