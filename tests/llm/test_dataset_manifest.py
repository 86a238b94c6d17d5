"""The manifest against a plain recursive one. The rows are made up for the tests."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eltkit.llm import dataset_manifest as dm

COLUMNS = ["id", "kind", "value"]


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(row):
    return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes):
    """The root over ``nodes`` and the siblings of each, from below."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append([("<" if i % 2 else ">", x) for x in nodes[i ^ 1:(i ^ 1) + 1]])
        nodes, at = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def expected(rows):
    order = lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))
    groups = [list(x) for _, x in groupby(sorted(set(rows), key=order), key=lambda r: r[1])]
    below = [tree([leaf_of(r) for r in x]) for x in groups]
    root, above = tree([x[0] for x in below])
    found = {}
    for group, (subroot, paths), upper in zip(groups, below, above):
        for row, path in zip(group, paths):
            folded = leaf_of((row[0], row[1], row[2] if row[2] is None else row[2] + 1))
            for level in path + upper:
                folded = h("".join([x for s, x in level if s == "<"] + [folded] + [x for s, x in level if s == ">"]))
            proof = h("".join(x for level in path + upper for _, x in level))
            found[row] = (row[0], leaf_of(row), subroot, root, proof, folded, folded == root)
    return sorted((found[r] for r in rows), key=str)


@pytest.mark.parametrize("rows", [
    [(i * i * 7919 - 10**6, "abc"[i % 7 % 3], i) for i in range(150)] + [(2**62, "a", None), (-2**63, "a", 1), (2**63 - 1, "a", 5)],
    [(i, "one", None if i % 5 else i) for i in range(65)] + [(None, "one", 3), (None, None, 3), (None, "one", 4)],
    [(i // 3, "many" if i % 4 else "é", i % 5) for i in range(90)] * 2 + [(7, "many", i) for i in range(40)],
    [(1, "x", 1), (1, "y", 1), (2, None, 1), (3, "", 1)],
    [(5, None, None)],
], ids=["sparse", "nulls", "repeated ids", "single leaves", "one row"])
@pytest.mark.parametrize("bits", [2, 12])
def test_every_digest_equals_the_recursive_one(spark, monkeypatch, rows, bits):
    monkeypatch.setattr(dm, "BLOCK_BITS", bits)
    frame = spark.createDataFrame([(*r, "leaf", 0) for r in rows], "id long, kind string, value long, leaf string, copies int")
    result = dm.manifest(frame, COLUMNS, "id", "kind", {"value": F.col("value") + 1})
    assert sorted((tuple(r) for r in result.collect()), key=str) == expected(rows)


def test_an_empty_table_has_no_proofs(spark):
    assert dm.manifest(spark.createDataFrame([], "id long, kind string, value long"), COLUMNS, "id", "kind").count() == 0
