"""A Merkle manifest of a table: one digest stands for all rows, and a short proof for each row in it.

Rows are leaves, grouped (by language, say) and ordered by id. Their places come from bitmaps, not from a sort:
ids set bits in words of 64, only words with a bit are kept, and a directory of bit counts at five widths gives
the number of ids before each word. With its place known, a row's digest goes into a slot of an array of
``2 ** BLOCK_BITS``, and arrays are hashed to one digest each, until a group has one left. The groups' digests, in
order of group, are hashed in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eltkit.operators.nested import dense_ids
from eltkit.operators.sizing import broadcast_if_small
from eltkit.session import cut_lineage, read_table

BLOCK_BITS = 12
# Ids are cut into words of 64, these into runs of 1,024, and those three times into runs of 65,536.
WORD_BITS, RUN_BITS = 6, (10, 16, 16, 16)
# Rows without an id stand before all others.
NO_ID = "-9223372036854775808L"


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value as text after its length in bytes and a colon, or ``-`` for a null."""
    texts = [x.cast("string") for x in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def earlier_leaves(nodes: DataFrame, runs: tuple[int, ...] = RUN_BITS) -> DataFrame:
    """Add ``before`` and ``total``, the leaves of the group at smaller keys and in all, to ``nodes`` (``grp``,
    ``key``, ``size``). No window holds more than one run of keys."""
    behind = lambda *by: F.coalesce(F.sum("size").over(
        Window.partitionBy(*by).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    if not runs:
        return nodes.withColumn("before", behind("grp")).withColumn("total", F.sum("size").over(Window.partitionBy("grp")))
    inner = nodes.withColumn("run", F.shiftright("key", runs[0])).withColumn("inner", behind("grp", "run"))
    outer = earlier_leaves(inner.groupBy("grp", F.col("run").alias("key")).agg(F.sum("size").alias("size")), runs[1:])
    return inner.join(outer.select("grp", F.col("key").alias("run"), "before", "total"), ["grp", "run"]).select(
        "grp", "key", "size", (F.col("before") + F.col("inner")).alias("before"), "total")


def with_slots(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the place of each leaf in its group by ``at`` and then ``leaf``, and ``total``, the group's
    leaves. ``leaves`` (``grp``, ``at``, ``leaf``) has no equal rows."""
    bit = "cast(at & 63 as int)"
    keyed = leaves.withColumn("key", F.shiftright("at", WORD_BITS))
    words = keyed.groupBy("grp", "key").agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"), F.count("*").alias("size"))
    placed = earlier_leaves(words.drop("bits")).join(words.drop("size"), ["grp", "key"])
    ranked = keyed.join(placed.drop("size"), ["grp", "key"]).withColumn(
        "slot", F.expr(f"before + bit_count(bits & ~shiftleft(-1L, {bit}))")).drop("key", "before", "bits")
    repeated = leaves.groupBy("grp", "at").count().where("count > 1")
    if repeated.isEmpty():
        return ranked
    # A bit stands for one leaf, so the further leaves of an id move those after it in the same word.
    moves = repeated.groupBy("grp", F.shiftright("at", WORD_BITS).alias("word")).agg(
        F.collect_list(F.struct("at", (F.col("count") - 1).alias("more"))).alias("moves"))
    numbered = dense_ids(leaves.join(repeated.select("grp", "at"), ["grp", "at"], "left_semi").select("grp", "at", "leaf"), ["grp", "at", "leaf"])
    nth = numbered.join(numbered.groupBy("grp", "at").agg(F.min("_id").alias("first")), ["grp", "at"]).select(
        "grp", "leaf", (F.col("_id") - F.col("first")).alias("nth"))
    return (
        ranked.withColumn("word", F.shiftright("at", WORD_BITS)).join(moves, ["grp", "word"], "left").join(nth, ["grp", "leaf"], "left")
        .withColumn("slot", F.expr("slot + coalesce(nth, 0) + coalesce(aggregate(filter(moves, x -> x.at < at), 0L, (n, x) -> n + x.more), 0)"))
        .drop("word", "moves", "nth")
    )


def digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels(nodes: list[str], total: int) -> list[list[str]]:
    """The nodes of one array and the levels above them: its full height, or up to one node if the group of
    ``total`` nodes fits into the array."""
    found = [nodes]
    for _ in range(min(BLOCK_BITS, (total - 1).bit_length())):
        found.append([digest(found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(found: list[list[str]], at: int) -> list[str]:
    """What a node is hashed with at each level: ``<`` or ``>`` for the side and the sibling, or nothing."""
    path = []
    for nodes in found[:-1]:
        other = at ^ 1
        path.append("" if other >= len(nodes) else "<>"[other > at] + nodes[other])
        at >>= 1
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for x in path:
        leaf = digest([x[1:], leaf] if x[:1] == "<" else [leaf, x[1:]])
    return leaf


def slots(rows: pa.Table) -> list[str]:
    """The digests of one array, each in its slot."""
    at = [x & (1 << BLOCK_BITS) - 1 for x in rows["slot"].to_pylist()]
    nodes = [""] * (max(at) + 1)
    for i, x in zip(at, rows["leaf"].to_pylist()):
        nodes[i] = x
    return nodes


def blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("slot", BLOCK_BITS))


def reduced(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``grp``, ``slot``, ``leaf``, ``total``) and what each round of hashing leaves, down to one a group."""
    def reduce(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        total = rows["total"][0].as_py()
        top, = levels(slots(rows), total)[-1]
        return pa.table({"grp": [key[0].as_py()], "slot": [key[1].as_py()], "leaf": [top], "total": [(total - 1 >> BLOCK_BITS) + 1]})

    rounds = [nodes]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1:
        rounds.append(cut_lineage(blocks(rounds[-1].select("grp", "slot", "leaf", "total")).groupBy("grp", "block").applyInArrow(
            reduce, "grp long, slot long, leaf string, total long")))
    return rounds


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add to ``nodes`` their siblings up to the root, given those (``path``) of the nodes ``above``."""
    def extend(rows: pa.Table, parent: pa.Table) -> pa.Table:
        found, upper = levels(slots(rows), rows["total"][0].as_py()), parent["path"][0].as_py()
        paths = [siblings(found, x & (1 << BLOCK_BITS) - 1) + upper for x in rows["slot"].to_pylist()]
        return pa.table({"grp": rows["grp"], "slot": rows["slot"], "leaf": rows["leaf"], "path": pa.array(paths, pa.list_(pa.string()))})

    return blocks(nodes).groupBy("grp", "block").cogroup(above.select("grp", F.col("slot").alias("block"), "path").groupBy("grp", "block")).applyInArrow(
        extend, "grp long, slot long, leaf string, path array<string>")


def manifest(rows: DataFrame, columns: list[str], row_id: str, group: str, claimed: dict[str, Column] | None = None) -> DataFrame:
    """The digest of every row (``leaf``), of its group (``subroot``) and of the table (``root``), and its proof.

    ``proof_sha256`` is the digest of the row's siblings from leaf to root. ``claimed`` replaces columns by what
    someone claims them to hold; ``folded_root`` is the root that the row so changed and its siblings lead to, and
    ``verified`` tells whether it is the table's.

    ``row_id`` is a whole number. Rows without one come first, a null group before the others, and rows that share
    an id stand in order of their digests. Rows equal in all ``columns`` are one leaf, and each gets its results.
    An empty table gives no rows.
    """
    values = {x: F.col(f"`{x}`") for x in columns}
    plain = row_digest(values)
    each = cut_lineage(
        rows.select(F.col(row_id).cast("long").alias("id"), F.col(group).alias("name"), plain.alias("leaf"),
                    (row_digest({**values, **claimed}) if claimed else plain).alias("claim"))
        .groupBy("id", "name", "leaf", "claim").agg(F.count("*").alias("copies")))
    names = cut_lineage(dense_ids(each.select("name").distinct(), ["name"], "grp").withColumn("grp", F.col("grp") - 1))
    named = each.join(broadcast_if_small(names.withColumnRenamed("name", "_name")), F.col("name").eqNullSafe(F.col("_name"))).select(
        "grp", F.expr(f"coalesce(id, {NO_ID})").alias("at"), "id", "leaf", "claim", "copies")
    leaves = cut_lineage(with_slots(named))
    rounds = reduced(leaves)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("grp"), F.col("grp").alias("slot"), "leaf", F.lit(names.count()).alias("total"))
    tops = reduced(subroots)
    root = (tops[-1].first() or {"leaf": None})["leaf"]
    paths = tops[-1].select("grp", "slot", F.array().cast("array<string>").alias("path"))
    for nodes in reversed(tops[:-1]):
        paths = with_paths(nodes, paths)
    paths = paths.select(F.col("slot").alias("grp"), F.lit(0).cast("long").alias("slot"), "path")
    for nodes in reversed(rounds[1:-1]):
        paths = with_paths(nodes, paths)

    def prove(held: pa.Table, parent: pa.Table) -> pa.Table:
        found, upper = levels(slots(held), held["total"][0].as_py()), parent["path"][0].as_py()
        proofs, folded = [], []
        for at, claim in zip(held["slot"].to_pylist(), held["claim"].to_pylist()):
            path = siblings(found, at & (1 << BLOCK_BITS) - 1) + upper
            proofs.append(digest([x[1:] for x in path]))
            folded.append(fold(claim, path))
        return pa.table({"grp": held["grp"], "id": held["id"], "leaf": held["leaf"], "copies": held["copies"],
                         "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())})

    if len(rounds) == 1:
        # Every group is a single leaf, so the groups' paths are theirs.
        rounds = [leaves, leaves]
    proven = blocks(rounds[0]).groupBy("grp", "block").cogroup(
        paths.select("grp", F.col("slot").alias("block"), "path").groupBy("grp", "block")).applyInArrow(
        prove, "grp long, id long, leaf string, copies long, proof_sha256 string, folded_root string")
    return (
        proven.join(broadcast_if_small(subroots.select(F.col("slot").alias("grp"), F.col("leaf").alias("subroot"))), "grp")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.col("id").alias(row_id), "leaf", "subroot", F.lit(root).cast("string").alias("root"), "proof_sha256", "folded_root",
                (F.col("folded_root") == F.lit(root)).alias("verified"))
    )


def document_manifest_query(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by language. To show what verification finds, a seventh of them claim one
    character more than they have."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return manifest(read_table(spark, root, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", {
        "n_chars": F.col("n_chars").cast("decimal(20,0)") + F.when(changed, 1).otherwise(0)})
