"""Flattening nested data: lateral flatten of JSON arrays, split strings and relationalize."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.session import cut_lineage


def flatten_array(df: DataFrame, variant_col: str, path: str, index: str = "index", value: str = "value") -> DataFrame:
    """One row per element of the JSON array at ``path`` with parent columns repeated.

    A missing, null, empty or non-array value gives no rows.
    """
    arr = F.try_variant_get(F.col(variant_col), path, "array<variant>")
    return df.select("*", F.posexplode(arr).alias(index, value))


def flatten_split(df: DataFrame, col: str, sep: str, index: str = "index", value: str = "value") -> DataFrame:
    """One row per piece of ``col`` split on the literal ``sep``; empty pieces are ''."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return df.select("*", F.posexplode(F.split(F.col(col), pattern, -1)).alias(index, value))


def dense_ids(df: DataFrame, order_cols: list[str], out: str = "_id") -> DataFrame:
    """Number rows 1..N in the order of ``order_cols`` without a global window.

    Rows are range-partitioned and sorted by the key, numbered within partitions, and shifted by
    the row counts of earlier partitions (a table of one row per partition). A row hash and a scan
    id break ties, so even one key value (or one group of identical rows) holding many rows is
    split over several partitions. The numbered frame is checkpointed so every consumer sees the
    same ids.
    """
    tie = [F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).alias("_tie"), F.monotonically_increasing_id().alias("_scan")]
    keys = [F.col(c) for c in order_cols] + [F.col("_tie"), F.col("_scan")]
    d = df.select("*", *tie).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie", "_scan")
    d = d.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    d = cut_lineage(d)
    counts = d.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    d = d.join(F.broadcast(offsets), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return d.withColumn(out, (F.col("_off") + local + 1).cast("bigint")).drop("_pid", "_mid", "_off")


def _flat_fields(dtype: T.DataType, prefix: str, expr) -> list:
    if isinstance(dtype, T.StructType):
        cols = []
        for f in dtype.fields:
            cols += _flat_fields(f.dataType, f"{prefix}.{f.name}", expr.getField(f.name))
        return cols
    if isinstance(dtype, (T.ArrayType, T.MapType)):
        return [F.to_json(expr).alias(prefix)]
    return [expr.alias(prefix)]


def relationalize(df: DataFrame, root: str, order_cols: list[str]) -> dict[str, DataFrame]:
    """Split a nested frame into a root table and one child table per array.

    The root keeps scalar columns (structs flattened to dotted names) and replaces each array, also
    one inside a struct, by a bigint id, numbered 1..N in the order of ``order_cols``. Child table ``<root>_<column>``
    holds ``id`` (the parent's id), the 0-based ``index`` and the element as
    ``<column>.val.<field>`` (or ``<column>.val`` for scalars). An array inside an element becomes
    an id column in that child table and a further child table ``<child>_<field>`` keyed by it.
    Null and empty arrays give no child rows.
    """
    numbered = dense_ids(df, order_cols, "_parent_id")
    leaves = _leaves(df.schema, "", None)
    root_cols = [
        (F.col("_parent_id") if isinstance(dtype, T.ArrayType) else expr).alias(name) for name, dtype, expr in leaves
    ]
    tables = {root: numbered.select(*root_cols)}
    for name, dtype, expr in leaves:
        if isinstance(dtype, T.ArrayType):
            parent = numbered.select(F.col("_parent_id"), expr.alias("_arr"))
            tables.update(_child_tables(parent, dtype.elementType, f"{root}_{name}", name))
    return tables


def _leaves(dtype: T.StructType, prefix: str, base) -> list:
    """(dotted name, type, expression) of every non-struct field, descending into structs."""
    out = []
    for f in dtype.fields:
        name = f"{prefix}{f.name}"
        expr = F.col(f"`{f.name}`") if base is None else base.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            out += _leaves(f.dataType, name + ".", expr)
        else:
            out.append((name, f.dataType, expr))
    return out


def _child_tables(parent: DataFrame, elem: T.DataType, table: str, prefix: str) -> dict[str, DataFrame]:
    """Tables for the array ``_arr`` of ``parent`` (keyed by ``_parent_id``), recursing into arrays
    held by its elements."""
    exploded = parent.select(F.col("_parent_id").alias("id"), F.posexplode("_arr").alias("index", "_e"))
    if isinstance(elem, T.StructType):
        parts = [(f"{prefix}.val.{sub.name}", sub.dataType, F.col("_e").getField(sub.name)) for sub in elem.fields]
    else:
        parts = [(f"{prefix}.val", elem, F.col("_e"))]
    nested = [(name, dtype, expr) for name, dtype, expr in parts if isinstance(dtype, T.ArrayType)]
    if nested:
        exploded = dense_ids(exploded, ["id", "index"], "_row_id")
    cols = []
    for name, dtype, expr in parts:
        cols += [F.col("_row_id").alias(name)] if isinstance(dtype, T.ArrayType) else _flat_fields(dtype, name, expr)
    tables = {table: exploded.select("id", F.col("index").cast("int"), *cols)}
    for name, dtype, expr in nested:
        child = exploded.select(F.col("_row_id").alias("_parent_id"), expr.alias("_arr"))
        tables.update(_child_tables(child, dtype.elementType, f"{table}_{name.rsplit('.', 1)[-1]}", name))
    return tables
