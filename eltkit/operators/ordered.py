"""Ordered operators over groups that may be heavily skewed.

A window partitioned by the group key alone sorts a whole group in one task; with one key holding a
large share of the rows that task becomes the job. These operators split every group into chunks of
its ordering time (``chunk_minutes`` wide), compute within chunks, and stitch chunk edges together
with a small per-chunk summary (one row per group and chunk), so no task ever holds more than one
chunk of one group. Narrower chunks spread hotter keys; the summary grows as the span of time
divided by the chunk width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.functions.times import minute_index


def _chunk(order: str, chunk_minutes: int) -> Column:
    return F.floor(minute_index(F.col(order)) / F.lit(chunk_minutes)).cast("bigint")


def _non_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable group keys by (is-null flag, value-or-default) pairs, so null keys form one
    group and the keys can be used in plain equi-joins that keep hash partitioning intact."""
    out, names = df, []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            default = F.lit("")
        elif isinstance(dtype, (T.NumericType, T.BooleanType, T.TimestampType, T.TimestampNTZType)):
            default = F.lit(0).cast(dtype)
        elif isinstance(dtype, T.DateType):
            default = F.lit("1970-01-01").cast(dtype)
        elif isinstance(dtype, T.BinaryType):
            default = F.lit(b"").cast(dtype)
        else:
            raise TypeError(f"unsupported group key type {dtype.simpleString()} for {k}")
        out = out.withColumn(f"_kn{i}", F.col(k).isNull()).withColumn(f"_kv{i}", F.coalesce(F.col(k), default))
        names += [f"_kn{i}", f"_kv{i}"]
    return out, names


def _with_neighbour(df: DataFrame, keys: list[str], order: str, out: str, chunk_minutes: int, take: str, forward: bool) -> DataFrame:
    """Add ``out``, the value of ``take`` in the next row of the same group, or in the previous one. Within a chunk it
    comes from a window; across chunks from a summary of each chunk's edge."""
    step, edge = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    d, gk = _non_null_keys(df, keys)
    d = d.withColumn("_chunk", _chunk(order, chunk_minutes))
    part = gk + ["_chunk"]
    # Wrapped, so that a null value differs from a missing row.
    d = d.withColumn("_near", step(F.struct(F.col(take).alias("x"))).over(Window.partitionBy(*part).orderBy(order)))
    edges = d.groupBy(*part).agg(edge(F.struct(F.col(take).alias("x")), F.col(order)).alias("_edge"))
    edges = edges.select(*part, step("_edge").over(Window.partitionBy(*gk).orderBy("_chunk")).alias("_far"))
    d = d.join(edges, part, "inner").withColumn(out, F.coalesce("_near", "_far")["x"])
    return d.drop(*part, "_near", "_far")


def with_next(df: DataFrame, keys: list[str], order: str, out: str, chunk_minutes: int = 60, take: str | None = None) -> DataFrame:
    """Add ``out``: the value of ``take`` (``order`` by default) in the next row of the same group, null for the last row.

    Equivalent to ``lead(take) over (partition by keys order by order)``; equal order values are
    ordered arbitrarily, which cannot change a value of ``order`` taken.
    """
    return _with_neighbour(df, keys, order, out, chunk_minutes, take or order, True)


def with_previous(df: DataFrame, keys: list[str], order: str, out: str, chunk_minutes: int = 60, take: str | None = None) -> DataFrame:
    """As ``with_next``, for the row before."""
    return _with_neighbour(df, keys, order, out, chunk_minutes, take or order, False)


def running_totals(df: DataFrame, order: str, values: list[str], chunk_minutes: int) -> DataFrame:
    """Replace each of ``values`` by its total over all rows up to and including the row, by ``order``, whose values
    differ. Only the chunks' totals, one row a chunk, are summed in one task."""
    d = df.withColumn("_chunk", _chunk(order, chunk_minutes))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = d.groupBy("_chunk").agg(*[F.sum(v).alias(v) for v in values]).select(
        "_chunk", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_before_{v}") for v in values])
    inside = Window.partitionBy("_chunk").orderBy(order)
    d = d.withColumns({v: F.sum(v).over(inside) for v in values}).join(earlier, "_chunk")
    return d.withColumns({v: F.col(v) + F.col(f"_before_{v}") for v in values}).drop("_chunk", *[f"_before_{v}" for v in values])


def with_row_number(
    df: DataFrame, keys: list[str], order: list[str], out: str, chunk_minutes: int = 60
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group ordered by ``order``.

    ``order[0]`` is the time that defines chunks; the remaining columns break ties and must make
    the order total for a repeatable result.
    """
    d, gk = _non_null_keys(df, keys)
    d = d.withColumn("_chunk", _chunk(order[0], chunk_minutes))
    part = gk + ["_chunk"]
    offsets = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select(
        *part,
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*gk).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    d = d.join(offsets, part, "inner").withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
    return d.drop(*part, "_offset", "_rn")


def rolling_stats(
    df: DataFrame, keys: list[str], order: str, value: str, n: int, chunk_minutes: int = 60
) -> DataFrame:
    """For every row: count, min, max and mean of ``value`` over the row and the ``n - 1`` rows before
    it in its group (min/max/mean skip nulls; the count is of rows).

    Rows are numbered per group, cut into blocks of ``n`` rows, and each block is copied once into
    the next block as history, so every window lies inside one block-pair of at most ``2n`` rows.
    """
    d = with_row_number(df, keys, [order], "_pos", chunk_minutes)
    d = d.withColumn("_block", F.floor((F.col("_pos") - 1) / n).cast("bigint"))
    d = d.withColumn("_home", F.explode(F.array(F.lit(True), F.lit(False))))
    d = d.withColumn("_slot", F.when(F.col("_home"), F.col("_block")).otherwise(F.col("_block") + 1))
    w = Window.partitionBy(*keys, "_slot").orderBy("_pos").rowsBetween(-(n - 1), 0)
    d = d.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.min(value).over(w).alias("min_value"),
        F.max(value).over(w).alias("max_value"),
        F.avg(value).over(w).alias("mean_value"),
    )
    return d.where("_home").drop("_pos", "_block", "_home", "_slot")


def last_n(df: DataFrame, keys: list[str], order: str, n: int, chunk_minutes: int = 60) -> DataFrame:
    """The ``n`` rows with the greatest ``order`` in each group (all rows of smaller groups).

    Chunk counts are summed from the newest chunk back, chunks that lie wholly beyond the newest
    ``n`` rows are dropped before any sort, and only the remaining rows are ranked.
    """
    d, gk = _non_null_keys(df, keys)
    d = d.withColumn("_chunk", _chunk(order, chunk_minutes))
    part = gk + ["_chunk"]
    counts = d.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"))
    newer = F.sum("_n").over(
        Window.partitionBy(*gk).orderBy(F.col("_chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    keep = counts.select(*part, F.coalesce(newer, F.lit(0)).alias("_newer")).where(F.col("_newer") < n)
    d = d.join(keep, part, "inner")
    d = d.withColumn("_rank", F.row_number().over(Window.partitionBy(*part).orderBy(F.col(order).desc())))
    return d.where(F.col("_rank") + F.col("_newer") <= n).drop(*part, "_newer", "_rank")
