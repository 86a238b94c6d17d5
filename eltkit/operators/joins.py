"""Joins: IPv4 range join, small lookups, anti-join, positional (line-number) join and child rejoin."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eltkit.operators.sizing import broadcast_if_small


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, drop_keys: bool = False) -> DataFrame:
    """Inner join on ``left[left_key] == right[right_key]`` (exact text), optionally dropping both keys."""
    joined = left.join(right, F.col(left_key) == F.col(right_key), "inner")
    return joined.drop(left_key, right_key) if drop_keys else joined


def ip_range_join(
    df: DataFrame,
    ip_int: str,
    ranges: DataFrame,
    start: str = "start_ip_int",
    end: str = "end_ip_int",
    bucket_bits: int = 16,
) -> DataFrame:
    """Inner join each row to every range with ``start <= ip_int <= end``.

    A bare BETWEEN plans as a nested-loop join, so both sides get a coarse bucket key (the top
    ``bucket_bits`` bits) and the join is an equi-join on it with the bounds as a residual filter.
    Each range is copied into every bucket it spans, so ranges crossing a bucket edge keep all their
    matches whatever bucket key the table was delivered with. The range table is lookup data
    that does not grow with the feed; it is broadcast when its bucketed size is within bounds.
    """
    shift = 32 - bucket_bits
    bucketed = ranges.withColumn(
        "_range_bucket", F.explode(F.sequence(F.shiftright(F.col(start), shift), F.shiftright(F.col(end), shift)))
    )
    probe = df.withColumn("_probe_bucket", F.shiftright(F.col(ip_int), shift))
    cond = (F.col("_probe_bucket") == F.col("_range_bucket")) & F.col(ip_int).between(F.col(start), F.col(end))
    return probe.join(broadcast_if_small(bucketed), cond, "inner").drop("_probe_bucket", "_range_bucket")


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join to a small lookup table, broadcast after its size is checked."""
    return df.join(broadcast_if_small(lookup), on, how)


def anti_join(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose key has no equal in ``target``; a null key part never matches."""
    cond = reduce(lambda a, b: a & b, [source[k] == target[k] for k in keys])
    return source.join(target.select(*keys), cond, "left_anti")


def positional_join(frames: dict[str, DataFrame], keys: list[str], line_col: str = "line_no") -> DataFrame:
    """Put line n of every input side by side (``paste``): a full outer join on ``keys`` + line number.

    Each frame holds ``keys``, ``line_col`` and its own value columns; where an input has no such
    line its columns are null.
    """
    on = keys + [line_col]
    return reduce(lambda a, b: a.join(b, on, "full_outer"), frames.values())


def rejoin_children(root: DataFrame, child: DataFrame, array_col: str, child_id: str = "id") -> DataFrame:
    """Join a relationalized child table back to its root on ``root[array_col] == child[child_id]``."""
    return root.join(child, root[array_col] == child[child_id], "inner")


def all_true(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)
