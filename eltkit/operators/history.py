"""Row-version history: reading a table as of a time, cloning, updates, deletes and column repair.

A history table holds every version of every row, each with the time it took effect and a delete
marker. Plain Parquet tables cannot be updated in place, so updates and deletes are transforms whose
result is written to a new location.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eltkit.functions.times import time_literal
from eltkit.operators.ordered import with_next, with_previous


def as_of(
    history: DataFrame,
    keys: list[str],
    at=None,
    mode: str = "at",
    seconds_back: float | None = None,
    now=None,
    changed_col: str = "changed_at",
    deleted_col: str = "is_deleted",
) -> DataFrame:
    """The table as it was at time ``at`` (or ``seconds_back`` seconds before ``now``).

    Mode 'at' includes a change made at that instant, 'before' excludes it. Each key's latest version
    up to the time is its state; keys whose state is a delete marker, or with no version yet, are
    absent. Identical repeated versions count once. The latest version is found by one ``max_by``
    aggregation, which combines partially before the shuffle, so a key with many versions is cheap.
    """
    if at is None:
        if seconds_back is None or now is None:
            raise ValueError("give either at, or seconds_back with now")
        at = now - _dt.timedelta(seconds=seconds_back)
    if mode not in ("at", "before"):
        raise ValueError("mode must be 'at' or 'before'")
    t = time_literal(at, history.schema[changed_col].dataType)
    visible = history.where(F.col(changed_col) <= t if mode == "at" else F.col(changed_col) < t)
    return latest_versions(visible, keys, changed_col, deleted_col)


def current(history: DataFrame, keys: list[str], changed_col: str = "changed_at", deleted_col: str = "is_deleted") -> DataFrame:
    """The table at its newest change: every key's latest version, delete markers removed."""
    return latest_versions(history, keys, changed_col, deleted_col)


def latest_versions(history: DataFrame, keys: list[str], changed_col: str, deleted_col: str) -> DataFrame:
    others = [c for c in history.columns if c not in keys]
    latest = history.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(changed_col)).alias("_v"))
    out = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])
    return out.where(~F.col(deleted_col)).drop(deleted_col)


def validity_periods(
    history: DataFrame,
    keys: list[str],
    attributes: list[str],
    changed_col: str = "changed_at",
    deleted_col: str = "is_deleted",
    chunk_minutes: int = 1440,
) -> DataFrame:
    """A dimension table of the history: one row for each time during which a key's ``attributes`` stayed the same.

    ``valid_from`` is when the values took effect and ``valid_to`` when they changed or the row was deleted, null for
    the current ones (``is_current``). Versions that change nothing start no period, and null equals null. The rows
    with ``valid_from <= t`` and ``valid_to`` after ``t`` or null are the table ``as_of`` t.
    """
    versions = history.select(*keys, *attributes, changed_col, deleted_col).distinct()
    versions = versions.withColumn("_state", F.when(~F.col(deleted_col), F.struct(*attributes)))
    versions = with_previous(versions, keys, changed_col, "_before", chunk_minutes, take="_state")
    # A change of state ends a period, and starts one unless the key is deleted.
    changes = versions.where(~F.col("_state").eqNullSafe(F.col("_before")))
    periods = with_next(changes, keys, changed_col, "valid_to", chunk_minutes).where(~F.col(deleted_col))
    return periods.select(*keys, *attributes, F.col(changed_col).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def change_log(
    history: DataFrame,
    keys: list[str],
    attributes: list[str],
    changed_col: str = "changed_at",
    deleted_col: str = "is_deleted",
    chunk_minutes: int = 1440,
) -> DataFrame:
    """An audit trail of the history: one row for each version and attribute whose value the version changed.

    ``old_value`` and ``new_value`` are text. A deleted row, or one not there yet, has nulls in all attributes, and
    null equals null. ``action`` is 'delete' for a delete marker, 'insert' for a key's first version and the one after
    a delete marker, else 'update'. Repeated versions count once.
    """
    versions = history.select(*keys, *attributes, changed_col, deleted_col).distinct()
    texts = F.struct(*[F.col(a).cast("string").alias(a) for a in attributes])
    versions = versions.select(*keys, changed_col, deleted_col, F.when(~F.col(deleted_col), texts).alias("_state"))
    versions = with_previous(versions, keys, changed_col, "_before", chunk_minutes, take="_state")
    action = F.when(F.col(deleted_col), "delete").when(F.col("_before").isNull(), "insert").otherwise("update")
    pairs = F.array(*[
        F.struct(F.lit(a).alias("column_name"), F.col("_before")[a].alias("old_value"), F.col("_state")[a].alias("new_value"))
        for a in attributes])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return versions.select(*keys, changed_col, action.alias("action"), F.inline(changed))


def restore_column(
    history: DataFrame,
    keys: list[str],
    column: str,
    changed_col: str = "changed_at",
    deleted_col: str = "is_deleted",
) -> DataFrame:
    """Current table with a null ``column`` refilled from the key's latest earlier non-null value.

    Versions considered include delete markers. When the current version's value is null, every
    version with a non-null value is earlier, so one aggregation per key finds both the current
    version and the latest non-null value.
    """
    others = [c for c in history.columns if c not in keys]
    per_key = history.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col(changed_col)).alias("_v"),
        F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(changed_col))).alias("_prior"),
    )
    out = per_key.where(~F.col(f"_v.{deleted_col}")).select(
        *keys,
        *[
            (F.coalesce(F.col(f"_v.{c}"), F.col("_prior")) if c == column else F.col(f"_v.{c}")).alias(c)
            for c in others
            if c != deleted_col
        ],
    )
    return out


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column | None = None) -> DataFrame:
    """``UPDATE df SET col = expr, ... [WHERE cond]``: new values are computed from the old row; rows
    where ``cond`` is false or null keep their values."""
    hit = F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, expr.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, expr in assignments.items()}
    )


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """``DELETE FROM df WHERE cond``: removes rows where ``cond`` is true; a null condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))
