"""Store-table jobs over its row-version history: time travel, clones, updates and column repair."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.operators.history import as_of, change_log, current, restore_column, update_where, validity_periods
from eltkit.session import job_dir, read_table
from eltkit.sinks.tables import overwrite, snapshot

KEYS = ["s_store_sk"]
STORE_COLUMNS = ["s_store_sk", "s_store_id", "s_store_name", "s_manager", "s_city", "s_floor_space", "changed_at"]


def store_as_of(history: DataFrame, at=None, mode: str = "at", seconds_back=None, now=None) -> DataFrame:
    """The store table at ``at`` (or ``seconds_back`` before ``now``), mode 'at' or 'before'."""
    return as_of(history, KEYS, at, mode, seconds_back, now).select(*STORE_COLUMNS)


def current_stores(history: DataFrame) -> DataFrame:
    return current(history, KEYS).select(*STORE_COLUMNS)


def clone(history: DataFrame, path: str, at=None) -> DataFrame:
    """Write an independent copy of the table (current, or as of ``at``) to ``path``."""
    state = current_stores(history) if at is None else store_as_of(history, at, "at")
    return snapshot(state, path)


def restore_manager(history: DataFrame, path: str) -> DataFrame:
    """Refill every current store's null manager from its latest earlier version that had one,
    written to ``path``."""
    repaired = restore_column(history, KEYS, "s_manager").select(*STORE_COLUMNS)
    overwrite(repaired, path)
    return history.sparkSession.read.parquet(path)


def update_stores(history: DataFrame, path: str, assignments: dict[str, Column], cond: Column | None = None) -> DataFrame:
    """``UPDATE`` the current stores and write the result to ``path``."""
    overwrite(update_where(current_stores(history), assignments, cond), path)
    return history.sparkSession.read.parquet(path)


def store_dimension(history: DataFrame, path: str) -> DataFrame:
    """Write the dimension table of the stores, with the period in which each state was valid, to ``path``. Facts
    join it on the store and on a time within the period."""
    overwrite(validity_periods(history, KEYS, STORE_COLUMNS[1:-1]), path)
    return history.sparkSession.read.parquet(path)


def _history(spark, root):
    return read_table(spark, root, "store_history")


# Time used by the time-travel query: the store table as it stood at 2024-03-20 00:00.
AS_OF_TIME = _dt.datetime(2024, 3, 20)


def store_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    return store_as_of(_history(spark, root), AS_OF_TIME, "at")


def store_snapshot_clone_query(spark: SparkSession, root: str) -> DataFrame:
    return clone(_history(spark, root), job_dir(spark, "store_clone"))


def store_manager_restore_query(spark: SparkSession, root: str) -> DataFrame:
    return restore_manager(_history(spark, root), job_dir(spark, "store_manager_restore"))


def store_update_where_query(spark: SparkSession, root: str) -> DataFrame:
    """The accidental bulk update: every current store's manager set to null."""
    return update_stores(_history(spark, root), job_dir(spark, "store_update_where"), {"s_manager": F.lit(None)})


def store_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return store_dimension(_history(spark, root), job_dir(spark, "store_dimension"))


def store_change_log_query(spark: SparkSession, root: str) -> DataFrame:
    """Who was changed when, from what to what: for finding an accidental update before restoring the table."""
    return change_log(_history(spark, root), KEYS, STORE_COLUMNS[1:-1])
