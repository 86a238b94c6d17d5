"""Data-quality reports, layer reconciliation and declared-schema checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One expectation: ``actual`` is a one-row, one-column aggregate compared with ``expected``."""

    step: str
    actual: DataFrame
    expected: int
    description: str


def check_expectations(checks: list[Check]) -> DataFrame:
    """One row per check: step, passed, actual, expected and description."""
    rows = [
        c.actual.select(
            F.lit(c.step).alias("step"),
            (F.col(c.actual.columns[0]).cast("bigint") == F.lit(c.expected)).alias("passed"),
            F.col(c.actual.columns[0]).cast("bigint").alias("actual"),
            F.lit(c.expected).cast("bigint").alias("expected"),
            F.lit(c.description).alias("description"),
        )
        for c in checks
    ]
    return reduce(DataFrame.unionByName, rows)


def reconcile_counts(layers: list[tuple[str, DataFrame, bool]]) -> DataFrame:
    """Row count at each layer in pipeline order and the rows lost since the previous layer.

    ``layers`` holds (name, frame, report_loss); ``lost`` is null where report_loss is false.
    Each count is its own aggregate; the final frame has one row per layer.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(i).alias("_pos"), F.lit(name).alias("layer"), "row_count", F.lit(loss).alias("_loss")
        )
        for i, (name, df, loss) in enumerate(layers)
    ]
    stacked = reduce(DataFrame.unionByName, rows)
    prev = F.lag("row_count").over(Window.orderBy("_pos"))
    return stacked.select(
        "layer", "row_count", F.when(F.col("_loss"), prev - F.col("row_count")).cast("bigint").alias("lost")
    )


@dataclass(frozen=True)
class ColumnRule:
    """Declared column: name, Spark type, NOT NULL flag and VARCHAR(n) limit."""

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None


def first_failed_rule(text: dict[str, Column], typed: dict[str, Column], rules: list[ColumnRule], n_fields: Column, expected_fields: int) -> Column:
    """Name of the first broken rule, in the order columns, required, length, type; null if none.

    ``text`` holds each field's text after null markers are applied and ``typed`` its typed value.
    """
    def any_of(conds):
        return reduce(lambda a, b: a | b, conds, F.lit(False))

    required = any_of([text[r.name].isNull() for r in rules if r.required])
    too_long = any_of([F.coalesce(F.length(text[r.name]) > r.max_length, F.lit(False)) for r in rules if r.max_length])
    bad_type = any_of([text[r.name].isNotNull() & typed[r.name].isNull() for r in rules if r.dtype != "string"])
    return (
        F.when(n_fields != expected_fields, "columns")
        .when(required, "required")
        .when(too_long, "length")
        .when(bad_type, "type")
    )


def sum_and_any(df: DataFrame, value: str, cond: Column) -> DataFrame:
    """One row: the sum of ``value`` and whether any row satisfies ``cond`` (the maximum of a 0/1
    flag, as a boolean)."""
    return df.agg(
        F.sum(value).alias(f"sum_{value}"),
        (F.max(F.when(cond, 1).otherwise(0)) == 1).alias("any_match"),
    )
