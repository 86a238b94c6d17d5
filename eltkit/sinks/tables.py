"""Parquet tables at a path: create, replace, append, snapshot and read-or-empty.

A path-addressed Parquet table has one writer at a time. Updates and deletes are written to a new
path rather than in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` when it does not exist yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append(df: DataFrame, path: str) -> None:
    """``INSERT INTO``: add the rows of ``df`` to the table at ``path``."""
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Create or replace the table at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def truncate_and_load(df: DataFrame, path: str, truncate: bool) -> None:
    """Load ``df`` into the table, emptying it first when ``truncate`` is set."""
    df.write.mode("overwrite" if truncate else "append").parquet(path)


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Materialise an independent copy of ``df`` (a clone) and return it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_table_as(df: DataFrame, name: str, path: str, replace: bool = True) -> DataFrame:
    """``CREATE [OR REPLACE] TABLE name AS SELECT ...``: write ``df`` as Parquet at ``path`` and
    register it as an external catalog table ``name``; without ``replace`` an existing table is an
    error."""
    spark = df.sparkSession
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite" if replace else "errorifexists").option("path", path).saveAsTable(name)
    return spark.table(name)


def create_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """``CREATE OR REPLACE VIEW name [(columns)] AS SELECT ...`` as a temporary view."""
    (df.toDF(*columns) if columns else df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)
