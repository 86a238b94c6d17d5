"""Stage folders: choosing files by prefix, pattern or list, listing them and reading them with
lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eltkit.session import read_table
from eltkit.sources.files import select_lines

# Selection used by the file-selection query: the vehicle files of every toll batch.
SELECT_PREFIX = "toll/"
SELECT_PATTERN = "vehicle-data"


def stage_file_select_query(spark: SparkSession, root: str) -> DataFrame:
    return select_lines(read_table(spark, root, "stage_lines"), SELECT_PREFIX, SELECT_PATTERN)
