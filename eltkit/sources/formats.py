"""Declared formats of delimited files, and one reader for all of them.

A new family of files needs only a new ``FileFormat``: where its files lie, what parts their fields, and what the
columns are called.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.functions.text import literal_pattern
from eltkit.sinks.tables import append
from eltkit.sources.files import as_stage_lines, read_lines


@dataclass(frozen=True)
class FileFormat:
    """``files`` is a path below the stage, in which ``*`` stands for any characters but a slash.

    ``header`` is the number of lines to skip in each file. With ``quotes``, double quotes may enclose a field, whose
    delimiters are then data. An empty field is null, and so are the texts in ``nulls``.
    """

    name: str
    files: str
    delimiter: str
    columns: tuple[str, ...]
    header: int = 0
    quotes: bool = False
    nulls: tuple[str, ...] = ()


def fields(line: str | Column, fmt: FileFormat) -> Column:
    """The fields of a line as an array of texts, without the blanks around them and a carriage return at the end."""
    line, cut = F.regexp_replace(line, r"\r\z", ""), literal_pattern(fmt.delimiter)
    if fmt.quotes:
        # Each field with the delimiter before it: one in quotes up to the next delimiter, or all up to there.
        parts = F.regexp_extract_all(F.concat(F.lit(fmt.delimiter), line), F.lit(f'{cut}( *"[^"]*" *(?={cut}|\\z)|(?:(?!{cut}).)*+)'), 1)
        plain = lambda x: F.regexp_replace(F.trim(x), r'^"([^"]*)"\z', "$1")
    else:
        parts, plain = F.split(line, cut, -1), F.trim
    return F.transform(parts, lambda x: F.when(~plain(x).isin("", *fmt.nulls), plain(x)))


def of_format(lines: DataFrame, fmt: FileFormat) -> DataFrame:
    """The data lines (``file_name``, ``line_no``, ``line``) of a format's files, with their ``fields``."""
    path = "[^/]*".join(literal_pattern(x) for x in fmt.files.split("*"))
    held = lines.where(F.col("file_name").rlike(f"^{path}\\z") & (F.col("line_no") > fmt.header))
    return held.select("file_name", "line_no", "line", fields("line", fmt).alias("fields"))


def accepted(split: DataFrame, fmt: FileFormat) -> DataFrame:
    """The lines with as many fields as the format has columns, as rows of ``file_name``, ``line_no`` and the columns."""
    good = split.where(F.size("fields") == len(fmt.columns))
    return good.select("file_name", "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(fmt.columns)])


def rejected(split: DataFrame, fmt: FileFormat) -> DataFrame:
    """The other lines, with the format's name and the number of fields found."""
    return split.where(F.size("fields") != len(fmt.columns)).select(
        F.lit(fmt.name).alias("format"), "file_name", "line_no", "line", F.size("fields").alias("found"))


def read_format(spark: SparkSession, stage: str, fmt: FileFormat) -> DataFrame:
    """The rows of all files of one format under ``stage``, all columns as text; lines that don't fit are left out."""
    return accepted(of_format(as_stage_lines(read_lines(spark, stage, files=fmt.files)), fmt), fmt)


def load_formats(spark: SparkSession, stage: str, formats: list[FileFormat], target: str) -> None:
    """Append the files under ``stage`` to one table for each format, ``target/<name>``, and the lines that don't fit
    their format to ``target/rejected``. Files of no format are not read."""
    for fmt in formats:
        split = of_format(as_stage_lines(read_lines(spark, stage, files=fmt.files)), fmt).persist()
        try:
            append(accepted(split, fmt), f"{target}/{fmt.name}")
            append(rejected(split, fmt), f"{target}/rejected")
        finally:
            split.unpersist()
