"""Staged files: text lines with file lineage, file listings, file selection and CSV with a header.

The line number of a text line is its 1-based position in its file, whatever the splitting of the
file for reading. Lines are numbered inside each split from an id taken at the scan, and shifted by
the line counts of the earlier splits of the same file (a summary of one row per split), so no file
is ever sorted or gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eltkit.functions.text import field, squeeze_blanks
from eltkit.functions.times import load_time
from eltkit.operators.sizing import broadcast_if_small


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` as file listings report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return _normal(fs.makeQualified(hpath).toString()).rstrip("/")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path has the given pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [x.getPath().toString() for x in found or []]


def _normal(uri: str) -> str:
    """Spell local-file URIs one way ('file:/x'), as file listings report them."""
    return "file:/" + uri[len("file:///"):] if uri.startswith("file:///") else uri


def read_lines(spark: SparkSession, root: str, path_glob: str | None = None, now=None, files: str | None = None) -> DataFrame:
    """Every line of every file under ``root`` with lineage; ``path_glob`` selects files by name and ``files`` by path
    below ``root``. Only those selected are read.

    Columns: ``value`` (the line; only a newline ends a line, so a trailing carriage return is kept),
    ``file_path`` (relative to ``root``), ``file_name`` (last segment), ``file_row_number`` (1-based
    line in the file) and ``load_time`` (one instant at whole seconds for the whole load).
    """
    base = qualified(spark, root)
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if files:
        # A pattern without a match is an error to the reader, but no lines here.
        scan = reader.text(f"{root}/{files}") if matching(spark, f"{root}/{files}") else reader.text([])
    else:
        scan = reader.text(root)
    scan = scan.select(
        "value",
        F.col("_metadata.file_path").alias("_uri"),
        decoded(F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    lines = number_lines(scan, "_uri", "_split", "_mid", "_row")
    return lines.select(
        "value",
        relative_path(F.col("_uri"), base).alias("file_path"),
        "file_name",
        F.col("_row").alias("file_row_number"),
        load_time(now).alias("load_time"),
    )


def number_lines(scan: DataFrame, file_col: str, split_col: str, id_col: str, out: str) -> DataFrame:
    """Add ``out``, the 1-based line number in the file, from a split start and an id taken at the
    scan (increasing within a split). Only a one-row-per-split summary is aggregated and joined."""
    splits = scan.groupBy(file_col, split_col).agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_first"))
    earlier = F.sum("_n").over(
        Window.partitionBy(file_col).orderBy(split_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = splits.select(file_col, split_col, "_first", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    lines = scan.join(broadcast_if_small(splits), [file_col, split_col])
    number = (F.col("_offset") + F.col(id_col) - F.col("_first") + 1).cast("bigint")
    return lines.withColumn(out, number).drop("_offset", "_first", split_col, id_col)


def decoded(uri):
    """A file URI or name as listings report it, with percent-escapes decoded ('x%20y' is 'x y');
    plus signs stay plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def relative_path(uri, base: str, encoded: bool = True):
    """``uri`` relative to the folder ``base`` (both qualified). File-metadata paths are
    percent-encoded and are decoded; binary-file listings give plain paths (``encoded=False``)."""
    uri = F.regexp_replace(uri, "^file:///", "file:/")
    if encoded:
        uri = decoded(uri)
    prefix = base + "/"
    return F.when(uri.startswith(prefix), F.substr(uri, F.lit(len(prefix) + 1))).otherwise(uri)


def as_stage_lines(lines: DataFrame) -> DataFrame:
    """Lineage lines in the (file_name, line_no, line) shape the line-based jobs take, with
    ``file_name`` being the path relative to the stage root."""
    return lines.select(F.col("file_path").alias("file_name"), F.col("file_row_number").alias("line_no"),
                        F.col("value").alias("line"))


def list_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Staged files as a table: path relative to ``root``, size in bytes and number of lines,
    optionally only files whose relative path matches the regular expression ``pattern``."""
    base = qualified(spark, root)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(F.col("path").alias("_uri"), F.col("length").alias("bytes"))
    )
    listing = listing.select(relative_path(F.col("_uri"), base, encoded=False).alias("file_name"), "bytes")
    counts = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
        .select(F.col("_metadata.file_path").alias("_uri"))
        .groupBy("_uri").agg(F.count(F.lit(1)).alias("lines"))
        .select(relative_path(F.col("_uri"), base).alias("file_name"), "lines")
    )
    out = listing.join(counts, "file_name", "left").select(
        "file_name", F.col("bytes").cast("bigint"), F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )
    return out if pattern is None else out.where(F.col("file_name").rlike(pattern))


def select_lines(lines: DataFrame, prefix: str | None = None, pattern: str | None = None,
                 files: list[str] | None = None, path_col: str = "file_name") -> DataFrame:
    """Lines of the files chosen by every given rule: path prefix, regular expression found in the
    path, and an explicit list of paths (case matters)."""
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & F.col(path_col).startswith(prefix)
    if pattern is not None:
        cond = cond & F.col(path_col).rlike(pattern)
    if files is not None:
        cond = cond & F.col(path_col).isin(list(files))
    return lines.where(cond)


def read_csv_with_header(spark: SparkSession, path: str, null_values: list[str] | None = None) -> DataFrame:
    """CSV with a header row naming the columns; quoted fields keep their commas, CR LF line ends
    are handled, and all columns are text. Only the listed ``null_values`` (default: the empty
    field) read as null."""
    df = (
        spark.read.option("header", "true").option("quote", '"').option("escape", '"')
        .option("inferSchema", "false").option("nullValue", "").csv(path)
    )
    extra = [v for v in (null_values or [""]) if v != ""]
    if extra:
        df = df.select(*[F.when(F.col(c).isin(extra), None).otherwise(F.col(c)).alias(c) for c in df.columns])
    if null_values is not None and "" not in null_values:
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])
    return df


def read_delimited(spark: SparkSession, root: str, sep: str, fields: dict[str, int],
                   path_glob: str | None = None) -> DataFrame:
    """``cut -d<sep> -f...``: the named 1-based fields of every line under ``root``, with the
    file path and line number. Quotes mean nothing; a field beyond the end of a line is ''."""
    lines = read_lines(spark, root, path_glob)
    return lines.select("file_path", "file_row_number", *[field("value", sep, i).alias(n) for n, i in fields.items()])


def read_space_aligned(spark: SparkSession, root: str, fields: dict[str, int], path_glob: str | None = None) -> DataFrame:
    """Blank-aligned text: runs of blanks become one blank (no trimming), then the named 1-based
    blank-separated fields are cut."""
    lines = read_lines(spark, root, path_glob).withColumn("_sq", squeeze_blanks("value"))
    return lines.select("file_path", "file_row_number", *[field("_sq", " ", i).alias(n) for n, i in fields.items()])


def read_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Nested JSON documents with an inferred schema (one per line, or whole files when
    ``multi_line``); ``df.printSchema()`` shows the inferred nesting."""
    return spark.read.option("multiLine", multi_line).json(path)


def read_json_variant(spark: SparkSession, path: str, column: str = "src") -> DataFrame:
    """One variant column per JSON document, queryable with variant paths before any typing."""
    return spark.read.option("singleVariantColumn", column).json(path)


def select_paths(spark: SparkSession, root: str, prefix: str | None = None, pattern: str | None = None,
                 files: list[str] | None = None) -> DataFrame:
    """Lines (with lineage) of the files under ``root`` chosen by relative-path prefix, regular
    expression and explicit list, every given rule applying."""
    return select_lines(read_lines(spark, root), prefix, pattern, files, path_col="file_path")


def values_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Literal rows (``VALUES``) as a table planned in the JVM, for small fixed lookups."""
    fields = T.StructType.fromDDL(schema).fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    if not structs:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    return spark.range(1).select(F.inline(F.array(*structs)))
