"""What the corpus operators share: words, the training split and columns beside a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def held_out(doc_id: str, folds: int) -> Column:
    """Whether a document is kept from training: one fold of ``folds`` by the CRC-32 of its id as text.
    A null id is never held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def packed(docs: DataFrame) -> DataFrame:
    """Put every column into one struct ``doc``, so that added columns can't clash with them."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def keyed(docs: DataFrame) -> DataFrame:
    """Packed documents with a ``key`` that only rows of equal id and text share. Keys sort by id, a missing one last."""
    number = F.col("doc.doc_id")
    return packed(docs).withColumn("key", F.struct(
        number.isNull().alias("unnamed"), F.coalesce(number, F.lit("0").cast(docs.schema["doc_id"].dataType)).alias("id"),
        F.xxhash64("doc.text").alias("text")))


def unpacked(docs: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The columns that ``packed`` put away; with ``text``, the text is replaced and ``n_chars`` follows it."""
    new = {} if text is None else {"text": text, "n_chars": F.char_length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns])
