"""Line-first quality rules: drop bad lines of a document, then the document if too little is left.

Everything is a native column expression over one document at a time, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import WORD, packed, text_or_empty, unpacked, words
from eltkit.session import read_table

SYMBOLS = r"[#*$%&|<>]"
# Phrases that mark a short line as site boilerplate rather than prose.
BOILERPLATE = (
    "all rights reserved|cookie policy|use of cookies|enable javascript|terms of (use|service)|privacy policy"
    "|lorem ipsum|click here|sign up for|log in to|subscribe to|share this|back to top|skip to content|read more"
)
END_OF_SENTENCE = r"[.!?:;…。！？]['\")\]»”’]*\s*$"


def bad_line(line: Column, chars_per_mark: int = 18, max_boilerplate_chars: int = 200) -> Column:
    """Whether a line fails a rule.

    - Punctuation: one or two words without an end of sentence (a heading, a button).
    - Symbols and navigation: a run of symbols, a doubled exclamation mark or a separator (``|``, ``»``, ``>``)
      for every ``chars_per_mark`` characters, which is about three words.
    - Boilerplate: a short line with a known phrase.
    """
    chars = F.char_length(line)
    return (
        (F.regexp_count(line, F.lit(r"[#*$%&<>|»•]+|!!+")) * chars_per_mark >= chars)
        | (~line.rlike(r"\S\s+\S+\s+\S") & ~line.rlike(END_OF_SENTENCE))
        | ((chars <= max_boilerplate_chars) & line.rlike(f"(?i){BOILERPLATE}"))
    )


def line_rules(docs: DataFrame) -> DataFrame:
    """Add ``clean_text``, the lines that pass, to documents packed with their text in ``text``. Blank lines stay, as
    they part paragraphs."""
    lines = F.filter(F.split("text", "\n", -1), lambda x: ~x.rlike(r"\S") | ~bad_line(x))
    return docs.withColumn("clean_text", F.array_join(lines, "\n"))


def word_repeats(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words within 3-word windows that the text holds twice or more.

    Each window gets one long: its hash, made a multiple of twice the word count, plus its position.
    Sorting the longs brings equal windows within a word count of each other, and no others, and the
    remainder tells where they stand.
    """
    key = "coalesce((shiftrightunsigned(xxhash64(w, get(words, i + 1), get(words, i + 2)), 2) div n) * n + i, 0L)"
    return (
        docs.withColumn("n", (F.lit(2) * F.greatest(F.size("words"), F.lit(1))).cast("long"))
        .withColumn("half", F.expr("n div 2"))
        .withColumn("keys", F.expr(f"sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> {key}))"))
        .withColumn("at", F.expr(
            "sort_array(transform(filter(keys, (k, i) -> get(keys, i + 1) - k < half or k - get(keys, i - 1) < half),"
            " k -> coalesce(k % n, 0L)))"))
        .withColumn("n_repeat_words", F.expr(
            "aggregate(transform(at, (p, i) -> coalesce(least(3L, get(at, i + 1) - p), 3L)), 0L, (a, b) -> a + b)"))
        .drop("n", "half", "keys", "at")
    )


def assess(docs: DataFrame, min_kept: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Judge every document; returns the struct ``doc`` of its columns beside the results.

    A document is kept if it has ``min_words`` words, at most ``max_repeated`` of them in repeated 3-word
    windows, and ``min_kept`` of its characters in lines that pass ``bad_line``. ``clean_text`` holds
    those lines. A null or empty text has no words and is not kept; equal rows are judged alike.
    """
    read = packed(docs).withColumn("text", text_or_empty("doc.text")).withColumn("words", words(F.col("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD))
    measured = line_rules(word_repeats(read)).withColumn("lines", lines).select(
        "doc", "clean_text", "n_repeat_words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.char_length("clean_text") >= min_kept * F.char_length("text")).alias("enough"),
    )
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("enough")).drop("enough")
    # A filter on the results would be pushed below the steps above and repeat them within each other. It can't
    # pass the generator of a row from an array of one.
    return judged.select(F.inline(F.array(F.struct("*"))))


def clean(docs: DataFrame) -> DataFrame:
    """The documents that are kept, without their bad lines, in the columns they came with."""
    return unpacked(assess(docs).where("kept"), docs.columns, F.col("clean_text"))


def document_quality_query(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return assess(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
