"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score.

All of it is native column expressions over one document at a time, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.llm.texts import packed, text_or_empty, unpacked
from eltkit.session import read_table

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.3
SPAN = "struct<kind:string,start:int,end:int,score:double>"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum is right."""
    return F.length(digits(match)).between(16, 19) & F.call_function("luhn_check", digits(match))


def mod97(match: Column) -> Column:
    """An account number whose digits, with letters as 10 to 35 and the first four characters moved to
    the end, leave 1 when divided by 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.ascii(c) - F.when(c <= "9", 48).otherwise(55)
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(
        (r * F.when(c <= "9", 10).otherwise(100) + value(c)) % 97))
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found: a span counts if ``valid`` holds and its score, raised when
    one of the ``context`` words stands shortly before it, reaches one half."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# Possessive quantifiers and the look-behinds keep matching linear in the text; \G lets a match begin
# right after the one before it.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write|kontakt|correo"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: F.forall(F.split(m, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).cast("int") <= 255)),
         0.5, "address|host|server|login|ip"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){15,}+", luhn, 0.7, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(8, 15), 0.6, "phone|tel|call|mobile|fax|ruf"),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         mod97, 0.6, "iban|account|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9+.()-])(?<!\+[0-9]{1,3}[ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
         lambda m: F.lit(True), 0.3, "phone|tel|call|mobile|fax|ruf"),
)


def matches(hits: Column, gaps: Column) -> Column:
    """Place matches in their text from the lengths of the stretches between them. Positions count code
    points from 0, ends are exclusive; ``before`` is the text that leads up to the match."""
    pair = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>").alias("found"))

    def place(done: Column, x: Column) -> Column:
        first = done.at + F.char_length(x.gap)
        last = first + F.char_length(x.hit)
        before = F.lower(F.right(x.gap, F.lit(CONTEXT_CHARS)))
        span = F.struct(first.alias("start"), last.alias("end"), x.hit.alias("hit"), before.alias("before"))
        return F.struct(last.alias("at"), F.concat(done.found, F.array(span)).alias("found"))

    return F.aggregate(pair, start, place).found


def scored(found: Column, kind: Kind) -> Column:
    """The valid spans of one kind that score one half or more."""
    score = lambda x: F.lit(kind.score) + F.when(x.before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
    spans = F.transform(F.filter(found, lambda x: kind.valid(x.hit)), lambda x: F.struct(
        F.lit(kind.name).alias("kind"), x.start.alias("start"), x.end.alias("end"), score(x).alias("score")))
    return F.filter(spans, lambda x: x.score >= 0.5)


def find(docs: DataFrame) -> DataFrame:
    """Find personal data in every document; returns the struct ``doc`` of its columns, its ``text`` and
    ``spans``, an array of ``kind``, ``start``, ``end`` and ``score`` by kind as in ``KINDS``, then start.

    Matches of one kind never overlap; those of different kinds may. A null text is empty and has no
    spans; equal rows get equal spans.
    """
    text = F.col("text")
    read = packed(docs).withColumn("text", text_or_empty("doc.text")).select(
        "*", *[F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)).alias(f"hits_{k.name}") for k in KINDS])
    none = F.array().cast(f"array<{SPAN}>")
    # Only texts with a match are cut up.
    spans = [
        F.when(F.size(f"hits_{k.name}") > 0, scored(matches(F.col(f"hits_{k.name}"), F.split(text, k.pattern, -1)), k))
        .otherwise(none) for k in KINDS]
    return read.select("doc", "text", F.concat(*spans).alias("spans"))


def masked(text: Column, spans: Column, block: int = 4096) -> Column:
    """Replace each span by its kind in angle brackets; of overlapping spans the first and longest is named and
    all are covered. The text is first cut into blocks, so that a piece is found without counting from the start."""
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0))

    def piece(start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        held = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
        return F.substring(held, start - first * block + 1, end - start)

    def merge(done: Column, x: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last.kind.alias("kind"), last.start.alias("start"), F.greatest(last.end, x.end).alias("end"))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1).end > x.start),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))
                      ).otherwise(F.concat(done, F.array(x)))

    by_start = F.array_sort(F.transform(spans, lambda x: F.struct(x.start.alias("start"), (-x.end).alias("to"), x.kind.alias("kind"))))
    plain = F.transform(by_start, lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), (-x.to).alias("end")))
    merged = F.aggregate(plain, F.array().cast("array<struct<kind:string,start:int,end:int>>"), merge)
    end_before = lambda i: F.coalesce(F.get(merged, i - 1).end, F.lit(0))
    parts = F.transform(merged, lambda x, i: F.concat(piece(end_before(i), x.start), F.lit("<"), F.upper(x.kind), F.lit(">")))
    return F.concat(F.array_join(parts, ""), piece(F.element_at(merged, -1).end, F.char_length(text)))


def mask(docs: DataFrame) -> DataFrame:
    """Every document with its personal data masked, in the columns it came with."""
    text = F.when(F.size("spans") > 0, masked(F.col("text"), F.col("spans"))).otherwise(F.col("doc.text"))
    return unpacked(find(docs), docs.columns, text)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    base = ["email", "ip", "card", "phone"]
    n = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    return find(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc.doc_id", *[n(kind) for kind in base],
        F.sha2(joined(F.filter("spans", lambda x: x.kind.isin(base))).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
