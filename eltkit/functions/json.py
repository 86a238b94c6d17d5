"""Typed reads of JSON documents through Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reject_constant(text: str) -> None:
    """For Python's JSON decoder, which would take ``NaN`` and ``Infinity`` for numbers."""
    raise ValueError(f"{text} is no JSON")


def parse(text) -> Column:
    """JSON text to a variant; malformed text gives null."""
    return F.try_parse_json(_col(text))


def with_parsed(df: DataFrame, text_col: str, out: str = "_v") -> DataFrame:
    """Add ``out``, the variant of the JSON column ``text_col``, parsed exactly once per row.

    The optimizer pushes filters on fields of a parsed document below the projection that parses
    it, and every pushed copy would parse the text again. A one-element generator produces the
    document instead: filters on its output cannot move below it, so each row is parsed once.
    """
    return df.select("*", F.explode(F.array(parse(text_col))).alias(out))


def json_type(v, path: str) -> Column:
    """Variant type name at ``path`` ('STRING', 'BIGINT', 'DECIMAL(..)', 'OBJECT<..>', ...); null if absent.

    A JSON null gives 'VOID'.
    """
    return F.schema_of_variant(F.try_variant_get(_col(v), path, "variant"))


def get_string(v, path: str) -> Column:
    """Value at ``path`` as text (numbers as their JSON text); JSON null or absent gives null."""
    return F.try_variant_get(_col(v), path, "string")


def get_json_string(v, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string; otherwise null."""
    return F.when(json_type(v, path) == "STRING", get_string(v, path))


# Whatever stands before a number, whole strings included, and the number.
_BEFORE_NUMBER = r'((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def spelled_number(path: str, text) -> Column:
    """The number at ``path`` exactly as the JSON ``text`` spells it, looked up with all numbers made strings."""
    return F.get_json_object(F.regexp_replace(_col(text), f"(?s){_BEFORE_NUMBER}", '$1"$2"'), path)


def original_text(v, path: str, text) -> Column:
    """Value at ``path`` as text, a number exactly as the JSON ``text`` that ``v`` was read from spells it; JSON null or
    absent gives null. Variants keep the value of a number but not its spelling, so others than whole ones are looked
    up in the text."""
    t = json_type(v, path)
    return F.when((t == "DOUBLE") | t.startswith("DECIMAL"), spelled_number(path, text)).otherwise(get_string(v, path))


def get_number_text(v, path: str, text) -> Column:
    """Exact decimal text, without an exponent, of a JSON number at ``path`` of the JSON ``text`` that ``v`` was read
    from; other values give null."""
    t, spelled = json_type(v, path), spelled_number(path, text)
    plain = F.regexp_replace(spelled.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    # Variants call whole numbers of any width BIGINT. They need no look at the text; and a few of these columns must
    # fit into a generated method of 8,000 bytes, as the JVM only interprets larger ones.
    return F.when(t == "BIGINT", get_string(v, path)).when(
        (t == "DOUBLE") | t.startswith("DECIMAL"), F.when(spelled.rlike("[eE]"), plain).otherwise(spelled))


def get_decimal(v, path: str, precision: int = 38, scale: int = 0) -> Column:
    """Numeric value at ``path`` as decimal, rounded half away from zero; non-numbers give null."""
    t = json_type(v, path)
    numeric = t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(_col(v), path, f"decimal({precision},{scale})"))


def get_exact_decimal(v, path: str, text, precision: int = 38, scale: int = 0) -> Column:
    """As ``get_decimal``, also from a string that holds just a number, and never through a double: ``text`` is the JSON
    that ``v`` was read from."""
    t, spelled = json_type(v, path), original_text(v, path, text)
    from_text = F.when(spelled.rlike(_NUMBER), spelled.try_cast(f"decimal({precision},{scale})"))
    return F.when(t.isin("STRING", "DOUBLE"), from_text).otherwise(get_decimal(v, path, precision, scale))


# A number as text, with nothing around it.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_double(text) -> Column:
    """Text that holds just a number as a double; other text, such as ``12d`` or ``NaN``, gives null."""
    return F.when(_col(text).rlike(_NUMBER), _col(text).try_cast("double"))


def get_double(v, path: str) -> Column:
    """JSON number at ``path`` as a double, also from a string that holds just a number; otherwise null."""
    t, value = json_type(v, path), F.try_variant_get(_col(v), path, "double")
    plain = F.try_variant_get(_col(v), path, "string").rlike(_NUMBER)
    return F.when((t == "STRING") & ~plain, None).when(t != "BOOLEAN", value)


def get_boolean(v, path: str) -> Column:
    """JSON boolean at ``path``; other types give null."""
    return F.when(json_type(v, path) == "BOOLEAN", F.try_variant_get(_col(v), path, "boolean"))


def get_json(v, path: str) -> Column:
    """JSON text of the value at ``path``; a JSON null gives 'null', an absent key null."""
    return F.to_json(F.try_variant_get(_col(v), path, "variant"))


def to_json_text(v) -> Column:
    """JSON text of a whole variant value."""
    return F.to_json(_col(v))


def is_of_type(col, type_name: str) -> Column:
    """Whether the value, cast to a variant, has the variant type ``type_name`` ('TIMESTAMP_NTZ',
    'STRING', 'BIGINT', ...)."""
    return F.schema_of_variant(_col(col).cast("variant")) == type_name
