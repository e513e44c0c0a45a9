"""Typed access to JSON documents held as text, through Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` (invalid text gives null),
then fields are read with type checks so that, for example, an age stored as
``"59"`` and one stored as ``59`` both read as 59 while ``59.5`` or ``true``
read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagsmith.functions.numbers import INTEGER_TEXT

INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when the whole of it is one JSON object, else null.

    The parser stops after the first value, whatever follows.  So the text is
    parsed as the first item of an array whose second is a hash of the text;
    only if the text is a single value does the hash come second.  An object
    that repeats a field name is not valid.
    """
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")))
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == seal
    return F.when(text.rlike(r"^[ \t\n\r]*\{") & whole, F.try_variant_get(sealed, "$[0]", "variant"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT`` ...), or null."""
    return F.schema_of_variant(_field(v, name))


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, as written; otherwise null."""
    return F.when(field_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def integer_field(v: Column, name: str, type_name: str = "int") -> Column:
    """A JSON integer, or a string holding an integer; otherwise null."""
    t = field_type(v, name)
    as_text = F.try_variant_get(v, f"$.{name}", "string")
    return (
        F.when(t.isin(*INTEGER_VARIANT_TYPES), F.try_variant_get(v, f"$.{name}", type_name))
        .when((t == "STRING") & as_text.rlike(INTEGER_TEXT), as_text.try_cast(type_name))
    )


def number_text_field(v: Column, name: str) -> Column:
    """A JSON integer or decimal number as its decimal text, also when written with an exponent; strings as written."""
    t = field_type(v, name)
    plain = F.regexp_replace(F.try_variant_get(v, f"$.{name}", "decimal(38,10)").cast("string"), r"\.?0+$", "")
    return (F.when(t.isin("DOUBLE", "FLOAT"), plain)
            .when(t.isNotNull() & (t != "NULL"), F.try_variant_get(v, f"$.{name}", "string")))


def string_array_field(v: Column, name: str) -> Column:
    """A JSON array of strings; null when missing or not an array."""
    return F.try_variant_get(v, f"$.{name}", "array<string>")
