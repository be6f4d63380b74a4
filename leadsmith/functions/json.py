"""Strict JSON parsing on top of Spark's VARIANT type.

``try_parse_json`` rejects duplicate keys, single quotes and NaN, but it
ignores text after the first complete value.  Wrapping the text as
``[text]`` and ``[text,0]`` closes that gap: both wrappers have the
expected element count only when nothing but white space follows the
value, so a value is accepted exactly when a strict parser would accept
the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def strict_json(text: Column) -> Column:
    """The VARIANT value of ``text`` when it is exactly one JSON value, else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    single = wrapped.isNotNull() & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(single & F.coalesce(closed, F.lit(False)), F.variant_get(wrapped, "$[0]", "variant"))


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, of any size.

    Counting the elements of ``[text]`` and ``[text,0]`` reads the text to its
    end without building a value, which VARIANT limits to 128 MiB.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & closed & ~text.rlike(r"^[ \t\n\r]*$"), F.lit(False))


def json_type(v: Column) -> Column:
    """Upper-case VARIANT type name of ``v`` (``OBJECT<...>``, ``STRING``, ``VOID``...)."""
    return F.schema_of_variant(v)


def kind_of(v: Column) -> Column:
    """JSON kind of a VARIANT: object, array, string, number, boolean or null."""
    t = json_type(v)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t.rlike(_NUMBER_TYPES), "number")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
    )


def is_number_type(t: Column) -> Column:
    return t.rlike(_NUMBER_TYPES)


def is_integer_type(t: Column) -> Column:
    return t.rlike(_INTEGER_TYPES)


def field(v: Column, name: str) -> Column:
    """VARIANT value of a top-level key; SQL NULL when the key is missing."""
    return F.variant_get(v, "$." + _quote_key(name), "variant")


def text_of(v: Column) -> Column:
    """A JSON string as its text, another value as compact JSON text; NULL for null."""
    return F.try_variant_get(v, "$", "string")


def _quote_key(name: str) -> str:
    if name.replace("_", "").isalnum():
        return name
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return "['" + escaped + "']"


_SCIENTIFIC = r"^(-?[0-9.]+)e([+-][0-9]+)$"


def float_text(d: Column) -> Column:
    """A double spelled the way JSON writers spell a float (Python's ``repr``).

    The shortest of 15, 16 or 17 significant digits that reads back as the
    same double, in plain notation for exponents from -4 to 15
    (``12345678.0``, ``0.0001``) and otherwise as ``1.5e-07`` / ``1e+16``.
    """
    tries = [F.format_string(f"%.{p - 1}e", d) for p in (15, 16, 17)]
    chosen = (
        F.when(tries[0].try_cast("double") == d, tries[0])
        .when(tries[1].try_cast("double") == d, tries[1])
        .otherwise(tries[2])
    )
    mantissa = F.regexp_replace(F.regexp_replace(F.regexp_extract(chosen, _SCIENTIFIC, 1), "0+$", ""), r"\.$", "")
    exponent = F.regexp_extract(chosen, _SCIENTIFIC, 2).try_cast("int")
    digits = F.regexp_replace(chosen.try_cast("decimal(38,22)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    magnitude = F.abs(exponent).cast("string")
    scientific = F.concat(
        mantissa, F.lit("e"), F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(magnitude) < 2, F.concat(F.lit("0"), magnitude)).otherwise(magnitude),
    )
    return F.when(d.isNull(), F.lit(None).cast("string")).when((d == 0) & chosen.startswith("-"), "-0.0").when(
        (exponent >= -4) & (exponent < 16), plain).otherwise(scientific)
