"""Parsing and cleaning of raw listing elements.

A raw element is one entry of a crawl run's record list, stored as JSON
text with its ``(run_id, seq)`` position.  Cleaning is a chain of narrow
column expressions, so it runs inside one whole-stage-codegen stage with
no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions import json as J
from leadsmith.functions.rows import keep_where
from leadsmith.functions.text import null_if_sentinel, strip_ws, first_token, SENTINELS

# The nine fields a directory record may carry; every other key is dropped.
RECORD_FIELDS = (
    "name", "rating", "address", "phone", "certifications",
    "description", "website", "source", "zip_code",
)
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f not in ("rating", "certifications"))

# Completeness weights, added in this order (the order fixes the rounding).
QUALITY_WEIGHTS = (
    ("name", 1.0), ("rating", 0.7), ("address", 0.8), ("phone", 0.6),
    ("certifications", 0.5), ("description", 0.4), ("website", 0.5),
)

CLEAN_COLUMNS = (
    "run_id", "seq", "id", "name", "rating", "address", "phone", "certifications",
    "description", "website", "source", "zip_code", "city", "state",
    "processed_date", "data_quality_score",
)

VALUE = "_value"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# A whole number that may have more digits than a BIGINT.
LONG_INTEGER = r"^-?[1-9][0-9]{18,}$"


def distinct_elements(raw: DataFrame) -> DataFrame:
    """One row per ``(run_id, seq)``; repeated deliveries of an element collapse."""
    return raw.dropDuplicates(["run_id", "seq"])


def with_parsed(raw: DataFrame, text_col: str = "record") -> DataFrame:
    """Add ``_value`` (VARIANT of a JSON object, else NULL), ``status`` and ``reason``."""
    text = F.col(text_col)
    value = J.strict_json(text)
    is_object = F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
    return (
        raw.withColumn("_any", value)
        .withColumn(VALUE, F.when(is_object & F.col("_any").isNotNull(), F.col("_any")))
        .withColumn("status", F.when(F.col(VALUE).isNotNull(), "record").otherwise("reject"))
        .withColumn(
            "reason",
            F.when(F.col(VALUE).isNotNull(), F.lit(None).cast("string"))
            .when(F.col("_any").isNull(), "invalid_json")
            .otherwise("not_object"),
        )
        .drop("_any")
    )


def parse_elements(raw: DataFrame) -> DataFrame:
    """Status of every distinct element: ``record`` or ``reject`` with a reason."""
    return with_parsed(distinct_elements(raw)).select("run_id", "seq", "status", "reason")


def rejects(parsed: DataFrame, text_col: str = "record") -> DataFrame:
    """Quarantine rows: the rejected elements with their text and reason."""
    return keep_where(parsed, F.col("status") == "reject").select("run_id", "seq", text_col, "reason")


def objects(parsed: DataFrame) -> DataFrame:
    """The elements that are JSON objects (the parse runs once per element)."""
    return keep_where(parsed, F.col(VALUE).isNotNull())


# --- field coercions -------------------------------------------------------

def rating_value(v: Column, t: Column) -> Column:
    """The rating before the finiteness test; ``t`` is the VARIANT type name of ``v``."""
    as_number = F.variant_get(v, "$", "double")
    s = F.variant_get(v, "$", "string")
    return (
        F.when(J.is_number_type(t), F.when(as_number != 0, as_number))
        .when(t == "BOOLEAN", F.when(F.variant_get(v, "$", "boolean"), F.lit(1.0)))
        .when(t == "STRING", F.when(strip_ws(s).rlike(DECIMAL), strip_ws(s).try_cast("double")))
    )


def finite_or_null(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def coerce_rating(v: Column) -> Column:
    """Loosely typed rating -> double or NULL.

    Numbers keep their value except 0; ``true`` is 1.0; strings other than
    ``''`` and ``'N/A'`` are read as decimals after trimming; NaN and
    infinities, booleans false, arrays and objects give NULL.
    """
    return finite_or_null(rating_value(v, J.json_type(v)))


def certifications_value(v: Column, t: Column) -> Column:
    """A JSON array -> its elements as text; null/missing -> NULL; else ``[]``."""
    return (
        F.when(v.isNull() | (t == "VOID"), F.lit(None).cast("array<string>"))
        .when(t.startswith("ARRAY"), F.try_variant_get(v, "$", "array<string>"))
        .otherwise(F.array().cast("array<string>"))
    )


def listed_texts(v: Column, record: Column) -> Column:
    """Certifications of a record whose list has other elements than strings.

    Numbers are spelled as JSON writers do; objects and lists keep the
    record's own text, without white space between its parts.
    """
    values = F.try_variant_get(v, "$", "array<variant>")
    own = F.from_json(record, "certifications array<string>")["certifications"]

    def text(value: Column, written: Column) -> Column:
        kind = F.schema_of_variant(value)
        return (
            F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(written.rlike(LONG_INTEGER), written)
            .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"),
                  F.regexp_replace(written, r'("(?:[^"\\]|\\.)*")|[ \t\n\r]+', "$1"))
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), J.float_text(written.cast("double")))
            .otherwise(F.try_variant_get(value, "$", "string"))
        )

    return F.zip_with(values, own, text)


def coerce_certifications(v: Column) -> Column:
    return certifications_value(v, J.json_type(v))


def fractional_number(v: Column, name: str, text: Column) -> Column:
    """The field as a double when it is a JSON number with a fraction or exponent, or beyond BIGINT; else NULL."""
    t = F.schema_of_variant(J.field(v, name))
    fractional = t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(text.rlike("^-?[0-9]") & fractional, F.try_variant_get(v, "$." + name, "double"))


def split_address(address: Column) -> tuple[Column, Column]:
    """(city, state) from comma-separated address text; sentinels become NULL."""
    usable = address.isNotNull() & ~address.isin("", "N/A")
    parts = F.split(address, ",", -1)
    n = F.size(parts)
    city = F.when(usable & (n >= 3), strip_ws(F.try_element_at(parts, n - 1)))
    state = F.when(usable & (n >= 2), first_token(F.try_element_at(parts, F.lit(-1))))
    return null_if_sentinel(city), null_if_sentinel(state)


def record_id(name: Column, address: Column, run_id: Column, seq: Column,
              prefix: str = "contractor_") -> Column:
    """MD5 of lower(name|address) when both exist, else a positional id."""
    hashed = F.md5(F.lower(F.concat(name, F.lit("|"), address)))
    positional = F.concat(F.lit(prefix), run_id.cast("string"), F.lit("_"), seq.cast("string"))
    return F.when(name.isNotNull() & address.isNotNull(), hashed).otherwise(positional)


def present(c: Column, is_list: bool = False) -> Column:
    if is_list:
        return c.isNotNull() & (F.size(c) > 0)
    return c.isNotNull()


def quality_score(cols: Mapping[str, Column], weights=QUALITY_WEIGHTS) -> Column:
    """Sum of the weights of present fields, in order, over the total weight."""
    total = 0.0
    acc: Column = F.lit(0.0)
    for name, w in weights:
        total += w
        acc = acc + F.when(present(cols[name], name == "certifications"), F.lit(float(w))).otherwise(F.lit(0.0))
    return acc / F.lit(total)


def valid_required(v: Column) -> Column:
    """Raw name and address are both non-empty strings (before any cleaning)."""
    def ok(key: str) -> Column:
        f = J.field(v, key)
        return F.coalesce((J.json_type(f) == "STRING") & (F.length(F.variant_get(f, "$", "string")) > 0), F.lit(False))
    return ok("name") & ok("address")


# --- the record frame --------------------------------------------------------

def extract_fields(parsed: DataFrame) -> DataFrame:
    """Typed raw fields of each JSON object (before placeholder handling).

    Each step is its own projection: a field's VARIANT value and type are
    computed once and then read by the conversions, instead of being
    re-extracted inside every branch of a conditional.
    """
    v = F.col(VALUE)
    texts = {name: F.try_variant_get(v, "$." + name, "string") for name in TEXT_FIELDS}
    typed = objects(parsed).select(
        "run_id", "seq",
        *[texts[name].alias("_raw_" + name) for name in TEXT_FIELDS],
        F.array(*[fractional_number(v, name, texts[name]) for name in TEXT_FIELDS]).alias("_numbers"),
        J.field(v, "rating").alias("_f_rating"), J.field(v, "certifications").alias("_f_certifications"), "record",
    ).select(
        "*", J.json_type(F.col("_f_rating")).alias("_t_rating"),
        J.json_type(F.col("_f_certifications")).alias("_t_certifications"),
        # One shared spelling routine for all fields keeps the generated code small.
        F.transform("_numbers", J.float_text).alias("_spelled"),
        # Doubles lose the digits of long integers, and parsed values the sign of zero; both are rare and read from the text.
        F.when(F.exists("_numbers", lambda x: (x == 0) | (F.abs(x) >= 2.0**63)),
               F.from_json("record", ", ".join(f"{n} string" for n in TEXT_FIELDS))).alias("_own"),
    ).withColumn("_spelled", F.when(F.col("_own").isNull(), F.col("_spelled")).otherwise(F.zip_with(
        "_spelled", F.array(*[F.col("_own")[n] for n in TEXT_FIELDS]), lambda spelled, own: F.when(spelled.isNull(), spelled)
        .when(own.rlike(LONG_INTEGER), own).when(own.startswith("-") & (spelled == "0.0"), "-0.0").otherwise(spelled)))).withColumns({
        "_raw_" + name: F.coalesce(F.col("_spelled")[i], F.col("_raw_" + name))
        for i, name in enumerate(TEXT_FIELDS)
    })
    converted = typed.select(
        "run_id", "seq", *["_raw_" + name for name in TEXT_FIELDS],
        rating_value(F.col("_f_rating"), F.col("_t_rating")).alias("_rating"),
        F.when(F.col("_t_certifications").rlike("^ARRAY<(?!STRING>|VOID>)"), listed_texts(F.col("_f_certifications"), F.col("record")))
        .otherwise(certifications_value(F.col("_f_certifications"), F.col("_t_certifications"))).alias("certifications"),
    )
    return converted.select(
        "run_id", "seq", *["_raw_" + name for name in TEXT_FIELDS],
        finite_or_null(F.col("_rating")).alias("rating"), "certifications",
    )


def clean(parsed: DataFrame, run_ts: Column | None = None,
          id_prefix: str = "contractor_", sentinels: tuple[str, ...] = SENTINELS) -> DataFrame:
    """Typed, cleaned records with city, state, id and quality score."""
    stamp = run_ts if run_ts is not None else F.current_timestamp()
    f = extract_fields(parsed)
    city, state = split_address(F.col("_raw_address"))
    f = f.withColumns({n: null_if_sentinel(F.col("_raw_" + n), sentinels) for n in TEXT_FIELDS})
    f = f.withColumns({"city": city, "state": state})
    f = f.withColumn("id", record_id(F.col("name"), F.col("address"), F.col("run_id"), F.col("seq"), id_prefix))
    f = f.withColumn("processed_date", stamp.cast("timestamp"))
    f = f.withColumn("data_quality_score", quality_score({n: F.col(n) for n, _ in QUALITY_WEIGHTS}))
    return f.select(*CLEAN_COLUMNS)


def clean_records(raw: DataFrame, run_ts: Column | None = None, id_prefix: str = "contractor_") -> DataFrame:
    """Clean every distinct raw element; rejects give no row."""
    return clean(with_parsed(distinct_elements(raw)), run_ts, id_prefix)


def apply_field_processors(df: DataFrame, processors: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a configured conversion to each non-NULL value of the named fields.

    Each processor maps a Column to a Column, so conversions stay JVM-side.
    NULL inputs are passed through untouched.
    """
    return df.withColumns({
        name: F.when(F.col(name).isNull(), F.col(name)).otherwise(fn(F.col(name)))
        for name, fn in processors.items()
    })


# Built-in conversions, usable as field processors.
DEFAULT_FIELD_PROCESSORS: dict[str, Callable[[Column], Column]] = {
    "rating": coerce_rating,
    "certifications": coerce_certifications,
}
