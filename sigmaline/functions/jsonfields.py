"""Field access on JSON text through Spark's VARIANT type.

Records are parsed once with ``try_parse_json``. Each field needed is then
extracted once as its own sub-variant column (``with_fields``); typed
readers below work on that column. Malformed text gives null, never an
error.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmaline.functions.numbers import finite_or_null, number_text

# A bare NaN or Infinity token in value position. Strict JSON forbids them,
# but upstream writers emit them for missing numbers.
_BARE_NON_NUMBER = r"([:\[,]\s*)-?(?:NaN|Infinity)(\s*[,}\]])"

# Variant type names that hold a JSON number.
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def parse_json_lenient(text: Column) -> Column:
    """Parse JSON text into a variant, or null when it is not JSON.

    Text that fails strict parsing is retried once with bare NaN/Infinity
    tokens replaced by null, so a record with one such value keeps its other
    fields instead of being lost.
    """
    return F.coalesce(_single_value(text), _single_value(F.regexp_replace(text, _BARE_NON_NUMBER, "$1null$2")))


def _single_value(text: Column) -> Column:
    """The text's one JSON value. The parser stops at the end of a value and
    ignores what follows; inside brackets, anything that follows shows."""
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "variant").isNull(), F.try_variant_get(listed, "$[0]", "variant"))


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character of the text is '{'."""
    return text.rlike(r"^\s*\{")


def _safe(key: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in key) + f"_{zlib.crc32(key.encode()) % 10_000}"


def field_column(key: str) -> str:
    """Column holding a key's value as a variant (see ``with_fields``)."""
    return "_f_" + _safe(key)


def type_column(key: str) -> str:
    """Column holding the variant type name of a key's value."""
    return "_t_" + _safe(key)


def number_column(key: str) -> str:
    """Column holding a key's value read leniently as a double."""
    return "_n_" + _safe(key)


def with_fields(df: DataFrame, v: Column, keys, numbers=()) -> DataFrame:
    """Extract the given keys of a parsed object, once each.

    Adds, per key, its value as a variant (null when absent) and its type
    name; for keys in ``numbers`` also its lenient double (a JSON number, or
    a string that parses as one). Each step is its own projection: the
    values are computed once per row and the readers below only refer to
    them, which keeps the generated code small.
    """
    members = ", ".join(f"`{k.replace('`', '``')}`: variant" for k in keys)
    base = [F.col(f"`{c}`") for c in df.columns]
    picked = df.select(*base, F.try_variant_get(v, "$", f"struct<{members}>").alias("_fields"))
    split = picked.select(*base, *[F.col("_fields").getField(k).alias(field_column(k)) for k in keys])
    typed = split.select("*", *[F.schema_of_variant(F.col(field_column(k))).alias(type_column(k)) for k in keys])
    if not numbers:
        return typed
    return typed.select("*", *[_lenient_number(k).alias(number_column(k)) for k in numbers])


def _f(key: str) -> Column:
    return F.col(field_column(key))


def kind(key: str) -> Column:
    """The variant type name of the key's value (e.g. 'STRING', 'BIGINT')."""
    return F.col(type_column(key))


def present(key: str) -> Column:
    """True when the key exists and its value is not JSON null."""
    return _f(key).isNotNull() & ~F.is_variant_null(_f(key))


def is_json_null(key: str) -> Column:
    return _f(key).isNotNull() & F.is_variant_null(_f(key))


def is_absent(key: str) -> Column:
    return _f(key).isNull()


def is_number(key: str) -> Column:
    """True when the value is a JSON number."""
    return kind(key).rlike(_NUMERIC_TYPE)


def as_text(key: str) -> Column:
    """The value as text: strings unquoted, other scalars as written;
    absent and null give null."""
    return F.when(present(key), F.try_variant_get(_f(key), "$", "string"))


def as_string(key: str) -> Column:
    """The value only when it is a JSON string, else null."""
    return F.when(kind(key) == F.lit("STRING"), F.try_variant_get(_f(key), "$", "string"))


def as_number(key: str) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(is_number(key), F.try_variant_get(_f(key), "$", "double"))


def _lenient_number(key: str) -> Column:
    return (F.when(kind(key).rlike(_NUMERIC_TYPE), F.try_variant_get(_f(key), "$", "double"))
            .when(kind(key) == F.lit("STRING"), number_text(F.try_variant_get(_f(key), "$", "string"))))


def lenient_double(key: str) -> Column:
    """A finite double from a JSON number or a numeric string ("51.23");
    text, NaN, booleans, null and absent give null. The key must be listed
    in ``numbers`` of ``with_fields``."""
    return finite_or_null(F.col(number_column(key)))
