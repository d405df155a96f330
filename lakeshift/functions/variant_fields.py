"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses the text once into a binary variant; every field is
then read with ``variant_get`` without re-parsing.  ``schema_of_variant`` on a
single field tells JSON integers (``BIGINT``) from decimals, strings, objects
and JSON ``null`` (``VOID``), which ``from_json`` with a fixed schema cannot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def parse(col: str | Column) -> Column:
    """Variant of a JSON text column; NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(col) if isinstance(col, str) else col)


def field(v: Column, path: str) -> Column:
    """The variant at ``path`` ('$.a.b'); NULL when absent."""
    return F.variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """JSON type name of the field: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<..>, VOID."""
    return F.schema_of_variant(field(v, path))


def is_integer(v: Column, path: str) -> Column:
    """True when the field is a JSON integer that fits in 64 bits."""
    return F.coalesce(kind(v, path) == F.lit("BIGINT"), F.lit(False))


def is_missing(v: Column, path: str) -> Column:
    """True when the field is absent or JSON null."""
    return F.coalesce(kind(v, path), F.lit("VOID")) == F.lit("VOID")


def as_string(v: Column, path: str) -> Column:
    """Field as text; numbers become their JSON text."""
    return F.try_variant_get(v, path, "string")


def as_bigint(v: Column, path: str) -> Column:
    """Field as a 64-bit integer, NULL when it is not an integer."""
    return F.when(is_integer(v, path), F.try_variant_get(v, path, "bigint"))


def as_time(v: Column, path: str) -> Column:
    """Integer epoch milliseconds as a timestamp, NULL when they are no time in the years 1 to 9999."""
    return time_of(as_bigint(v, path))


def time_of(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, NULL when they are no time in the years 1 to 9999."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(ms))


def with_fields(df: DataFrame, text: str, variant: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """``df`` with fields of one JSON text, given by name as (path, ``string`` or ``bigint``).

    ``variant`` is the column with the parsed text.  All values come from one
    typed reading of the text, which is far quicker than converting a variant
    for each.  A ``string`` field has its JSON type name in ``<name>_kind``;
    a ``bigint`` field is NULL when it is not an integer.
    """
    typed = _schema(fields.values())
    plain = F.from_json(F.when(F.col(variant).isNotNull(), F.col(text)), typed)
    strings = {name: path for name, (path, dtype) in fields.items() if dtype == "string"}
    found = df.select("*", plain.alias("_plain"), *[field(F.col(variant), path).alias(f"{name}_field") for name, path in strings.items()])
    # Steps of their own: Spark keeps apart what later steps use more than once.
    told = found.select("*", *[F.schema_of_variant(f"{name}_field").alias(f"{name}_kind") for name in strings])
    values = []
    for name, (path, _) in fields.items():
        value = F.col(f"_plain{path[1:]}")
        if name in strings:
            value = F.when(F.col(f"{name}_kind") == "STRING", value).otherwise(F.try_variant_get(F.col(f"{name}_field"), "$", "string"))
        values.append(value.alias(name))
    return told.select(*df.columns, *[f"{name}_kind" for name in strings], *values)


def _schema(fields: Iterable[tuple[str, str]]) -> StructType:
    """The type that holds fields at some paths, given as (path, type)."""
    inner: dict[str, list[tuple[str, str]]] = {}
    for path, dtype in fields:
        first, _, rest = path.removeprefix("$.").partition(".")
        inner.setdefault(first, []).append((rest, dtype))
    types = {"string": StringType(), "bigint": LongType()}
    return StructType([StructField(n, _schema(at) if at[0][0] else types[at[0][1]]) for n, at in inner.items()])


def exact_decimal(text: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """(value, ok) for a decimal text converted to DECIMAL(precision, scale).

    ``ok`` is False when the text is not a number, does not fit, or would be
    rounded: the value is compared with a wide DECIMAL(38,18) reading.
    """
    narrow = text.try_cast(f"decimal({precision},{scale})")
    wide = text.try_cast("decimal(38,18)")
    ok = narrow.isNotNull() & wide.isNotNull() & (narrow == wide)
    return narrow, F.coalesce(ok, F.lit(False))
