"""The raw zone: flat JSON change events, one folder per table.

Landing writes each decoded change as one flat JSON line
``{"source","topic","op",<row fields>}`` under ``raw/<table>/``.  Ingesting
reads such lines back into typed rows: each line is parsed once into a
VARIANT, every field and validity check is derived from it in one
projection, and invalid lines keep their path, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import variant_fields as vf

SOURCE = "postgres"
TABLES = ["customers", "products", "orders"]

# Typed fields of a raw line across the three tables; absent ones are NULL.
FIELDS = [
    ("first_name", "string"),
    ("last_name", "string"),
    ("email", "string"),
    ("phone", "string"),
    ("name", "string"),
    ("price", "decimal(10,2)"),
    ("category", "string"),
    ("customer_id", "bigint"),
    ("total_amount", "decimal(12,2)"),
    ("status", "string"),
]
# Columns a line may omit that have a load-time default.
TIMESTAMP_FIELDS = ["created_at", "updated_at"]

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_HEADER = "bad_header"
BAD_ID = "bad_id"
BAD_DECIMAL = "bad_decimal"


def table_of(path: Column) -> Column:
    """The folder name after 'raw/' in a raw-zone path."""
    return F.regexp_extract(path, r"(?:^|/)raw/([^/]+)/", 1)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and surrounding white space."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"^\s+|\s+$", "")


def _value(v: Column, name: str, dtype: str) -> tuple[Column, Column]:
    path = f"$.{name}"
    if dtype == "string":
        return F.when(~vf.is_missing(v, path), vf.as_string(v, path)), F.lit(True)
    if dtype == "bigint":
        return vf.as_bigint(v, path), F.lit(True)
    p, s = (int(x) for x in dtype[len("decimal(") : -1].split(","))
    is_text = vf.kind(v, path) == F.lit("STRING")
    value, ok = vf.exact_decimal(F.when(is_text, vf.as_string(v, path)), p, s)
    return F.when(is_text, value), vf.is_missing(v, path) | (is_text & ok)


def decode_lines(lines: DataFrame, tables: list[str] = TABLES) -> DataFrame:
    """Every line of the given tables, typed, with ``reason`` NULL when valid.

    Output: path, line_no, table_name, topic, op, id, the typed fields, the
    timestamps with ``<name>_given`` flags (present in the line, even as
    null), and reason.
    """
    scoped = lines.select("path", "line_no", "line", table_of(F.col("path")).alias("table_name")).filter(
        F.col("table_name").isin(tables)
    )
    parsed = scoped.select("path", "line_no", "table_name", vf.parse(clean_line(F.col("line"))).alias("_v"))
    v = F.col("_v")
    kind = F.schema_of_variant(v)

    def is_text(path: str) -> Column:
        return F.coalesce(vf.kind(v, path) == F.lit("STRING"), F.lit(False))

    op = vf.as_string(v, "$.op")
    header_ok = is_text("$.source") & is_text("$.topic") & is_text("$.op") & F.coalesce(op.isin("c", "u", "d", "r"), F.lit(False))
    typed, oks = [], F.lit(True)
    for name, dtype in FIELDS:
        value, ok = _value(v, name, dtype)
        typed.append(value.cast(dtype).alias(name))
        oks = oks & ok
    stamps = []
    for name in TIMESTAMP_FIELDS:
        stamps.append(F.timestamp_micros(vf.as_bigint(v, f"$.{name}")).alias(name))
        stamps.append(vf.kind(v, f"$.{name}").isNotNull().alias(f"{name}_given"))
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~F.coalesce(kind.startswith("OBJECT"), F.lit(False)), F.lit(NOT_OBJECT))
        .when(~header_ok, F.lit(BAD_HEADER))
        .when(~vf.is_integer(v, "$.id"), F.lit(BAD_ID))
        .when(~F.coalesce(oks, F.lit(False)), F.lit(BAD_DECIMAL))
    )
    decoded = parsed.select(
        "path",
        "line_no",
        "table_name",
        vf.as_string(v, "$.topic").alias("topic"),
        op.alias("op"),
        vf.as_bigint(v, "$.id").alias("id"),
        *typed,
        *stamps,
        reason.alias("reason"),
    )
    # Keep filters on ``reason`` above the decode (see cdc.decode_with_reason).
    return decoded.select(F.inline(F.array(F.struct(*decoded.columns))))


INGEST_COLUMNS = ["path", "line_no", "table_name", "topic", "op", "id", *[n for n, _ in FIELDS if n != "phone"]]


def land_line(topic: Column, op: Column, image_json: Column) -> Column:
    """One flat JSON line: source, topic and op, then the image's fields as sent."""
    header = F.to_json(F.struct(F.lit(SOURCE).alias("source"), topic.alias("topic"), op.alias("op")))
    body = F.coalesce(image_json, F.lit("{}"))
    return F.when(body == F.lit("{}"), header).otherwise(
        F.concat(F.regexp_replace(header, "}$", ""), F.lit(","), F.regexp_replace(body, "^[{]", ""))
    )
