"""Change-data-capture operators over landed change-event topics.

A landed record has the message-log columns ``topic, partition, offset,
timestamp, key, value``.  ``value`` is a change envelope
``{"before":ROW|null,"after":ROW|null,"source":{..,"schema","table","lsn"},
"op":"r|c|u|d","ts_ms":N}`` and ``key`` is ``{"id":N}``; a NULL value is the
tombstone that follows a delete.

Decoding parses each record once into a VARIANT and reads each field of it
once; values and validity checks are derived from what was read.  Applying changes keeps, per key, the change
with the greatest log position (``lsn``, then offset, then broker time)
through a partial (map-side) aggregate, so a key holding a third of all
changes is combined inside each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions import variant_fields as vf

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Reasons a record of an allow-listed table is set aside, in the order they are tested.
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"
BAD_VALUE = "bad_value"

OPS = ["r", "c", "u", "d"]


@dataclass(frozen=True)
class TableSpec:
    """A captured source table: schema, name and typed columns (first is the key)."""

    schema: str
    table: str
    columns: list[tuple[str, str]] = field(default_factory=list)

    @property
    def topic(self) -> str:
        return f"cdc.{self.schema}.{self.table}"

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


ORDERS = TableSpec(
    "public",
    "orders",
    [
        ("id", "bigint"),
        ("customer_id", "bigint"),
        ("order_date", "timestamp"),
        ("total_amount", "decimal(12,2)"),
        ("status", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
)
CUSTOMERS = TableSpec(
    "public",
    "customers",
    [
        ("id", "bigint"),
        ("first_name", "string"),
        ("last_name", "string"),
        ("email", "string"),
        ("phone", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
)
PRODUCTS = TableSpec(
    "public",
    "products",
    [
        ("id", "bigint"),
        ("name", "string"),
        ("price", "decimal(10,2)"),
        ("category", "string"),
        ("created_at", "timestamp"),
        ("updated_at", "timestamp"),
    ],
)

# The allow-listed tables of the shop database, by table name.
SHOP_TABLES = {t.table: t for t in (CUSTOMERS, PRODUCTS, ORDERS)}


def allowlist_filter(records: DataFrame, specs=SHOP_TABLES.values()) -> DataFrame:
    """Keep records whose topic is exactly one of the allow-listed tables' topics."""
    topics = [s.topic for s in specs]
    return records.filter(F.col("topic").isin(topics))


def _typed(v: Column, name: str, dtype: str) -> tuple[Column, Column]:
    """(typed value, converts) for one image field that ``vf.with_fields`` has read from ``v``."""
    value = F.col(f"_after_{name}")
    if dtype in ("bigint", "timestamp"):
        ok = value.isNotNull() | vf.is_missing(v, f"$.after.{name}")
        return (F.timestamp_micros(value) if dtype == "timestamp" else value), ok
    kind = F.coalesce(F.col(f"_after_{name}_kind"), F.lit("VOID"))
    missing = kind == F.lit("VOID")
    if dtype.startswith("decimal"):
        p, s = (int(x) for x in dtype[len("decimal(") : -1].split(","))
        # Decimals are sent as strings; a JSON number may have lost digits on its way.
        value, ok = vf.exact_decimal(F.when(kind == F.lit("STRING"), value), p, s)
        return value, missing | ok
    if dtype == "string":
        return value, ~(kind.startswith("OBJECT") | kind.startswith("ARRAY"))
    raise ValueError(f"unsupported column type {dtype}")


def decode_with_reason(
    records: DataFrame, spec: TableSpec, keep_image: bool = False, keep_malformed: bool = False
) -> DataFrame:
    """Decode every non-tombstone record of ``spec``'s topic, with a reason when it fails.

    Output columns: the record columns ``topic, partition, offset, timestamp``,
    then ``op, lsn, ts``, the table's typed columns, and ``reason`` (NULL for a
    valid change; else not_json, wrong_shape or bad_value, first that applies).
    Image columns are NULL for deletes.  With ``keep_image``, ``image`` holds
    the after-image (the before-image for a delete) as JSON text, its values
    exactly as sent.  With ``keep_malformed``, ``key`` and ``value`` hold the
    record's own text where it has a reason, else NULL.
    """
    src = records.filter((F.col("topic") == F.lit(spec.topic)) & F.col("value").isNotNull())
    parsed = src.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        vf.parse("value").alias("_v"),
        vf.parse("key").alias("_k"),
        "key",
        "value",
    )
    v = F.col("_v")
    kinds = {c: "bigint" if t in ("bigint", "timestamp") else "string" for c, t in spec.columns}
    read = {"_op": ("$.op", "string"), "_schema": ("$.source.schema", "string"), "_table": ("$.source.table", "string")}
    read |= {"_lsn": ("$.source.lsn", "bigint"), "_ts": ("$.ts_ms", "bigint")}
    read |= {f"_after_{c}": (f"$.after.{c}", kinds[c]) for c in spec.names[1:]}
    parsed = vf.with_fields(parsed, "value", "_v", read)
    op, is_delete = F.col("_op"), F.col("_op") == F.lit("d")
    # The image id must be an integer equal to the key id; before for d, after otherwise.
    image_id = F.when(is_delete, vf.field(v, "$.before.id")).otherwise(vf.field(v, "$.after.id"))
    parsed = parsed.select("*", vf.field(F.col("_k"), "$.id").alias("_key_id"), image_id.alias("_image_id"))
    parsed = parsed.select("*", *[vf.as_bigint(F.col(c), "$").alias(f"{c}_number") for c in ("_key_id", "_image_id")])
    key_id = F.col("_key_id_number")
    shape_ok = (
        op.isin(OPS)
        & (F.col("_schema") == F.lit(spec.schema))
        & (F.col("_table") == F.lit(spec.table))
        & F.col("_lsn").isNotNull()
        & (F.col("_image_id_number") == key_id)
    )
    shape_ok = F.coalesce(shape_ok, F.lit(False))

    typed_cols = []
    ts = vf.time_of(F.col("_ts"))
    converts = ts.isNotNull() | vf.is_missing(v, "$.ts_ms")
    for name, dtype in spec.columns[1:]:
        value, ok = _typed(v, name, dtype)
        typed_cols.append(F.when(~is_delete, value).cast(dtype).alias(name))
        converts = converts & (is_delete | ok)
    reason = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~shape_ok, F.lit(WRONG_SHAPE))
        .when(~F.coalesce(converts, F.lit(False)), F.lit(BAD_VALUE))
    )
    out_cols = [
        "topic",
        "partition",
        "offset",
        "timestamp",
        "op",
        "lsn",
        "ts",
        spec.key,
        *spec.names[1:],
        "reason",
    ]
    extra = []
    if keep_image:
        out_cols.append("image")
        image = F.when(is_delete, vf.field(v, "$.before")).otherwise(vf.field(v, "$.after"))
        extra.append(F.to_json(image).alias("image"))
    if keep_malformed:
        out_cols += ["key", "value"]
        extra += [F.when(reason.isNotNull(), F.col(c)).alias(c) for c in ("key", "value")]
    decoded = parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        op.alias("op"),
        F.col("_lsn").alias("lsn"),
        ts.alias("ts"),
        key_id.alias(spec.key),
        *typed_cols,
        reason.alias("reason"),
        *extra,
    )
    # A one-row generator over the finished columns keeps later filters on
    # ``reason`` above the decode: pushed below it, each reference to the
    # variant would be replaced by its own parse of the JSON text.
    return decoded.select(F.inline(F.array(F.struct(*out_cols))))


def decode_changes(records: DataFrame, spec: TableSpec, keep_image: bool = False) -> DataFrame:
    """Valid typed change rows of one table (tombstones and malformed records left out)."""
    return (
        decode_with_reason(records, spec, keep_image)
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


def quarantine(records: DataFrame, specs=SHOP_TABLES.values()) -> DataFrame:
    """Records of allow-listed tables that cannot be decoded: topic, partition, offset, reason."""
    parts = [
        decode_with_reason(records, s)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "reason")
        for s in specs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _position(changes: DataFrame) -> Column:
    """Ordering of changes of one key: log position, then offset, then broker time."""
    return F.struct(F.col("lsn"), F.col("offset"), F.col("timestamp"))


def latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The winning change per key: greatest (lsn, offset, timestamp).

    One row per key with ``op``, ``lsn`` and the image columns of the winner.
    ``max`` over a struct is an ordinary aggregate, so Spark combines it
    partially in every task before shuffling by key.
    """
    payload = ["op", *spec.names[1:]]
    win = F.max(F.struct(F.col("lsn"), F.col("offset"), F.col("timestamp"), *[F.col(c) for c in payload]))
    return changes.groupBy(spec.key).agg(win.alias("_w")).select(
        spec.key,
        F.col("_w.lsn").alias("lsn"),
        F.col("_w.offset").alias("offset"),
        *[F.col(f"_w.{c}").alias(c) for c in payload],
    )


def apply_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Current table from typed changes: the winner's after-image, deletes drop the key."""
    latest = latest_changes(changes, spec)
    return latest.filter(F.col("op") != F.lit("d")).select(*spec.names)


def replay_topic(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode a landed topic and apply it: the current state of ``spec``'s table."""
    return apply_changes(decode_changes(records, spec), spec)
