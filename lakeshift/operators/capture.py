"""Capture side: encode table rows as change records and diff two table states."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.operators.cdc import TableSpec


def _json_field(name: str, dtype: str) -> Column:
    """A column in change-record form: decimals as text, timestamps as epoch microseconds."""
    c = F.col(name)
    if dtype.startswith("decimal"):
        return c.cast(dtype).cast("string").alias(name)
    if dtype == "timestamp":
        return F.unix_micros(c).alias(name)
    return c.cast(dtype).alias(name)


def image(spec: TableSpec) -> Column:
    """The row image as a struct in change-record form."""
    return F.struct(*[_json_field(n, t) for n, t in spec.columns])


def to_json_keep_nulls(c: Column) -> Column:
    return F.to_json(c, {"ignoreNullFields": "false"})


def change_record(
    spec: TableSpec,
    op: Column,
    before: Column,
    after: Column,
    lsn: Column,
    ts_ms: Column,
    snapshot: Column,
) -> list[Column]:
    """``topic, key, value`` columns of a change record without schema wrapper."""
    source = F.struct(
        F.lit("lakeshift").alias("connector"),
        ts_ms.alias("ts_ms"),
        snapshot.alias("snapshot"),
        F.lit(spec.schema).alias("schema"),
        F.lit(spec.table).alias("table"),
        lsn.cast("bigint").alias("lsn"),
    )
    envelope = F.struct(
        before.alias("before"), after.alias("after"), source.alias("source"), op.alias("op"), ts_ms.alias("ts_ms")
    )
    return [
        F.lit(spec.topic).alias("topic"),
        to_json_keep_nulls(F.struct(F.col(spec.key).cast("bigint").alias("id"))).alias("key"),
        to_json_keep_nulls(envelope).alias("value"),
    ]


def snapshot_records(rows: DataFrame, spec: TableSpec, lsn: int = 0, ts_ms: int = 0) -> DataFrame:
    """Every row as an 'r' (snapshot) record; all share one log position, the last is marked 'last'."""
    null_image = F.lit(None).cast(rows.select(image(spec)).schema[0].dataType)
    return rows.select(
        *change_record(
            spec,
            op=F.lit("r"),
            before=null_image,
            after=image(spec),
            lsn=F.lit(lsn),
            ts_ms=F.lit(ts_ms).cast("bigint"),
            snapshot=F.lit("true"),
        )
    )


def capture_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Net c/u/d events that turn ``old`` into ``new``, compared by key, all columns null-safe.

    A full outer join by key (one shuffle of each side); 'd' rows carry only the key.
    """
    key = spec.key
    cols = spec.names[1:]
    o = old.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in spec.names]).alias("_o"))
    n = new.select(F.col(key).alias("_k"), F.struct(*[F.col(c) for c in spec.names]).alias("_n"))
    j = o.join(n, "_k", "full_outer")
    same = reduce(
        lambda a, b: a & b, [F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")) for c in cols]
    )
    op = (
        F.when(F.col("_o").isNull(), F.lit("c"))
        .when(F.col("_n").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    return j.select(op.alias("op"), F.col("_k").alias(key), *[F.col(f"_n.{c}").alias(c) for c in cols]).filter(
        F.col("op").isNotNull()
    )
