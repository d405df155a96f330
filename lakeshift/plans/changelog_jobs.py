"""Analytics over the change log: dedupe, delete state, lateness, lag, volume, history.

All of them start from the valid change events of the allow-listed tables,
decoded once per topic, and are plain aggregations or skew-safe ordered
sequences (``operators.sequence``), never windows over a whole key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions import variant_fields as vf
from lakeshift.functions.buckets import ordered_bucket
from lakeshift.functions.partition_values import utc_date
from lakeshift.operators import cdc
from lakeshift.operators.sequence import ordered_sequence
from lakeshift.plans.cdc_jobs import change_records

EVENT_COLUMNS = ["table_name", "topic", "partition", "offset", "timestamp", "op", "lsn", "ts", "id"]


def valid_events(records: DataFrame, specs=cdc.SHOP_TABLES.values()) -> DataFrame:
    """Valid change events of all allow-listed tables with their common columns."""
    parts = [
        cdc.decode_changes(records, s).select(F.lit(s.table).alias("table_name"), *EVENT_COLUMNS[1:])
        for s in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per table, id and lsn: op of the earliest-offset copy, and the copy count."""
    ev = valid_events(change_records(spark, folder))
    return ev.groupBy("table_name", "id", "lsn").agg(
        F.min(F.struct("offset", "op")).alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        "table_name",
        "id",
        "lsn",
        F.col("_first.op").alias("op"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
    )


def delete_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the ids whose winning change is a delete, with that delete's lsn."""
    records = change_records(spark, folder)
    parts = [
        cdc.latest_changes(cdc.decode_changes(records, s), s)
        .filter(F.col("op") == "d")
        .select(F.lit(s.table).alias("table_name"), "id", F.col("lsn").alias("delete_lsn"))
        for s in cdc.SHOP_TABLES.values()
    ]
    return reduce(DataFrame.unionByName, parts)


def topic_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and top-level op (or 'tombstone'): records, offset range, first and last arrival."""
    records = change_records(spark, folder)
    v = vf.parse("value")
    op = F.when(F.col("value").isNull(), F.lit("tombstone")).when(
        vf.kind(v, "$.op") == F.lit("STRING"), vf.as_string(v, "$.op")
    )
    return (
        records.select("topic", "offset", "timestamp", op.alias("op"))
        .groupBy("topic", "op")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrived after an event of the same row with a greater lsn."""
    ev = valid_events(change_records(spark, folder))
    seq = ordered_sequence(
        ev,
        keys=["table_name", "id"],
        order=["timestamp", "partition", "offset"],
        bucket=ordered_bucket(F.unix_micros("timestamp")),
        max_of="lsn",
    )
    return seq.filter(F.col("before_max") > F.col("lsn")).select(
        "table_name", "id", "offset", "lsn", "op", F.col("before_max").alias("newer_lsn")
    )


def _lag_seconds() -> F.Column:
    return (F.unix_micros("timestamp") - F.unix_micros("ts")) / F.lit(1_000_000.0)


def lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and arrival day: events, mean and greatest lag, and lags over one hour."""
    ev = valid_events(change_records(spark, folder)).withColumn("lag", _lag_seconds())
    return ev.groupBy("table_name", utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_events"),
    )


def hot_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per table, the ``top`` ids with the most change events and their share of the table."""
    ev = valid_events(change_records(spark, folder))
    per_id = ev.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("events"))
    totals = per_id.groupBy("table_name").agg(F.sum("events").alias("_total"))
    ranked = per_id.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("table_name").orderBy(F.desc("events"), "id")),
    ).filter(F.col("rank") <= top)
    # ``totals`` has one row per table, so broadcasting it is bounded by the table count.
    return ranked.join(F.broadcast(totals), "table_name").select(
        "table_name",
        F.col("rank").cast("int").alias("rank"),
        "id",
        "events",
        (F.col("events") / F.col("_total")).alias("share"),
    )


def change_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and arrival day: records, tombstones, quarantined, repeats, late and ops."""
    records = change_records(spark, folder)
    day = utc_date(F.col("timestamp")).alias("day")
    v = vf.parse("value")
    ts = vf.as_time(v, "$.ts_ms")
    base = records.select(
        "topic",
        day,
        "key",
        F.sha2(F.col("value"), 256).alias("_vh"),
        F.col("value").isNull().alias("_tomb"),
        ((F.unix_micros("timestamp") - F.unix_micros(ts)) > F.lit(3_600_000_000)).alias("_late"),
        F.struct("timestamp", "partition", "offset").alias("_arrival"),
    )
    # Repeats: copies of one (topic, key, value) beyond the first to arrive.  Copies
    # are first collapsed per day, so a record copied a million times is one row.
    per_day = base.groupBy("topic", "key", "_vh", "_tomb", "day").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_late").alias("_lates"), F.min("_arrival").alias("_first_arrival")
    )
    first_day = Window.partitionBy("topic", "key", "_vh").orderBy("_first_arrival")
    counts = per_day.withColumn("_first", F.row_number().over(first_day) == 1).groupBy("topic", "day").agg(
        F.sum("_n").alias("records"),
        F.sum(F.when(F.col("_tomb"), F.col("_n"))).alias("tombstones"),
        F.sum(F.col("_n") - F.col("_first").cast("int")).alias("repeats"),
        F.sum("_lates").alias("late"),
    )
    # Each topic is decoded once, for its malformed records and its operations alike.
    valid = F.col("reason").isNull()
    decoded = [cdc.decode_with_reason(records, s).select("topic", day, "op", "reason") for s in cdc.SHOP_TABLES.values()]
    ops = reduce(DataFrame.unionByName, decoded).groupBy("topic", "day").agg(
        F.count_if(~valid).alias("quarantined"),
        *[F.count_if(valid & (F.col("op") == op)).alias(n) for op, n in [("c", "creates"), ("u", "updates"), ("d", "deletes"), ("r", "snapshots")]],
    )
    out = counts.join(ops, ["topic", "day"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "topic",
        "day",
        "records",
        F.coalesce("tombstones", zero).alias("tombstones"),
        F.coalesce("quarantined", zero).alias("quarantined"),
        "repeats",
        "late",
        *[F.coalesce(c, zero).alias(c) for c in ["creates", "updates", "deletes", "snapshots"]],
    )


def _distinct_changes(records: DataFrame, spec: cdc.TableSpec) -> DataFrame:
    """One valid change per id and lsn (copies collapsed; the earliest offset wins)."""
    ch = cdc.decode_changes(records, spec)
    payload = ["op", "ts", *spec.names[1:]]
    return (
        ch.groupBy("id", "lsn")
        .agg(F.min(F.struct("offset", *payload)).alias("_c"))
        .select("id", "lsn", *[F.col(f"_c.{c}").alias(c) for c in payload])
    )


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count status changes between consecutive non-delete order events (lsn order)."""
    ch = _distinct_changes(change_records(spark, folder), cdc.ORDERS)
    seq = ordered_sequence(
        ch, keys=["id"], order=["lsn"], bucket=ordered_bucket(F.col("lsn")), carry=["op", "status"]
    )
    pairs = seq.filter(
        F.col("prev").isNotNull()
        & (F.col("prev.op") != "d")
        & (F.col("op") != "d")
        & ~F.col("prev.status").eqNullSafe(F.col("status"))
    )
    return pairs.groupBy(F.col("prev.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of customers: one row per version with its validity interval."""
    spec = cdc.CUSTOMERS
    ch = _distinct_changes(change_records(spark, folder), spec)
    seq = ordered_sequence(
        ch,
        keys=["id"],
        order=["lsn"],
        bucket=ordered_bucket(F.col("lsn")),
        carry=["ts"],
        weight=(F.col("op") != "d").cast("int"),
    )
    return seq.filter(F.col("op") != "d").select(
        "id",
        F.col("position").cast("int").alias("version_no"),
        *spec.names[1:],
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )
