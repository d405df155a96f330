"""Change-feed jobs: price history, point-in-time state, downstream change sets,
approximate monitoring, snapshot publishing and net change capture."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.buckets import ordered_bucket
from lakeshift.functions.partition_values import utc_date
from lakeshift.operators import cdc
from lakeshift.operators.capture import capture_changes, snapshot_records
from lakeshift.operators.sequence import ordered_sequence
from lakeshift.plans.cdc_jobs import change_records, current_orders
from lakeshift.plans.changelog_jobs import _distinct_changes, _lag_seconds, valid_events
from lakeshift.session import run_folder
from lakeshift.sources import read_table

UTC = datetime.timezone.utc
AS_OF_DEFAULT = datetime.datetime(2024, 2, 15, tzinfo=UTC)
POSITION_CUTOFF_DEFAULT = datetime.datetime(2024, 3, 1, tzinfo=UTC)


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's first price and every later price change, in lsn order."""
    ch = _distinct_changes(change_records(spark, folder), cdc.PRODUCTS).filter(F.col("op") != "d")
    seq = ordered_sequence(ch, keys=["id"], order=["lsn"], bucket=ordered_bucket(F.col("lsn")), carry=["price"])
    return seq.filter(F.col("prev").isNull() | ~F.col("prev.price").eqNullSafe(F.col("price"))).select(
        "id",
        "lsn",
        F.col("ts").alias("changed_at"),
        "price",
        F.col("prev.price").alias("previous_price"),
    )


def orders_as_of(spark: SparkSession, folder: str, t: datetime.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The orders table as it stood at time ``t``: apply only changes made at or before ``t``."""
    ch = cdc.decode_changes(change_records(spark, folder), cdc.ORDERS).filter(F.col("ts") <= F.lit(t))
    return cdc.apply_changes(ch, cdc.ORDERS)


def orders_state_as_of_time(spark: SparkSession, folder: str) -> DataFrame:
    return orders_as_of(spark, folder)


def position_before(changes: DataFrame, t: datetime.datetime) -> int | None:
    """Greatest log position among changes made before ``t`` (one scalar to the driver)."""
    return changes.filter(F.col("ts") < F.lit(t)).agg(F.max("lsn")).first()[0]


def orders_changed_since(spark: SparkSession, folder: str, position: int | None = None) -> DataFrame:
    """Net order changes after log position ``position``: 'upsert' with the row, or 'delete'.

    An id has a change after the position exactly when its winning change does,
    since the winner has the id's greatest lsn.  Without a position, and none
    in the log before the default cut-off, every id has changed.
    """
    spec = cdc.ORDERS
    ch = cdc.decode_changes(change_records(spark, folder), spec)
    if position is None:
        position = position_before(ch, POSITION_CUTOFF_DEFAULT)
    latest = cdc.latest_changes(ch, spec)
    if position is not None:
        latest = latest.filter(F.col("lsn") > F.lit(position))
    deleted = F.col("op") == "d"
    return latest.select(
        F.when(deleted, F.lit("delete")).otherwise(F.lit("upsert")).alias("change"),
        "id",
        *[F.when(~deleted, F.col(c)).alias(c) for c in spec.names[1:]],
    )


def approx_distinct_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and change day, an estimate of distinct changed ids.

    A DataSketches HLL sketch (2**14 buckets, about 0.8% standard error) per
    group: sketches merge in the partial aggregate, so each task ships a few
    kilobytes per group whatever the volume.  Small groups stay in the
    sketch's exact coupon-list mode.
    """
    ev = valid_events(change_records(spark, folder)).filter(F.col("op") != "r")
    return ev.groupBy("table_name", utc_date(F.col("ts")).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", 14)).cast("double").alias("changed_ids")
    )


def lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: events and approximate 50th, 95th and 99th percentile of arrival lag."""
    ev = valid_events(change_records(spark, folder)).withColumn("lag", _lag_seconds())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10_000)
    return ev.groupBy("table_name").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "table_name",
        "events",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


SOURCE_TABLES = {"customers": "shop_customers", "products": "shop_products", "orders": "shop_orders"}


def publish_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every source row as an 'r' change record on its table's topic.

    Records are written as key/value text to one folder per topic under
    ``out`` (a new run folder by default) and read back from there.
    """
    out = out or run_folder(spark, "topics")
    records = reduce(
        DataFrame.unionByName,
        [snapshot_records(read_table(spark, folder, src), cdc.SHOP_TABLES[t]) for t, src in SOURCE_TABLES.items()],
    )
    records.write.partitionBy("topic").mode("overwrite").parquet(out)
    landed = spark.read.parquet(out)
    v = F.try_parse_json("value")
    # The after-image is returned as written (column order kept), not re-serialised.
    return landed.select(
        "topic",
        "key",
        F.variant_get(v, "$.op", "string").alias("op"),
        F.get_json_object("value", "$.after").alias("after"),
    )


def capture_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Net change events that turn the source orders into the current lake orders."""
    old = read_table(spark, folder, "shop_orders")
    return capture_changes(old, current_orders(spark, folder), cdc.ORDERS)


def snapshot_handoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: snapshot events, live changes after the snapshot position, and overlaps."""
    # The feed is decoded once: what is kept has a row for each table and log position.
    path = run_folder(spark, "feed-positions")
    live = F.col("op").isin("c", "u", "d")
    valid_events(change_records(spark, folder)).groupBy("table_name", "lsn").agg(
        F.count_if(F.col("op") == "r").alias("snapshot"), F.count_if(live).alias("live")
    ).write.parquet(path)
    events = spark.read.parquet(path)
    pos = events.where("snapshot > 0").groupBy("table_name").agg(F.max("lsn").alias("_pos"))
    # One row per table: a broadcast bounded by the number of tables.
    after = F.col("_pos").isNull() | (F.col("lsn") > F.col("_pos"))
    return events.join(F.broadcast(pos), "table_name", "left").groupBy("table_name").agg(
        F.sum("snapshot").alias("snapshot_events"),
        F.sum(F.when(after, F.col("live")).otherwise(0)).alias("change_events_after"),
        F.sum(F.when(after, 0).otherwise(F.col("live"))).alias("overlap_events"),
    )
