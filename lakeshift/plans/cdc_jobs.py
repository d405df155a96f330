"""Change-capture jobs over the landed ``change_events`` topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.partition_values import utc_year
from lakeshift.operators import cdc, layout
from lakeshift.operators.versioned_lake import LakeTable, VersionedLake
from lakeshift.session import run_folder
from lakeshift.sources import read_table

# The time whose UTC year each lake table is partitioned by.
YEAR_OF = {"orders": "order_date", "customers": "created_at", "products": "created_at"}


def lake_layout(table: str) -> tuple[list, list[tuple[str, str]]]:
    """Routing columns of a lake table, and their stored types."""
    year = layout.year_of(YEAR_OF[table]), ("_p_year", "int")
    parts = {
        "orders": [year, (layout.value_of("status"), ("_p_status", "string"))],
        "customers": [year],
        "products": [(layout.value_of("category"), ("_p_category", "string")), year],
    }[table]
    return [p for p, _ in parts], [t for _, t in parts]


def change_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_events")


def decode_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order change rows; tombstones and malformed records left out, copies kept."""
    rows = cdc.decode_changes(change_records(spark, folder), cdc.ORDERS)
    return rows.select("offset", "partition", "op", "lsn", "ts", *cdc.ORDERS.names)


def quarantine_records(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records of the allow-listed topics, with the first failing reason."""
    return cdc.quarantine(change_records(spark, folder))


def allowlisted_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of published and allow-listed tables only, unchanged."""
    return cdc.allowlist_filter(change_records(spark, folder)).select(*cdc.RECORD_COLUMNS)


def current_table(spark: SparkSession, folder: str, spec: cdc.TableSpec) -> DataFrame:
    """Replay one table's change topic into its current rows."""
    return cdc.replay_topic(change_records(spark, folder), spec)


def current_orders(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, cdc.ORDERS)


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, cdc.CUSTOMERS)


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, cdc.PRODUCTS)


def sync_table(spark: SparkSession, folder: str, spec: cdc.TableSpec, out: str | None = None) -> DataFrame:
    """Replay one table's topic into a stored lake table and return its current rows.

    ``out`` (default: a new folder) holds the partitioned table, which keeps
    the position of the last change applied to each id, deleted ones included,
    and the malformed records with their reason.  A further run into the same
    folder applies only what is newer; on the same input it changes nothing.
    """
    lake = VersionedLake(spark, out or run_folder(spark, f"{spec.table}-sync"), [LakeTable(spec, *lake_layout(spec.table))])
    records = change_records(spark, folder).where(F.col("topic") == spec.topic)
    # The log only grows, so its length and last offsets tell one state of it from another.
    ends = records.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last")).orderBy("partition").collect()
    lake.apply(records, " ".join(f"{r.partition}:{r.n}:{r.last}" for r in ends))
    return lake.read(spec.table)


def sync_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lake orders, partitioned by UTC year of order_date, then status."""
    return sync_table(spark, folder, cdc.ORDERS, out)


def sync_customers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lake customers, partitioned by UTC year of created_at."""
    return sync_table(spark, folder, cdc.CUSTOMERS, out)


def sync_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Lake products, partitioned by category, then UTC year of created_at."""
    return sync_table(spark, folder, cdc.PRODUCTS, out)


def revenue_by_year_status(orders: DataFrame) -> DataFrame:
    """Order count and exact revenue per order year and status (status as stored)."""
    return orders.groupBy(
        utc_year(F.col("order_date")).alias("order_year"), F.col("status")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )


def order_revenue_by_year_status(spark: SparkSession, folder: str) -> DataFrame:
    """After replaying the order change feed: orders and revenue per year and status."""
    return revenue_by_year_status(current_orders(spark, folder))
