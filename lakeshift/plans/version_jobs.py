"""Jobs on versioned lake tables: appends and updates as snapshots."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.versioned import UTC, VersionedCatalog
from lakeshift.session import run_folder
from lakeshift.sources import read_table


def new_catalog(spark: SparkSession, name: str = "catalog") -> VersionedCatalog:
    """An empty catalog in a new folder under the lake root."""
    return VersionedCatalog(spark, run_folder(spark, name))


def append_rows(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Append all source customers to an empty lake table twice, one snapshot per append."""
    at = at or datetime.datetime.now(UTC)
    src = read_table(spark, folder, "shop_customers")
    cat = new_catalog(spark)
    cat.create_table("customers", src.schema)
    cat.append("customers", src, at)
    cat.append("customers", src, at + datetime.timedelta(seconds=1))
    return cat.read("customers")


def load_orders(spark: SparkSession, folder: str, cat: VersionedCatalog, at: datetime.datetime) -> int:
    src = read_table(spark, folder, "shop_orders")
    cat.create_table("orders", src.schema)
    return cat.append("orders", src, at)


def update_where(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Orders loaded as one snapshot, then pending ones set to shipped in a second; the current table."""
    at = at or datetime.datetime.now(UTC)
    cat = new_catalog(spark)
    load_orders(spark, folder, cat, at)
    cat.update("orders", {"status": F.lit("shipped")}, F.col("status") == "pending", at + datetime.timedelta(seconds=1))
    return cat.read("orders")
