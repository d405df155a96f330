"""A star schema for reports: order facts that point to versions of the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.partition_values import utc_date
from lakeshift.operators.as_of import version_as_of
from lakeshift.plans.cdc_jobs import sync_orders
from lakeshift.plans.changelog_jobs import customer_history
from lakeshift.session import run_folder


def order_facts_star(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write ``<out>/customers``, one row per id and version, and ``<out>/order_facts``; returns the facts.

    Each current order has the version of its customer that was valid when it
    was placed, so reports can use the customer's data of that day.
    """
    out = out or run_folder(spark, "star")
    customer_history(spark, folder).write.parquet(f"{out}/customers")
    versions = spark.read.parquet(f"{out}/customers").select(F.col("id").alias("customer_id"), "version_no", "valid_from", "valid_to")
    orders = sync_orders(spark, folder, f"{out}/lake").select("id", "customer_id", "order_date", "status", "total_amount")
    facts = version_as_of(orders, versions, "customer_id", "order_date").select(
        F.col("id").alias("order_id"), "customer_id", F.col("version_no").alias("customer_version"),
        utc_date(F.col("order_date")).alias("order_day"), "status", "total_amount",
    )
    facts.write.parquet(f"{out}/order_facts")
    return spark.read.parquet(f"{out}/order_facts")
