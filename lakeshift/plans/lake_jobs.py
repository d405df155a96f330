"""Jobs over the current lake tables replayed from the change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.partition_values import utc_date
from lakeshift.plans import cdc_jobs

# The sample dashboard question: orders and revenue per customer and order status.
# Orders are aggregated before the join, so the join sees one row per group.
REVENUE_BY_CUSTOMER_STATUS = """
SELECT g.customer_id, c.last_name, g.status, g.orders, g.revenue
FROM (
  SELECT customer_id, status, COUNT(*) AS orders, CAST(SUM(total_amount) AS DECIMAL(22,2)) AS revenue
  FROM orders
  GROUP BY customer_id, status
) g
LEFT JOIN customers c ON g.customer_id = c.id
"""


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order with its customer's names and email; NULLs when there is no such customer.

    Customers hold one row per id, so the left join never multiplies orders.
    Pass stored tables: Spark then splits the orders of a customer who has a
    large share of them, which it can't do above an aggregate.
    """
    people = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name", "email")
    return orders.select("id", "customer_id", "status", "total_amount").join(people, "customer_id", "left").select(
        "id", "customer_id", "status", "total_amount", "first_name", "last_name", "email"
    )


def orders_enriched_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_orders(cdc_jobs.sync_orders(spark, folder), cdc_jobs.sync_customers(spark, folder))


def register_current_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose each table to SQL under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def current_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "orders": cdc_jobs.current_orders(spark, folder),
        "customers": cdc_jobs.current_customers(spark, folder),
        "products": cdc_jobs.current_products(spark, folder),
    }


def dashboard_revenue_by_customer_status(
    spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Register the lake tables (the current ones, or those of a given ref) and ask the sample question."""
    register_current_tables(spark, tables if tables is not None else current_tables(spark, folder))
    return spark.sql(REVENUE_BY_CUSTOMER_STATUS)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order and months since: customers who order again, their orders and revenue.

    Orders are summed per customer and month first, so the window that finds a
    customer's first month sees a row for each month, not for each order.
    """
    dated = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    monthly = dated.groupBy("customer_id", F.trunc(utc_date(F.col("order_date")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_later", size.alias("cohort_size"), "customers", "orders", "revenue")


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention of the current lake orders."""
    return cohort_retention(cdc_jobs.current_orders(spark, folder))
