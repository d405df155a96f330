"""People behind the customer accounts: who registered more than once, and what each person spends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators.groups import connected_groups
from lakeshift.plans.cdc_jobs import current_orders
from lakeshift.plans.changelog_jobs import customer_history
from lakeshift.session import remove_folder, run_folder


def people(versions: DataFrame, out: str) -> DataFrame:
    """Write (id, person_id) for every customer id of ``versions`` (id, email) to ``out`` and return it.

    Ids that ever had the same email are one person, and so are ids linked
    only through others.  ``person_id`` is the smallest id of the person.
    Each id is linked to the smallest one with its email, never to all others.
    """
    spark, work = versions.sparkSession, run_folder(versions.sparkSession, "emails")
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    versions.select("id", email.alias("email")).distinct().write.parquet(f"{work}/emails")
    emails = spark.read.parquet(f"{work}/emails")
    emails.where("email is not null").groupBy("email").agg(F.min("id").alias("first")).write.parquet(f"{work}/first")
    links = emails.join(spark.read.parquet(f"{work}/first"), "email").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(links).select(F.col("node").alias("id"), "root")
    emails.select("id").distinct().join(groups, "id", "left").select("id", F.coalesce("root", "id").alias("person_id")).write.parquet(out)
    remove_folder(spark, work)
    return spark.read.parquet(out)


def revenue_by_person(persons: DataFrame, orders: DataFrame) -> DataFrame:
    """Accounts, orders and revenue of each person; orders are summed by customer before they are joined."""
    spent = orders.where("customer_id is not null").groupBy(F.col("customer_id").alias("id")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    return persons.join(spent, "id", "left").groupBy("person_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )


def person_revenue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Orders and revenue per person; the table of each customer's person is written to ``out``."""
    persons = people(customer_history(spark, folder), out or run_folder(spark, "people"))
    return revenue_by_person(persons, current_orders(spark, folder))
