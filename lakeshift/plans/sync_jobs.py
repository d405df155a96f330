"""Keeping the lake tables in step with the change topics: streaming sync and seeding."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.operators.versioned import UTC, VersionedCatalog
from lakeshift.plans import cdc_jobs
from lakeshift.session import run_folder
from lakeshift.sources import read_table
from lakeshift.streaming import cdc_apply

# Position given to seeded rows: before every logged change.
SEED_POSITION = -1


def dedupe_source_customers(customers: DataFrame) -> DataFrame:
    """One row per id: latest updated_at, then greatest first_name, last_name, email, phone (NULLs least)."""
    order = ["updated_at", "first_name", "last_name", "email", "phone", "created_at"]
    best = F.max(F.struct(*[F.col(c) for c in order]))
    return customers.groupBy("id").agg(best.alias("_b")).select("id", *[F.col(f"_b.{c}").alias(c) for c in order])


def seed_customers(cat: VersionedCatalog, source: DataFrame, snapshot_position: int | None, at: datetime.datetime) -> None:
    """Create the lake customers table if absent and load the deduplicated source as one snapshot.

    The snapshot position (the log position the source was read at) is
    recorded beside the table.
    """
    spec = cdc.CUSTOMERS
    cdc_apply.ensure_tables(cat, [spec])
    rows = dedupe_source_customers(source).select(
        *spec.names,
        F.lit("r").alias("op"),
        F.lit(SEED_POSITION).cast("bigint").alias("lsn"),
        F.lit(SEED_POSITION).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
    )
    cat.append(spec.table, rows, at)
    cat.spark.createDataFrame(
        [(spec.table, snapshot_position, at)], "table string, snapshot_position bigint, loaded_at timestamp"
    ).coalesce(1).write.mode("append").parquet(f"{cat.root}/_meta/seeds")


def customer_lake_seed(spark: SparkSession, folder: str, at: datetime.datetime | None = None) -> DataFrame:
    """Seed lake customers from the source table, then catch up with the logged c, u and d changes."""
    at = at or datetime.datetime.now(UTC)
    spec = cdc.CUSTOMERS
    cat = VersionedCatalog(spark, run_folder(spark, "seeded-lake"))
    changes = cdc.decode_changes(cdc_jobs.change_records(spark, folder), spec)
    snapshot_position = changes.filter(F.col("op") == "r").agg(F.max("lsn")).first()[0]
    seed_customers(cat, read_table(spark, folder, "shop_customers"), snapshot_position, at)
    cdc_apply.apply_changes(cat, spec, changes.filter(F.col("op") != "r"), at + datetime.timedelta(seconds=1))
    cat.clear_staging()
    return cdc_apply.current(cat, spec)


def stream_sync(
    spark: SparkSession, landed_dir: str, root: str, checkpoint_dir: str, max_files: int = 1000
) -> VersionedCatalog:
    """Run the streaming sync of the landed change records available now; returns the lake catalog."""
    cat = VersionedCatalog(spark, root)
    cdc_apply.run_sync(spark, cat, landed_dir, checkpoint_dir, with_counts=True, max_files=max_files)
    return cat
