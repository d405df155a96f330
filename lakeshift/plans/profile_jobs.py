"""A first look at the lake: its tables, and what each of their columns holds."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.plans.cdc_jobs import current_table
from lakeshift.session import run_folder


def create_namespace(spark: SparkSession, name: str, location: str, specs=cdc.SHOP_TABLES.values()) -> None:
    """Create a namespace, and each table that it lacks, typed and empty."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    for spec in specs:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{name}`.`{spec.table}` ({spec.ddl()}) USING parquet")


def as_text(value: Column, data_type: str) -> Column:
    """A value as text; times in UTC with microseconds, whatever the session's zone."""
    if data_type != "timestamp":
        return value.cast("string")
    micros = F.unix_micros(value)
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(20,0)")).cast("long")
    utc = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.concat(utc.cast("string"), F.lit("."), F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0"))


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of a table: type, rows, NULLs, distinct values, least and greatest value.

    All columns are profiled in one pass over the table.
    """
    found = [F.count("*").alias("rows")]
    for i, (column, _) in enumerate(table.dtypes):
        value = F.col(f"`{column}`")
        found += [F.count(value).alias(f"known{i}"), F.count_distinct(value).alias(f"distinct{i}"), F.min(value).alias(f"min{i}"), F.max(value).alias(f"max{i}")]
    columns = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(column).alias("column_name"), F.lit(kind).alias("data_type"),
            F.col("rows"), (F.col("rows") - F.col(f"known{i}")).alias("nulls"), F.col(f"distinct{i}").alias("distinct_values"),
            as_text(F.col(f"min{i}"), kind).alias("min_value"), as_text(F.col(f"max{i}"), kind).alias("max_value"),
        )
        for i, (column, kind) in enumerate(table.dtypes)
    ]
    return table.agg(*found).select(F.inline(F.array(*columns)))


def profile_namespace(spark: SparkSession, name: str) -> DataFrame:
    """The profile of every table that the catalog lists in a namespace."""
    tables = sorted(t.name for t in spark.catalog.listTables(name) if not t.isTemporary)
    return reduce(DataFrame.union, [profile(spark.table(f"`{name}`.`{t}`"), t) for t in tables])


def lake_column_profile(spark: SparkSession, folder: str, namespace: str | None = None) -> DataFrame:
    """Load the current lake tables into a namespace and profile their columns.

    A namespace that the caller names stays, and its tables are replaced on
    the next run.  Without a name one is made for this run only.
    """
    name, root = namespace or f"lake_{uuid.uuid4().hex}", run_folder(spark, "namespace")
    create_namespace(spark, name, f"{root}/tables")
    for spec in cdc.SHOP_TABLES.values():
        current_table(spark, folder, spec).write.insertInto(f"`{name}`.`{spec.table}`", overwrite=True)
    profile_namespace(spark, name).write.parquet(f"{root}/profile")
    if namespace is None:
        spark.sql(f"DROP DATABASE `{name}` CASCADE")
    return spark.read.parquet(f"{root}/profile")
