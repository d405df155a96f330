"""Lake table layouts, pruned reads, and the raw zone with its load-time fills."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.functions.partition_values import string_partition, utc_year
from lakeshift.operators import cdc, layout, raw_zone
from lakeshift.plans import cdc_jobs
from lakeshift.session import run_folder
from lakeshift.sources import read_table

YEAR = [("_p_year", "int")]


def _layout_counts(spark: SparkSession, df: DataFrame, out: str, parts, part_types, keys: list[Column]) -> DataFrame:
    layout.write_partitioned(df, out, parts)
    stored = layout.read_stored(spark, out, df.schema, part_types)
    return layout.rows_per_partition(stored, keys)


def customers_by_year_layout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Customers partitioned by UTC year of created_at; rows stored per year."""
    out = out or os.path.join(run_folder(spark, "layout"), "customers")
    df = read_table(spark, folder, "shop_customers")
    return _layout_counts(
        spark, df, out, [layout.year_of("created_at")], YEAR, [F.col("_p_year").alias("created_year")]
    )


def products_by_category_year_layout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Products partitioned by category, then UTC year of created_at; rows per category and year."""
    out = out or os.path.join(run_folder(spark, "layout"), "products")
    df = read_table(spark, folder, "shop_products")
    return _layout_counts(
        spark,
        df,
        out,
        [layout.value_of("category"), layout.year_of("created_at")],
        [("_p_category", "string"), *YEAR],
        [F.col("category"), F.col("_p_year").alias("created_year")],
    )


def orders_by_year_status_layout(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Current orders partitioned by UTC year of order_date, then status; rows per year and status."""
    out = out or os.path.join(run_folder(spark, "layout"), "orders")
    df = cdc_jobs.current_orders(spark, folder)
    return _layout_counts(
        spark,
        df,
        out,
        [layout.year_of("order_date"), layout.value_of("status")],
        [*YEAR, ("_p_status", "string")],
        [F.col("_p_year").alias("order_year"), F.col("status")],
    )


def read_time_range(stored: DataFrame, column: str, start: datetime.datetime, end: datetime.datetime) -> DataFrame:
    """Rows with ``start <= column < end``; the year bound prunes directories first."""
    last = end - datetime.timedelta(microseconds=1)
    return stored.filter(
        F.col("_p_year").between(F.lit(start.astimezone(datetime.timezone.utc).year), F.lit(last.astimezone(datetime.timezone.utc).year))
        & (F.col(column) >= F.lit(start))
        & (F.col(column) < F.lit(end))
    )


UTC = datetime.timezone.utc


def partition_pruned_read(
    spark: SparkSession,
    folder: str,
    start: datetime.datetime = datetime.datetime(2022, 1, 1, tzinfo=UTC),
    end: datetime.datetime = datetime.datetime(2023, 1, 1, tzinfo=UTC),
    out: str | None = None,
) -> DataFrame:
    """Source orders laid out by year and status, read back for ``[start, end)`` on order_date."""
    out = out or os.path.join(run_folder(spark, "layout"), "orders")
    df = read_table(spark, folder, "shop_orders")
    parts = [("_p_year", "int"), ("_p_status", "string")]
    layout.write_partitioned(df, out, [layout.year_of("order_date"), layout.value_of("status")])
    stored = layout.read_stored(spark, out, df.schema, parts)
    return read_time_range(stored, "order_date", start, end).select(*df.columns)


def decoded_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Decode the raw zone once; write the quarantine beside it; return the decoded lines."""
    out = out or run_folder(spark, "raw-ingest")
    lines = read_table(spark, folder, "raw_event_lines")
    raw_zone.decode_lines(lines).write.mode("errorifexists").parquet(f"{out}/decoded")
    decoded = spark.read.parquet(f"{out}/decoded")
    decoded.filter(F.col("reason").isNotNull()).select("path", "line_no", "table_name", "reason").write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    return decoded


def raw_zone_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid raw-zone lines of the three shop tables as typed rows."""
    return decoded_lines(spark, folder, out).filter(F.col("reason").isNull()).select(*raw_zone.INGEST_COLUMNS)


def raw_zone_land(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every valid change as a flat JSON line under ``raw/<table>/``; read the lines back."""
    out = out or run_folder(spark, "raw-land")
    records = cdc_jobs.change_records(spark, folder)
    parts = []
    for name, spec in cdc.SHOP_TABLES.items():
        changes = cdc.decode_changes(records, spec, keep_image=True)
        target = f"{out}/raw/{name}"
        # A delete carries only its key.
        image = F.when(F.col("op") == "d", F.to_json(F.struct(spec.key))).otherwise(F.col("image"))
        changes.select(raw_zone.land_line(F.col("topic"), F.col("op"), image).alias("value")).write.mode(
            "errorifexists"
        ).text(target)
        back = spark.read.text(target)
        parts.append(
            back.select(
                F.lit(name).alias("table_name"),
                F.get_json_object("value", "$.op").alias("op"),
                F.get_json_object("value", "$.id").cast("bigint").alias("id"),
                F.col("value").alias("record"),
            )
        )
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def new_customer_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return raw_zone_ingest(spark, folder, out).filter((F.col("table_name") == "customers") & (F.col("op") == "c"))


def assign_serial_ids(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """New customers, in path and line order, numbered after the greatest issued id."""
    issued = read_table(spark, folder, "shop_customers").agg(F.max("id")).first()[0] or 0
    out = out or run_folder(spark, "serial-ids")
    new = new_customer_lines(spark, folder, out).select("path", "line_no")
    return numbered(new, ["path", "line_no"], f"{out}/ranges").select("path", "line_no", (F.lit(issued) + F.col("position")).alias("new_id"))


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` plus ``position``, their number from 1 in an order without ties.

    Rows are dealt into ranges of the order, which hold about as many rows
    each however large a file is, and kept under ``path``, a new folder.  Each
    range is counted, and its rows are numbered on from the ranges before it.  No
    task sees more than one range, or one count for each of them.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    ranged = rows.sparkSession.read.schema(ranged.schema).parquet(path)
    counts = ranged.groupBy("_range").agg(F.count("*").alias("n"))
    before = counts.select("_range", (F.sum("n").over(Window.orderBy("_range")) - F.col("n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(before, "_range").select(*rows.columns, (F.col("_before") + within).alias("position"))


def fill_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Columns whose ``<name>_given`` flag is false take their default; given values, NULLs too, stay."""
    return df.withColumns({c: F.when(F.col(f"{c}_given"), F.col(c)).otherwise(d) for c, d in defaults.items()})


def fill_customer_defaults(
    spark: SparkSession, folder: str, load_time: datetime.datetime | None = None, out: str | None = None
) -> DataFrame:
    """Valid customer lines with omitted timestamps set to the load time (default: now)."""
    out = out or run_folder(spark, "raw-ingest")
    clock = F.lit(load_time) if load_time is not None else F.current_timestamp()
    decoded = decoded_lines(spark, folder, out).filter(F.col("reason").isNull() & (F.col("table_name") == "customers"))
    filled = fill_defaults(decoded, {c: clock for c in raw_zone.TIMESTAMP_FIELDS})
    return filled.select(
        "path", "line_no", "id", "first_name", "last_name", "email", "phone", "created_at", "updated_at"
    )
