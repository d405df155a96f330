"""Load-rule checks over the shop's source tables, and the audited load."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import constraints as C
from lakeshift.operators.versioned import VersionedCatalog
from lakeshift.session import remove_folder, run_folder
from lakeshift.sources import read_table

# Declared source limits in characters, and required columns, per source table.
MAX_LENGTH = {
    "shop_customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    "shop_products": {"name": 255, "category": 100},
    "shop_orders": {"status": 50},
}
REQUIRED = {
    "shop_customers": ["id", "first_name", "last_name"],
    "shop_products": ["id", "name", "price"],
    "shop_orders": ["id"],
}


def shop_rules(spark: SparkSession, folder: str) -> dict[str, tuple[DataFrame, C.TableRules]]:
    customers = read_table(spark, folder, "shop_customers")
    products = read_table(spark, folder, "shop_products")
    orders = read_table(spark, folder, "shop_orders")
    return {
        "shop_customers": (
            customers,
            C.TableRules(
                "shop_customers", "id", REQUIRED["shop_customers"], ["id", "email"], MAX_LENGTH["shop_customers"]
            ),
        ),
        "shop_products": (
            products,
            C.TableRules("shop_products", "id", REQUIRED["shop_products"], ["id"], MAX_LENGTH["shop_products"]),
        ),
        "shop_orders": (
            orders,
            C.TableRules(
                "shop_orders",
                "id",
                REQUIRED["shop_orders"],
                ["id"],
                MAX_LENGTH["shop_orders"],
                {"customer_id": (customers, "id")},
            ),
        ),
    }


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Missing required values of customers and products, one row per row and column."""
    parts = []
    for name in ("shop_customers", "shop_products"):
        df = read_table(spark, folder, name)
        rules = C.TableRules(name, "id", not_null=REQUIRED[name])
        parts.append(C.violations(df, rules))
    return C.union_all(parts)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary keys of all three tables and repeated customer emails."""
    parts = []
    for name, col, rule in (
        ("shop_customers", "id", C.PRIMARY_KEY),
        ("shop_products", "id", C.PRIMARY_KEY),
        ("shop_orders", "id", C.PRIMARY_KEY),
        ("shop_customers", "email", C.UNIQUE),
    ):
        rep = C.repeated_values(read_table(spark, folder, name), col)
        parts.append(
            rep.select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
                F.lit(rule).alias("rule"),
                "rows",
            )
        )
    return C.union_all(parts)


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose non-NULL customer_id names no customer."""
    orders = read_table(spark, folder, "shop_orders")
    customers = read_table(spark, folder, "shop_customers")
    return C.missing_references(orders, "customer_id", customers, "id").select("id", "customer_id")


def check_type_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Strings longer than their declared limit, with their length in characters; each table is read once."""
    parts = []
    for name, limits in MAX_LENGTH.items():
        too_long = F.array(
            *[
                F.when(F.length(c) > n, F.struct(F.lit(c).alias("column_name"), F.length(c).cast("bigint").alias("size")))
                for c, n in limits.items()
            ]
        )
        found = read_table(spark, folder, name).select(
            F.lit(name).alias("table_name"),
            F.col("id").cast("bigint").alias("id"),
            F.explode(F.array_compact(too_long)).alias("found"),
        )
        parts.append(found.select("table_name", "id", "found.*"))
    return C.union_all(parts)


def audited_load(
    spark: SparkSession, folder: str, out: str | None = None, fail_on_violation: bool = False
) -> DataFrame:
    """Run all load rules; write the quarantine and the clean tables; return the quarantine.

    Each table is scanned and flagged once (``with_broken_rules``); the
    flagged rows are written to a staging folder so that the quarantine and
    the clean table are both read from it instead of re-running the rules.
    """
    out = out or run_folder(spark, "audited-load")
    staging = f"{out}/_staging/{uuid.uuid4().hex}"
    quarantine_parts = []
    for name, (df, rules) in shop_rules(spark, folder).items():
        flagged_path = f"{staging}/{name}"
        C.with_broken_rules(df, rules, f"{staging}/{name}-keys").write.parquet(flagged_path)
        flagged = spark.read.parquet(flagged_path)
        flagged.filter(F.size("_broken") == 0).drop("_broken").write.mode("overwrite").parquet(f"{out}/clean/{name}")
        quarantine_parts.append(
            flagged.select(
                F.lit(name).alias("table_name"),
                F.col("id").cast("bigint").alias("id"),
                F.explode("_broken").alias("_b"),
            ).select("table_name", "id", "_b.rule", "_b.column_name")
        )
    C.union_all(quarantine_parts).write.mode("overwrite").parquet(f"{out}/quarantine")
    remove_folder(spark, staging)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    if fail_on_violation and not quarantine.isEmpty():
        raise C.LoadRulesBroken(f"load rules broken; offending rows in {out}/quarantine")
    return quarantine


def set_aside(cat: VersionedCatalog, table: str, rules: C.TableRules, quarantine: str, at: datetime.datetime, ref: str) -> None:
    """Take the rows of a table that break a rule off a branch, into ``quarantine``, each with the rules it breaks.

    Only these rows are written, not the rows that stay.
    """
    path = f"{quarantine}/{table}"
    flagged = C.with_broken_rules(cat.read_with_ids(table, ref), rules, f"{cat.staging_root()}/{table}-{uuid.uuid4().hex}")
    flagged.where(F.size("_broken") > 0).withColumnRenamed("_broken", "broken_rules").write.parquet(path)
    bad = cat.spark.read.parquet(path)
    cat.commit_changes(table, cat.read(table, ref).limit(0), bad, at, ref, "delete")


def publish_audited(cat: VersionedCatalog, rules: dict[str, C.TableRules], at: datetime.datetime, ref: str) -> list[str]:
    """Merge a branch into main in one step, unless any of its rows breaks a rule."""
    for table, its in rules.items():
        staging = f"{cat.staging_root()}/{table}-{uuid.uuid4().hex}"
        broken = C.violations(cat.read(table, ref), its, staging).groupBy("rule", "column_name").count().collect()
        if broken:
            found = ", ".join(f"{r['rule']} of {r['column_name']}: {r['count']}" for r in broken)
            raise C.LoadRulesBroken(f"{table} on {ref} is not published; rows that break rules: {found}")
    return cat.merge(ref, at)


def audited_branch_publish(spark: SparkSession, folder: str, out: str | None = None, branch: str = "load") -> DataFrame:
    """Load the source tables on a branch, set offending rows aside there, publish the rest; returns main's orders.

    Customers and products are judged first, then orders against the customers
    that are left.  ``<out>/quarantine/<table>`` holds the rows set aside, whole,
    with their broken rules; main stays empty until one merge shows all tables.
    """
    out = out or run_folder(spark, "audited-publish")
    cat = VersionedCatalog(spark, f"{out}/lake")
    now = datetime.datetime.now(datetime.timezone.utc)
    tables = shop_rules(spark, folder)
    for name, (df, _) in tables.items():
        cat.create_table(name, df.schema)
    cat.create_branch(branch, now)
    for name, (df, _) in tables.items():
        cat.append(name, df, now, branch)
    rules = {name: its for name, (_, its) in tables.items()}
    for name in ("shop_customers", "shop_products", "shop_orders"):
        for column, (_, key) in rules[name].foreign_keys.items():
            rules[name].foreign_keys[column] = (cat.read("shop_customers", branch), key)
        set_aside(cat, name, rules[name], f"{out}/quarantine", now, branch)
    publish_audited(cat, rules, now, branch)
    cat.clear_staging()
    return cat.read("shop_orders")


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audited_load(spark, folder)
