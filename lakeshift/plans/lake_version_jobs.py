"""Jobs over the versioned lake: monthly deliveries, branch reports, rollback, stored sizes, erasure."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.partition_values import utc_date
from lakeshift.operators import cdc
from lakeshift.operators.versioned_lake import MAIN, LakeTable, VersionedLake
from lakeshift.plans.cdc_jobs import change_records, lake_layout, revenue_by_year_status
from lakeshift.session import run_folder

#: Deliveries from this day on are tried out on a branch, or rolled back, before they count.
RELEASE_DAY = datetime.date(2024, 3, 1)

#: A question to ask of any ref: orders per status, how many have a customer, and their revenue.
STATUS_REPORT = """
SELECT o.status, count(*) AS orders, count(c.id) AS with_customer, CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS revenue
FROM orders o LEFT JOIN customers c ON o.customer_id = c.id
GROUP BY o.status
"""


def shop_lake(spark: SparkSession, root: str | None = None) -> VersionedLake:
    """The shop's versioned lake under ``root`` (default: a new folder); missing tables are created empty."""
    tables = [LakeTable(spec, *lake_layout(spec.table)) for spec in cdc.SHOP_TABLES.values()]
    return VersionedLake(spark, root or run_folder(spark, "versioned-lake"), tables)


def monthly_deliveries(records: DataFrame) -> list[datetime.date]:
    """First days of the UTC months in which any record arrived."""
    months = records.select(F.trunc(utc_date(F.col("timestamp")), "month").alias("month")).distinct()
    return sorted(r.month for r in months.collect())


def delivered_in(records: DataFrame, month: datetime.date) -> DataFrame:
    """The records of one month; the range of times reaches the scan."""
    start = datetime.datetime(month.year, month.month, 1, tzinfo=datetime.timezone.utc)
    end = (start + datetime.timedelta(days=31)).replace(day=1)
    return records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))


def apply_deliveries(
    lake: VersionedLake, records: DataFrame, ref: str = MAIN, since: datetime.date | None = None, before: datetime.date | None = None
) -> dict[datetime.date, int]:
    """Apply the monthly deliveries in a range, oldest first; gives the version that each one made."""
    versions = {}
    for month in monthly_deliveries(records):
        if (since is None or month >= since) and (before is None or month < before):
            number = lake.apply(delivered_in(records, month), month.isoformat(), ref)
            if number is not None:
                versions[month] = number
    return versions


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def lake_versioned_sync(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Orders and revenue per year and status in every past state of the lake, one state a delivery."""
    lake = shop_lake(spark, root)
    versions = apply_deliveries(lake, change_records(spark, folder))
    if not versions:
        return revenue_by_year_status(lake.read("orders")).select(F.current_date().alias("delivery"), "*")
    return _union([
        revenue_by_year_status(lake.read("orders", version=number)).select(F.lit(month).alias("delivery"), "*")
        for month, number in versions.items()
    ])


def ask(lake: VersionedLake, question: str, refs: list[str]) -> DataFrame:
    """The answers that one SQL text has on several refs, told apart by ``ref``; the session stays on the last one."""
    answers = []
    for ref in refs:
        lake.use(ref)
        answers.append(lake.spark.sql(question).select(F.lit(ref).alias("ref"), "*"))
    return _union(answers)


def branch_sql_report(spark: SparkSession, folder: str, root: str | None = None, branch: str = "experimental_feature") -> DataFrame:
    """The status report on main and on a branch that alone has the deliveries from the release day on."""
    lake, records = shop_lake(spark, root), change_records(spark, folder)
    apply_deliveries(lake, records, before=RELEASE_DAY)
    lake.fork(branch)
    apply_deliveries(lake, records, ref=branch, since=RELEASE_DAY)
    answers = ask(lake, STATUS_REPORT, [MAIN, branch])
    lake.use(MAIN)
    return answers


def release_rollback(spark: SparkSession, folder: str, root: str | None = None, tag: str = "release_v1") -> DataFrame:
    """Orders right after main went back to a tagged release, and after the later deliveries were applied again."""
    lake, records = shop_lake(spark, root), change_records(spark, folder)
    apply_deliveries(lake, records, before=RELEASE_DAY)
    lake.fork(tag, kind="tag")
    apply_deliveries(lake, records, since=RELEASE_DAY)
    restored = lake.restore(tag)
    apply_deliveries(lake, records, since=RELEASE_DAY)
    return _union([
        lake.read("orders", version=restored).select(F.lit("restored").alias("stage"), "*"),
        lake.read("orders").select(F.lit("replayed").alias("stage"), "*"),
    ])


def lake_table_sizes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows, files and bytes of each readable snapshot after the sync, after compaction and after expiry."""
    lake = shop_lake(spark, root)
    apply_deliveries(lake, change_records(spark, folder))
    stages = []
    for stage, change in (("synced", None), ("compacted", lake.compact), ("expired", lake.expire)):
        if change:
            change()
        # Measured now: the next stage deletes files.
        sizes = lake.stored_sizes()
        rows = sizes.select(F.lit(stage).alias("stage"), *sizes.columns)
        stages.append(spark.createDataFrame(rows.collect(), rows.schema))
    return _union(stages)


def lake_customer_erasure(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Customers in every past state of the lake, after those deleted at the source were erased from all of them."""
    lake = shop_lake(spark, root)
    versions = apply_deliveries(lake, change_records(spark, folder))
    lake.erase("customers", lake.deleted_ids("customers"))
    if not versions:
        return lake.read("customers").select(F.current_date().alias("delivery"), "*")
    return _union([lake.read("customers", version=n).select(F.lit(month).alias("delivery"), "*") for month, n in versions.items()])
