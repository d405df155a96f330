import datetime

from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.operators.versioned import VersionedCatalog
from lakeshift.streaming import cdc_apply

UTC = datetime.timezone.utc


def _changes(spark, rows):
    # Made-up typed order changes: (id, status, amount, op, lsn, offset).
    df = spark.createDataFrame(rows, "id bigint, status string, total_amount decimal(12,2), op string, lsn bigint, offset bigint")
    return df.select(
        "id",
        F.lit(None).cast("bigint").alias("customer_id"),
        F.lit(None).cast("timestamp").alias("order_date"),
        "total_amount",
        "status",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        "op",
        "lsn",
        "offset",
        F.lit(datetime.datetime(2024, 1, 1)).alias("timestamp"),
    )


def test_late_older_changes_never_win_or_revive(spark, tmp_path):
    import decimal

    d = decimal.Decimal
    cat = VersionedCatalog(spark, str(tmp_path / "lake"))
    cdc_apply.ensure_tables(cat, [cdc.ORDERS], with_counts=True)
    at = datetime.datetime(2024, 1, 1, tzinfo=UTC)
    batches = [
        [(1, "pending", d("5.00"), "c", 10, 1), (2, "pending", None, "c", 11, 2), (3, "new", d("1.00"), "c", 12, 3)],
        [(1, "shipped", d("5.00"), "u", 20, 4), (2, None, None, "d", 21, 5), (3, "old", d("9.00"), "u", 8, 6)],
        [(1, "pending", d("5.00"), "u", 15, 7), (2, "pending", d("2.00"), "u", 19, 8)],
    ]
    for i, rows in enumerate(batches):
        sup, added = cdc_apply.apply_changes(cat, cdc.ORDERS, _changes(spark, rows), at + datetime.timedelta(minutes=i))
        cdc_apply.refresh_counts(cat, cdc_apply.status_deltas(sup, added), at + datetime.timedelta(minutes=i))
    got = sorted((r.id, r.status, r.total_amount) for r in cdc_apply.current(cat, cdc.ORDERS).collect())
    assert got == [(1, "shipped", d("5.00")), (3, "new", d("1.00"))]
    counts = sorted((r.status, r.orders, r.revenue) for r in cdc_apply.status_counts(cat).collect())
    assert counts == [("new", 1, d("1.00")), ("shipped", 1, d("5.00"))]
    tomb = cat.read("orders").filter("op = 'd'").collect()
    assert [(r.id, r.lsn) for r in tomb] == [(2, 21)]
