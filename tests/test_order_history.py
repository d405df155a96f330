"""Order milestones and the training table for cancellations."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lakeshift.operators.sequence import running_totals
from lakeshift.plans import order_history_jobs as J
from lakeshift.plans import order_history_sql as S
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(J.order_milestones, S.ORDER_MILESTONES_SQL), (J.order_cancellation_training_set, S.ORDER_CANCELLATION_TRAINING_SQL)]
)
def test_matches_reference_sql(spark, data_root, duck_for, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def order_changes(spark, rows):
    """Typed changes of order 1 from (lsn, op, status), an hour of 1970 for each position."""
    made = [(1, lsn, lsn, op, status, lsn * 3600) for lsn, op, status in rows]
    df = spark.createDataFrame(made, "id long, lsn long, offset long, op string, status string, at long")
    amount, customer = F.lit(5).cast("decimal(12,2)").alias("total_amount"), F.lit(7).cast("long").alias("customer_id")
    return df.select("*", F.timestamp_seconds("at").alias("ts"), F.timestamp_seconds("at").alias("timestamp"), F.timestamp_seconds(F.lit(0)).alias("order_date"), amount, customer)


def hours(spark, rows):
    found = J.milestones(order_changes(spark, rows)).select(*[(F.unix_seconds(c) / 3600).cast("int") for c in ("processing_at", "shipped_at", "cancelled_at", "status_since")])
    return [tuple(r) for r in found.collect()]


def test_milestones_of_one_order(spark):
    life = [(1, "c", "pending"), (2, "u", "shipped"), (3, "u", "Shipped "), (4, "u", "processing"), (5, "u", "shipped")]
    assert hours(spark, life) == [(4, 2, None, 5)]
    assert hours(spark, [*life, (6, "d", None)]) == []
    assert hours(spark, [*life, (6, "d", None), (8, "c", "cancelled"), (9, "u", "cancelled")]) == [(None, None, 8, 8)]
    # A snapshot shows that the order was shipped by then, not when; entering the status again doesn't tell either.
    assert hours(spark, [(1, "r", "shipped"), (2, "u", None), (3, "u", "shipped")]) == [(None, None, None, 3)]


def test_running_totals_match_brute_force(spark):
    draw = random.Random(8)
    rows = [(draw.choice([1, 1, 1, 2]), at, draw.choice([None, 1, -2, 5])) for at in draw.sample(range(1, 10**6), 800)]
    found = running_totals(spark.createDataFrame(rows, "k int, at long, n long"), ["k"], ["at"], F.expr("at div 1000"), ["n"])
    expected = {(k, at, sum(m or 0 for j, b, m in rows if j == k and b <= at)) for k, at, _ in rows}
    assert {tuple(r) for r in found.collect()} == expected
