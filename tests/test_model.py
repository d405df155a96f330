import datetime
import decimal

from pyspark.sql import functions as F

from lakeshift.plans import model_jobs as M


def test_model_learns_a_planted_signal(spark):
    # Made-up orders: expensive ones are cancelled, cheap ones are not.
    base = datetime.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [
            (i, i % 7 + 1, base + datetime.timedelta(hours=i), decimal.Decimal(1000 + i % 50 if i % 5 == 0 else 10 + i % 50),
             "cancelled" if i % 5 == 0 else ("Delivered " if i % 3 else None))
            for i in range(1, 2001)
        ],
        "id bigint, customer_id bigint, order_date timestamp, total_amount decimal(12,2), status string",
    )
    customers = spark.createDataFrame(
        [(c, base - datetime.timedelta(days=c), None if c == 3 else f"c{c}@x", None) for c in range(1, 7)],
        "id bigint, created_at timestamp, email string, phone string",
    )
    feats = M.order_features(orders, customers)
    assert feats.count() == orders.filter(F.col("status").isNotNull()).count()
    got = {r.split: r for r in M.evaluate(M.train(feats), feats).collect()}
    assert got["test"].orders > 0 and got["train"].orders > got["test"].orders
    assert got["test"].auc > 0.95 and got["test"].accuracy > got["test"].majority_accuracy


def test_model_runs_on_lake_orders(spark, sf001):
    out = {r.split: r for r in M.order_cancellation_model(spark, sf001).collect()}
    assert set(out) == {"train", "test"}
    assert all(0.0 <= r.accuracy <= 1.0 and (r.auc is None or 0.0 <= r.auc <= 1.0) for r in out.values())


def test_scores_rank_a_planted_signal(spark):
    # Made-up orders: expensive settled ones were cancelled; open ones are to be scored.
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(1, 2401):
        expensive = i % 5 == 0
        if i > 2000:
            status = "Pending " if i % 2 else "processing"
        else:
            status = "cancelled" if expensive else "delivered"
        rows.append((i, i % 7 + 1, base + datetime.timedelta(hours=i),
                     decimal.Decimal(1000 + i % 50 if expensive else 10 + i % 50), status))
    orders = spark.createDataFrame(
        rows, "id bigint, customer_id bigint, order_date timestamp, total_amount decimal(12,2), status string"
    )
    customers = spark.createDataFrame(
        [(c, base - datetime.timedelta(days=c), f"c{c}@x", None) for c in range(1, 8)],
        "id bigint, created_at timestamp, email string, phone string",
    )
    scored = {r.id: r for r in M.score_open_orders(M.order_features(orders, customers)).collect()}
    assert set(scored) == set(range(2001, 2401))
    assert {r.status for r in scored.values()} == {"pending", "processing"}
    high = [r.cancel_probability for i, r in scored.items() if i % 5 == 0]
    low = [r.cancel_probability for i, r in scored.items() if i % 5]
    assert min(high) > max(low)


def test_scores_cover_every_open_lake_order(spark, sf001):
    from lakeshift.plans import cdc_jobs

    scored = M.order_cancellation_scores(spark, sf001)
    assert scored.columns == ["id", "customer_id", "status", "cancel_probability"]
    open_orders = cdc_jobs.current_orders(spark, sf001).filter(
        F.lower(F.trim("status")).isin(M.OPEN_STATUSES)
    )
    got = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("id").alias("ids"),
        F.min("cancel_probability").alias("lo"),
        F.max("cancel_probability").alias("hi"),
    ).first()
    assert got.n == got.ids == open_orders.count() > 0
    assert 0.0 <= got.lo <= got.hi <= 1.0


def test_later_orders_change_no_feature(spark):
    # Made-up orders, most of them from one customer.
    day = datetime.datetime(2024, 1, 1)
    rows = [(i, [1, 1, 1, 2, None][i % 5], None if i % 11 == 0 else day + datetime.timedelta(days=i * 7 % 400), None, "shipped") for i in range(300)]
    orders = spark.createDataFrame(rows, "id bigint, customer_id bigint, order_date timestamp, total_amount decimal(12,2), status string")
    customers = spark.createDataFrame([(1, day, None, None)], "id bigint, created_at timestamp, email string, phone string")
    found = {r.id: r.customer_orders for r in M.order_features(orders, customers).collect()}
    for i, customer, at, *_ in rows:
        before = [r for r in rows if customer and at and r[1] == customer and r[2] and (r[2], r[0]) < (at, i)]
        assert found[i] == len(before)
