import pytest
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.operators.capture import capture_changes
from lakeshift.plans import cdc_jobs
from lakeshift.plans import changefeed_jobs as J
from lakeshift.plans import changefeed_sql as S
from lakeshift.plans.changelog_jobs import _lag_seconds, valid_events
from tests.helpers import assert_same_rows

CASES = [
    (J.product_price_history, S.PRODUCT_PRICE_HISTORY_SQL),
    (J.orders_state_as_of_time, S.ORDERS_AS_OF_SQL),
    (J.orders_changed_since, S.ORDERS_CHANGED_SINCE_SQL),
    (J.publish_snapshot, S.PUBLISH_SNAPSHOT_SQL),
    (J.capture_order_changes, S.CAPTURE_ORDER_CHANGES_SQL),
    (J.snapshot_handoff, S.SNAPSHOT_HANDOFF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_for, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def test_approx_distinct_within_tolerance(spark, sf001):
    ev = valid_events(cdc_jobs.change_records(spark, sf001)).filter(F.col("op") != "r")
    exact = {
        (r.table_name, r.day): r.n
        for r in ev.groupBy("table_name", F.to_date("ts").alias("day")).agg(F.countDistinct("id").alias("n")).collect()
    }
    est = {(r.table_name, r.day): r.changed_ids for r in J.approx_distinct_changed_keys(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        tol = 0.02 if n < 1000 else 0.05
        assert abs(est[k] - n) <= tol * n, (k, est[k], n)


def test_lag_percentiles_rank_within_one_percent(spark, sf001):
    ev = valid_events(cdc_jobs.change_records(spark, sf001)).withColumn("lag", _lag_seconds())
    lags = {}
    for r in ev.select("table_name", "lag").collect():
        lags.setdefault(r.table_name, []).append(r.lag)
    got = {r.table_name: r for r in J.lag_percentiles(spark, sf001).collect()}
    assert got.keys() == lags.keys()
    for t, xs in lags.items():
        xs.sort()
        n = len(xs)
        assert got[t].events == n
        for q, v in ((0.5, got[t].p50), (0.95, got[t].p95), (0.99, got[t].p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, v)


def test_capture_then_apply_restores_new_state(spark, sf001):
    old = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    new = cdc_jobs.current_orders(spark, sf001)
    ch = capture_changes(old, new, cdc.ORDERS)
    cols = cdc.ORDERS.names
    kept = old.join(ch.select("id"), "id", "left_anti").select(*cols)
    applied = kept.unionByName(ch.filter(F.col("op") != "d").select(*cols))
    assert sorted(applied.collect()) == sorted(new.select(*cols).collect())


def test_changes_since_applied_to_state_gives_current(spark, sf001):
    ch = cdc.decode_changes(cdc_jobs.change_records(spark, sf001), cdc.ORDERS)
    pos = J.position_before(ch, J.POSITION_CUTOFF_DEFAULT)
    at_pos = cdc.apply_changes(ch.filter(F.col("lsn") <= pos), cdc.ORDERS)
    delta = J.orders_changed_since(spark, sf001, pos)
    cols = cdc.ORDERS.names
    state = at_pos.join(delta.select("id"), "id", "left_anti").select(*cols).unionByName(
        delta.filter(F.col("change") == "upsert").select(*cols)
    )
    assert sorted(state.collect()) == sorted(cdc_jobs.current_orders(spark, sf001).collect())
