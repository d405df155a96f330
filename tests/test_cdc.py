import datetime
import json

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.plans import cdc_jobs, cdc_sql, changefeed_jobs, changelog_jobs
from tests.helpers import assert_same_rows

CASES = [
    (cdc_jobs.order_revenue_by_year_status, cdc_sql.ORDER_REVENUE_BY_YEAR_STATUS_SQL),
    (cdc_jobs.sync_orders, cdc_sql.CURRENT_ORDERS_SQL),
    (cdc_jobs.sync_customers, cdc_sql.CURRENT_CUSTOMERS_SQL),
    (cdc_jobs.sync_products, cdc_sql.CURRENT_PRODUCTS_SQL),
    (cdc_jobs.decode_order_events, cdc_sql.ORDER_EVENTS_SQL),
    (cdc_jobs.quarantine_records, cdc_sql.QUARANTINE_SQL),
    (cdc_jobs.allowlisted_records, cdc_sql.ALLOWLIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_for, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    )


def _order(op, oid, lsn, amount='"10.00"', status='"pending"', before=None):
    after = (
        "null"
        if op == "d"
        else f'{{"id":{oid},"customer_id":7,"order_date":1700000000000000,"total_amount":{amount},'
        f'"status":{status},"created_at":1700000000000000,"updated_at":1700000000000000}}'
    )
    bef = before if before is not None else (f'{{"id":{oid}}}' if op == "d" else "null")
    return (
        f'{{"before":{bef},"after":{after},"source":{{"schema":"public","table":"orders","lsn":{lsn}}},'
        f'"op":"{op}","ts_ms":1700000000000}}'
    )


def test_decode_reasons_and_apply_order(spark):
    t = datetime.datetime(2024, 1, 1)
    topic = "cdc.public.orders"
    rows = [
        (topic, 0, 1, t, '{"id":1}', _order("c", 1, 10)),
        (topic, 0, 2, t, '{"id":1}', _order("u", 1, 20, status='"shipped"')),
        (topic, 0, 3, t, '{"id":1}', _order("u", 1, 20, status='"shipped"')),  # retry copy
        (topic, 0, 4, t, '{"id":2}', _order("c", 2, 5)),
        (topic, 0, 5, t, '{"id":2}', _order("d", 2, 30)),
        (topic, 0, 6, t, '{"id":2}', None),  # tombstone
        (topic, 0, 7, t, '{"id":2}', _order("u", 2, 25)),  # late update after delete
        (topic, 0, 8, t, '{"id":3}', _order("d", 3, 40)),  # delete of an unknown id
        (topic, 0, 9, t, '{"id":4}', '{"before":null,"after":{"id":4'),  # truncated
        (topic, 0, 10, t, '{"id":5}', '[5,"c"]'),
        (topic, 0, 11, t, '{"id":6}', _order("c", 6, 50, amount='"12.345"')),
        (topic, 0, 12, t, '{"id":7}', _order("c", 8, 50)),  # image id differs from key id
        (topic, 0, 13, t, '{"id":9}', _order("c", 9, 60, amount='"99999999999.00"')),
        (topic, 0, 14, t, '{"id":10}', _order("c", 10, 70, status="null", amount="null")),
        ("cdc.public.staff_notes", 0, 1, t, '{"id":1}', '{"op":"c"}'),
    ]
    rec = _records(spark, rows)
    reasons = {r.offset: r.reason for r in cdc.quarantine(rec).collect()}
    assert reasons == {9: "not_json", 10: "wrong_shape", 11: "bad_value", 12: "wrong_shape", 13: "bad_value"}
    current = {r.id: r for r in cdc.replay_topic(rec, cdc.ORDERS).collect()}
    assert sorted(current) == [1, 10]
    assert current[1].status == "shipped"
    assert current[10].status is None and current[10].total_amount is None


def test_replay_ignores_copies_and_order(spark):
    t = datetime.datetime(2024, 1, 1)
    topic = "cdc.public.orders"
    rows = [(topic, 0, i, t, '{"id":1}', _order("u", 1, i, amount=f'"{i}.00"')) for i in range(1, 6)]
    a = cdc.replay_topic(_records(spark, rows), cdc.ORDERS)
    b = cdc.replay_topic(_records(spark, list(reversed(rows)) + rows[:2]), cdc.ORDERS)
    assert a.collect() == b.collect()
    assert a.select(F.col("total_amount").cast("string")).first()[0] == "5.00"


def test_sync_writes_table_quarantine_and_positions(spark, tmp_path):
    """Made-up changes: a live order, a deleted one, an amount sent as a number, a time out of range."""
    t = datetime.datetime(2024, 1, 1)
    late = _order("c", 4, 8).replace('"ts_ms":1700000000000', '"ts_ms":9000000000000000000')
    values = [(1, _order("c", 1, 5)), (2, _order("c", 2, 6)), (2, _order("d", 2, 7)), (3, _order("c", 3, 8, amount="10.5")), (4, late)]
    values = [(key, v.replace("1700000000000}", "1720000000000}")) for key, v in values]
    rows = [("cdc.public.orders", 0, i, t, f'{{"id":{key}}}', v) for i, (key, v) in enumerate(values)]
    _records(spark, rows).write.parquet(str(tmp_path / "change_events.parquet"))
    runs = [cdc_jobs.sync_orders(spark, str(tmp_path), str(tmp_path / out)).collect() for out in ("a", "b")]
    assert runs[0] == runs[1] and [r.id for r in runs[0]] == [1]
    assert len(list((tmp_path / "a" / "orders").glob("*/_p_year=2023/_p_status=vpending"))) == 1
    stored = spark.read.parquet(str(tmp_path / "a" / "orders"))
    assert {(r.id, r.op, r.lsn) for r in stored.collect()} == {(1, "c", 5), (2, "d", 7)}
    bad = spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()
    assert {(r.offset, r.reason) for r in bad} == {(3, cdc.BAD_VALUE), (4, cdc.BAD_VALUE)}
    # A further run into the same folder adds no file; one on a longer log applies what is new.
    files = sorted(tmp_path.glob("a/**/*.parquet"))
    assert cdc_jobs.sync_orders(spark, str(tmp_path), str(tmp_path / "a")).collect() == runs[0]
    assert sorted(tmp_path.glob("a/**/*.parquet")) == files
    more = [*rows, ("cdc.public.orders", 0, 9, t, '{"id":2}', _order("c", 2, 9)), ("cdc.public.orders", 0, 10, t, '{"id":1}', _order("u", 1, 4))]
    _records(spark, more).write.parquet(str(tmp_path / "later" / "change_events.parquet"))
    assert sorted(r.id for r in cdc_jobs.sync_orders(spark, str(tmp_path / "later"), str(tmp_path / "a")).collect()) == [1, 2]
    # No change precedes the default cut-off: all of them are new.
    assert changefeed_jobs.orders_changed_since(spark, str(tmp_path), None).count() == 2


def test_years_and_days_are_utc_in_any_session(spark, sf001):
    jobs = [cdc_jobs.order_revenue_by_year_status, changelog_jobs.lag_by_day]
    expected = [sorted(map(repr, job(spark, sf001).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert [sorted(map(repr, job(spark, sf001).collect())) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_every_field_of_a_record_is_read_once(spark):
    records = spark.range(1).selectExpr("string(id) AS topic", "int(id) AS partition", "id AS offset", "current_timestamp() AS timestamp", "string(id) AS key", "string(id) AS value")
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = cdc.decode_with_reason(records, cdc.ORDERS)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert {name: plan.count(f"$.after.{name},") for name in cdc.ORDERS.names} == dict.fromkeys(cdc.ORDERS.names, 1)


def test_values_come_from_one_reading_and_keep_their_json_types(spark):
    image = {"id": 1, "customer_id": 2, "order_date": 0, "total_amount": "1.50", "status": "new"}
    envelope = {"op": "c", "source": {"schema": "public", "table": "orders", "lsn": 7}, "ts_ms": 0}
    # Made up for the test: each record changes some fields of a valid one.
    changes = [{}, {"customer_id": None, "status": 12}, {"customer_id": "2"}, {"order_date": 1.0}, {"total_amount": 1.5}, {"status": {"a": 1}}]
    rows = [("cdc.public.orders", 0, i, '{"id":1}', json.dumps({**envelope, "after": {**image, **c}})) for i, c in enumerate(changes)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key string, value string").selectExpr("*", "current_timestamp() AS timestamp")
    decoded = cdc.decode_with_reason(records, cdc.ORDERS)
    found = [(r.customer_id, r.status, r.reason) for r in decoded.orderBy("offset").collect()]
    assert found[:2] == [(2, "new", None), (None, "12", None)]
    assert [reason for _, _, reason in found[2:]] == ["bad_value"] * 4
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    try:
        plan = cdc.decode_with_reason(records, cdc.ORDERS)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count("from_json(") == 1
