import datetime
import decimal
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshift.operators import cdc, layout
from lakeshift.plans import cdc_jobs
from lakeshift.plans import table_jobs as J
from lakeshift.plans import table_sql as S
from tests.helpers import assert_same_rows, bag

CASES = [
    (J.customers_by_year_layout, S.CUSTOMERS_BY_YEAR_SQL),
    (J.products_by_category_year_layout, S.PRODUCTS_BY_CATEGORY_YEAR_SQL),
    (J.orders_by_year_status_layout, S.ORDERS_BY_YEAR_STATUS_SQL),
    (J.partition_pruned_read, S.PARTITION_PRUNED_READ_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, duck_for, job, sql, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


@pytest.mark.parametrize("table,columns", [
    ("shop_customers", ["created_at"]),
    ("shop_products", ["category", "created_at"]),
])
def test_layout_reads_back_exact_rows(spark, data_root, tmp_path, table, columns):
    parts = [layout.year_of(c) if c == "created_at" else layout.value_of(c) for c in columns]
    src = spark.read.parquet(os.path.join(data_root, "odd", f"{table}.parquet"))
    out = str(tmp_path / table)
    layout.write_partitioned(src, out, parts)
    types = [(n, "int" if n == "_p_year" else "string") for n, _ in parts]
    back = layout.read_partitioned(spark, out, src.schema, types)
    assert back.columns == src.columns
    assert bag(back.collect()) == bag(src.collect())


def test_odd_category_values_survive(spark, tmp_path):
    # Made-up categories that directory names cannot carry as they are.
    cats = [None, "", " ", "a/b c", "x=y", "100%", "Straße", "é" * 90, "Electronics", "Electronics "]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cats)], "id bigint, category string")
    out = str(tmp_path / "cats")
    layout.write_partitioned(df, out, [layout.value_of("category")])
    back = layout.read_partitioned(spark, out, df.schema, [("_p_category", "string")])
    assert sorted(back.collect()) == sorted(df.collect())


def test_status_change_moves_order(spark, sf001, tmp_path):
    out = str(tmp_path / "orders")
    J.orders_by_year_status_layout(spark, sf001, out)
    stored = spark.read.parquet(out)
    assert stored.groupBy("id").agg(F.countDistinct("_p_year", "_p_status").alias("n")).filter("n > 1").count() == 0
    assert stored.count() == cdc_jobs.current_orders(spark, sf001).count()


def test_pruned_read_touches_only_matching_years(spark, sf001, tmp_path):
    df = J.partition_pruned_read(spark, sf001, out=str(tmp_path / "o"))
    files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
    assert files and all("_p_year=2022" in f for f in files)


def _py_decode(path, line):
    parts = path.split("/")
    table = parts[parts.index("raw") + 1]
    if table not in ("customers", "products", "orders"):
        return None
    text = line.lstrip("﻿").strip(" \t\n\r\x0b\x0c")
    try:
        o = json.loads(text, parse_float=decimal.Decimal)
    except ValueError:
        return (table, "bad")
    if not isinstance(o, dict):
        return (table, "bad")
    if not all(isinstance(o.get(k), str) for k in ("source", "topic", "op")) or o["op"] not in "cudr" or len(o["op"]) != 1:
        return (table, "bad")
    if type(o.get("id")) is not int:
        return (table, "bad")
    row = {"table_name": table, "topic": o["topic"], "op": o["op"], "id": o["id"]}
    for name, (p, s) in {"price": (10, 2), "total_amount": (12, 2)}.items():
        v = o.get(name)
        if v is None:
            row[name] = None
            continue
        if not isinstance(v, str):
            return (table, "bad")
        try:
            d = decimal.Decimal(v)
        except decimal.InvalidOperation:
            return (table, "bad")
        q = d.quantize(decimal.Decimal(1).scaleb(-s))
        if q != d or len(q.as_tuple().digits) > p or not d.is_finite():
            return (table, "bad")
        row[name] = q
    for name in ("first_name", "last_name", "email", "name", "category", "status"):
        v = o.get(name)
        row[name] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
    cid = o.get("customer_id")
    row["customer_id"] = cid if type(cid) is int else None
    return (table, row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_python_decoder(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    lines = pq.read_table(os.path.join(path, "raw_event_lines.parquet")).to_pylist()
    exp, bad = {}, set()
    for r in lines:
        d = _py_decode(r["path"], r["line"])
        if d is None:
            continue
        if d[1] == "bad":
            bad.add((r["path"], r["line_no"]))
        else:
            exp[(r["path"], r["line_no"])] = d[1]
    got = {(r.path, r.line_no): r.asDict() for r in J.raw_zone_ingest(spark, path, str(tmp_path / "in")).collect()}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert all(g[c] == e[c] for c in e), (k, g, e)
    q = spark.read.parquet(str(tmp_path / "in" / "quarantine")).collect()
    assert {(r.path, r.line_no) for r in q} == bad and all(r.reason for r in q)


def test_land_round_trips_events(spark, sf001, tmp_path):
    landed = J.raw_zone_land(spark, sf001, str(tmp_path / "land"))
    records = cdc_jobs.change_records(spark, sf001)
    exp = []
    for name, spec in cdc.SHOP_TABLES.items():
        for r in cdc.decode_changes(records, spec, keep_image=True).collect():
            body = json.loads(r.image)
            if r.op == "d":
                body = {"id": body["id"]}
            exp.append((name, r.op, r[spec.key], json.dumps({"source": "postgres", "topic": r.topic, "op": r.op, **body}, sort_keys=True)))
    got = [(r.table_name, r.op, r.id, json.dumps(json.loads(r.record), sort_keys=True)) for r in landed.collect()]
    assert bag(got) == bag(exp)
    assert os.path.isdir(tmp_path / "land" / "raw" / "orders")


def test_serial_ids_follow_issued_ones(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    issued = pq.read_table(os.path.join(folder, "shop_customers.parquet")).column("id").to_pylist()
    new = J.new_customer_lines(spark, folder, str(tmp_path / "a")).select("path", "line_no").collect()
    got = sorted((r.path, r.line_no, r.new_id) for r in J.assign_serial_ids(spark, folder, str(tmp_path / "b")).collect())
    start = max(i for i in issued if i is not None)
    assert got == [(p, n, start + i + 1) for i, (p, n) in enumerate(sorted((r.path, r.line_no) for r in new))]


def test_fill_defaults_keeps_given_nulls(spark):
    load = datetime.datetime(2024, 5, 1)
    df = spark.createDataFrame(
        [(1, None, False), (2, None, True), (3, datetime.datetime(2020, 1, 1), True)],
        "id int, created_at timestamp, created_at_given boolean",
    )
    got = sorted((r.id, r.created_at) for r in J.fill_defaults(df, {"created_at": F.lit(load)}).collect())
    assert got == [(1, load), (2, None), (3, datetime.datetime(2020, 1, 1))]


def test_fill_customer_defaults_uses_load_time(spark, sf001, tmp_path):
    load = datetime.datetime(2024, 5, 1)
    rows = J.fill_customer_defaults(spark, sf001, load, str(tmp_path / "f")).collect()
    assert rows and all(r.created_at == load and r.updated_at == load for r in rows)
