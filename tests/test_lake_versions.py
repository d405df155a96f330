"""The versioned lake: past states, partition pruning, branches, rollback, stored sizes."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.operators.versioned_lake import LakeError
from lakeshift.plans import cdc_jobs
from lakeshift.plans import lake_version_jobs as J
from lakeshift.plans import lake_version_sql as S
from lakeshift.streaming.lake_sync import sync_landed
from tests.helpers import assert_same_rows, bag

CASES = [
    (J.lake_versioned_sync, S.LAKE_VERSIONED_SYNC_SQL),
    (J.branch_sql_report, S.BRANCH_SQL_REPORT_SQL),
    (J.release_rollback, S.RELEASE_ROLLBACK_SQL),
    (J.lake_customer_erasure, S.LAKE_CUSTOMER_ERASURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, duck_for, job, sql, folder):
    folder = os.path.join(data_root, folder)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def record(lsn, op, id=1, order_date=None, status="new", topic="orders", offset=None):
    """A made-up change record, as the log holds it."""
    row = {"id": id, "order_date": order_date, "status": status} if topic == "orders" else {"id": id, "last_name": status}
    images = {"before": {"id": id}, "after": None} if op == "d" else {"before": None, "after": row}
    value = {**images, "op": op, "source": {"schema": "public", "table": topic, "lsn": lsn}, "ts_ms": 0}
    return (f"cdc.public.{topic}", 0, lsn if offset is None else offset, None, json.dumps({"id": id}), json.dumps(value))


def records(spark, *rows):
    return spark.createDataFrame(list(rows), "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")


YEAR = 365 * 86_400_000_000


def test_rows_that_move_and_late_changes(spark, tmp_path):
    lake = J.shop_lake(spark, str(tmp_path / "lake"))
    assert lake.read("orders").collect() == []

    def orders(**at):
        return sorted((r.id, r.status, r.order_date.year) for r in lake.read("orders", **at).collect())

    first = lake.apply(records(spark, record(10, "c", 1, 0), record(11, "c", 2, 0), record(12, "c", 3, 0)), "a")
    # Order 1 moves to 1971, 2 goes, and an older change of 3 comes late.
    second = lake.apply(records(spark, record(20, "u", 1, YEAR), record(21, "d", 2), record(5, "u", 3, YEAR, "old")), "b")
    assert orders() == [(1, "new", 1971), (3, "new", 1970)]
    assert [(r.id, r.status) for r in lake.read("orders", year=1970).collect()] == [(3, "new")]
    assert orders(version=first) == [(1, "new", 1970), (2, "new", 1970), (3, "new", 1970)]
    # A change from before its delete doesn't bring order 2 back; a newer one does. Order 1 returns to its first year.
    lake.apply(records(spark, record(15, "u", 2, 0, "old"), record(30, "u", 1, 0, "back")), "c")
    assert orders() == [(1, "back", 1970), (3, "new", 1970)]
    assert lake.read("orders", year=1971).collect() == []
    lake.apply(records(spark, record(40, "c", 2, YEAR, "again")), "d")
    assert orders() == [(1, "back", 1970), (2, "again", 1971), (3, "new", 1970)]
    assert orders(version=second) == [(1, "new", 1971), (3, "new", 1970)]
    assert lake.apply(records(spark, record(50, "d", 1)), "d") is None  # The lake has delivery d.
    lake.compact()
    assert orders() == [(1, "back", 1970), (2, "again", 1971), (3, "new", 1970)]
    lake.apply(records(spark, record(39, "u", 2, 0, "old")), "e")
    assert orders() == [(1, "back", 1970), (2, "again", 1971), (3, "new", 1970)]


def test_stream_that_stops_and_repeats_a_batch(spark, tmp_path):
    def land(name, *rows):
        records(spark, *rows).coalesce(1).write.parquet(f"{tmp_path}/landed/{name}")

    def sync():
        sync_landed(spark, J.shop_lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/landed/*", f"{tmp_path}/checkpoint")

    broken = ("cdc.public.orders", 0, 99, None, '{"id":1}', "{not json")
    land("a", record(10, "c", 1), broken, broken)
    sync()
    land("b", record(20, "u", 1, status="shipped"), record(21, "d", 2), ("cdc.public.customers", 0, 5, None, '{"id":7}', "[]"))
    sync()
    lake = J.shop_lake(spark, f"{tmp_path}/lake")
    # The first batch comes once more, as after a failure between the lake's commit and the checkpoint's.
    assert lake.apply(spark.read.parquet(f"{tmp_path}/landed/a"), "0") is None
    sync()
    assert [r.status for r in lake.read("orders").collect()] == ["shipped"]
    found = lake.quarantined().select("delivery", "offset", "reason", "value").collect()
    assert bag(found) == bag([("0", 99, "not_json", "{not json")] * 2 + [("1", 5, "wrong_shape", "[]")])


def test_a_delivery_from_one_file_is_decoded_by_many_tasks(spark, tmp_path, monkeypatch):
    found, decode = {}, cdc.decode_with_reason

    def watched(rows, spec, **options):
        found[spec.table] = rows.select(F.spark_partition_id()).distinct().count()
        return decode(rows, spec, **options)

    monkeypatch.setattr(cdc, "decode_with_reason", watched)
    lake = J.shop_lake(spark, str(tmp_path / "lake"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lake.apply(records(spark, *[record(i, "c", i, 0) for i in range(200)]).coalesce(1), "a")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert min(found.values()) > 4
    assert lake.read("orders").count() == 200


def test_a_delivery_is_decoded_by_several_tasks_a_core(spark, tmp_path, monkeypatch):
    found, decode = {}, cdc.decode_with_reason

    def watched(rows, spec, **options):
        found[spec.table] = rows.select(F.spark_partition_id()).distinct().count()
        return decode(rows, spec, **options)

    monkeypatch.setattr(cdc, "decode_with_reason", watched)
    J.shop_lake(spark, str(tmp_path / "lake")).apply(records(spark, *[record(i, "c", i, 0) for i in range(200)]), "a")
    assert min(found.values()) > 2 * spark.sparkContext.defaultParallelism


def test_one_year_of_a_past_state_reads_its_folders_only(spark, tmp_path):
    lake = J.shop_lake(spark, str(tmp_path / "lake"))
    rows = [record(i, "c", i, i % 4 * YEAR) for i in range(40)]
    first = lake.apply(records(spark, *rows), "a")
    lake.apply(records(spark, *[record(100 + i, "u", i, i % 4 * YEAR, "shipped") for i in range(40)]), "b")
    for path in glob.glob(f"{tmp_path}/lake/orders/*/_p_year=*/**/*.parquet", recursive=True):
        if "_p_year=1971" not in path:
            with open(path, "w") as f:
                f.write("no longer readable")
    assert {r.status for r in lake.read("orders", version=first, year=1971).collect()} == {"new"}
    assert [r.status for r in lake.read("orders", year=1971).collect()] == ["shipped"] * 10
    with pytest.raises(Exception):
        lake.read("orders", year=1972).collect()


def test_rollback_covers_all_tables_and_tags_stay(spark, sf001, tmp_path):
    lake, feed = J.shop_lake(spark, str(tmp_path / "lake")), cdc_jobs.change_records(spark, sf001)
    J.apply_deliveries(lake, feed, before=J.RELEASE_DAY)
    lake.fork("v1", kind="tag")
    then = {t: bag(lake.read(t).collect()) for t in lake.tables}
    bad = J.apply_deliveries(lake, feed, since=J.RELEASE_DAY)
    with pytest.raises(LakeError):
        lake.apply(feed, "x", "v1")
    now = {t: bag(lake.read(t).collect()) for t in lake.tables}
    assert now["orders"] == bag(cdc_jobs.current_orders(spark, sf001).collect()) != then["orders"]
    assert now["customers"] == bag(cdc_jobs.current_customers(spark, sf001).collect())
    assert now["products"] == bag(cdc_jobs.current_products(spark, sf001).collect())
    quarantined = lake.quarantined().select("topic", "partition", "offset", "reason")
    assert bag(quarantined.collect()) == bag(cdc_jobs.quarantine_records(spark, sf001).collect())
    lake.restore("v1")
    assert {t: bag(lake.read(t).collect()) for t in lake.tables} == then == {t: bag(lake.read(t, "v1").collect()) for t in lake.tables}
    assert bag(lake.read("orders", version=max(bad.values())).collect()) == now["orders"]
    J.apply_deliveries(lake, feed, since=J.RELEASE_DAY)
    assert {t: bag(lake.read(t).collect()) for t in lake.tables} == now


def test_sizes_match_the_files_on_disk(spark, sf001, tmp_path):
    rows = J.lake_table_sizes(spark, sf001, str(tmp_path / "lake")).collect()
    stages = {stage: [r for r in rows if r.stage == stage] for stage in ("synced", "compacted", "expired")}
    months = len(J.monthly_deliveries(cdc_jobs.change_records(spark, sf001)))
    assert [len(stages[s]) for s in stages] == [3 * months, 3 * (months + 1), 3]
    current = {"orders": cdc_jobs.current_orders, "customers": cdc_jobs.current_customers, "products": cdc_jobs.current_products}
    for r in stages["expired"]:
        files = glob.glob(f"{tmp_path}/lake/{r.table_name}/**/*.parquet", recursive=True)
        assert (r.snapshot_no, r.files, r.bytes) == (months + 1, len(files), sum(map(os.path.getsize, files)))
        before = next(x for x in stages["synced"] if (x.table_name, x.snapshot_no) == (r.table_name, months))
        assert r.rows == before.rows == current[r.table_name](spark, sf001).count()
        assert r.files <= before.files


def test_erased_customers_are_in_no_file(spark, tmp_path):
    lake = J.shop_lake(spark, str(tmp_path / "lake"))
    broken = ("cdc.public.customers", 0, 90, None, '{"id":2}', "{broken")
    first = lake.apply(records(spark, *[record(i, "c", i, topic="customers") for i in (1, 2, 3)], record(5, "c", 2, 0), broken), "a")
    lake.apply(records(spark, record(10, "d", 2, topic="customers"), record(11, "d", 3, topic="customers")), "b")
    lake.apply(records(spark, record(12, "c", 3, topic="customers")), "c")
    lake.fork("v1", kind="tag")
    for _ in range(2):
        assert lake.erase("customers", lake.deleted_ids("customers")) == []
        assert sorted(r.id for r in lake.read("customers", version=first).collect()) == [1, 3]
        assert sorted(r.id for r in lake.read("customers", "v1").collect()) == [1, 3]
        assert [r.id for r in lake.read("orders", version=first).collect()] == [2]
        assert lake.quarantined().isEmpty()
    assert {r.id for r in spark.read.parquet(str(tmp_path / "lake" / "customers")).collect()} == {1, 3}
    assert lake.apply(records(spark, record(2, "c", 2, topic="customers")), "a") is None
