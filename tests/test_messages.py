import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeshift.operators import messages as M
from lakeshift.plans import lake_jobs, lake_sql, message_jobs
from lakeshift.streaming import relay
from tests.helpers import assert_same_rows


def _landing_rows(folder):
    return pq.read_table(os.path.join(folder, "relay_messages.parquet")).to_pylist()


def _py_text(v):
    return None if v is None else bytes(v).decode("utf-8", "replace")


def _py_tag(ms, v):
    t = _py_text(v)
    return None if t is None else f"[processed@{ms}] {t.upper()}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_python_decoder(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    exp = sorted(((r["offset"], _py_text(r["value"])) for r in _landing_rows(path)), key=repr)
    got = sorted(((r.offset, r.text) for r in message_jobs.decode_values(spark, path).collect()), key=repr)
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_matches_python_upper(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)

    def ms(ts):
        return (ts - epoch) // datetime.timedelta(milliseconds=1)

    exp = sorted(((r["offset"], _py_tag(ms(r["timestamp"]), r["value"])) for r in _landing_rows(path)), key=repr)
    got = sorted(((r.offset, r.tagged) for r in message_jobs.tag_messages(spark, path).collect()), key=repr)
    assert got == exp


def test_decode_edge_cases(spark):
    # Made-up byte strings: invalid UTF-8 of several kinds, ß and a ligature.
    values = [b"ok", b"", None, b"\xff", b"a\xe2\x82", b"\xf0\x9f\x98\x80", "straße ﬁ".encode(), b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value binary")
    got = {r.offset: r.text for r in M.decode_values(df).collect()}
    assert [got[i] for i in range(len(values))] == [_py_text(v) for v in values]
    tagged = M.tag_messages(df.withColumn("timestamp", F.lit(datetime.datetime(2024, 1, 1))), F.col("timestamp"))
    by = {r.offset: r.tagged for r in tagged.collect()}
    assert by[6].endswith("] STRASSE FI") and by[1].endswith("] ") and by[2] is None


@pytest.mark.parametrize(
    "job,sql",
    [
        (lake_jobs.orders_enriched_with_customers, lake_sql.ORDERS_ENRICHED_SQL),
        (lake_jobs.dashboard_revenue_by_customer_status, lake_sql.DASHBOARD_REVENUE_SQL),
        (lake_jobs.customer_cohort_retention, lake_sql.COHORT_RETENTION_SQL),
        (message_jobs.topic_replay, lake_sql.TOPIC_REPLAY_SQL),
        (message_jobs.event_retention, lake_sql.EVENT_RETENTION_SQL),
    ],
    ids=["enriched", "dashboard", "cohorts", "replay", "retention"],
)
def test_matches_reference_sql(spark, sf001, duck_for, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def test_replay_is_in_log_order_and_bounded(spark, sf001):
    rows = message_jobs.topic_replay(spark, sf001, "landing", 100, 300).collect()
    keys = [(r.partition, r.offset) for r in rows]
    assert keys == sorted(keys) and all(100 <= r.offset <= 300 for r in rows)
    assert message_jobs.topic_replay(spark, sf001, "no-such-topic").count() == 0


def test_relay_resumes_and_replays(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing = _landing_rows(folder)
    message_jobs.landing(spark, folder).repartition(3).write.parquet(str(tmp_path / "landing"))  # a table of several files
    start = datetime.datetime.now(datetime.timezone.utc)
    paths = relay.RelayPaths(str(tmp_path / "landing"), *(str(tmp_path / p) for p in ("target", "printed", "ckpt")))
    relay.run_relay(spark, paths)
    end = datetime.datetime.now(datetime.timezone.utc)
    first = relay.target_records(spark, paths).collect()
    assert len(first) == len(landing)
    for r in first:
        if r.value is not None:
            ms = int(r.value[len("[processed@"):r.value.index("]")])
            assert start.timestamp() * 1000 - 1000 <= ms <= end.timestamp() * 1000 + 1000
    printed = spark.read.schema(relay.TARGET_SCHEMA).json(paths.printed_dir).select("offset", "value").collect()
    assert sorted(printed, key=repr) == sorted(first, key=repr)
    # Restart on the same checkpoint: nothing is lost or repeated.
    relay.run_relay(spark, paths)
    assert relay.target_records(spark, paths).count() == len(landing)
    # A new checkpoint and target replay everything from the start.
    again = relay.RelayPaths(f"{folder}/relay_messages.parquet*", *(str(tmp_path / p) for p in ("target2", "printed2", "ckpt2")))
    relay.run_relay(spark, again)
    strip = sorted(
        ((r.offset, None if r.value is None else r.value[r.value.index("]"):]) for r in relay.target_records(spark, again).collect()),
        key=repr,
    )
    assert strip == sorted(((r["offset"], None if r["value"] is None else "] " + _py_text(r["value"]).upper()) for r in landing), key=repr)
