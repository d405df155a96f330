import datetime
import random

import pytest
from pyspark.sql import functions as F

from lakeshift.functions.buckets import ordered_bucket
from lakeshift.operators.sequence import ordered_sequence
from lakeshift.plans import changelog_jobs as J
from lakeshift.plans import changelog_sql as S
from tests.helpers import assert_same_rows

CASES = [
    (J.dedupe_events, S.DEDUPE_EVENTS_SQL),
    (J.delete_markers, S.DELETE_MARKERS_SQL),
    (J.topic_activity, S.TOPIC_ACTIVITY_SQL),
    (J.late_events, S.LATE_EVENTS_SQL),
    (J.lag_by_day, S.LAG_BY_DAY_SQL),
    (J.hot_keys, S.HOT_KEYS_SQL),
    (J.change_volume_daily, S.CHANGE_VOLUME_DAILY_SQL),
    (J.order_status_transitions, S.ORDER_STATUS_TRANSITIONS_SQL),
    (J.customer_history, S.CUSTOMER_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_for, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def test_ordered_bucket_never_decreases(spark):
    values = sorted({0, 1, 2, 3, 1023, 1024, 2**20 - 1, 2**20, 2**40 + 7, 2**57 - 1, 2**57, 2**62}
                    | {random.Random(7).randrange(2**60) for _ in range(200)})
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    got = [r.b for r in df.select(ordered_bucket(F.col("x")).alias("b")).orderBy("x").collect()]
    assert got == sorted(got)


def test_ordered_sequence_matches_brute_force_on_a_hot_key(spark):
    rng = random.Random(3)
    # Key 1 is hot: most rows, spread over many buckets; key 2 has one row; key 3 a few.
    rows = [(1, rng.randrange(10**12), rng.choice([0, 1])) for _ in range(3000)]
    rows += [(2, 5, 1)] + [(3, rng.randrange(10**6), 1) for _ in range(5)]
    rows = list({(k, o): (k, o, w) for k, o, w in rows}.values())
    df = spark.createDataFrame(rows, "k int, o bigint, w int")
    seq = ordered_sequence(
        df, keys=["k"], order=["o"], bucket=ordered_bucket(F.col("o"), bits=6),
        carry=["o"], weight=F.col("w"), max_of="w",
    )
    got = {(r.k, r.o): (r.prev.o if r.prev else None, r.next.o if r.next else None, r.position, r.before_max)
           for r in seq.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        mine = sorted((o, w) for k, o, w in rows if k == key)
        run = 0
        for i, (o, w) in enumerate(mine):
            run += w
            expected[(key, o)] = (
                mine[i - 1][0] if i else None,
                mine[i + 1][0] if i + 1 < len(mine) else None,
                run,
                max((x[1] for x in mine[:i]), default=None),
            )
    assert got == expected


def test_customer_history_versions_close_at_delete(spark):
    t = datetime.datetime(2024, 1, 1)

    def env(op, lsn, ts_ms, name="A"):
        img = "null" if op == "d" else f'{{"id":1,"first_name":"{name}","created_at":1,"updated_at":1}}'
        before = '{"id":1}' if op == "d" else "null"
        return (f'{{"before":{before},"after":{img},"source":{{"schema":"public","table":"customers",'
                f'"lsn":{lsn}}},"op":"{op}","ts_ms":{ts_ms}}}')

    topic = "cdc.public.customers"
    recs = [
        (topic, 0, 1, t, '{"id":1}', env("c", 10, 1000)),
        (topic, 0, 2, t, '{"id":1}', env("u", 20, 2000, "B")),
        (topic, 0, 3, t, '{"id":1}', env("u", 20, 2000, "B")),
        (topic, 0, 4, t, '{"id":1}', env("d", 30, 3000)),
        (topic, 0, 5, t, '{"id":1}', env("c", 40, 4000, "C")),
    ]
    folder_df = spark.createDataFrame(
        recs, "topic string, partition int, offset bigint, timestamp timestamp, key string, value string")
    from lakeshift.operators import cdc

    ch = J._distinct_changes(folder_df, cdc.CUSTOMERS)
    assert ch.count() == 4
    seq = ordered_sequence(ch, keys=["id"], order=["lsn"], bucket=ordered_bucket(F.col("lsn")),
                           carry=["ts"], weight=(F.col("op") != "d").cast("int"))
    rows = sorted((r.position, r.first_name, r.next.ts if r.next else None)
                  for r in seq.filter("op <> 'd'").collect())
    assert [r[0] for r in rows] == [1, 2, 3]
    assert [r[1] for r in rows] == ["A", "B", "C"]
    assert rows[1][2] is not None and rows[2][2] is None
