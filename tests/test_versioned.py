import datetime

import pytest
from pyspark.sql import functions as F

from lakeshift.operators.versioned import MergeConflict, VersionedCatalog, VersionError, diff
from lakeshift.plans import version_jobs, version_sql
from tests.helpers import assert_same_rows, bag

UTC = datetime.timezone.utc


def t(n):
    return datetime.datetime(2024, 2, n, tzinfo=UTC)


@pytest.fixture()
def cat(spark, tmp_path):
    c = VersionedCatalog(spark, str(tmp_path / "cat"))
    c.create_table("items", "k bigint, v string")
    return c


def rows(spark, data):
    # Made-up rows, with a repeat and a NULL.
    return spark.createDataFrame(data, "k bigint, v string")


def test_append_update_and_time_travel(spark, cat):
    cat.append("items", rows(spark, [(1, "a"), (1, "a"), (2, None)]), t(1))
    cat.update("items", {"v": F.lit("z")}, F.col("v") == "a", t(2))
    cat.update("items", {"v": F.lit("y")}, F.col("v").isNull(), t(3))
    assert bag(cat.read("items").collect()) == bag([(1, "z"), (1, "z"), (2, "y")])
    assert bag(cat.read("items", snapshot_id=1).collect()) == bag([(1, "a"), (1, "a"), (2, None)])
    assert bag(cat.read_as_of("items", t(2)).collect()) == bag([(1, "z"), (1, "z"), (2, None)])
    assert [r.total_rows for r in cat.snapshots("items").orderBy("snapshot_id").collect()] == [3, 3, 3]
    # A fresh catalog object on the same folder sees the same state.
    again = VersionedCatalog(spark, cat.root)
    assert bag(again.read("items").collect()) == bag(cat.read("items").collect())


def test_branch_merge_tag_and_conflict(spark, cat):
    cat.append("items", rows(spark, [(1, "a")]), t(1))
    cat.create_branch("dev", t(2))
    cat.append("items", rows(spark, [(2, "b")]), t(3), ref="dev")
    assert bag(cat.read("items").collect()) == bag([(1, "a")])
    assert bag(diff(cat.read("items", "dev"), cat.read("items"), "dev", "main").collect()) == bag([("only_dev", 2, "b")])
    assert cat.merge("dev", t(4)) == ["items"]
    assert cat.merge("dev", t(5)) == []
    assert bag(cat.read("items").collect()) == bag([(1, "a"), (2, "b")])
    cat.create_tag("rel", t(6))
    with pytest.raises(VersionError):
        cat.append("items", rows(spark, [(3, "c")]), t(7), ref="rel")
    cat.append("items", rows(spark, [(3, "c")]), t(7))
    cat.append("items", rows(spark, [(4, "d")]), t(8), ref="dev")
    with pytest.raises(MergeConflict):
        cat.merge("dev", t(9))
    assert bag(cat.read("items", "rel").collect()) == bag([(1, "a"), (2, "b")])
    assert cat.head("items") == 3 and cat.head("items", "dev") == 4


def test_compact_then_expire_keeps_every_ref(spark, cat):
    for i in range(1, 5):
        cat.append("items", rows(spark, [(i, str(i))]), t(i))
    cat.update("items", {"v": F.lit("x")}, F.col("k") == 2, t(5))
    cat.create_tag("keep", t(5))
    cat.append("items", rows(spark, [(9, "9")]), t(6))
    before = {r: bag(cat.read("items", r).collect()) for r in ("main", "keep")}
    expired = cat.expire_snapshots("items", t(7))
    assert expired == [1, 2, 3, 4]
    assert {r: bag(cat.read("items", r).collect()) for r in ("main", "keep")} == before
    with pytest.raises(VersionError):
        cat.read("items", snapshot_id=2)
    cat.compact("items", t(8))
    assert bag(cat.read("items").collect()) == before["main"]


@pytest.mark.parametrize(
    "job,sql",
    [(version_jobs.append_rows, version_sql.APPEND_ROWS_SQL), (version_jobs.update_where, version_sql.UPDATE_WHERE_SQL)],
    ids=["append_rows", "update_where"],
)
def test_jobs_match_reference_sql(spark, sf001, duck_for, job, sql):
    assert_same_rows(job(spark, sf001), duck_for(sf001), sql)


def test_unsafe_writes_are_refused_and_expiry_rewrites_once(spark, tmp_path, monkeypatch):
    cat = VersionedCatalog(spark, str(tmp_path / "safe"))
    cat.create_table("t", "id bigint, amount decimal(5,2)")
    at = datetime.datetime(2024, 1, 1)
    with pytest.raises(VersionError):
        cat.append("t", spark.range(2), at)
    for day in range(5):
        cat.append("t", spark.range(2).select("id", F.lit(day).alias("amount")), at + datetime.timedelta(days=day))
    with pytest.raises(VersionError):
        cat.update("t", {"price": F.lit(1)}, F.col("id") == 1, at + datetime.timedelta(days=6))
    cat.update("t", {"amount": F.lit("7.5")}, F.col("id") == 1, at + datetime.timedelta(days=6))
    before = sorted(map(repr, cat.read("t").collect()))
    reads = []
    read = cat._read_with_ids
    monkeypatch.setattr(cat, "_read_with_ids", lambda *a: reads.append(a) or read(*a))
    assert cat.expire_snapshots("t", at + datetime.timedelta(days=2), retain_last=1) == [1, 2]
    assert len(reads) == 1
    assert sorted(map(repr, cat.read("t").collect())) == before
    assert cat.read("t", snapshot_id=3).count() == 6


def test_diff_reads_changes_only(spark, tmp_path):
    cat = VersionedCatalog(spark, str(tmp_path / "lake"))
    cat.create_table("t", "id bigint, s string")
    day = [datetime.datetime(2024, 1, d, tzinfo=datetime.timezone.utc) for d in range(1, 12)]

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "id bigint, s string")

    cat.append("t", rows((1, "a"), (1, "a"), (2, "b"), (3, None)), day[0])
    cat.append("t", rows(*[(i, "kept") for i in range(100, 120)]), day[1])
    untouched = cat.snapshot("t", 2).rows_path
    cat.create_branch("exp", day[2])

    def check():
        expected = diff(cat.read("t", "exp"), cat.read("t", "main"), "exp", "main")
        found = cat.diff("t", "exp", "main")
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
        return found

    assert check().isEmpty()
    cat.append("t", rows((1, "a"), (4, "new")), day[3], "exp")
    cat.update("t", {"s": F.lit("changed")}, F.col("id") == 2, day[4], "exp")
    cat.update("t", {"s": F.lit("x")}, F.col("id") == 4, day[5], "exp")
    cat.update("t", {"s": F.lit("main's")}, F.col("id") <= 2, day[6])
    cat.append("t", rows((4, "x"), (5, None)), day[7])
    found = check()
    assert found.count() > 5
    assert not any(untouched in f for f in found.inputFiles())
    cat.compact("t", day[8])
    check()
