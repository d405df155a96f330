import datetime
import os

import pytest
from pyspark.sql import functions as F

from lakeshift.operators import constraints as C
from lakeshift.operators.versioned import VersionedCatalog
from lakeshift.plans import constraint_jobs as J
from lakeshift.plans import constraint_sql as S
from tests.helpers import assert_same_rows, bag

CASES = [
    (J.check_not_null, S.CHECK_NOT_NULL_SQL),
    (J.check_unique, S.CHECK_UNIQUE_SQL),
    (J.check_foreign_key, S.CHECK_FOREIGN_KEY_SQL),
    (J.check_type_bounds, S.CHECK_TYPE_BOUNDS_SQL),
    (J.constraint_audit, S.CONSTRAINT_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, duck_for, job, sql, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def _people(spark):
    # Made-up rows: a repeated id, a repeated email differing only by case, a NULL email,
    # a name over its limit, a missing name and a dangling reference.
    return spark.createDataFrame(
        [
            (1, "Ann", "a@x", 10),
            (1, "Ann", "a@x", 10),
            (2, "Bob", "A@x", None),
            (3, None, None, 99),
            (4, "Éva" * 40, None, 10),
            (5, "Cy", "c@x", 10),
        ],
        "id bigint, name string, email string, team bigint",
    )


def test_rules_in_one_pass(spark):
    teams = spark.createDataFrame([(10,)], "id bigint")
    rules = C.TableRules("people", "id", ["id", "name"], ["id", "email"], {"name": 100}, {"team": (teams, "id")})
    got = sorted((r.id, r.rule, r.column_name) for r in C.violations(_people(spark), rules).collect())
    assert got == [
        (1, "primary_key", "id"),
        (1, "primary_key", "id"),
        (1, "unique", "email"),
        (1, "unique", "email"),
        (3, "foreign_key", "team"),
        (3, "not_null", "name"),
        (4, "too_long", "name"),
    ]
    assert sorted(r.id for r in C.clean_rows(_people(spark), rules).collect()) == [2, 5]


def test_audited_load_writes_clean_tables_and_can_fail(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    out = str(tmp_path / "load")
    quarantine = J.audited_load(spark, folder, out)
    for name in ("shop_customers", "shop_products", "shop_orders"):
        src = spark.read.parquet(f"{folder}/{name}.parquet")
        clean = spark.read.parquet(f"{out}/clean/{name}")
        bad = quarantine.filter(F.col("table_name") == name)
        # Every source row is either clean or offends at least one rule.
        offending = src.join(bad.select("id").distinct(), "id", "left_semi").count() + src.filter("id IS NULL").count()
        assert clean.count() + offending == src.count()
    if quarantine.count():
        with pytest.raises(C.LoadRulesBroken):
            J.audited_load(spark, folder, str(tmp_path / "again"), fail_on_violation=True)


def test_length_check_reads_each_table_once(spark, sf001):
    plan = J.check_type_bounds(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 3


def test_rows_without_a_value_are_spread_in_the_join(spark):
    people = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, NULL, concat('m', id % 5000)) AS email")
    rules = C.TableRules("people", "id", unique=["email"])
    with_settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in with_settings}
    try:
        for k, v in with_settings.items():
            spark.conf.set(k, v)
        flagged = C.with_broken_rules(people, rules)
        tasks = flagged.where("email IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) == 8 and max(r["count"] for r in tasks) < 2_000
        assert flagged.where("size(_broken) > 0").count() == 10_000
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_publish_takes_only_what_passes(spark, data_root, duck_for, tmp_path):
    for name in ("sf0.01", "odd"):
        folder, out = os.path.join(data_root, name), str(tmp_path / name)
        assert_same_rows(J.audited_branch_publish(spark, folder, out), duck_for(folder), S.AUDITED_PUBLISH_SQL)
        cat = VersionedCatalog(spark, f"{out}/lake")
        rules = J.shop_rules(spark, folder)
        for table, (source, its) in rules.items():
            left = cat.read(table)
            aside = spark.read.parquet(f"{out}/quarantine/{table}")
            assert aside.where("size(broken_rules) = 0").isEmpty()
            # Rows that stay and rows set aside make up the source, repeats counted.
            assert bag(left.union(aside.select(*left.columns)).collect()) == bag(source.collect())
            if its.foreign_keys:
                its.foreign_keys = {"customer_id": (cat.read("shop_customers"), "id")}
            assert C.violations(left, its).isEmpty()


def test_publish_is_refused_while_a_rule_is_broken(spark, tmp_path):
    cat, now = VersionedCatalog(spark, str(tmp_path / "lake")), datetime.datetime(2024, 1, 1)
    people = _people(spark)
    cat.create_table("people", people.schema)
    cat.create_branch("load", now)
    cat.append("people", people, now, "load")
    rules = {"people": C.TableRules("people", "id", ["name"], ["id"])}
    with pytest.raises(C.LoadRulesBroken):
        J.publish_audited(cat, rules, now, "load")
    assert cat.read("people").isEmpty()
    J.set_aside(cat, "people", rules["people"], str(tmp_path / "aside"), now, "load")
    assert J.publish_audited(cat, rules, now, "load") == ["people"]
    assert sorted(r.id for r in cat.read("people").collect()) == [2, 4, 5]
