"""Persons behind customer accounts, connected groups, and the profile of the lake's columns."""

import os
import random

import pytest

from lakeshift.operators.groups import connected_groups
from lakeshift.plans import person_jobs, person_sql, profile_jobs, profile_sql
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [(person_jobs.person_revenue, person_sql.PERSON_REVENUE_SQL), (profile_jobs.lake_column_profile, profile_sql.LAKE_COLUMN_PROFILE_SQL)],
)
def test_matches_reference_sql(spark, data_root, duck_for, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duck_for(path), sql)


def test_connected_groups_match_brute_force(spark):
    draw = random.Random(9)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(130)] + [(i, i + 1) for i in range(400, 440)] + [(7, 7), (500, 900), (900, 500)]
    root = {n: n for pair in links for n in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {tuple(r) for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    # A node that is linked only with itself has no group.
    alone = {n for n in root if all(a == b for a, b in links if n in (a, b))}
    assert found == {(n, r) for n, r in root.items() if n not in alone}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_people_are_linked_through_former_emails(spark, tmp_path):
    # Made-up addresses.
    rows = [(1, "A@x.example "), (2, "a@x.example"), (2, "b@x.example"), (3, "b@x.example"), (4, None), (5, ""), (6, " "), (7, "c@x.example")]
    found = person_jobs.people(spark.createDataFrame(rows, "id long, email string"), str(tmp_path / "people"))
    assert {tuple(r) for r in found.collect()} == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7)}


def test_profile_of_empty_tables_and_a_session_in_another_zone(spark, tmp_path):
    profile_jobs.create_namespace(spark, "empty_lake", str(tmp_path / "lake"))
    found = profile_jobs.profile_namespace(spark, "empty_lake").collect()
    assert len(found) == 20 and {(r["rows"], r["nulls"], r["distinct_values"], r["min_value"]) for r in found} == {(0, 0, 0, None)}
    spark.sql("DROP DATABASE empty_lake CASCADE")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        times = spark.sql("SELECT timestamp_micros(x) AS t FROM VALUES (-1L), (1711846800000050L) v(x)")
        row = profile_jobs.profile(times, "t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row["min_value"], row["max_value"]) == ("1969-12-31 23:59:59.999999", "2024-03-31 01:00:00.000050")
