"""Order facts that point to customer versions."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from lakeshift.operators.as_of import version_as_of
from lakeshift.plans import star_jobs, star_sql
from tests.helpers import assert_same_rows, bag


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, duck_for, folder, tmp_path):
    path = os.path.join(data_root, folder)
    assert_same_rows(star_jobs.order_facts_star(spark, path, str(tmp_path / "star")), duck_for(path), star_sql.ORDER_FACTS_STAR_SQL)
    dimension = spark.read.parquet(str(tmp_path / "star" / "customers"))
    assert dimension.count() == dimension.select("id", "version_no").distinct().count() > 0


def day(n):
    return datetime.datetime(1972, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)


def brute_force(event, versions):
    key, at = event[1:3]
    mine = [v for v in versions if v[0] == key]
    if key is None or at is None or not mine:
        return None
    begun = [v for v in mine if v[2] <= at]
    if not begun:
        return 1
    last = max(begun, key=lambda v: v[1])
    return last[1] if last[3] is None or last[3] > at else None


def test_version_as_of_matches_brute_force_with_a_hot_key(spark):
    draw = random.Random(4)
    versions = []
    for key in range(6):
        starts = [draw.randrange(4000) for _ in range([0, 1, 3, 9, 30, 300][key])]
        # Times mostly, but not always, grow with the version; some versions end before the next one begins.
        starts = sorted(starts) if key % 2 else starts
        for i, start in enumerate(starts):
            end = starts[i + 1] if i + 1 < len(starts) and draw.random() < 0.8 else draw.choice([None, start + 5])
            versions.append((key, i + 1, day(start), None if end is None else day(end)))
    events = [(i, draw.choice([None, 0, 1, 2, 3, 4, 5, 5, 5, 5]), draw.choice([None, *map(day, range(-3000, 5000, 7))])) for i in range(3000)]
    events += events[:5]
    found = version_as_of(
        spark.createDataFrame(events, "version int, k int, at timestamp").repartition(5),
        spark.createDataFrame(versions, "k int, version_no int, valid_from timestamp, valid_to timestamp"), "k", "at",
    )
    utc = [(i, k, at, brute_force((i, k, at), versions)) for i, k, at in events]
    assert found.columns == ["version", "k", "at", "version_no"]
    got = found.withColumn("at", F.unix_micros("at")).collect()
    assert bag(got) == bag([(i, k, at and round(at.timestamp()) * 1_000_000, n) for i, k, at, n in utc])
