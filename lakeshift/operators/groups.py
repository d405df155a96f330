"""Connected groups of a link table, by alternating stars.

Each step links nodes to the smallest neighbour they know, first the larger
ones, then the smaller ones, until nothing changes.  The smallest neighbours
are written to storage before they are joined back, so that Spark sees two
plain tables and can split a node that has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.session import remove_folder, run_folder


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) of every node in links (a, b); ``root`` is the smallest node of its group.

    Loops, repeated links and links in either direction do no harm.
    """
    spark, made = links.sparkSession, []

    def stored(df: DataFrame) -> DataFrame:
        made.append(run_folder(spark, "links"))
        df.write.parquet(made[-1])
        return spark.read.schema(df.schema).parquet(made[-1])

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        ways = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        least = stored(ways.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        moved = ways.where("b > a" if larger else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved if larger else moved.union(least)
        return stored(moved.where("a <> b").distinct())

    state = None
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        links = star(star(links, larger=True), larger=False)
    for old in made[:-1]:
        remove_folder(spark, old)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
