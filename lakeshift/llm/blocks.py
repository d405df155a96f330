"""Comparing all members of each group in blocks of bounded size.

Small groups share a unit of work.  A group larger than a block is cut into
blocks, and every pair of its blocks becomes a unit, so that no task ever
holds a whole large group and no pair of members is left out or written out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshift.llm.shared import small_side, stored

BLOCK = 1024


def in_blocks(members: DataFrame, groups: DataFrame, key: str, node: str) -> DataFrame:
    """Repeat ``members`` once for each unit they take part in.

    ``groups`` holds (key, count).  Adds ``unit`` to group by, ``block`` (the
    member's block) and ``across`` (true where only pairs of members of
    different blocks are to be compared).
    """
    large = stored(groups.where(F.col("count") > BLOCK), "large-groups")
    large = small_side(large.select(F.col(key).alias("large_key"), F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    units = max(1, -(-(groups.agg(F.sum("count")).first()[0] or 0) // BLOCK))
    spread = members.join(large, F.col(key) == F.col("large_key"), "left").withColumn(
        "block", F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64(node, F.lit("block")), F.col("blocks"))).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    first, second = F.least("block", "other"), F.greatest("block", "other")
    shared_unit = F.struct(F.lit(None).cast("long").alias("key"), F.pmod(F.xxhash64(key), F.lit(units)).cast("int").alias("i"), F.lit(0).alias("j"))
    own_unit = F.struct(F.xxhash64(key).alias("key"), first.alias("i"), second.alias("j"))
    return (
        spread.withColumn("other", other)
        .withColumn("unit", F.when(F.col("blocks").isNull(), shared_unit).otherwise(own_unit))
        .withColumn("across", F.col("blocks").isNotNull() & (first != second))
        .drop("large_key", "blocks", "other")
    )


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b: the smallest node each one is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
