"""Skew-safe sequence functions over the ordered rows of each key.

A window partitioned by key alone sends every row of a key to one task; a key
holding a third of all rows would stall the job.  Here each key's rows are
cut into order-preserving chunks (``ordered_bucket`` of an order column).
Window functions run per (key, chunk); a small per-chunk summary, at most a
few thousand rows per key, carries values across chunk boundaries:

* ``prev_`` / ``next_``: the previous and next row's columns in key order,
* ``position``: the 1-based running sum of a weight (row number by default),
* ``before_max``: the greatest value of a column over rows strictly before.

Both the chunk windows and the join with the summary are partitioned on
(key, chunk), so the whole operator costs one shuffle of the data plus one of
the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    carry: list[str] | None = None,
    weight: Column | None = None,
    max_of: str | None = None,
) -> DataFrame:
    """Add ``prev``/``next`` structs of ``carry`` columns, ``position`` and ``before_max``.

    ``bucket`` must never decrease along ``order`` within a key.  Rows equal in
    ``order`` keep an arbitrary but fixed relative order.
    """
    carry = carry or []
    w = weight if weight is not None else F.lit(1)
    base = df.withColumn("_bk", bucket).withColumn("_wt", w.cast("bigint"))
    part = [*keys, "_bk"]
    chunk = Window.partitionBy(*part).orderBy(*order)
    payload = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    cols = [
        F.lag(payload).over(chunk).alias("_lag"),
        F.lead(payload).over(chunk).alias("_lead"),
        F.sum("_wt").over(chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
    ]
    if max_of:
        cols.append(
            F.max(max_of).over(chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_before")
        )
    inner = base.select("*", *cols)

    order_struct = F.struct(*[F.col(c) for c in order])
    summary_aggs = [
        F.sum("_wt").alias("_n"),
        F.min(F.struct(order_struct.alias("o"), payload.alias("p"))).alias("_first"),
        F.max(F.struct(order_struct.alias("o"), payload.alias("p"))).alias("_last"),
    ]
    if max_of:
        summary_aggs.append(F.max(max_of).alias("_bmax"))
    summary = base.groupBy(*part).agg(*summary_aggs)
    across = Window.partitionBy(*keys).orderBy("_bk")
    carried_cols = [
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag(F.col("_last.p")).over(across).alias("_prev_last"),
        F.lead(F.col("_first.p")).over(across).alias("_next_first"),
    ]
    if max_of:
        carried_cols.append(
            F.max("_bmax").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried_max")
        )
    carried = summary.select(*part, *carried_cols)

    joined = inner.join(carried, on=part, how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        # The payload struct itself is never NULL, so a NULL lag/lead marks a chunk edge.
        F.coalesce(F.col("_lag"), F.col("_prev_last")).alias("prev"),
        F.coalesce(F.col("_lead"), F.col("_next_first")).alias("next"),
        (F.col("_offset") + F.col("_run")).alias("position"),
        *(
            [F.greatest(F.col("_before"), F.col("_carried_max")).alias("before_max")]
            if max_of
            else []
        ),
    )
    return out


def running_totals(df: DataFrame, keys: list[str], order: list[str], bucket: Column, totals: list[str]) -> DataFrame:
    """Replace each column of ``totals`` by its sum over the rows of the key up to and with this one.

    ``bucket`` must never decrease along ``order`` within a key; keys must not be NULL.
    """
    base = df.withColumn("_bk", bucket)
    part = [*keys, "_bk"]
    up_to = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = base.select("*", *[F.sum(t).over(up_to).alias(f"_run_{t}") for t in totals])
    summary = base.groupBy(*part).agg(*[F.sum(t).alias(f"_all_{t}") for t in totals])
    before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*part, *[F.sum(f"_all_{t}").over(before).alias(f"_old_{t}") for t in totals])
    summed = {t: (F.coalesce(f"_run_{t}", F.lit(0)) + F.coalesce(f"_old_{t}", F.lit(0))).alias(t) for t in totals}
    return inner.join(carried, part).select(*[summed.get(c, F.col(c)) for c in df.columns])
