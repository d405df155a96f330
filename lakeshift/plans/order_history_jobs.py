"""Tables from the history of orders: when each reached a status, and what was known when it was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.functions.buckets import ordered_bucket
from lakeshift.operators import cdc
from lakeshift.operators.sequence import ordered_sequence, running_totals
from lakeshift.plans.cdc_jobs import change_records
from lakeshift.session import remove_folder, run_folder

MILESTONES = ["processing", "shipped", "delivered", "cancelled"]


def _plain(status: Column) -> Column:
    """A status without the differences in case and spaces that sources leave in it."""
    return F.lower(F.trim(status))


def _states(changes: DataFrame) -> DataFrame:
    """One row per order and log position: the change that counts there, and the create, if there is one."""
    image = F.struct("offset", "timestamp", "op", "ts", "customer_id", "order_date", "total_amount", "status")
    return (
        changes.groupBy("id", "lsn")
        .agg(F.max(image).alias("_last"), F.max(F.when(F.col("op") == "c", image)).alias("created"))
        .select("id", "lsn", "_last.*", "created")
        .drop("offset", "timestamp")
    )


def milestones(changes: DataFrame) -> DataFrame:
    """When each current order first reached each status, and since when it has the present one.

    Only what followed an order's last delete counts.  Times are NULL where a
    snapshot row shows a status, since it doesn't tell when that began.  An
    order with very many changes is spread over tasks by log position.
    """
    states = _states(changes).drop("created").withColumn("plain", _plain(F.col("status")))
    line = ordered_sequence(
        states, ["id"], ["lsn"], ordered_bucket(F.col("lsn")), carry=["op", "plain"], weight=(F.col("op") == "d").cast("int")
    )
    prev = F.col("prev")
    enters = (F.col("op") != "d") & (prev.isNull() | (prev["op"] == "d") | ~prev["plain"].eqNullSafe(F.col("plain")))
    entry = F.struct("lsn", F.when(F.col("op") != "r", F.col("ts")).alias("ts"))
    lives = line.groupBy("id", F.col("position").alias("deletes")).agg(
        F.max(F.struct("lsn", "op", "order_date", "status")).alias("now"),
        *[F.min(F.when(enters & (F.col("plain") == s), entry)).alias(s) for s in MILESTONES],
        F.max(F.when(enters, entry)).alias("since"),
    )
    last = lives.groupBy("id").agg(F.max_by(F.struct("now", *MILESTONES, "since"), "deletes").alias("life"))
    return last.where("life.now.op <> 'd'").select(
        F.col("id").alias("order_id"), "life.now.order_date", "life.now.status",
        *[F.col(f"life.{s}.ts").alias(f"{s}_at") for s in MILESTONES], F.col("life.since.ts").alias("status_since"),
    )


def order_milestones(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the fact table of order milestones to ``out`` and return it."""
    out = out or run_folder(spark, "order-milestones")
    milestones(cdc.decode_changes(change_records(spark, folder), cdc.ORDERS)).write.parquet(out)
    return spark.read.parquet(out)


def _share(state: Column, sign: int) -> Column:
    """What an order's state adds to its customer's totals, or takes from them; NULL if nothing."""
    there = state.isNotNull() & (state["op"] != "d") & state["customer_id"].isNotNull()
    cancelled = F.coalesce(_plain(state["status"]) == "cancelled", F.lit(False)).cast("long")
    amount = F.coalesce(state["total_amount"], F.lit(0).cast("decimal(12,2)"))
    return F.when(there, F.struct(
        state["customer_id"].alias("customer_id"), F.lit(sign).cast("long").alias("orders"),
        (cancelled * sign).alias("cancelled"), (amount * sign).cast("decimal(22,2)").alias("amount"),
    ))


def training_set(states: DataFrame) -> DataFrame:
    """Each current order with its customer's other orders as they stood just before it was placed.

    ``states`` has one row per order and log position with the state before
    it (``prev``); pass a stored table, it is read twice.  Every change of an
    order is an amount to add to its customer's totals or to take from them.
    Summed in log order up to a placement, these give the totals at that
    point, so nothing later can leak in and no order meets all others of its
    customer.
    """
    now = F.struct("op", "customer_id", "status", "total_amount")
    steps = states.select("lsn", F.explode(F.array(_share(now, 1), _share(F.col("prev"), -1))).alias("step")).where("step is not null")
    steps = steps.groupBy("step.customer_id", "lsn").agg(*[F.sum(f"step.{t}").alias(t) for t in ("orders", "cancelled", "amount")])
    steps = steps.where("orders <> 0 or cancelled <> 0 or amount <> 0").withColumn("placed", F.lit(None).cast("long"))

    placement = F.when(F.col("created").isNotNull(), F.struct("lsn", "created", _share(F.col("prev"), 1).alias("before")))
    orders = states.groupBy("id").agg(F.max(F.struct("lsn", "op", "status")).alias("now"), F.max_by(placement, F.when(F.col("created").isNotNull(), F.col("lsn"))).alias("at"))
    status = _plain(F.col("now.status"))
    orders = orders.where("now.op <> 'd' and at is not null").select(
        "id", F.col("at.lsn").alias("lsn"), F.col("at.created.ts").alias("placed_at"), "at.created.customer_id", "at.created.total_amount", "at.before",
        F.when(status == "cancelled", True).when(status.isin("shipped", "delivered"), False).alias("label"),
    )
    asked = orders.where("customer_id is not null").select(
        "customer_id", "lsn", F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("cancelled"), F.lit(0).cast("decimal(32,2)").alias("amount"),
        F.col("id").alias("placed"), F.struct("placed_at", "total_amount", "before", "label").alias("order"),
    )
    line = steps.unionByName(asked, allowMissingColumns=True).withColumn("is_step", F.col("placed").isNull())
    found = running_totals(line, ["customer_id"], ["lsn", "is_step"], ordered_bucket(F.col("lsn")), ["orders", "cancelled", "amount"])
    own = F.col("order.before")

    def others(total: str) -> Column:
        return F.col(total) - F.when(own["customer_id"] == F.col("customer_id"), own[total]).otherwise(0)

    known = found.where("not is_step").select(
        F.col("placed").alias("order_id"), "order.placed_at", "customer_id", "order.total_amount",
        others("orders").alias("prior_orders"), others("cancelled").alias("prior_cancelled"),
        others("amount").cast("decimal(22,2)").alias("prior_amount"), F.col("order.label").alias("cancelled"),
    )
    unknown = orders.where("customer_id is null").select(
        F.col("id").alias("order_id"), "placed_at", "customer_id", "total_amount", F.lit(None).cast("long").alias("prior_orders"),
        F.lit(None).cast("long").alias("prior_cancelled"), F.lit(None).cast("decimal(22,2)").alias("prior_amount"), F.col("label").alias("cancelled"),
    )
    return known.unionByName(unknown)


def order_cancellation_training_set(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the training table for predicting cancellations to ``out`` and return it."""
    out = out or run_folder(spark, "cancellation-training")
    states = _states(cdc.decode_changes(change_records(spark, folder), cdc.ORDERS))
    line = ordered_sequence(states, ["id"], ["lsn"], ordered_bucket(F.col("lsn")), carry=["op", "customer_id", "status", "total_amount"])
    steps = run_folder(spark, "order-states")
    line.drop("next", "position").write.parquet(steps)
    training_set(spark.read.parquet(steps)).write.parquet(out)
    remove_folder(spark, steps)
    return spark.read.parquet(out)
