"""Apply change topics to versioned lake tables, batch by batch, exactly once.

Each lake table is stored with its change position (``lsn``, ``offset``,
``timestamp``) and ``op``; a deleted id stays as a tombstone row holding the
delete's position, so an older change arriving later can neither override a
newer one nor revive a deleted id.  Applying a batch:

1. decodes every record of the table's topic once, sets malformed ones aside
   (written to the quarantine, one folder per batch, so a redelivered batch
   overwrites its own quarantine),
2. keeps each key's newest change in the batch (a partial aggregate),
3. semi-joins the stored rows to the batch's keys (AQE broadcasts the batch
   side when it measures small) and keeps the batch winners that are strictly
   newer than the stored row,
4. commits one snapshot that removes the superseded rows and adds the winners.

Because only strictly newer changes are written, applying the same batch a
second time changes nothing: a redelivered micro-batch is applied once.  The
write cost follows the batch, not the table.  ``live_status_counts`` keeps
order counts and revenue per status up to date from the same removed and
added rows.
"""

from __future__ import annotations

import datetime
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import cdc
from lakeshift.operators.versioned import MAIN, ROW_ID, UTC, VersionedCatalog

POSITION = ["lsn", "offset", "timestamp"]
STATE_COLUMNS = [("op", "string"), ("lsn", "bigint"), ("offset", "bigint"), ("timestamp", "timestamp")]
COUNTS_TABLE = "order_status_counts"
COUNTS_SCHEMA = "status string, orders bigint, priced bigint, revenue decimal(22,2)"


def state_schema(spec: cdc.TableSpec) -> str:
    return f"{spec.ddl()}, " + ", ".join(f"{c} {t}" for c, t in STATE_COLUMNS)


def ensure_tables(cat: VersionedCatalog, specs=cdc.SHOP_TABLES.values(), with_counts: bool = False) -> None:
    for spec in specs:
        cat.create_table(spec.table, state_schema(spec))
    if with_counts:
        cat.create_table(COUNTS_TABLE, COUNTS_SCHEMA)


def current(cat: VersionedCatalog, spec: cdc.TableSpec, ref: str = MAIN) -> DataFrame:
    """The live rows of a lake table (tombstones hidden, state columns dropped)."""
    return cat.read(spec.table, ref).filter(F.col("op") != "d").select(*spec.names)


def _winners(changes: DataFrame, spec: cdc.TableSpec) -> DataFrame:
    payload = ["op", *spec.names[1:]]
    win = F.max(F.struct(*[F.col(c) for c in POSITION], *[F.col(c) for c in payload]))
    return changes.groupBy(spec.key).agg(win.alias("_w")).select(
        spec.key, *[F.col(f"_w.{c}").alias(c) for c in spec.names[1:]], F.col("_w.op").alias("op"),
        *[F.col(f"_w.{c}").alias(c) for c in POSITION],
    )


def apply_changes(
    cat: VersionedCatalog, spec: cdc.TableSpec, changes: DataFrame, at: datetime.datetime, ref: str = MAIN
) -> tuple[DataFrame, DataFrame]:
    """Apply typed changes to the lake table; returns (superseded rows, added rows) as written."""
    spark = cat.spark
    winners = _winners(changes, spec)
    stored = cat.read_with_ids(spec.table, ref)
    # The stored row travels with the change, so the table is read once.
    old = stored.join(winners.select(spec.key), spec.key, "left_semi").select(spec.key, F.struct(*stored.columns).alias("_old"))
    position = F.struct(*[F.col(c) for c in POSITION])
    newer = winners.join(old, spec.key, "left").filter(F.col("_old").isNull() | (position > F.struct(*[F.col(f"_old.{c}") for c in POSITION])))
    # The decision is made and written once; counts, removal and addition read it.
    decided = f"{cat.staging_root()}/decided-{os.urandom(8).hex()}"
    newer.write.parquet(decided)
    newer = spark.read.schema(newer.schema).parquet(decided)
    c = newer.agg(F.count(F.lit(1)).alias("added"), F.count("_old").alias("removed")).first()
    replaced, added = newer.filter(F.col("_old").isNotNull()).select("_old.*"), newer.drop("_old")
    cat.commit_changes(spec.table, added, replaced.select(*ROW_ID), at, ref, operation="overwrite", counts=(c.added, c.removed))
    superseded = replaced.drop(*ROW_ID)
    return superseded, added


def status_deltas(superseded: DataFrame, added: DataFrame) -> DataFrame:
    """Per status: change in order count, priced count and revenue from one applied batch."""
    def signed(df: DataFrame, sign: int) -> DataFrame:
        live = df.filter(F.col("op") != "d")
        return live.select(
            "status",
            F.lit(sign).cast("bigint").alias("orders"),
            F.when(F.col("total_amount").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("priced"),
            (F.coalesce(F.col("total_amount"), F.lit(0)) * F.lit(sign)).cast("decimal(22,2)").alias("revenue"),
        )

    return signed(superseded, -1).unionByName(signed(added, 1))


def refresh_counts(cat: VersionedCatalog, deltas: DataFrame, at: datetime.datetime, ref: str = MAIN) -> None:
    """Add the deltas to the status counts: a small full snapshot per batch."""
    old = cat.read(COUNTS_TABLE, ref).select("status", "orders", "priced", "revenue")
    merged = old.unionByName(deltas).groupBy("status").agg(
        F.sum("orders").alias("orders"), F.sum("priced").alias("priced"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    ).filter(F.col("orders") != 0)
    cat.replace(COUNTS_TABLE, merged, at, ref)


def status_counts(cat: VersionedCatalog, ref: str = MAIN) -> DataFrame:
    return cat.read(COUNTS_TABLE, ref).select(
        "status", "orders", F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(22,2)").alias("revenue")
    )


def apply_records(
    cat: VersionedCatalog, records: DataFrame, batch_id: int, quarantine_dir: str, with_counts: bool = False,
    at: datetime.datetime | None = None,
) -> None:
    """Apply one micro-batch of landed change records to all three lake tables."""
    at = at or datetime.datetime.now(UTC)
    spark = cat.spark
    staged = f"{cat.staging_root()}/batch-{batch_id}-{os.urandom(4).hex()}"
    # Kept for the three per-table decodes.
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    decoded = {}
    for spec in cdc.SHOP_TABLES.values():
        path = f"{staged}/{spec.table}"
        cdc.decode_with_reason(records, spec).write.parquet(path)
        decoded[spec.table] = spark.read.parquet(path)
    records.unpersist()
    bad = None
    for spec in cdc.SHOP_TABLES.values():
        part = decoded[spec.table].filter(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
        bad = part if bad is None else bad.unionByName(part)
    bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
    with cat.transaction():
        for spec in cdc.SHOP_TABLES.values():
            changes = decoded[spec.table].filter(F.col("reason").isNull()).drop("reason")
            superseded, added = apply_changes(cat, spec, changes, at)
            if with_counts and spec is cdc.ORDERS:
                refresh_counts(cat, status_deltas(superseded, added), at)
    cat.clear_staging()


def record_stream(spark: SparkSession, landed: str, max_files: int = 1000) -> DataFrame:
    """Landed change records (a folder or a glob of folders) as a stream, oldest files first,
    ``max_files`` files per micro-batch."""
    schema = "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(landed)


def run_sync(
    spark: SparkSession, cat: VersionedCatalog, landed_dir: str, checkpoint_dir: str, with_counts: bool = True,
    max_files: int = 1000,
) -> None:
    """Drain the landed records available now into the lake tables, resuming from the checkpoint.

    Returns when all of them are applied; a failure of the stream is raised.
    """
    ensure_tables(cat, with_counts=with_counts)
    quarantine_dir = f"{cat.root}/_quarantine"

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_records(cat, batch, batch_id, quarantine_dir, with_counts)

    q = (
        record_stream(spark, landed_dir, max_files=max_files)
        .writeStream.queryName("cdc_lake_sync")
        .foreachBatch(each)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
