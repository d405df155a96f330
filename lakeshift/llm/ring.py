"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring.  A row starts at the
place its key hashes to and goes to the first shard clockwise that has room.
Room is what makes shards equal: with n rows, each shard takes n / shards,
rounded down or up.  Adding a shard moves rows to it, and few between others.

The ring is cut into a fixed number of cells.  Rows of a cell share one way
around the ring, so filling the shards needs only the row count of each cell,
not the rows: a table of fixed size, whatever the input.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshift.llm.shared import documents

CELLS = 1 << 14
POINTS_PER_SHARD = 128


def _spot(label: str) -> int:
    return int.from_bytes(hashlib.blake2b(label.encode(), digest_size=8).digest(), "big")


def fill(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of each cell to shards: (cell, first rank, end rank, shard, slot of the first).

    Cells come in an order that has nothing to do with their place, as rows
    that arrive at random would.
    """
    ring = sorted((_spot(f"{shard}/{k}") % CELLS, shard) for shard in range(shards) for k in range(POINTS_PER_SHARD))
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used = [0] * shards
    first = [0] * CELLS
    at = 0
    for cell in range(CELLS):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        first[cell] = at
    dealt = []
    for cell in sorted(counts, key=lambda c: _spot(f"cell {c}")):
        rank, at = 0, first[cell]
        while rank < counts[cell]:
            shard = ring[at % len(ring)][1]
            take = min(counts[cell] - rank, room[shard] - used[shard])
            if take:
                dealt.append((cell, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank += take
            at += 1
    return dealt


def assign_shards(df: DataFrame, key: Column, order: list[Column], shards: int) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` is a 64-bit hash that places a row on the ring; ``order`` breaks
    ties, so that equal inputs give equal outputs.  Row counts of shards
    differ by one at most.  An empty input gives an empty output.
    """
    rows = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), key.alias("key"), F.struct(*order).alias("tie"))
    rows = rows.withColumn("cell", F.pmod("key", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    columns = zip(*fill(counts, shards)) if counts else [[]] * 5
    kinds = {"cell": pa.int32(), "from_rank": pa.int64(), "to_rank": pa.int64(), "shard": pa.int32(), "from_slot": pa.int64()}
    dealt = pa.table([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))
    # A cell has a stretch for each shard it reaches: at most CELLS + shards stretches in all.
    ways = F.broadcast(df.sparkSession.createDataFrame(dealt))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("key", "tie")).cast("long") - 1
    placed = rows.withColumn("rank", rank).join(ways, "cell").where("rank >= from_rank and rank < to_rank")
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", (F.col("from_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    A null text has no bytes.  Documents without an id are placed by their text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("key"),
    )
    placed = assign_shards(rows, F.col("key"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
