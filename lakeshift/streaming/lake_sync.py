"""Keep the versioned lake current while change records stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeshift.operators.versioned_lake import MAIN, VersionedLake
from lakeshift.streaming.cdc_apply import record_stream


def sync_landed(spark: SparkSession, lake: VersionedLake, landed: str, checkpoint: str, ref: str = MAIN, max_files: int | None = None) -> None:
    """Apply the landed records not handled yet, each micro-batch as one delivery, and return.

    The lake's history names the batches it holds, so a batch that comes again
    after a failure changes no table and sets nothing aside twice.  A failure of
    the stream is raised.
    """

    def apply(batch: DataFrame, number: int) -> None:
        lake.apply(batch, str(number), ref)

    records = record_stream(spark, landed, **({} if max_files is None else {"max_files": max_files}))
    query = records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
