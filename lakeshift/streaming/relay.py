"""The message relay: two independent streaming queries chained by a topic folder.

Stage one reads the landing topic from its earliest record, applies the
tagging transform and appends to the target topic folder.  Stage two reads
the target topic and prints its records unchanged.  Each stage has its own
checkpoint: restarting on the same checkpoint resumes where it stopped (the
file sink's log makes the write exactly-once), and a new checkpoint with a
new target folder replays from the start.  No watermark is set, so late and
out-of-order messages all pass.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import messages as M

TARGET_SCHEMA = "offset bigint, key binary, value string, topic string, partition int, timestamp timestamp"


@dataclass
class RelayPaths:
    """What the relay reads, and where it writes, prints and keeps its checkpoints.

    ``landing`` is a folder of files, or a pattern of files or folders; None for
    a source that options alone describe, such as a message broker.
    """

    landing: str | None
    target_dir: str
    printed_dir: str
    checkpoint_dir: str


def landing_stream(spark: SparkSession, path: str | None, source_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """The landing topic as an unbounded stream, from its first retained record."""
    options = options or {}
    stream = spark.readStream.format(source_format).options(**options)
    if path is None:
        return stream.load()
    return stream.schema(spark.read.format(source_format).options(**options).load(path).schema).load(path)


def relay_stage(landing: DataFrame, target_topic: str = "target") -> DataFrame:
    """Landing records as target records: tagged value, landing offset kept."""
    return landing.select(
        "offset",
        F.lit(None).cast("binary").alias("key"),
        M.tag(M.utf8_text(F.col("value")), F.current_timestamp()).alias("value"),
        F.lit(target_topic).alias("topic"),
        "partition",
        F.current_timestamp().alias("timestamp"),
    )


def run_relay(spark: SparkSession, paths: RelayPaths, source_format: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Run both stages until all that the landing topic holds now has passed; a failure is raised.

    The second stage prints every target record, unchanged, as a line of JSON
    in ``printed_dir``.
    """
    landing = landing_stream(spark, paths.landing, source_format, options)
    target = spark.readStream.schema(TARGET_SCHEMA)
    _drain(relay_stage(landing), "landing_to_target", "parquet", paths.target_dir, paths.checkpoint_dir)
    _drain(target.parquet(paths.target_dir), "print_target", "json", paths.printed_dir, paths.checkpoint_dir)


def _drain(stream: DataFrame, name: str, sink_format: str, out: str, checkpoint_dir: str) -> None:
    (
        stream.writeStream.queryName(f"relay_{name}")
        .format(sink_format)
        .option("path", out)
        .option("checkpointLocation", os.path.join(checkpoint_dir, name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def target_records(spark: SparkSession, paths: RelayPaths) -> DataFrame:
    """The target topic read back: landing offset and the relayed value."""
    return spark.read.schema(TARGET_SCHEMA).parquet(paths.target_dir).select("offset", "value")
