"""Jobs over the landing topic of the message relay (``relay_messages``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshift.operators import messages as M
from lakeshift.session import run_folder
from lakeshift.sources import read_table
from lakeshift.streaming import relay


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "relay_messages")


def decode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Offset and value as UTF-8 text of every landing message."""
    return M.decode_values(landing(spark, folder))


def tag_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The relay transform with each message's own record time as the clock."""
    return M.tag_messages(landing(spark, folder), F.col("timestamp"))


def topic_replay(
    spark: SparkSession, folder: str, topic: str = "landing", first: int | None = None, last: int | None = None
) -> DataFrame:
    """Everything the topic holds in an inclusive offset range, in log order."""
    return M.replay(landing(spark, folder), topic, first, last).select(*M.LOG_COLUMNS)


def event_retention(spark: SparkSession, folder: str, as_of=None, out: str | None = None) -> DataFrame:
    """Keep messages of the last 24 hours before ``as_of``; write them to a new location."""
    messages = landing(spark, folder)
    kept = M.retain(messages, M.retention_cutoff(messages, as_of)).select(*M.LOG_COLUMNS)
    out = out or os.path.join(run_folder(spark, "retained"), "landing")
    kept.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def message_relay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the two-stage relay over the landing topic; return the target records."""
    out = out or run_folder(spark, "relay")
    # A pattern, since a stream takes a single file only that way; it matches a folder of files too.
    landing_path = f"{folder.rstrip('/')}/relay_messages.parquet*"
    paths = relay.RelayPaths(landing_path, *(os.path.join(out, part) for part in ("target", "printed", "_checkpoints")))
    relay.run_relay(spark, paths)
    return relay.target_records(spark, paths)
