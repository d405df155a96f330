"""Message-log operators: value decoding, the relay's tagging transform, replay, retention.

A message log is a table with the columns ``topic, partition, offset,
timestamp, key, value`` (key and value binary).  Every operator here is a
narrow, row-wise projection or filter, so it runs inside one whole-stage
codegen span, pushes its filters into the scan and serves batch and
streaming queries alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["offset", "key", "value", "topic", "partition", "timestamp"]


def utf8_text(value: Column) -> Column:
    """Binary value as text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def tag(text: Column, clock: Column) -> Column:
    """``[processed@<epoch ms of clock>] <UPPER(text)>``; NULL text gives NULL.

    ``upper`` is full, locale-independent Unicode upper-casing (ß gives SS).
    """
    return F.concat(F.lit("[processed@"), F.unix_millis(clock).cast("string"), F.lit("] "), F.upper(text))


def map_values(messages: DataFrame, fn: Callable[[Column], Column], out: str = "value") -> DataFrame:
    """Apply a one-to-one ``Column -> Column`` function to the decoded value of every message."""
    return messages.select("offset", fn(utf8_text(F.col("value"))).alias(out))


def decode_values(messages: DataFrame) -> DataFrame:
    """Only the record value, as UTF-8 text, with its offset."""
    return map_values(messages, lambda t: t, "text")


def tag_messages(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """The relay transform: upper-case and prefix with the clock's epoch milliseconds.

    ``clock`` defaults to the processing time (one value per query or
    micro-batch); pass ``F.col("timestamp")`` for a repeatable result.
    """
    clock = F.current_timestamp() if clock is None else clock
    return messages.select("offset", tag(utf8_text(F.col("value")), clock).alias("tagged"))


def replay(messages: DataFrame, topic: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Everything ``topic`` holds with ``first <= offset <= last``, in log order.

    The topic and offset bounds are plain comparisons, so they reach the
    Parquet scan as pushed filters; the sort is a range-partitioned global
    sort, not a single-task one.
    """
    cond = F.col("topic") == F.lit(topic)
    if first is not None:
        cond = cond & (F.col("offset") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("offset") <= F.lit(last))
    return messages.filter(cond).orderBy("partition", "offset")


def retention_cutoff(messages: DataFrame, as_of=None, hours: int = 24):
    """The oldest timestamp kept: ``as_of`` (default: newest message) minus ``hours``."""
    import datetime

    if as_of is None:
        as_of = messages.agg(F.max("timestamp")).first()[0]
    if as_of is None:
        return None
    return as_of - datetime.timedelta(hours=hours)


def retain(messages: DataFrame, cutoff) -> DataFrame:
    """Messages at or after ``cutoff``; later ones are kept too."""
    if cutoff is None:
        return messages.filter(F.lit(False))
    return messages.filter(F.col("timestamp") >= F.lit(cutoff))
