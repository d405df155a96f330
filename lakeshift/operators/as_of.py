"""As-of lookup: which version of a record was valid when something happened.

Events and versions of a key are put in one order of time, and each event takes
the newest version before it.  ``ordered_sequence`` cuts that order into spans
of time, so a key with a very large share of the events is spread over tasks,
and no event is ever paired with all versions of its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.functions.buckets import ordered_bucket
from lakeshift.operators.sequence import ordered_sequence

#: Microseconds from the year 1 to 1970, so that no time is negative.
YEAR_ONE = 62_135_596_800_000_000
#: Bits of a time that name its span: about two thousand spans in twenty years.
SPAN_BITS = 18


def _since_year_one(time: Column) -> Column:
    return F.unix_micros(time) + F.lit(YEAR_ONE)


def time_span(time: Column) -> Column:
    """The span that a time falls into, to cut long sequences of one key by."""
    return ordered_bucket(_since_year_one(time), SPAN_BITS)


def version_as_of(events: DataFrame, versions: DataFrame, key: str, time: str) -> DataFrame:
    """``events`` plus ``version_no``, the version of their ``key`` that was valid at ``time``.

    ``versions`` holds ``key, version_no, valid_from, valid_to``.  Of those with
    ``valid_from`` at or before the event the greatest ``version_no`` counts, if
    it had not ended by then; else the result is NULL.  Events before the first
    version take version 1.  NULL where the key or the time is NULL or the key
    has no version.  Every event comes back once, repeated ones too.
    """
    columns = events.columns
    event = F.struct(*[events[c] for c in columns]).alias("event")
    dated = F.col(key).isNotNull() & F.col(time).isNotNull()
    version = F.struct(F.col("version_no").alias("no"), F.col("valid_to").alias("until"))
    # At the beginning of time, version 1 without an end: what events before all others find.
    first = versions.where("version_no = 1").select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_at"), version.withField("until", F.lit(None).cast("timestamp")).alias("_version"))
    each = versions.select(F.col(key).alias("_key"), _since_year_one(F.col("valid_from")).alias("_at"), version.alias("_version"))
    known = first.union(each).withColumn("_is_event", F.lit(False))
    happened = events.where(dated).select(
        F.col(key).alias("_key"), _since_year_one(F.col(time)).alias("_at"), F.lit(True).alias("_is_event"), event
    )
    line = known.unionByName(happened, allowMissingColumns=True)
    ordered = ordered_sequence(line, ["_key"], ["_at", "_is_event"], ordered_bucket(F.col("_at"), SPAN_BITS), max_of="_version")
    last = F.col("before_max")
    valid = last["until"].isNull() | (last["until"] > F.col("event")[time])
    found = ordered.where("_is_event").select("event.*", F.when(valid, last["no"]).alias("version_no"))
    rest = events.where(~F.coalesce(dated, F.lit(False))).select("*", F.lit(None).cast("int").alias("version_no"))
    return found.unionByName(rest)
