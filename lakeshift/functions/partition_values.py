"""Column expressions for partitioned layouts.

Partition directory names are lossy: an empty string reads back as NULL and
very long values exceed file-name limits.  Layouts therefore partition on
``_p_`` copies of the columns and keep the real columns in the data files;
the copies only route rows and prune reads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest value, in bytes, kept readable in a directory name; longer ones are shortened and hashed.
MAX_NAME_BYTES = 64


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC."""
    return F.year(utc_date(ts))


def string_partition(value: Column) -> Column:
    """A directory-safe partition value that keeps NULL and '' apart.

    NULL stays NULL (Spark's default partition); any other value gets a 'v'
    prefix, so '' becomes 'v'.  Values over ``MAX_NAME_BYTES`` bytes become
    'h' + their first 16 characters + '-' + a hash of the whole value.
    """
    short = F.octet_length(value) <= F.lit(MAX_NAME_BYTES)
    return F.when(value.isNull(), F.lit(None).cast("string")).when(
        short, F.concat(F.lit("v"), value)
    ).otherwise(F.concat(F.lit("h"), F.substring(value, 1, 16), F.lit("-"), F.substring(F.sha2(value, 256), 1, 16)))
