"""Partitioned lake tables: write by derived partition columns, read them back without them.

``write_partitioned`` adds the ``_p_`` routing columns, lets AQE rebalance
rows by them (a hot value is split over several tasks, small ones are
coalesced) and writes one directory per value.  ``read_partitioned`` reads
with an explicit schema and ``basePath``, so no partition type is guessed,
and filters on the routing columns prune directories before any file opens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lakeshift.functions.partition_values import string_partition, utc_year

PREFIX = "_p_"


def year_of(column: str) -> tuple[str, Column]:
    return (f"{PREFIX}year", utc_year(F.col(column)))


def value_of(column: str) -> tuple[str, Column]:
    return (f"{PREFIX}{column}", string_partition(F.col(column)))


def write_partitioned(df: DataFrame, path: str, parts: list[tuple[str, Column]], mode: str = "errorifexists") -> None:
    names = [n for n, _ in parts]
    routed = df.withColumns(dict(parts)).hint("rebalance", *names)
    routed.write.mode(mode).partitionBy(*names).parquet(path)


def _type(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def read_stored(spark: SparkSession, path: str, schema: StructType, parts: list[tuple[str, str]]) -> DataFrame:
    """The stored rows with their routing columns, for pruning filters."""
    full = StructType(list(schema.fields) + [StructField(n, _type(t)) for n, t in parts])
    return spark.read.schema(full).option("basePath", path).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, parts: list[tuple[str, str]]) -> DataFrame:
    """The stored rows with exactly the written columns."""
    return read_stored(spark, path, schema, parts).drop(*[n for n, _ in parts])


def rows_per_partition(stored: DataFrame, keys: list[Column]) -> DataFrame:
    """Row count per partition, named by the real values the partition holds."""
    return stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
