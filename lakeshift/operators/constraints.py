"""Load rules over source tables: not-null, primary key / unique, foreign key, length.

``audit`` evaluates every rule of a table in one pass: key rules first become
flags through an aggregate of the repeated values, stored and joined back by
value, then one projection builds the array of broken rules per row.
Exploding it gives the quarantine; rows with none are the clean table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift.session import run_folder

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
TOO_LONG = "too_long"


@dataclass
class TableRules:
    """The load rules of one table."""

    name: str
    key: str
    not_null: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row (NULL never clashes), with row counts."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def missing_references(df: DataFrame, column: str, ref: DataFrame, ref_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``ref_column`` value (a left anti join)."""
    keys = ref.select(F.col(ref_column).alias(column)).filter(F.col(column).isNotNull())
    return df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


#: Rows without a value are spread over this many groups in a join by that value.
SPREAD = 1024


def _flag_join(df: DataFrame, keys: DataFrame, column: str, flag: str, staging: str) -> DataFrame:
    """``df`` with ``flag`` true where ``column`` is among ``keys``.

    The keys are stored first: a join of two plain shuffles is one that Spark
    can split at a value that very many rows have, unlike one above an
    aggregate.  Rows with NULL match nothing and are spread, not gathered.
    """
    path = f"{staging}/{flag}"
    keys.select(F.col(column).alias("_key"), F.lit(0).cast("bigint").alias("_group"), F.lit(True).alias(flag)).write.parquet(path)
    found = df.sparkSession.read.parquet(path)
    group = F.when(F.col(column).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))).otherwise(F.lit(0))
    spread = df.withColumn("_spread", group)
    return spread.join(found, (F.col(column) == F.col("_key")) & (F.col("_spread") == F.col("_group")), "left").drop("_key", "_group", "_spread")


def with_broken_rules(df: DataFrame, rules: TableRules, staging: str | None = None) -> DataFrame:
    """``df`` plus ``_broken``: array of (rule, column_name) structs this row breaks.

    Key rules store the repeated or referenced values under ``staging`` (default:
    a new folder), which must stay until the result is written.
    """
    flagged = df
    if rules.unique or rules.foreign_keys:
        staging = staging or run_folder(df.sparkSession, "rule-keys")
    for c in rules.unique:
        flagged = _flag_join(flagged, repeated_values(df, c), c, f"_dup_{c}", staging)
    for c, (ref, ref_col) in rules.foreign_keys.items():
        present = ref.select(F.col(ref_col).alias(c)).filter(F.col(c).isNotNull()).distinct()
        flagged = _flag_join(flagged, present, c, f"_ref_{c}", staging)

    def broken(rule: str, column: str, cond: Column) -> Column:
        return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))

    checks = [broken(NOT_NULL, c, F.col(c).isNull()) for c in rules.not_null]
    checks += [
        broken(PRIMARY_KEY if c == rules.key else UNIQUE, c, F.col(f"_dup_{c}").isNotNull())
        for c in rules.unique
    ]
    checks += [
        broken(FOREIGN_KEY, c, F.col(c).isNotNull() & F.col(f"_ref_{c}").isNull())
        for c in rules.foreign_keys
    ]
    checks += [broken(TOO_LONG, c, F.length(c) > n) for c, n in rules.max_length.items()]
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull()) if checks else F.array()
    return flagged.select(*[F.col(c) for c in df.columns], arr.alias("_broken"))


def violations(df: DataFrame, rules: TableRules, staging: str | None = None) -> DataFrame:
    """One row per input row and broken rule: table_name, id, rule, column_name."""
    return with_broken_rules(df, rules, staging).select(
        F.lit(rules.name).alias("table_name"),
        F.col(rules.key).cast("bigint").alias("id"),
        F.explode("_broken").alias("_b"),
    ).select("table_name", "id", "_b.rule", "_b.column_name")


def clean_rows(df: DataFrame, rules: TableRules) -> DataFrame:
    """Rows that break no rule."""
    return with_broken_rules(df, rules).filter(F.size("_broken") == 0).drop("_broken")


class LoadRulesBroken(Exception):
    """Raised by a load asked to fail when any rule breaks."""


def union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
