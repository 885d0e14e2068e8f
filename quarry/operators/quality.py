"""Data-quality check operators. Each returns the offending rows: empty means pass."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per key; NULL keys form one group. Partial aggregation runs map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def check_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or appear more than once, with their row count ``n``."""
    counts = count_by(df, [key])
    return counts.filter((F.col("n") > 1) | F.col(key).isNull())


def check_trimmed(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` has spaces at either end (NULL never flags)."""
    value = F.col(col)
    return df.filter(value != F.trim(value)).select(*keep)


def check_domain(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Distinct values of ``col`` that are NULL or outside ``allowed``, as ``value``."""
    value = F.col("value")
    values = df.select(F.col(col).alias("value")).distinct()
    return values.filter(value.isNull() | ~value.isin(list(allowed)))


def check_pattern(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` that match the regular expression, as ``value``."""
    values = df.select(F.col(col).alias("value")).filter(F.col("value").rlike(pattern))
    return values.distinct()


def check_rule(df: DataFrame, violation: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows for which ``violation`` is true (NULL does not flag)."""
    flagged = df.filter(violation)
    return flagged.select(*keep) if keep else flagged


def check_orphans(fact: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Fact rows with a NULL in any of the surrogate key columns."""
    cond = None
    for k in key_cols:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return fact.filter(cond)


def value_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Each distinct value of each column with its row count, as
    ``table_name, column_name, value, n``.

    The columns are stacked into one (column, value) stream first, so the
    table is read once and aggregated in one partial-aggregate shuffle.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("cv")
    )
    return (
        stacked.groupBy(F.col("cv.column_name").alias("column_name"), F.col("cv.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "n")
    )
