"""Column profiles with sketch-based distinct counts.

Distinct counts use Spark's DataSketches HLL aggregate: its sketch is one
compact binary buffer per group, so many columns can be profiled in a
single scan without a wide aggregation buffer, and sketches merge across
partitions (and across tables or days with ``hll_union_agg``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: log2 of the HLL sketch size; 14 gives a relative standard error near 0.8%,
#: comfortably inside a 5% error bound.
HLL_LG_K = 14


def _sketchable(c: Column, dtype: T.DataType) -> Column:
    """The column as a type the HLL sketch accepts (int, bigint or string), injectively.

    The sketch skips empty strings, so every string gets one fixed leading
    character: '' then counts as a value like any other.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit("v"), c)
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("v"), F.hex(c))
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp"))
    return c.cast("string")


def distinct_sketch(c: Column | str, dtype: T.DataType, lg_k: int = HLL_LG_K) -> Column:
    """Sketch of the distinct non-NULL values; sketches of several tables or days merge with ``hll_union_agg``."""
    return F.hll_sketch_agg(_sketchable(F.col(c) if isinstance(c, str) else c, dtype), lg_k)


def approx_distinct(c: Column | str, dtype: T.DataType, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, as DOUBLE (0 when there is none)."""
    return estimated(distinct_sketch(c, dtype, lg_k))


def estimated(sketch: Column) -> Column:
    """The number of distinct values that a sketch stands for, as DOUBLE."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double")


def column_profile(df: DataFrame, table: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, nulls, approx_distinct``.

    A single aggregate computes every column's figures in one scan.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nulls{i}"))
        aggs.append(approx_distinct(c, types[c], lg_k).alias(f"_distinct{i}"))
    wide = df.agg(*aggs)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_nulls{i}").alias("nulls"),
                F.col(f"_distinct{i}").alias("approx_distinct"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.col("_rows"), F.explode(per_column).alias("p")).select(
        F.lit(table).alias("table_name"),
        F.col("p.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.col("p.approx_distinct").alias("approx_distinct"),
    )
