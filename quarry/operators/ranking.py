"""Rank within groups without putting a whole group in one task.

``rank() over (partition by g order by v desc)`` sorts each group in a
single task, so a group holding a third of the rows (a big category, say)
is a third of the work on one core. Here:

1. rows are reduced to one row per distinct (group, value) with its count,
   a partial aggregate, so a large tie (many products with no sales) is a
   single row;
2. those pairs are range-partitioned on (group, value) and checkpointed, so
   a large group is spread over many partitions in order;
3. a pair's rank is 1 plus the rows ordered before it: those in earlier
   partitions of its group (a running total over one row per partition and
   group) plus those before it within its partition;
4. ranks go back to the rows with a join on (group, value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import sort_columns
from quarry.operators.joins import left_lookup
from quarry.session import shared_dir


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    descending: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1 plus the number of rows of the same group ordered strictly before the row.

    Order is ``value_col`` descending (or ascending), NULLs last; NULL group
    values form one group. Equal values share a rank, as SQL ``rank()``.
    """
    direction = "desc_nulls_last" if descending else "asc_nulls_last"
    spark = df.sparkSession
    shared_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = sort_columns([(g, "asc_nulls_last") for g in group_cols] + [(value_col, direction)])

    pairs = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    placed = pairs.repartitionByRange(n, *sort).sortWithinPartitions(*sort).checkpoint(eager=True)
    pid = F.spark_partition_id()

    in_partition = Window.partitionBy("_pid", *group_cols).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.select(pid.alias("_pid"), *group_cols, value_col, "_n").withColumn(
        "_before", F.coalesce(F.sum("_n").over(in_partition), F.lit(0))
    )
    # One row per (partition, group): bounded by partitions plus groups.
    totals = placed.groupBy(pid.alias("_pid"), *group_cols).agg(F.sum("_n").alias("_part_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.col(g).alias(f"_o_{g}") for g in group_cols], F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    cond = local["_pid"] == offsets["_pid"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    ranked = local.join(offsets, cond).select(
        F.struct(*[local[g] for g in group_cols], local[value_col]).alias("_rank_key"),
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(name),
    )

    keyed = df.withColumn("_row_key", F.struct(*[F.col(g) for g in group_cols], F.col(value_col)))
    joined = left_lookup(keyed, ranked, "_row_key", "_rank_key")
    return joined.drop("_row_key", "_rank_key")
