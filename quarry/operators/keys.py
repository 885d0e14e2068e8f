"""Gapless surrogate keys in a global order, without a single-partition window.

``row_number() over (order by ...)`` is correct but moves every row through one task. Here
identical rows first become one row with a count, so that a large group of copies is moved
as one row. These are range-partitioned and sorted on the full order, and the rows are written to
a checkpoint, which fixes each row's place. A row's key is its place in its partition plus the
sizes of all earlier partitions, of which there is one small row each; so the rows don't move
again, however often the numbered table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.history import expand_counts
from quarry.operators.ordering import OrderSpec, sort_columns
from quarry.session import shared_dir


def gapless_key(
    df: DataFrame, order: OrderSpec, name: str, num_partitions: int | None = None, chunk_rows: int = 10_000
) -> DataFrame:
    """Number all rows 1..N without gaps in ``order``; the key comes first.

    ``order`` should break every tie (use all output columns), so that equal keys go only to
    identical rows. Copies are expanded in chunks of at most ``chunk_rows``.
    """
    spark = df.sparkSession
    shared_dir(spark)  # the checkpoint lands in the shared folder
    cols, sort = df.columns, sort_columns(order)

    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    parts = [num_partitions] if num_partitions else []  # else Spark joins small partitions
    placed = counted.repartitionByRange(*parts, *sort).sortWithinPartitions(*sort)
    rows = expand_counts(placed, "_copies", chunk_rows).checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(F.col("_pid").alias("_part"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    # The lower 33 bits of this id count the rows of a partition from 0.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return (
        rows.withColumn("_place", place)
        .join(F.broadcast(offsets), F.col("_pid") == F.col("_part"))  # a row per partition
        .select((F.col("_offset") + F.col("_place") + 1).cast("bigint").alias(name), *cols)
    )
