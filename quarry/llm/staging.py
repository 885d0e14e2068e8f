"""Intermediate tables and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_run_dir

#: Rows, and bytes on average, that one step of a Python task handles at a time, so that its
#: arrays stay small however large the Arrow batches are.
STEP_ROWS, STEP_BYTES = 1000, 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let Arrow batches end at ``STEP_BYTES``, unless the session sets a size of its own.

    Spark's default is far larger. Each running task holds a batch of texts several times, in
    the JVM's direct memory and in its Python worker, where no heap limit bounds it.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, STEP_BYTES)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage, so a lost executor costs a read instead of a recomputation, and
    gives Spark the table's real size when it chooses joins. The folder is new for each
    call and stays until the owner of ``spark.checkpoint.dir`` clears it: the returned
    DataFrame is lazy and may be read at any later time.
    """
    spark = df.sparkSession
    bound_batches(spark)
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have yet (in any case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def steps(batches: Iterator[pa.RecordBatch], rows: int = STEP_ROWS, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``rows`` rows, or fewer if rows are long (``size`` bytes in all)."""
    for batch in batches:
        some = min(rows, max(1, batch.num_rows * size // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, some):
            yield batch.slice(start, some)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's strings as UTF-8 bytes; null becomes empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
