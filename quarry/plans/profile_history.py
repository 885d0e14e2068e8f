"""Column profiles of every delivered file, kept so that drift shows without reading old files again.

A file is profiled once. Its counts and a small sketch of each column's distinct values go to the
table ``quality.column_profiles``; distinct counts over several deliveries come from merged sketches.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import left_lookup
from quarry.operators.profile import distinct_sketch, estimated
from quarry.plans.store import Warehouse
from quarry.schemas import BRONZE, TABLE_ORDER
from quarry.session import new_run_dir, shared_dir
from quarry.sources.extracts import parse_lines, table_of, typed_rows

LAYER, TABLE = "quality", "column_profiles"


def file_profiles(lines: DataFrame) -> DataFrame:
    """Per file and column of the table that it feeds: good lines, NULLs and a sketch of the distinct values."""
    shared_dir(lines.sparkSession)
    parsed = parse_lines(lines).checkpoint(eager=True)
    files = lines.select("file_name", table_of(F.col("file_name")).alias("table_name")).distinct()

    def of_table(table: str) -> DataFrame:
        fields = BRONZE[table].fields
        column = lambda f, nulls, sketch: F.struct(F.lit(f.name).alias("column_name"), nulls.alias("nulls"), sketch.alias("sketch"))
        figures = [column(f, F.count_if(F.col(f.name).isNull()), distinct_sketch(f.name, f.dataType)) for f in fields]
        rows = typed_rows(parsed, table, keep=["file_name"]).groupBy(F.col("file_name").alias("_file"))
        counted = rows.agg(F.count(F.lit(1)).alias("row_count"), F.array(*figures).alias("columns"))
        # A file without any good line still has a row per column.
        empty = F.array(*[column(f, F.lit(0).cast("bigint"), F.lit(None).cast("binary")) for f in fields])
        all_files = left_lookup(files.filter(F.col("table_name") == table), counted, "file_name", "_file")
        return all_files.select(
            "file_name", "table_name", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.inline(F.coalesce("columns", empty))
        )

    return functools.reduce(DataFrame.unionByName, map(of_table, TABLE_ORDER))


def add_deliveries(wh: Warehouse, lines: DataFrame) -> None:
    """Profile the files in ``lines`` and add them to the history; a file given again replaces its earlier profile."""
    wh.append(LAYER, TABLE, file_profiles(lines))


def profile_history(wh: Warehouse) -> DataFrame:
    """Every file's profile, with the distinct values of the file and of all files of its table up to it.

    Files follow each other by name. A window sorts one row per file, not per line.
    """
    figures = ["row_count", "nulls", "sketch"]
    newest = F.max_by(F.struct(*figures), "part").alias("newest")
    profiles = wh.appended(LAYER, TABLE).groupBy("file_name", "table_name", "column_name").agg(newest)
    so_far = Window.partitionBy("table_name", "column_name").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    return profiles.select(
        *["file_name", "table_name", "column_name", "newest.row_count", "newest.nulls"],
        estimated(F.col("newest.sketch")).alias("approx_distinct"),
        estimated(F.hll_union_agg("newest.sketch").over(so_far)).alias("approx_distinct_so_far"),
    )


def column_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile all deliveries of a folder into a history of their own."""
    wh = Warehouse(spark, f"{new_run_dir(spark, 'column_profile_history')}/warehouse")
    add_deliveries(wh, spark.read.parquet(f"{base_dir.rstrip('/')}/extract_lines.parquet"))
    return profile_history(wh)
