"""Incremental merges of new source batches into stored silver tables.

Both merges give, after any number of batches in any split and order, the
same table a full silver build of all rows gives.

The stored tables are divided by a hash bucket of the merge key. A batch
touches the buckets of its keys only: those are read, merged with the batch
and written as a new version, so work per batch grows with the buckets it
touches, not with the whole table. One row in the table's merge log then
makes the new version current and records the batch id. A merge that stops
before that leaves the table as it was; a batch id that the log has is not
merged again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.history import first_per_key
from quarry.operators.ordering import ranking_key
from quarry.plans.silver import PRODUCT_RAW_COLUMNS, clean_products, customer_columns, customer_order

DEFAULT_BUCKETS = 64
BUCKET = "_bucket"

CUSTOMER_COLUMNS = [
    "cst_id",
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
    "cst_create_date",
]
PRODUCT_COLUMNS = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]

MERGE_LOG = "version long, folder string, batch_id string, buckets array<int>"


class BucketedTable:
    """A Parquet table below ``path``, divided by a hash bucket of one key column.

    One merge may run at a time; readers see the table as of the last finished merge.
    """

    def __init__(self, spark: SparkSession, path: str, key: Column, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets

    def bucket_of(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(MERGE_LOG).json(f"{self.path}/_merges")
        except AnalysisException as error:  # nothing was merged yet
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MERGE_LOG)

    def has_merged(self, batch_id: str | None) -> bool:
        return batch_id is not None and not self._log().filter(F.col("batch_id") == batch_id).isEmpty()

    def folders(self) -> dict[int, str]:
        """The folder with the current rows of each bucket that has any."""
        written = self._log().select("version", "folder", F.explode("buckets").alias("bucket"))
        newest = written.groupBy("bucket").agg(F.max_by("folder", "version").alias("folder"))
        return {r.bucket: f"{self.path}/versions/{r.folder}/{BUCKET}={r.bucket}" for r in newest.collect()}

    def read(self, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
        """The stored rows (of the given buckets only, when listed)."""
        paths = [path for bucket, path in self.folders().items() if buckets is None or bucket in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace_buckets(self, rows: DataFrame, buckets: list[int], batch_id: str | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets``, each of which must get some."""
        version = (self._log().agg(F.max("version")).head()[0] or 0) + 1
        folder = f"{version}-{uuid.uuid4().hex[:8]}"
        divided = rows.withColumn(BUCKET, self.bucket_of(self.key))
        divided.write.partitionBy(BUCKET).parquet(f"{self.path}/versions/{folder}")
        entry = self.spark.createDataFrame([(version, folder, batch_id, buckets)], MERGE_LOG)
        entry.coalesce(1).write.json(f"{self.path}/_merges/merge={version}")

    def touched(self, batch: DataFrame, key: Column) -> list[int]:
        """Buckets of a batch's keys (at most ``buckets`` values)."""
        return [r[0] for r in batch.select(self.bucket_of(key)).distinct().collect()]


def rank_customers(batch: DataFrame) -> DataFrame:
    """Cleaned customer records with the ranking key ``_rank`` taken from the raw values."""
    batch = batch.filter(F.col("cst_id").isNotNull())
    return batch.select(*customer_columns(), ranking_key(batch, customer_order()).alias("_rank"))


_RAW_CUSTOMERS = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)


def merge_ranked(stored: DataFrame, ranked: DataFrame) -> DataFrame:
    """Per id, the record that would win among stored and new ranked records.

    The stored table keeps each record's ranking key, so winners are decided
    on raw values even though names and codes are stored cleaned. The merge
    is a partial aggregate (``min`` of the ranking key per id).
    """
    return first_per_key(stored.unionByName(ranked), ["cst_id"], [("_rank", "asc_nulls_last")])


def customer_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(spark, path, F.col("cst_id"), buckets)


def upsert_customers(table: BucketedTable, batch: DataFrame, batch_id: str | None = None) -> None:
    """Merge a raw batch into the stored customer table, rewriting only touched buckets.

    Merging a batch again changes nothing; with a ``batch_id`` it is skipped.
    """
    if table.has_merged(batch_id):
        return
    batch = batch.filter(F.col("cst_id").isNotNull())
    buckets = table.touched(batch, F.col("cst_id"))
    if not buckets:
        return
    ranked = rank_customers(batch)
    table.replace_buckets(merge_ranked(table.read(ranked.schema, buckets), ranked), buckets, batch_id)


def merged_customers(table: BucketedTable) -> DataFrame:
    """The stored customer table without its ranking key."""
    schema = rank_customers(table.spark.createDataFrame([], _RAW_CUSTOMERS)).schema
    return table.read(schema).select(*CUSTOMER_COLUMNS)


def _raw_view(products: DataFrame) -> DataFrame:
    """Stored versions back in raw form, for re-ordering within their raw key."""
    return products.select(
        "prd_id",
        F.col("_raw_key").alias("prd_key"),
        "prd_nm",
        F.col("_raw_cost").alias("prd_cost"),
        F.col("_raw_line").alias("prd_line"),
        "prd_start_dt",
        F.col("_raw_end").alias("prd_end_dt"),
    )


def merge_products(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The stored versions after inserting a raw batch and closing affected groups again.

    Only groups (raw keys, NULL as one group) that the batch touches are
    re-ordered; all other stored versions are carried over unchanged.
    """
    if stored is None:
        return clean_products(batch, keep_raw=True)
    touched = batch.select(F.col("prd_key").alias("_touched")).distinct()
    hit = stored["_raw_key"].eqNullSafe(touched["_touched"])
    affected = stored.join(touched, hit, "left_semi")
    untouched = stored.join(touched, hit, "left_anti")
    raw_rows = _raw_view(affected).unionByName(batch)
    return untouched.unionByName(clean_products(raw_rows, keep_raw=True))


_RAW_PRODUCTS = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date"
)


def product_table(spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS) -> BucketedTable:
    return BucketedTable(spark, path, F.col("_raw_key"), buckets)


def _product_schema(spark: SparkSession) -> T.StructType:
    return clean_products(spark.createDataFrame([], _RAW_PRODUCTS), keep_raw=True).schema


def merge_product_versions(table: BucketedTable, batch: DataFrame, batch_id: str | None = None) -> None:
    """Insert a raw batch and close versions again, rewriting only touched buckets.

    Buckets follow the raw key, so every version of a key lives in one
    bucket; all of a touched bucket's stored versions are re-ordered with
    the batch, which changes only the groups the batch touches. Repeated rows
    are kept, so only its ``batch_id`` tells a batch that is merged again.
    """
    if table.has_merged(batch_id):
        return
    buckets = table.touched(batch, F.col("prd_key"))
    if not buckets:
        return
    stored = table.read(_product_schema(table.spark), buckets)
    table.replace_buckets(merge_products(stored, batch), buckets, batch_id)


def merged_products(table: BucketedTable) -> DataFrame:
    """The stored product versions without their raw ordering columns."""
    return table.read(_product_schema(table.spark)).select(*PRODUCT_COLUMNS)


__all__ = [
    "merge_products",
    "merge_product_versions",
    "merged_customers",
    "merged_products",
    "upsert_customers",
    "customer_table",
    "product_table",
    "PRODUCT_RAW_COLUMNS",
]
