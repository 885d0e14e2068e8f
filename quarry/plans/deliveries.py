"""What each full delivery of customers changed since the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.history import latest_per_key
from quarry.operators.keys import gapless_key
from quarry.plans.silver import CUSTOMER_TIE_COLUMNS, customer_columns
from quarry.sources.extracts import parse_lines, typed_rows

CUSTOMER_FILE = "source_crm/cust_info.csv"


def delivery_changes(customers: DataFrame) -> DataFrame:
    """The added, changed and removed customers of each delivery.

    ``customers`` has a column ``delivery`` and raw CRM records; deliveries follow each other
    by name, and each is a full list. Records are cleaned first, so differences that cleaning
    removes are no change. A removed customer shows the values of the delivery before.

    All deliveries are compared in one pass: every record counts as the new state of its own
    delivery and the old state of the next, and the two meet by delivery and customer id.
    """
    numbered = gapless_key(customers.select("delivery").distinct(), [("delivery", "asc_nulls_last")], "number")
    newest = latest_per_key(customers, ["delivery", "cst_id"], "cst_create_date", CUSTOMER_TIE_COLUMNS)
    cleaned = newest.select("delivery", *customer_columns())
    values = [c for c in cleaned.columns if c not in ("delivery", "cst_id")]
    new = cleaned.join(numbered, "delivery").select("number", "cst_id", F.struct(*values).alias("new"))
    old = new.select((F.col("number") + 1).alias("number"), "cst_id", F.col("new").alias("old"))
    # Each side has at most one record per delivery and customer.
    sides = new.unionByName(old, allowMissingColumns=True)
    both = sides.groupBy("number", "cst_id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = both.where(~F.col("new").eqNullSafe(F.col("old"))).withColumn("change", change)
    shown = F.coalesce("new", "old")
    # Nothing follows the last delivery, so its records are the old state of none.
    return differing.join(numbered, "number").select("delivery", "cst_id", "change", *[shown[c].alias(c) for c in values])


def customer_delivery_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """A change feed of the customers in the CSV deliveries."""
    lines = spark.read.parquet(f"{base_dir.rstrip('/')}/extract_lines.parquet").where(F.col("file_name").endswith(CUSTOMER_FILE))
    rows = typed_rows(parse_lines(lines), "crm_cust_info", keep=["file_name"])
    delivery = F.expr(f"left(file_name, length(file_name) - {len(CUSTOMER_FILE)})")
    return delivery_changes(rows.withColumn("delivery", delivery).drop("file_name"))
