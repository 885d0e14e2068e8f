"""Approximate profiles: distinct counts from mergeable sketches, quantiles from value buckets.

Both keep memory per group fixed however large the data grows, and
merge across partitions, so every aggregate here runs map-side first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pyspark.sql import types as T

from quarry.operators.profile import approx_distinct, column_profile
from quarry.plans.layers import Layers
from quarry.schemas import TABLE_ORDER
from quarry.sources.tables import read_table

#: Order values of one bucket differ by less than this factor, so by less than 1%.
BUCKET_FACTOR = 1.009


def raw_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every table, in table order."""
    parts = [column_profile(tables[name], name) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_customers_by_month(sales: DataFrame) -> DataFrame:
    """Per order month: exact line count and estimated distinct customers."""
    return sales.groupBy(F.trunc("sls_order_dt", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct("sls_cust_id", T.LongType()).alias("approx_customers"),
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Per order year: order count and estimated median and 90th percentile of order value.

    An order's value is the sum of its line amounts (0 when all are NULL);
    its year is that of its earliest order date. Orders are counted in logarithmic value
    buckets, a few thousand per year at most, so an estimate is within 1% of the exact value
    however sparse the values are.
    """
    orders = (
        sales.filter(F.col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(
            F.coalesce(F.sum(F.col("sls_sales").cast("bigint")), F.lit(0)).alias("value"),
            F.min("sls_order_dt").alias("first_date"),
        )
    )
    size = F.floor(F.log(F.abs("value")) / math.log(BUCKET_FACTOR)) + 1
    buckets = orders.groupBy(
        F.year("first_date").cast("int").alias("order_year"),
        F.when(F.col("value") == 0, 0).otherwise(F.signum("value") * size).cast("int").alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("n"), F.min("value").cast("double").alias("least"))
    year = Window.partitionBy("order_year")
    counted = buckets.select(
        "order_year",
        "least",
        F.sum("n").over(year.orderBy("bucket")).alias("reached"),
        F.sum("n").over(year).alias("orders"),
    )

    def quantile(percent: int):
        return F.min(F.when(F.col("reached") * 100 >= F.col("orders") * percent, F.col("least")))

    return counted.groupBy("order_year", "orders").agg(quantile(50).alias("p50"), quantile(90).alias("p90"))


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw_profile({name: read_table(spark, base_dir, name) for name in TABLE_ORDER})


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_customers_by_month(Layers(spark, base_dir).silver["crm_sales_details"])


def approx_order_value_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_value_quantiles(Layers(spark, base_dir).silver["crm_sales_details"])
