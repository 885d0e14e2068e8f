"""The sales fact stored by order year, so that corrected years can be replaced alone.

``gold.fact_sales_by_year`` has a part per order year, and one for lines without an order date.
A query on one year reads only that part. The dimensions whose keys the fact uses are stored with
it, so replaced years get the same keys as all others, whatever happens to the other gold tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.gold import build_fact_sales, build_gold
from quarry.plans.layers import Layers
from quarry.plans.store import Warehouse

FACT = "fact_sales_by_year"
PRODUCTS, CUSTOMERS = f"{FACT}_products", f"{FACT}_customers"
YEAR = "order_year"


def _with_year(fact: DataFrame) -> DataFrame:
    return fact.select(F.year("order_date").alias(YEAR), "*")


def publish_by_year(wh: Warehouse, silver: Mapping[str, DataFrame]) -> None:
    """Build the star schema and publish its fact by year, together with the fact's dimensions."""
    gold = build_gold(silver)
    tables = {PRODUCTS: gold["dim_products"], CUSTOMERS: gold["dim_customers"], FACT: _with_year(gold["fact_sales"])}
    wh.write_layer("gold", tables, parts={FACT: YEAR})


def replace_years(wh: Warehouse, sales: DataFrame, years: Iterable[int | None]) -> None:
    """Build ``years`` again from the silver ``sales`` and publish them together (None: lines without a date).

    All other years keep their files. A year without any sales lines has no rows afterwards.
    """
    years = list(years)
    year = F.year("sls_order_dt")
    chosen = year.isin([y for y in years if y is not None])
    if None in years:
        chosen = year.isNull() | chosen
    dims = wh.read_layer("gold", [PRODUCTS, CUSTOMERS])
    fact = build_fact_sales(sales.filter(chosen), dims[PRODUCTS], dims[CUSTOMERS])
    run_id, _ = wh.write_layer("gold", {FACT: _with_year(fact)}, parts={FACT: YEAR}, publish=False)
    wh.commit("gold", run_id, [wh.part_name(FACT, y) for y in years])


def fact_sales_by_year(spark: SparkSession, base_dir: str, years: Iterable[int | None] = (2023, 2024)) -> DataFrame:
    """Store the fact by year, replace ``years`` from the current sales lines, and return the whole fact."""
    wh = Warehouse.shared(spark)
    silver = Layers(spark, base_dir).silver
    publish_by_year(wh, silver)
    replace_years(wh, silver["crm_sales_details"], years)
    return wh.read_parts("gold", FACT, YEAR)
