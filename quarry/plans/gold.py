"""Gold layer: the star schema of two dimensions and one sales fact.

Dimensions are numbered with gapless surrogate keys in a global order
(:func:`quarry.operators.keys.gapless_key`, no single-partition window).
The fact looks up both keys with left joins; unmatched lines keep a NULL
key. Keys depend on the whole dimension, so the fact and both dimensions
must always come from the same run.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleanse import first_known
from quarry.operators.history import current_versions
from quarry.operators.joins import copied_if_small, left_lookup, star_join
from quarry.operators.keys import gapless_key
from quarry.plans.silver import build_silver, customer_columns, customer_order
from quarry.plans.store import AuditRow, Warehouse
from quarry.schemas import GOLD, LOAD_TIME_COLUMN, conform
from quarry.session import RunSettings
from quarry.sources.tables import read_raw

GOLD_TABLES = ["dim_customers", "dim_products", "fact_sales"]


def _asc_nulls_last(cols):
    return [(c, "asc_nulls_last") for c in cols]


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers under their dimension names, with ERP demographics and location.

    Both ERP sources join on the business key (left joins); a repeated ERP key gives a customer several rows (the fan-out
    check reports it). Gender comes from the CRM unless it is unknown there. Other columns of
    ``customers`` are kept.
    """
    demo = demographics.select(F.col("cid").alias("_demo_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("_loc_cid"), "cntry")
    joined = left_lookup(customers, demo, "cst_key", "_demo_cid", copied=False)
    joined = left_lookup(joined, loc, "cst_key", "_loc_cid", copied=False)
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        first_known(["cst_gndr", "gen"]).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
        *[c for c in customers.columns if not c.startswith("cst_")],
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers enriched with ERP demographics and location, numbered by customer id."""
    rows = enrich_customers(customers.drop(LOAD_TIME_COLUMN), demographics, locations)
    keyed = gapless_key(rows, _asc_nulls_last(rows.columns), "customer_key")
    return conform(keyed, GOLD["dim_customers"])


def customer_versions(raw: DataFrame) -> DataFrame:
    """Every distinct CRM record with an id, cleaned, with ``version``, ``valid_to`` and ``is_current``.

    Versions of an id count from 1 to the record that the silver table keeps. Each is valid until the
    day before the next one's create date. All records are numbered in one order, newest first
    within an id, so no task holds all versions of an id that has very many.
    """
    records = raw.filter(F.col("cst_id").isNotNull()).distinct()
    numbered = gapless_key(records, [("cst_id", "asc_nulls_last"), *customer_order()], "_n")
    newer = numbered.select((F.col("_n") + 1).alias("_older"), F.col("cst_id").alias("_id"), F.col("cst_create_date").alias("_next"))
    same_id = lambda left, right: F.col("_l.cst_id") == F.col("_r._id")
    linked = left_lookup(numbered, newer, "_n", "_older", same_id).drop("_id")
    oldest = numbered.groupBy(F.col("cst_id").alias("_id")).agg(F.max("_n").alias("_first"))
    return left_lookup(linked, oldest, "cst_id", "_id").select(
        *customer_columns(),
        (F.col("_first") - F.col("_n") + 1).cast("int").alias("version"),
        F.date_sub("_next", 1).alias("valid_to"),
        F.col("_older").isNull().alias("is_current"),
    )


def build_dim_customers_history(raw_customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension with superseded CRM records as dated versions, numbered by id and version."""
    rows = enrich_customers(customer_versions(raw_customers), demographics, locations)
    rows = rows.select("customer_id", "version", *[c for c in rows.columns if c not in ("customer_id", "version")])
    return gapless_key(rows, _asc_nulls_last(rows.columns), "customer_key")


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions enriched with their category, numbered by start date and number.

    Only open versions are kept, before numbering.
    """
    current = current_versions(products, "prd_end_dt")
    cats = categories.select(F.col("id").alias("_cat_id"), "cat", "subcat", "maintenance")
    joined = left_lookup(current, cats, "cat_id", "_cat_id")
    rows = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = _asc_nulls_last(["start_date", "product_number", "product_id"])
    order += _asc_nulls_last([c for c in rows.columns if c not in ("start_date", "product_number", "product_id")])
    keyed = gapless_key(rows, order, "product_key")
    return conform(keyed, GOLD["dim_products"])


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Cleaned sales lines with the product and customer surrogate keys.

    The current product row is used whatever the order date. Lines without a match keep a
    NULL key. Product numbers are few as a rule, so the lines only move to meet their customers.
    """
    products = copied_if_small(dim_products.select(F.col("product_number").alias("_number"), "product_key"))
    customers = dim_customers.select(F.col("customer_id").alias("_id"), "customer_key")
    with_both = left_lookup(left_lookup(sales, products, "sls_prd_key", "_number"), customers, "sls_cust_id", "_id")
    out = with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
    return conform(out, GOLD["fact_sales"])


def build_gold(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three gold tables of one run.

    The two dimensions are numbered as concurrent Spark jobs; the fact
    then looks up keys in both.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        customers = pool.submit(
            build_dim_customers, silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
        )
        products = pool.submit(build_dim_products, silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
        dim_customers, dim_products = customers.result(), products.result()
    fact = build_fact_sales(silver["crm_sales_details"], dim_products, dim_customers)
    return {"dim_customers": dim_customers, "dim_products": dim_products, "fact_sales": fact}


def publish_gold(wh: Warehouse, silver: Mapping[str, DataFrame]) -> tuple[str, list[AuditRow]]:
    """Build the star schema from one silver run and publish all three tables together."""
    gold = build_gold(silver)
    return wh.write_layer("gold", {name: gold[name] for name in GOLD_TABLES})


def published_gold(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Publish the star schema of the raw tables; its three tables as stored."""
    wh = Warehouse.shared(spark)
    run_id, _ = publish_gold(wh, build_silver(read_raw(spark, base_dir), RunSettings()))
    return wh.read_layer("gold", GOLD_TABLES, run_id)


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema and return its customer dimension."""
    return published_gold(spark, base_dir)["dim_customers"]


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema and return its product dimension."""
    return published_gold(spark, base_dir)["dim_products"]


def fact_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema and return its sales fact."""
    return published_gold(spark, base_dir)["fact_sales"]


def dim_customers_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the customer dimension with all versions and return it as stored."""
    wh = Warehouse.shared(spark)
    raw = read_raw(spark, base_dir)
    silver = build_silver(raw, RunSettings())
    history = build_dim_customers_history(raw["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    run_id, _ = wh.write_layer("gold", {"dim_customers_history": history})
    return wh.read("gold", "dim_customers_history", run_id)


def wide_sales(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Every sales line with the attributes of its customer and product, NULL where it has none."""
    customers = gold["dim_customers"].drop("customer_number", "create_date")
    products = gold["dim_products"].drop("product_id", "category_id", "maintenance", "start_date")
    joined = star_join(gold["fact_sales"], [(customers, "customer_key"), (products, "product_key")])
    return joined.select(
        *["order_number", "order_date", "shipping_date", "due_date"],
        *[c for c in customers.columns if c != "customer_key"],
        *["product_number", "product_name", "category", "subcategory", "product_line", "cost"],
        *["sales_amount", "quantity", "price"],
    )


def sales_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema and return it as one wide table of sales lines."""
    return wide_sales(published_gold(spark, base_dir))


def describe_columns(name: str, table: DataFrame) -> DataFrame:
    """A row per column of a stored table: its type, its comment and how many rows fill it."""
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in table.columns])
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.metadata.get("comment")).alias("description"),
            F.col("_rows").alias("row_count"),
            F.col(f.name).alias("filled"),
        )
        for position, f in enumerate(table.schema.fields, 1)
    ]
    return counts.select(F.inline(F.array(*columns)))


def gold_data_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema and return the data dictionary that its tables carry."""
    tables = published_gold(spark, base_dir)
    return functools.reduce(DataFrame.unionByName, [describe_columns(name, table) for name, table in tables.items()])
