"""Reports over the star schema and the silver sales.

Where a report needs dimension attributes, the fact is first reduced by a
partial aggregate to one row per dimension key (or per key and order), and
only that much smaller result is joined to the dimension. Hot customers
and products therefore never concentrate in one join task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.history import valid_on
from quarry.operators.ranking import rank_within_groups
from quarry.operators.joins import left_lookup
from quarry.plans.layers import Layers
from quarry.session import shared_dir


def _sum0(col: str, name: str):
    """Sum ignoring NULLs, 0 when there is none, as BIGINT."""
    return F.coalesce(F.sum(F.col(col).cast("bigint")), F.lit(0)).cast("bigint").alias(name)


def _lines():
    return F.count(F.lit(1)).alias("lines")


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per order month (NULL dates form one row): revenue, quantity, orders, lines."""
    return fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        _sum0("sales_amount", "revenue"),
        _sum0("quantity", "quantity"),
        F.count_distinct("order_number").alias("orders"),
        _lines(),
    )


def category_year_sales(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category, subcategory and order year: revenue, quantity, lines."""
    per_product = fact.groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        _sum0("sales_amount", "revenue"), _sum0("quantity", "quantity"), _lines()
    )
    dims = dim_products.select(F.col("product_key").alias("_pk"), "category", "subcategory")
    joined = per_product.join(dims, per_product["product_key"] == dims["_pk"], "left")
    return joined.groupBy("category", "subcategory", "order_year").agg(
        _sum0("revenue", "revenue"), _sum0("quantity", "quantity"), _sum0("lines", "lines")
    )


def country_sales(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer country: revenue, buying customers and orders."""
    per_order = fact.groupBy("customer_key", "order_number").agg(_sum0("sales_amount", "revenue"))
    dims = dim_customers.select(F.col("customer_key").alias("_ck"), "country")
    # An order counts once per country and a customer once in all, so neither needs a distinct count.
    per_customer = left_lookup(per_order.groupBy("customer_key").agg(_sum0("revenue", "revenue")), dims, "customer_key", "_ck")
    customers = per_customer.groupBy("country").agg(_sum0("revenue", "revenue"), F.count("customer_key").alias("customers"))
    placed = left_lookup(per_order, dims, "customer_key", "_ck").select(F.col("country").alias("_country"), "order_number")
    orders = placed.distinct().groupBy("_country").agg(F.count("order_number").alias("orders"))
    return customers.join(orders, F.col("country").eqNullSafe(F.col("_country"))).drop("_country")


def top_customers(fact: DataFrame, dim_customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties go to the smaller key.

    The top-k is taken per partition and merged (no global sort).
    """
    per_customer = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(_sum0("sales_amount", "revenue"))
    )
    top = per_customer.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()).limit(k)
    names = dim_customers.select(F.col("customer_key").alias("_ck"), "customer_id", "first_name", "last_name")
    ranked = names.join(F.broadcast(top), F.col("customer_key") == F.col("_ck"))  # k rows, each with a customer
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_key").asc()))
    return ranked.select(
        rank.cast("int").alias("revenue_rank"), "customer_key", "customer_id", "first_name", "last_name", "revenue"
    )


def customer_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per dimension customer, with order dates, counts and revenue (0 without sales)."""
    per_customer = fact.filter(F.col("customer_key").isNotNull()).groupBy(F.col("customer_key").alias("_ck")).agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("orders"),
        _lines(),
        _sum0("sales_amount", "revenue"),
    )
    joined = dim_customers.select("customer_key", "customer_id").join(
        per_customer, F.col("customer_key") == F.col("_ck"), "left"
    )
    return joined.select(
        "customer_key",
        "customer_id",
        "first_order",
        "last_order",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
    )


def product_ranking(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per current product: totals and revenue rank within its category.

    The rank is computed without sorting a whole category in one task
    (:func:`quarry.operators.ranking.rank_within_groups`).
    """
    per_product = fact.filter(F.col("product_key").isNotNull()).groupBy(F.col("product_key").alias("_pk")).agg(
        _sum0("sales_amount", "revenue"), _sum0("quantity", "quantity"), _lines()
    )
    joined = dim_products.select("product_key", "product_number", "category").join(
        per_product, F.col("product_key") == F.col("_pk"), "left"
    )
    totals = joined.select(
        "product_key",
        "product_number",
        "category",
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )
    return rank_within_groups(totals, ["category"], "revenue", "category_rank")


def shipping_delay(fact: DataFrame) -> DataFrame:
    """Per order month: mean shipping days, late, missing-ship and all lines."""
    order, ship, due = F.col("order_date"), F.col("shipping_date"), F.col("due_date")
    return fact.groupBy(F.trunc(order, "month").alias("order_month")).agg(
        F.avg(F.datediff(ship, order).cast("double")).alias("avg_ship_days"),
        F.count_if(ship > due).alias("late_lines"),
        F.count_if(ship.isNull()).alias("missing_ship"),
        _lines(),
    )


def order_summary(fact: DataFrame) -> DataFrame:
    """One row per order number: date, lines, revenue, quantity and customers."""
    return (
        fact.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(
            F.min("order_date").alias("order_date"),
            _lines(),
            _sum0("sales_amount", "revenue"),
            _sum0("quantity", "quantity"),
            F.count_distinct("customer_key").alias("customers"),
        )
    )


def line_category_rollup(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue by product line and category with line subtotals and a grand total."""
    per_product = fact.groupBy("product_key").agg(_sum0("sales_amount", "revenue"), _lines())
    dims = dim_products.select(F.col("product_key").alias("_pk"), "product_line", "category")
    joined = per_product.join(dims, per_product["product_key"] == dims["_pk"], "left")
    rolled = joined.rollup("product_line", "category").agg(
        _sum0("revenue", "revenue"),
        _sum0("lines", "lines"),
        (F.lit(2) - F.grouping("product_line") - F.grouping("category")).cast("int").alias("grouping_level"),
    )
    return rolled.select("grouping_level", "product_line", "category", "revenue", "lines")


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"
UNKNOWN_AGE = "unknown"


def full_years(birthdate, as_of: _dt.date):
    """Whole years from ``birthdate`` to ``as_of``."""
    b = F.col(birthdate) if isinstance(birthdate, str) else birthdate
    not_yet = (F.lit(as_of.month) < F.month(b)) | ((F.lit(as_of.month) == F.month(b)) & (F.lit(as_of.day) < F.dayofmonth(b)))
    return F.lit(as_of.year) - F.year(b) - F.when(not_yet, 1).otherwise(0)


def age_band(birthdate: str, as_of: _dt.date):
    age = full_years(birthdate, as_of)
    out = F.when(F.col(birthdate).isNull(), F.lit(UNKNOWN_AGE))
    for upper, label in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BAND))


def age_gender_sales(fact: DataFrame, dim_customers: DataFrame, as_of: _dt.date) -> DataFrame:
    """Revenue and buying customers per age band and gender; lines without a customer are left out."""
    per_customer = (
        fact.filter(F.col("customer_key").isNotNull())
        .groupBy(F.col("customer_key").alias("_ck"))
        .agg(_sum0("sales_amount", "revenue"))
    )
    joined = dim_customers.join(per_customer, F.col("customer_key") == F.col("_ck"), "inner")
    return joined.groupBy(age_band("birthdate", as_of).alias("age_band"), "gender").agg(
        F.count_distinct("customer_key").alias("customers"), _sum0("revenue", "revenue")
    )


def cohort_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per customer cohort (year of the customer's first order) and order year.

    Only lines with a customer key and an order date count. Each customer's
    first order year is found by a partial aggregate and attached to the
    lines, so a customer with a large share of the
    lines does not load one task.
    """
    dated = fact.filter(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    first = dated.groupBy(F.col("customer_key").alias("_ck")).agg(F.year(F.min("order_date")).alias("cohort_year"))
    joined = left_lookup(dated.select("customer_key", "order_date", "sales_amount"), first, "customer_key", "_ck")
    return joined.groupBy("cohort_year", F.year("order_date").alias("order_year")).agg(
        F.count_distinct("customer_key").alias("customers"),
        _sum0("sales_amount", "revenue"),
        _lines(),
    )


def point_in_time_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each sales line with the product version valid on its order date.

    Lines without a valid version (or without an order date) keep one row
    with NULL version columns; several valid versions give several rows.
    """
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales")
    versions = products.select(
        F.col("prd_key").alias("_v_key"),
        F.col("prd_start_dt").alias("_v_start"),
        F.col("prd_end_dt").alias("_v_end"),
        "prd_id",
        "cat_id",
        "prd_cost",
    )
    joined = left_lookup(
        lines,
        versions,
        "sls_prd_key",
        "_v_key",
        condition=lambda _l, _r: valid_on(F.col("_r._v_start"), F.col("_r._v_end"), F.col("_l.sls_order_dt")),
    )
    return joined.select("sls_ord_num", "sls_prd_key", "sls_order_dt", "prd_id", "cat_id", "prd_cost", "sls_sales")


def category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per category code and order year, at the cost valid on the order date.

    Of several valid versions the latest to start counts, then the smallest category code, then
    the lowest cost. Lines without a version, amount or quantity are only counted. Sales are added
    up per product and day before they meet the versions, so a product's sales are few rows.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    per_day = sales.groupBy("sls_prd_key", "sls_order_dt").agg(
        _lines(),
        F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sls_sales").cast("bigint"))).alias("sales"),
        F.sum(F.when(complete, F.col("sls_quantity").cast("bigint"))).alias("quantity"),
    )
    versions = products.select("prd_key", "prd_start_dt", "prd_end_dt", "cat_id", "prd_cost").distinct()
    on_day = lambda _l, _r: valid_on(F.col("_r.prd_start_dt"), F.col("_r.prd_end_dt"), F.col("_l.sls_order_dt"))
    matched = left_lookup(per_day, versions, "sls_prd_key", "prd_key", on_day)
    version = F.when(F.col("prd_key").isNotNull(), F.struct(-F.unix_date("prd_start_dt"), "cat_id", "prd_cost"))
    costed = matched.groupBy(*per_day.columns).agg(F.min(version).alias("version")).select(
        F.col("version.cat_id").alias("cat_id"),
        F.year("sls_order_dt").alias("order_year"),
        F.when(F.col("version").isNotNull(), F.col("sales")).alias("revenue"),
        (F.col("quantity") * F.col("version.prd_cost")).alias("cost"),
        F.when(F.col("version").isNotNull(), F.col("complete")).otherwise(0).alias("costed_lines"),
        "lines",
    )
    totals = costed.groupBy("cat_id", "order_year").agg(
        *[_sum0(c, c) for c in ("revenue", "cost", "costed_lines", "lines")]
    )
    return totals.select(
        *["cat_id", "order_year", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("margin")],
        *["costed_lines", (F.col("lines") - F.col("costed_lines")).alias("uncosted_lines")],
    )


#: Scores run from 1 to this number.
RFM_CLASSES = 5


def rfm_scores(summary: DataFrame) -> DataFrame:
    """Buying customers of a :func:`customer_summary`, scored 1 to 5 by recency, frequency and value.

    A score is the share of buyers with a strictly lower value, in fifths, so equal values score
    alike. A customer without any dated order is the least recent.
    """
    shared_dir(summary.sparkSession)
    buyers = summary.filter("lines > 0").drop("first_order", "lines").checkpoint(eager=True)
    total = buyers.agg(F.count(F.lit(1))).scalar()
    scored = buyers.withColumn("_day", F.coalesce(F.unix_date("last_order"), F.lit(-(2**31))))
    for value, name in {"_day": "recency_score", "orders": "frequency_score", "revenue": "monetary_score"}.items():
        ranked = rank_within_groups(scored, [], value, "_rank", descending=False)
        lower = F.col("_rank").cast("bigint") - 1
        scored = ranked.withColumn(name, (F.floor(lower * RFM_CLASSES / total) + 1).cast("int")).drop("_rank")
    return scored.drop("_day")


# ---------------------------------------------------------------------------
# Queries over the raw tables in a folder


def sales_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales(Layers(spark, base_dir).gold["fact_sales"])


def sales_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return category_year_sales(g["fact_sales"], g["dim_products"])


def sales_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return country_sales(g["fact_sales"], g["dim_customers"])


def top_customers_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return top_customers(g["fact_sales"], g["dim_customers"])


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return customer_summary(g["fact_sales"], g["dim_customers"])


def product_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return product_ranking(g["fact_sales"], g["dim_products"])


def shipping_delay_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return shipping_delay(Layers(spark, base_dir).gold["fact_sales"])


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_summary(Layers(spark, base_dir).gold["fact_sales"])


def sales_rollup_line_category(spark: SparkSession, base_dir: str) -> DataFrame:
    g = Layers(spark, base_dir).gold
    return line_category_rollup(g["fact_sales"], g["dim_products"])


def sales_by_age_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    layers = Layers(spark, base_dir)
    return age_gender_sales(layers.gold["fact_sales"], layers.gold["dim_customers"], layers.run.as_of)


def customer_cohort_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_revenue(Layers(spark, base_dir).gold["fact_sales"])


def sales_point_in_time_product(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Layers(spark, base_dir).silver
    return point_in_time_product(s["crm_sales_details"], s["crm_prd_info"])


def gross_margin_by_category_year(spark: SparkSession, base_dir: str) -> DataFrame:
    s = Layers(spark, base_dir).silver
    return category_margin(s["crm_sales_details"], s["crm_prd_info"])


def customer_rfm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm_scores(customer_order_summary(spark, base_dir))
