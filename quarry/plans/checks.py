"""The warehouse's data-quality checks and review listings.

Each ``check_*`` builder takes the tables it inspects and returns the
offending rows (empty means pass). The functions taking ``(spark, base_dir)``
build the layers from the raw tables first, with the reproducible run
settings. :func:`build_quality_summary` runs all twenty checks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.cleanse import repair_amount
from quarry.operators.history import current_versions, overlapping_versions
from quarry.operators.joins import left_lookup, missing_reference, not_in
from quarry.operators.quality import (
    check_domain,
    check_key,
    check_orphans,
    check_pattern,
    check_rule,
    check_trimmed,
    count_by,
    value_counts,
)
from quarry.plans.layers import Layers
from quarry.schemas import LOAD_TIME_COLUMN
from quarry.sources.tables import read_table

MARITAL_VALUES = ["Single", "Married", "Divorced", "n/a"]
GENDER_VALUES = ["Male", "Female", "n/a"]
PRODUCT_LINE_VALUES = ["Mountain", "Road", "Touring", "Other sale", "n/a"]
# A country still written as a code: two or three ASCII letters and nothing else.
COUNTRY_CODE_PATTERN = r"\A[A-Za-z]{2,3}\z"

# ---------------------------------------------------------------------------
# Builders


def customer_key_violations(customers: DataFrame) -> DataFrame:
    return check_key(customers, "cst_id").select("cst_id", "n")


def customer_firstname_violations(customers: DataFrame) -> DataFrame:
    return check_trimmed(customers, "cst_firstname", ["cst_id", "cst_firstname"])


def customer_lastname_violations(customers: DataFrame) -> DataFrame:
    return check_trimmed(customers, "cst_lastname", ["cst_id", "cst_lastname"])


def marital_domain_violations(customers: DataFrame) -> DataFrame:
    return check_domain(customers, "cst_marital_status", MARITAL_VALUES)


def customer_gender_domain_violations(customers: DataFrame) -> DataFrame:
    return check_domain(customers, "cst_gndr", GENDER_VALUES)


def product_id_violations(products: DataFrame) -> DataFrame:
    return check_key(products, "prd_id").select("prd_id", "n")


def product_key_trim_violations(products: DataFrame) -> DataFrame:
    return check_trimmed(products, "prd_key", ["prd_id", "prd_key"])


def product_name_trim_violations(products: DataFrame) -> DataFrame:
    return check_trimmed(products, "prd_nm", ["prd_id", "prd_nm"])


def product_cost_violations(products: DataFrame) -> DataFrame:
    cost = F.col("prd_cost")
    return check_rule(products, cost.isNull() | (cost < 0), ["prd_id", "prd_cost"])


def product_line_domain_violations(products: DataFrame) -> DataFrame:
    return check_domain(products, "prd_line", PRODUCT_LINE_VALUES)


def bad_period(start: str = "prd_start_dt", end: str = "prd_end_dt"):
    """No start date, or an end date before the start."""
    return F.col(start).isNull() | (F.col(end).isNotNull() & (F.col(end) < F.col(start)))


def product_period_violations(products: DataFrame) -> DataFrame:
    return check_rule(products, bad_period(), ["prd_id", "cat_id", "prd_key", "prd_start_dt", "prd_end_dt"])


def sales_amount_violations(sales: DataFrame) -> DataFrame:
    amount = F.col("sls_sales")
    expected = F.col("sls_quantity") * F.col("sls_price")
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return check_rule(sales, bad, [c for c in sales.columns if c != LOAD_TIME_COLUMN])


def demographics_reference_violations(demographics: DataFrame, customers: DataFrame) -> DataFrame:
    return not_in(demographics, "cid", customers, "cst_key", copied=False).select("cid")


def future_birthdate_violations(demographics: DataFrame, as_of: _dt.date) -> DataFrame:
    return check_rule(demographics, F.col("bdate") > F.lit(as_of), ["cid", "bdate"])


def erp_gender_domain_violations(demographics: DataFrame) -> DataFrame:
    return check_domain(demographics, "gen", GENDER_VALUES)


def location_reference_violations(locations: DataFrame, demographics: DataFrame) -> DataFrame:
    return not_in(locations, "cid", demographics, "cid", copied=False).select("cid")


def location_reference_plain_violations(locations: DataFrame, demographics: DataFrame) -> DataFrame:
    return missing_reference(locations, "cid", demographics, "cid", copied=False).select("cid")


def country_abbreviation_violations(locations: DataFrame) -> DataFrame:
    return check_pattern(locations, "cntry", COUNTRY_CODE_PATTERN)


def _joined_rows(df: DataFrame, keys: list[tuple[str, DataFrame, str]], per: str, copied: bool = True) -> DataFrame:
    """Values of ``per`` that left joins of ``df`` repeat, and how often, without building the pairs.

    ``copied`` is that of :func:`left_lookup`.
    """
    n = F.lit(1).cast("bigint")
    for k, (key, other, other_key) in enumerate(keys):
        counts = other.groupBy(F.col(other_key).alias(f"_key{k}")).agg(F.count(F.lit(1)).alias(f"_n{k}"))
        df = left_lookup(df, counts, key, f"_key{k}", copied=copied)
        n = n * F.coalesce(f"_n{k}", F.lit(1))
    return df.withColumn("_n", n).groupBy(per).agg(F.sum("_n").cast("bigint").alias("n")).where("n > 1")


def customer_fanout_violations(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids that the two ERP joins repeat (what the dimension build would do)."""
    base = customers.select("cst_id", "cst_key")
    return _joined_rows(base, [("cst_key", demographics, "cid"), ("cst_key", locations, "cid")], "cst_id", copied=False)


def product_fanout_violations(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product numbers that appear more than once after the category join."""
    current = current_versions(products, "prd_end_dt").select("prd_key", "cat_id")
    return _joined_rows(current, [("cat_id", categories, "id")], "prd_key")


def fact_orphan_violations(fact: DataFrame) -> DataFrame:
    return check_orphans(fact, ["product_key", "customer_key"])


def product_category_reference_violations(products: DataFrame, categories: DataFrame) -> DataFrame:
    current = current_versions(products, "prd_end_dt")
    orphans = missing_reference(current, "cat_id", categories, "id")
    return count_by(orphans, ["cat_id"])


def domain_listing(silver: dict[str, DataFrame]) -> DataFrame:
    """Every distinct value, with its row count, of the five coded silver columns."""
    parts = [
        value_counts(silver["crm_cust_info"], "crm_cust_info", ["cst_marital_status", "cst_gndr"]),
        value_counts(silver["crm_prd_info"], "crm_prd_info", ["prd_line"]),
        value_counts(silver["erp_cust_az12"], "erp_cust_az12", ["gen"]),
        value_counts(silver["erp_loc_a101"], "erp_loc_a101", ["cntry"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gender_conflicts(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose CRM and ERP genders are both known and disagree."""
    known = ["Male", "Female"]
    demo = demographics.select(F.col("cid"), F.col("gen").alias("erp_gender")).filter(F.col("erp_gender").isin(known))
    crm = customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender")).filter(
        F.col("crm_gender").isin(known)
    )
    joined = crm.join(demo, crm["cst_key"] == demo["cid"], "inner")
    return joined.filter(F.col("crm_gender") != F.col("erp_gender")).select(
        "cst_id", "cst_key", "crm_gender", "erp_gender"
    )


def sales_date_order(sales: DataFrame) -> DataFrame:
    """Per order month: lines with missing or out-of-order dates."""
    order, ship, due = F.col("sls_order_dt"), F.col("sls_ship_dt"), F.col("sls_due_dt")
    return sales.groupBy(F.trunc(order, "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(order.isNull()).alias("missing_order"),
        F.count_if(ship.isNull()).alias("missing_ship"),
        F.count_if(ship < order).alias("ship_before_order"),
        F.count_if(due < order).alias("due_before_order"),
    )


def twenty_checks(layers: Layers) -> dict[str, DataFrame]:
    """The twenty checks run after a load, keyed by check name, in run order."""
    s = layers.silver
    cust, prd, sales = s["crm_cust_info"], s["crm_prd_info"], s["crm_sales_details"]
    demo, loc, cat = s["erp_cust_az12"], s["erp_loc_a101"], s["erp_px_cat_g1v2"]
    return {
        "check_customer_key": customer_key_violations(cust),
        "check_customer_firstname": customer_firstname_violations(cust),
        "check_customer_lastname": customer_lastname_violations(cust),
        "check_marital_domain": marital_domain_violations(cust),
        "check_customer_gender_domain": customer_gender_domain_violations(cust),
        "check_product_id": product_id_violations(prd),
        "check_product_key_trimmed": product_key_trim_violations(prd),
        "check_product_name_trimmed": product_name_trim_violations(prd),
        "check_product_cost": product_cost_violations(prd),
        "check_product_line_domain": product_line_domain_violations(prd),
        "check_product_period": product_period_violations(prd),
        "check_sales_amount": sales_amount_violations(sales),
        "check_demographics_reference": demographics_reference_violations(demo, cust),
        "check_future_birthdate": future_birthdate_violations(demo, layers.run.as_of),
        "check_erp_gender_domain": erp_gender_domain_violations(demo),
        "check_location_reference": location_reference_violations(loc, demo),
        "check_country_abbreviation": country_abbreviation_violations(loc),
        "check_customer_fanout": customer_fanout_violations(cust, demo, loc),
        "check_product_fanout": product_fanout_violations(prd, cat),
        "check_fact_orphans": fact_orphan_violations(layers.gold["fact_sales"]),
    }


def build_quality_summary(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name, violations, passed``.

    The counts are one union of single-row aggregates, so all checks run as
    one job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check_name"), "violations")
        for name, df in checks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "violations", (F.col("violations") == 0).alias("passed"))


def raw_rule_violations(raw: dict[str, DataFrame], as_of: _dt.date) -> DataFrame:
    """The row-level rules run on the raw tables, as ``rule_name, violations``."""
    cust, prd, demo = raw["crm_cust_info"], raw["crm_prd_info"], raw["erp_cust_az12"]
    rules = {
        "customer_key": check_key(cust, "cst_id"),
        "customer_firstname": check_trimmed(cust, "cst_firstname", ["cst_id"]),
        "customer_lastname": check_trimmed(cust, "cst_lastname", ["cst_id"]),
        "product_id": check_key(prd, "prd_id"),
        "product_name_trimmed": check_trimmed(prd, "prd_nm", ["prd_id"]),
        "product_cost": check_rule(prd, F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)),
        "product_period": check_rule(prd, bad_period()),
        "future_birthdate": check_rule(demo, F.col("bdate") > F.lit(as_of)),
    }
    parts = [
        df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("rule_name"), "violations")
        for name, df in rules.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Queries over the raw tables in a folder


def _silver(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return Layers(spark, base_dir).silver


def check_customer_key(spark, base_dir):
    return customer_key_violations(_silver(spark, base_dir)["crm_cust_info"])


def check_customer_firstname(spark, base_dir):
    return customer_firstname_violations(_silver(spark, base_dir)["crm_cust_info"])


def check_customer_lastname(spark, base_dir):
    return customer_lastname_violations(_silver(spark, base_dir)["crm_cust_info"])


def check_marital_domain(spark, base_dir):
    return marital_domain_violations(_silver(spark, base_dir)["crm_cust_info"])


def check_customer_gender_domain(spark, base_dir):
    return customer_gender_domain_violations(_silver(spark, base_dir)["crm_cust_info"])


def check_product_id(spark, base_dir):
    return product_id_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_product_key_trimmed(spark, base_dir):
    return product_key_trim_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_product_name_trimmed(spark, base_dir):
    return product_name_trim_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_product_cost(spark, base_dir):
    return product_cost_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_product_line_domain(spark, base_dir):
    return product_line_domain_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_product_period(spark, base_dir):
    return product_period_violations(_silver(spark, base_dir)["crm_prd_info"])


def check_sales_amount(spark, base_dir):
    return sales_amount_violations(_silver(spark, base_dir)["crm_sales_details"])


def check_demographics_reference(spark, base_dir):
    s = _silver(spark, base_dir)
    return demographics_reference_violations(s["erp_cust_az12"], s["crm_cust_info"])


def check_future_birthdate(spark, base_dir):
    layers = Layers(spark, base_dir)
    return future_birthdate_violations(layers.silver["erp_cust_az12"], layers.run.as_of)


def check_erp_gender_domain(spark, base_dir):
    return erp_gender_domain_violations(_silver(spark, base_dir)["erp_cust_az12"])


def check_location_reference(spark, base_dir):
    s = _silver(spark, base_dir)
    return location_reference_violations(s["erp_loc_a101"], s["erp_cust_az12"])


def check_location_reference_plain(spark, base_dir):
    s = _silver(spark, base_dir)
    return location_reference_plain_violations(s["erp_loc_a101"], s["erp_cust_az12"])


def check_country_abbreviation(spark, base_dir):
    return country_abbreviation_violations(_silver(spark, base_dir)["erp_loc_a101"])


def check_customer_fanout(spark, base_dir):
    s = _silver(spark, base_dir)
    return customer_fanout_violations(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])


def check_product_fanout(spark, base_dir):
    s = _silver(spark, base_dir)
    return product_fanout_violations(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def check_fact_orphans(spark, base_dir):
    return fact_orphan_violations(Layers(spark, base_dir).gold["fact_sales"])


def check_product_category_reference(spark, base_dir):
    s = _silver(spark, base_dir)
    return product_category_reference_violations(s["crm_prd_info"], s["erp_px_cat_g1v2"])


def category_drift(products: DataFrame) -> DataFrame:
    """Product numbers filed under several category codes: versions and start dates per code."""
    per_code = products.filter(F.col("prd_key").isNotNull()).groupBy("prd_key", "cat_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("open_versions"),
        F.min("prd_start_dt").alias("first_start"),
        F.max("prd_start_dt").alias("last_start"),
    )
    several = per_code.groupBy("prd_key").count().filter("count > 1").select("prd_key")
    return per_code.join(several, "prd_key", "left_semi")


def product_category_drift(spark, base_dir):
    return category_drift(_silver(spark, base_dir)["crm_prd_info"])


def repeated_lines(sales: DataFrame) -> DataFrame:
    """Raw sales lines delivered more than once, with the revenue of the copies beyond the first.

    Nearly all lines differ, so counting them before the shuffle would only fill the memory of
    the tasks that read the files; equal lines are brought together first.
    """
    groups = sales.repartition(*sales.columns).groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    amount = repair_amount("sls_sales", "sls_quantity", "sls_price").cast("bigint")
    return groups.withColumn("extra_sales", (F.col("copies") - 1) * amount)


def repeated_sales_lines(spark, base_dir):
    return repeated_lines(read_table(spark, base_dir, "crm_sales_details"))


def domain_value_listing(spark, base_dir):
    return domain_listing(_silver(spark, base_dir))


def customer_gender_conflicts(spark, base_dir):
    s = _silver(spark, base_dir)
    return gender_conflicts(s["crm_cust_info"], s["erp_cust_az12"])


def sales_date_order_check(spark, base_dir):
    return sales_date_order(_silver(spark, base_dir)["crm_sales_details"])


def bronze_rule_violations(spark, base_dir):
    layers = Layers(spark, base_dir)
    return raw_rule_violations(layers.raw, layers.run.as_of)


def product_version_overlaps(spark, base_dir):
    """Periods in which sales of a product match more than one of its versions."""
    return overlapping_versions(_silver(spark, base_dir)["crm_prd_info"], "prd_key", "prd_start_dt", "prd_end_dt")
