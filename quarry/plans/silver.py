"""Silver layer: one cleaned table per raw table.

Each ``build_*`` function turns a raw DataFrame into its silver form; the
functions named after the silver tables read the raw tables from a folder
and build with the reproducible run settings. Only the customer table
shuffles (to keep one record per id, as a partial aggregate) and the product
table (to rebuild validity ranges per raw key); the other four are single
projections that stay in one stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import cleanse as C
from quarry.operators.history import close_validity, latest_per_key
from quarry.plans.store import Warehouse
from quarry.schemas import LOAD_TIME_COLUMN, SILVER, conform
from quarry.session import RunSettings
from quarry.sources.tables import LazyTables, read_table

# Ties between records of one customer id with the same date go to the
# smallest raw values of these columns, in this order.
CUSTOMER_TIE_COLUMNS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
# Order of product versions within one raw key after the start date:
# prd_id, prd_nm, prd_cost; line and source end date only settle rows that
# are equal in all of those.
PRODUCT_TIE_COLUMNS = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]


def load_time_column(run: RunSettings):
    """The run's load time as a TIMESTAMP_NTZ literal (one value for every row)."""
    return F.lit(run.load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias(LOAD_TIME_COLUMN)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Newest record per customer id with trimmed names and decoded codes (no load time).

    NULL ids are dropped; an undated record counts as the newest.
    """
    newest = latest_per_key(raw, ["cst_id"], "cst_create_date", CUSTOMER_TIE_COLUMNS, undated_wins=True)
    return newest.select(*customer_columns())


def customer_columns() -> list:
    """Silver customer columns computed from raw customer columns."""
    return [
        F.col("cst_id"),
        F.col("cst_key"),
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.marital_status("cst_marital_status").alias("cst_marital_status"),
        C.crm_gender("cst_gndr").alias("cst_gndr"),
        F.col("cst_create_date"),
    ]


def customer_order() -> list[tuple[str, str]]:
    """Which record of one customer id wins: newest date (undated first), then smallest raw values."""
    return [("cst_create_date", "desc_nulls_first")] + [(c, "asc_nulls_last") for c in CUSTOMER_TIE_COLUMNS]


def build_customers(raw: DataFrame, run: RunSettings) -> DataFrame:
    """CRM customers: drop NULL ids, keep the newest record per id, trim names, decode codes.

    An undated record counts as the newest (it wins over every dated one).
    """
    out = clean_customers(raw).select("*", load_time_column(run))
    return conform(out, SILVER["crm_cust_info"])


#: Raw product columns that decide the order of versions, kept by merges.
PRODUCT_RAW_COLUMNS = {"prd_key": "_raw_key", "prd_cost": "_raw_cost", "prd_line": "_raw_line", "prd_end_dt": "_raw_end"}


def clean_products(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Product versions with split keys, default cost, decoded line and rebuilt end dates.

    End dates are rebuilt per *raw* key (before it is split), so one product
    number filed under two category codes has two current versions. With
    ``keep_raw`` the raw key, cost, line and end date are kept as
    ``_raw_*`` columns, so versions can be re-ordered later (merges).
    """
    closed = close_validity(raw, ["prd_key"], "prd_start_dt", "_end", PRODUCT_TIE_COLUMNS)
    cols = [
        F.col("prd_id"),
        C.category_id_from_key("prd_key").alias("cat_id"),
        C.product_number_from_key("prd_key").alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        C.product_line("prd_line").alias("prd_line"),
        F.col("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
    ]
    if keep_raw:
        cols += [F.col(src).alias(dst) for src, dst in PRODUCT_RAW_COLUMNS.items()]
    return closed.select(*cols)


def build_products(raw: DataFrame, run: RunSettings) -> DataFrame:
    """CRM product versions: split the key, default the cost, decode the line, rebuild end dates."""
    out = clean_products(raw).select("*", load_time_column(run))
    return conform(out, SILVER["crm_prd_info"])


def clean_sales_columns(raw: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price (no load time).

    Both repairs read the raw values in one projection.
    """
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def build_sales(raw: DataFrame, run: RunSettings) -> DataFrame:
    """CRM sales lines: parse yyyymmdd dates, repair amount and price from raw values."""
    out = clean_sales_columns(raw).select("*", load_time_column(run))
    return conform(out, SILVER["crm_sales_details"])


def build_demographics(raw: DataFrame, run: RunSettings) -> DataFrame:
    """ERP demographics: strip the NAS prefix, blank out future birth dates, decode gender."""
    out = raw.select(
        C.strip_prefix("cid", "NAS").alias("cid"),
        C.null_if_after("bdate", run.as_of).alias("bdate"),
        C.erp_gender("gen").alias("gen"),
        load_time_column(run),
    )
    return conform(out, SILVER["erp_cust_az12"])


def build_locations(raw: DataFrame, run: RunSettings) -> DataFrame:
    """ERP locations: remove hyphens from keys, standardise country names."""
    out = raw.select(
        C.remove_char("cid", "-").alias("cid"),
        C.country_name("cntry").alias("cntry"),
        load_time_column(run),
    )
    return conform(out, SILVER["erp_loc_a101"])


def build_categories(raw: DataFrame, run: RunSettings) -> DataFrame:
    """ERP categories, copied unchanged."""
    return conform(raw.select("*", load_time_column(run)), SILVER["erp_px_cat_g1v2"])


BUILDERS = {
    "crm_cust_info": build_customers,
    "crm_prd_info": build_products,
    "crm_sales_details": build_sales,
    "erp_cust_az12": build_demographics,
    "erp_loc_a101": build_locations,
    "erp_px_cat_g1v2": build_categories,
}


def build_silver(raw: Mapping[str, DataFrame], run: RunSettings) -> Mapping[str, DataFrame]:
    """The six silver tables from the raw tables, with one load time; each is planned on first use."""
    return LazyTables(BUILDERS, lambda name: BUILDERS[name](raw[name], run))


def _silver(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Refresh one silver table from its raw table and return it as stored."""
    wh = Warehouse.shared(spark)
    table = BUILDERS[name](read_table(spark, base_dir, name), RunSettings())
    run_id, _ = wh.write_layer("silver", {name: table}, check_widths=True)
    return wh.read("silver", name, run_id)


def silver_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "crm_cust_info")


def silver_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "crm_prd_info")


def silver_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "crm_sales_details")


def silver_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "erp_cust_az12")


def silver_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "erp_loc_a101")


def silver_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _silver(spark, base_dir, "erp_px_cat_g1v2")
