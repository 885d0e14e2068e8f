"""Every check passes on clean rows and flags a planted defect."""

import datetime as dt
import types

from quarry.plans import checks
from quarry.plans.gold import build_gold
from quarry.plans.silver import build_silver
from quarry.session import RunSettings

D = dt.date
RAW_SCHEMAS = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt date, prd_end_dt date",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# made-up rows of a tiny warehouse with no defect
CLEAN = {
    "crm_cust_info": [(1, "CU1", "Ann", "Lee", "S", "F", D(2020, 1, 1)), (2, "CU2", "Bo", "Kim", "M", "M", D(2021, 1, 1))],
    "crm_prd_info": [(10, "AB-CD-P1", "Tent", 5, "M", D(2020, 1, 1), None)],
    "crm_sales_details": [("SO1", "P1", 1, 20230101, 20230105, 20230110, 10, 2, 5)],
    "erp_cust_az12": [("NASCU1", D(1980, 5, 1), "F"), ("CU2", D(1990, 1, 1), "M")],
    "erp_loc_a101": [("CU-1", "Germany"), ("CU-2", "France")],
    "erp_px_cat_g1v2": [("AB_CD", "Camp", "Tents", "Yes")],
}


def run_checks(spark, tables, planted_silver=None):
    raw = {n: spark.createDataFrame(rows, RAW_SCHEMAS[n]) for n, rows in tables.items()}
    silver = build_silver(raw, RunSettings())
    if planted_silver:
        silver = {**silver, **planted_silver(spark, silver)}
    layers = types.SimpleNamespace(silver=silver, gold=build_gold(silver), run=RunSettings())
    return {name: df.count() for name, df in checks.twenty_checks(layers).items()}


def with_rows(**extra):
    return {n: rows + extra.get(n, []) for n, rows in CLEAN.items()}


def test_clean_warehouse_passes_every_check(spark):
    assert set(run_checks(spark, CLEAN).values()) == {0}


def test_defects_from_raw_rows(spark):
    counts = run_checks(
        spark,
        with_rows(
            crm_sales_details=[
                ("SO2", "P9", 1, 20230101, 20230105, 20230110, 25, 2, None),  # no product; amount off
            ],
            erp_cust_az12=[("CU9", D(1970, 1, 1), "M")],  # unknown customer
            erp_loc_a101=[("CU-1", "FR"), ("CU-7", "Spain")],  # fan-out, a code, an unknown key
            crm_prd_info=[(11, "XY-ZZ-P1", "Tent", 5, "M", D(2020, 1, 1), None)],  # P1 filed twice
        ),
    )
    for name in [
        "check_sales_amount",
        "check_demographics_reference",
        "check_location_reference",
        "check_country_abbreviation",
        "check_customer_fanout",
        "check_product_fanout",
        "check_fact_orphans",
    ]:
        assert counts[name] > 0, name


def test_defects_planted_in_silver(spark):
    from pyspark.sql import functions as F

    def plant(spark, s):
        cust = s["crm_cust_info"]
        bad_cust = cust.select(
            F.lit(None).cast("bigint").alias("cst_id"),
            "cst_key",
            F.lit(" Pad").alias("cst_firstname"),
            F.lit("Pad ").alias("cst_lastname"),
            F.lit("Wed").alias("cst_marital_status"),
            F.lit(None).cast("string").alias("cst_gndr"),
            "cst_create_date",
            "dwh_creation_date",
        )
        prd = s["crm_prd_info"]
        bad_prd = prd.select(
            "prd_id",
            "cat_id",
            F.lit(" P1").alias("prd_key"),
            F.lit("Tent ").alias("prd_nm"),
            F.lit(-1).alias("prd_cost"),
            F.lit("Sea").alias("prd_line"),
            F.lit(None).cast("date").alias("prd_start_dt"),
            "prd_end_dt",
            "dwh_creation_date",
        )
        demo = s["erp_cust_az12"]
        bad_demo = demo.select("cid", F.lit(D(2099, 1, 1)).alias("bdate"), F.lit("X").alias("gen"), "dwh_creation_date")
        return {
            "crm_cust_info": cust.unionByName(bad_cust),
            "crm_prd_info": prd.unionByName(bad_prd),
            "erp_cust_az12": demo.unionByName(bad_demo),
        }

    counts = run_checks(spark, CLEAN, plant)
    for name in [
        "check_customer_key",
        "check_customer_firstname",
        "check_customer_lastname",
        "check_marital_domain",
        "check_customer_gender_domain",
        "check_product_id",
        "check_product_key_trimmed",
        "check_product_name_trimmed",
        "check_product_cost",
        "check_product_line_domain",
        "check_product_period",
        "check_future_birthdate",
        "check_erp_gender_domain",
    ]:
        assert counts[name] > 0, name


def test_country_codes_are_whole_values(spark):
    from quarry.operators.quality import check_pattern

    df = spark.createDataFrame([("FR",), ("fr\n",), ("USA",), ("Germany",), ("D",), (" DE",), (None,)], "c string")
    assert sorted(r.value for r in check_pattern(df, "c", checks.COUNTRY_CODE_PATTERN).collect()) == ["FR", "USA"]
