"""Silver and gold tables of small hand-worked inputs, and jobs on folders with few tables."""

import datetime as dt

import pytest

from quarry.plans import checks, gold, silver
from quarry.schemas import BRONZE
from quarry.session import RunSettings
from quarry.streaming import jobs

D = dt.date


@pytest.fixture(scope="module")
def raw(spark):
    """A few records made up for the test, each with something to clean."""
    rows = {
        "crm_cust_info": [
            (1, "AW1", " Ann ", "Lee", "M", "F", D(2024, 1, 1)),
            (1, "AW1", "Anna", "Lee", "S", "F", D(2024, 2, 1)),
            (2, "AW2", "Bo", None, "?", None, None),
            (None, "AW3", "No", "Id", "S", "M", D(2024, 1, 1)),
        ],
        "crm_prd_info": [
            (10, "CO-RF-FR-1", "Frame", None, "R ", D(2020, 1, 1), D(2019, 1, 1)),
            (11, "CO-RF-FR-1", "Frame", 12, "r", D(2021, 1, 1), None),
            (12, "AC-HE-HL-2", "Helmet", 5, "S", D(2020, 6, 1), None),
        ],
        "crm_sales_details": [
            ("SO1", "FR-1", 1, 20210105, 20210107, 20210110, 24, 2, 12),
            ("SO1", "HL-2", 1, 0, 20210107, 20210110, None, 3, 5),
            ("SO2", "none", 9, 20210106, 20210107, 20210110, 7, 1, None),
        ],
        "erp_cust_az12": [("NASAW1", D(1990, 1, 1), "Female"), ("AW2", D(2999, 1, 1), "M")],
        "erp_loc_a101": [("AW-1", "DE"), ("AW-2", "US"), ("AW-2", "")],
        "erp_px_cat_g1v2": [("CO_RF", "Components", "Road Frames", "Yes")],
    }
    return {name: spark.createDataFrame(values, BRONZE[name]) for name, values in rows.items()}


def test_silver_rules(raw):
    tables = silver.build_silver(raw, RunSettings())
    got = {r.cst_id: tuple(r)[2:6] for r in tables["crm_cust_info"].collect()}
    assert got == {1: ("Anna", "Lee", "Single", "Female"), 2: ("Bo", None, "n/a", "n/a")}
    got = {r.prd_id: tuple(r)[1:8] for r in tables["crm_prd_info"].collect()}
    assert got == {
        10: ("CO_RF", "FR-1", "Frame", 0, "Road", D(2020, 1, 1), D(2020, 12, 31)),
        11: ("CO_RF", "FR-1", "Frame", 12, "Road", D(2021, 1, 1), None),
        12: ("AC_HE", "HL-2", "Helmet", 5, "Other sale", D(2020, 6, 1), None),
    }
    got = {(r.sls_ord_num, r.sls_prd_key): (r.sls_order_dt, r.sls_sales, r.sls_price) for r in tables["crm_sales_details"].collect()}
    assert got == {("SO1", "FR-1"): (D(2021, 1, 5), 24, 12), ("SO1", "HL-2"): (None, 15, 5), ("SO2", "none"): (D(2021, 1, 6), 7, 7)}
    assert {tuple(r)[:3] for r in tables["erp_cust_az12"].collect()} == {("AW1", D(1990, 1, 1), "Female"), ("AW2", None, "Male")}
    assert sorted(tuple(r)[:2] for r in tables["erp_loc_a101"].collect()) == [("AW1", "Germany"), ("AW2", "United States"), ("AW2", "n/a")]


def test_star_schema_numbers_dimensions_and_keeps_all_lines(raw):
    tables = silver.build_silver(raw, RunSettings())
    built = gold.build_gold(tables)
    customers = [tuple(r) for r in built["dim_customers"].orderBy("customer_key").collect()]
    assert [(r[0], r[1], r[5], r[7]) for r in customers] == [
        (1, 1, "Germany", "Female"),
        (2, 2, "United States", "Male"),  # the repeated location gives the customer two rows
        (3, 2, "n/a", "Male"),
    ]
    products = [(r.product_key, r.product_id, r.category) for r in built["dim_products"].orderBy("product_key").collect()]
    assert products == [(1, 12, None), (2, 11, "Components")]
    lines = sorted((r.order_number, r.product_key or 0, r.customer_key or 0, r.sales_amount) for r in built["fact_sales"].collect())
    assert lines == [("SO1", 1, 1, 15), ("SO1", 2, 1, 24), ("SO2", 0, 0, 7)]
    repeated = checks.customer_fanout_violations(tables["crm_cust_info"], tables["erp_cust_az12"], tables["erp_loc_a101"])
    assert [tuple(r) for r in repeated.collect()] == [(2, 2)]
    assert checks.product_fanout_violations(tables["crm_prd_info"], tables["erp_px_cat_g1v2"]).collect() == []


def test_jobs_need_only_the_tables_they_use(raw, spark, tmp_path):
    raw["erp_loc_a101"].write.parquet(f"{tmp_path}/erp_loc_a101.parquet")
    assert checks.check_country_abbreviation(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_table_of_any_number_of_files(raw, spark, tmp_path, files):
    for name in raw:
        raw[name].repartition(files).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.sales_stream_to_silver(spark, str(tmp_path)).count() == 3
    totals = {r.order_date: (r["lines"], r.revenue, r.orders) for r in jobs.sales_stream_daily_totals(spark, str(tmp_path)).collect()}
    assert totals == {D(2021, 1, 5): (1, 24, 1), None: (1, 15, 1), D(2021, 1, 6): (1, 7, 1)}
    assert jobs.fact_sales_stream_enrich(spark, str(tmp_path)).where("product_key is null").count() == 1


def test_stream_goes_on_where_it_stopped(raw, spark, tmp_path):
    for name in raw:
        raw[name].write.parquet(f"{tmp_path}/{name}.parquet")
    lines = lambda: [jobs.sales_stream_to_silver(spark, str(tmp_path)).count(), jobs.fact_sales_stream_enrich(spark, str(tmp_path)).count()]
    assert lines() == lines() == [3, 3]
    raw["crm_sales_details"].limit(1).write.mode("append").parquet(f"{tmp_path}/crm_sales_details.parquet")
    assert lines() == [4, 4]
    assert spark.table("silver.crm_sales_details").count() == spark.table("gold.fact_sales").count() == 4


def test_refreshed_silver_table_is_readable_by_name(raw, spark, tmp_path):
    raw["erp_loc_a101"].write.parquet(f"{tmp_path}/erp_loc_a101.parquet")
    stored = silver.silver_locations(spark, str(tmp_path))
    assert sorted(stored.collect()) == sorted(spark.table("silver.erp_loc_a101").collect())
    assert stored.count() == 3


def test_customer_history_keeps_superseded_records(raw):
    tables = silver.build_silver(raw, RunSettings())
    erp = tables["erp_cust_az12"], tables["erp_loc_a101"]
    repeated = raw["crm_cust_info"].unionByName(raw["crm_cust_info"])
    history = gold.build_dim_customers_history(repeated, *erp)
    got = [(r.customer_key, r.customer_id, r.version, r.first_name, r.valid_to, r.is_current) for r in history.orderBy("customer_key").collect()]
    assert got == [
        (1, 1, 1, "Ann", D(2024, 1, 31), False),
        (2, 1, 2, "Anna", None, True),
        (3, 2, 1, "Bo", None, True),
        (4, 2, 1, "Bo", None, True),
    ]
    current = gold.build_dim_customers(tables["crm_cust_info"], *erp).drop("customer_key")
    assert sorted(map(str, history.where("is_current").select(current.columns).collect())) == sorted(map(str, current.collect()))


def test_wide_sales_and_catalog(raw, spark, tmp_path):
    for name in raw:
        raw[name].write.parquet(f"{tmp_path}/{name}.parquet")
    got = {(r.order_number, r.last_name, r.category, r.sales_amount) for r in gold.sales_detail(spark, str(tmp_path)).collect()}
    assert got == {("SO1", "Lee", "Components", 24), ("SO1", "Lee", None, 15), ("SO2", None, None, 7)}
    catalog = {(r.table_name, r.column_name): r for r in gold.gold_data_catalog(spark, str(tmp_path)).collect()}
    assert len(catalog) == 30 and all(r.description for r in catalog.values())
    assert tuple(catalog["fact_sales", "product_key"])[1::2] == (2, "bigint", 3) and catalog["fact_sales", "product_key"].filled == 2


def test_review_listings(raw, spark):
    sales = raw["crm_sales_details"]
    twice = sales.unionByName(sales.where("sls_prd_key = 'HL-2'"))
    assert [(r.sls_ord_num, r.copies, r.extra_sales) for r in checks.repeated_lines(twice).collect()] == [("SO1", 2, 15)]
    plan = checks.repeated_lines(twice)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")  # no task that reads files counts its lines
    moved = spark.createDataFrame([(13, "AC-HE-FR-1", "Frame", 1, "R", D(2022, 1, 1), None)], raw["crm_prd_info"].schema)
    drift = checks.category_drift(silver.build_products(raw["crm_prd_info"].unionByName(moved), RunSettings()))
    assert sorted(map(tuple, drift.collect())) == [
        ("FR-1", "AC_HE", 1, 1, D(2022, 1, 1), D(2022, 1, 1)),
        ("FR-1", "CO_RF", 2, 1, D(2020, 1, 1), D(2021, 1, 1)),
    ]
