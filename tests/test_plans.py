"""Physical plans: no Python per row, no global single-task numbering, pushed-down scans."""

import io
import os
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from quarry.operators import joins
from quarry.plans import checks, gold, reports, silver
from quarry.plans.layers import Layers
from quarry.plans.store import Warehouse
from tests.conftest import data_root


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_no_python_udfs_in_warehouse_plans(spark):
    base = os.path.join(data_root(), "sf0.001")
    layers = Layers(spark, base)
    plans = [layers.silver["crm_sales_details"], layers.gold["fact_sales"]]
    plans += [query(spark, base) for query in [checks.check_demographics_reference, reports.sales_by_country]]
    for text in map(plan_text, plans):
        assert "PythonUDF" not in text and "EvalPython" not in text


def test_dimension_keys_avoid_a_global_row_number(spark):
    from quarry.operators.keys import gapless_key

    base = os.path.join(data_root(), "sf0.001")
    customers = silver.silver_customers(spark, base)
    order = [(c, "asc_nulls_last") for c in customers.columns]
    assert "row_number" not in plan_text(gapless_key(customers, order, "k")).lower()


def test_scans_prune_columns(spark):
    base = os.path.join(data_root(), "sf0.001")
    text = plan_text(checks.check_product_cost(spark, base))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("sls_" not in line for line in read_schemas)
    customers_plan = plan_text(Layers(spark, base).silver["crm_cust_info"])
    assert "PushedFilters: [IsNotNull(cst_id)]" in customers_plan


def test_reading_by_name_scans_only_the_current_run(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for rows in (5, 7):
        wh.write_layer("numbers", {"n": spark.range(rows)})
    text = plan_text(spark.table("numbers.n"))
    assert any("PartitionFilters" in line and "run_id" in line and "subquery" in line for line in text.splitlines())


def test_sales_lines_move_only_to_meet_their_customers(spark, monkeypatch):
    lines = spark.range(40).select(
        F.concat(F.lit("SO"), "id").alias("sls_ord_num"),
        F.concat(F.lit("P"), F.col("id") % 7).alias("sls_prd_key"),
        (F.col("id") % 5).alias("sls_cust_id"),
        *[F.lit(None).cast("date").alias(c) for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")],
        *[F.lit(1).alias(c) for c in ("sls_sales", "sls_quantity", "sls_price")],
    )
    # P1 has two products, P6 has none.
    products = spark.createDataFrame([(f"P{n % 6}", n) for n in (0, 1, 2, 3, 4, 5, 7)], "product_number string, product_key long")
    customers = spark.range(4).select(F.col("id").alias("customer_id"), (F.col("id") + 100).alias("customer_key"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        few = gold.build_fact_sales(lines, products, customers)
        assert "hashpartitioning(sls_prd_key" not in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(joins, "COPIED_ROWS", 6)
        many = gold.build_fact_sales(lines, products, customers)
        assert "hashpartitioning(sls_prd_key" in many._jdf.queryExecution().executedPlan().toString()
        keys = lambda fact: sorted(((r.order_number, r.product_key, r.customer_key) for r in fact.collect()), key=str)
        found = {n % 7: [p for p in (0, 1, 2, 3, 4, 5, 7) if p % 6 == n % 7] or [None] for n in range(7)}
        expected = [(f"SO{n}", p, 100 + n % 5 if n % 5 < 4 else None) for n in range(40) for p in found[n % 7]]
        assert keys(few) == keys(many) == sorted(expected, key=str)
    finally:
        spark.conf.set(threshold, before)


def test_customer_tables_are_not_copied_to_every_executor(spark):
    keys = spark.range(40).select(F.col("id").alias("cst_id"), F.col("id").cast("string").alias("cst_key"))
    names = ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"]
    customers = keys.select("*", *[F.lit("x").alias(c) for c in names])
    erp = keys.select(F.col("cst_key").alias("cid"), F.lit("x").alias("bdate"), F.lit("x").alias("gen"), F.lit("x").alias("cntry"))
    dimension = gold.enrich_customers(customers, erp, erp)
    fanout = checks.customer_fanout_violations(customers, erp, erp)
    assert "Broadcast" not in plan_text(dimension) and "Broadcast" not in plan_text(fanout)
    assert dimension.count() == 40 and fanout.count() == 0


def test_reference_checks_do_not_copy_customer_keys_to_every_executor(spark):
    keys = spark.range(40).select(F.col("id").cast("string").alias("cid"))
    known = keys.where("cid != '7'")
    found = [
        checks.demographics_reference_violations(keys, known.withColumnRenamed("cid", "cst_key")),
        checks.location_reference_violations(keys, known),
        checks.location_reference_plain_violations(keys, known),
    ]
    for violations in found:
        assert "Broadcast" not in plan_text(violations)
        assert [r.cid for r in violations.collect()] == ["7"]


def test_numbered_rows_stay_in_their_partitions(spark):
    from quarry.operators.keys import gapless_key

    text = plan_text(gapless_key(spark.range(40).toDF("a"), [("a", "asc_nulls_last")], "k"))
    assert text.count("Arguments: hashpartitioning(_pid") == 1  # the sizes of the partitions
