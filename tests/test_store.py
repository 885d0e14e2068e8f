"""All-or-nothing layer publication, reruns and the audit table."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from quarry.plans import loads
from quarry.plans.store import LAYER_ROW, AuditRow, LayerWriteError, Warehouse
from quarry.schemas import TABLE_ORDER
from quarry.session import RunSettings
from quarry.sources.extracts import parse_lines
from quarry.sources.tables import read_raw
from tests.conftest import data_root


def test_failed_refresh_keeps_previous_layer(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001"))
    first, _ = loads.load_bronze_copy(wh, raw)
    before = {t: sorted(map(tuple, wh.read("bronze", t).collect()), key=str) for t in TABLE_ORDER}

    broken = dict(raw)
    # the last table of the layer fails while it is written
    broken["erp_px_cat_g1v2"] = raw["erp_px_cat_g1v2"].select(
        F.raise_error(F.lit("made-up failure")).cast("string").alias("id"), "cat", "subcat", "maintenance"
    )
    with pytest.raises(LayerWriteError) as err:
        loads.load_bronze_copy(wh, broken)
    assert err.value.table == "erp_px_cat_g1v2"
    assert err.value.audit[-1].error_code is not None
    assert wh.current_run("bronze") == first
    after = {t: sorted(map(tuple, wh.read("bronze", t).collect()), key=str) for t in TABLE_ORDER}
    assert after == before


def test_rerun_replaces_instead_of_adding(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001"))
    run = RunSettings()
    counts = []
    for _ in range(2):
        bronze_run, _ = loads.load_bronze_copy(wh, raw)
        silver_run, _ = loads.load_silver(wh, wh.read_layer("bronze", TABLE_ORDER, bronze_run), run)
        counts.append({r.table_name: r.row_count for r in wh.row_counts("silver", TABLE_ORDER, silver_run).collect()})
        rows = sorted(map(tuple, wh.read("silver", "crm_cust_info").collect()), key=str)
        counts[-1]["rows"] = rows
    assert counts[0] == counts[1]
    assert spark.table("silver.crm_cust_info").count() == counts[0]["crm_cust_info"]


def test_audit_rows_record_counts_and_errors(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001"))
    _, audit = loads.load_bronze_copy(wh, raw)
    stored = {r.table_name: r for r in wh.record_audit(audit).collect()}
    assert stored["crm_sales_details"].rows_written == raw["crm_sales_details"].count()
    assert all(r.error_code is None for r in stored.values())
    layer = stored[LAYER_ROW]
    assert layer.rows_written == sum(stored[t].rows_written for t in TABLE_ORDER)
    assert layer.seconds >= max(stored[t].seconds for t in TABLE_ORDER)


def test_gold_tables_are_readable_by_name_and_consistent(spark, tmp_path):
    from pyspark.sql import functions as F

    from quarry.plans.silver import build_silver

    wh = Warehouse(spark, str(tmp_path / "wh"))
    silver = build_silver(read_raw(spark, os.path.join(data_root(), "odd")), RunSettings())
    run_id, _ = loads.publish_gold(wh, silver)
    fact, customers, products = (spark.table(f"gold.{t}") for t in ["fact_sales", "dim_customers", "dim_products"])
    assert fact.count() == wh.read("gold", "fact_sales", run_id).count()
    dangling_customers = fact.filter(F.col("customer_key").isNotNull()).join(customers, "customer_key", "left_anti")
    dangling_products = fact.filter(F.col("product_key").isNotNull()).join(products, "product_key", "left_anti")
    assert dangling_customers.count() == 0 and dangling_products.count() == 0
    assert customers.agg(F.max("customer_key")).head()[0] == customers.count()


def test_reading_leaves_a_commit_in_progress_alone(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.current_run("bronze") is None and not os.path.exists(wh.root)
    unfinished = tmp_path / "wh/bronze/_commits/_temporary/0/part"
    unfinished.mkdir(parents=True)
    assert wh.current_run("bronze") is None
    assert unfinished.exists()


def test_report_has_files_with_only_a_header(spark):
    lines = spark.createDataFrame(
        [
            ("d1/source_erp/loc_a101.csv", 1, "CID,CNTRY"),
            ("d1/source_erp/cust_az12.csv", 1, "CID,BDATE,GEN"),
            ("d1/source_erp/cust_az12.csv", 2, "AW1,1990-01-01,Male"),
            ("d2/source_erp/loc_a101.csv", 1, "CID,CNTRY"),
            ("d2/source_erp/loc_a101.csv", 2, "AW-1,DE,surplus"),
            ("d2/source_erp/loc_a101.csv", 3, "AW-2,US"),
        ],
        "file_name string, line_no int, line string",
    )
    report = {tuple(r) for r in loads.delivery_report(lines, parse_lines(lines)).collect()}
    assert report == {
        ("d1/source_erp/loc_a101.csv", "erp_loc_a101", 0, 0, 0),
        ("d1/source_erp/cust_az12.csv", "erp_cust_az12", 1, 0, 1),
        ("d2/source_erp/loc_a101.csv", "erp_loc_a101", 2, 1, 0),
    }


def test_names_switch_together_and_other_tables_stay(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    numbers = lambda n: spark.range(n).select(F.lit(n).alias("n"))
    wh.write_layer("pairs", {"a": numbers(2), "b": numbers(2), "c": numbers(9)})
    both = "SELECT (SELECT max(n) FROM pairs.a), (SELECT max(n) FROM pairs.b), (SELECT count(*) FROM pairs.c)"
    run_id, _ = wh.write_layer("pairs", {"a": numbers(3), "b": numbers(3)}, publish=False)
    assert tuple(spark.sql(both).head()) == (2, 2, 9)  # written, but not published yet
    wh.commit("pairs", run_id, ["a", "b"])
    assert tuple(spark.sql(both).head()) == (3, 3, 9)  # one row switches both names
    assert wh.read("pairs", "c").count() == 9


def test_jobs_record_audit_rows_at_the_same_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def append(job):
        for k in range(4):
            Warehouse(spark, wh.root).record_audit([AuditRow(f"run {job}.{k}", "silver", "t", k, 0.5)])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(append, range(4)))
    assert {r.run_id for r in spark.table("audit.loads").collect()} == {f"run {j}.{k}" for j in range(4) for k in range(4)}


def test_cleaning_removes_superseded_and_failed_runs_only(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    numbers = lambda n: spark.range(n)
    other = Warehouse(spark, wh.root)
    other.write_layer("kept", {"a": numbers(1)})  # another job's run
    for n in (2, 3, 4):
        wh.write_layer("kept", {"a": numbers(n), "b": numbers(n)})
    with pytest.raises(LayerWriteError):
        wh.write_layer("kept", {"a": numbers(50), "b": numbers(1).select(F.raise_error(F.lit("made-up failure")))})
    unpublished, _ = wh.write_layer("kept", {"a": numbers(7)}, publish=False)
    wh._written["kept", "running", "b"] = "unfinished"
    before = spark.table("kept.a").count()
    assert len(wh.clean(keep=2)) == 4 and wh.stored_rows("kept", "a") == 1 + 3 + 4 + 7
    assert len(wh.clean()) == 2 and wh.clean() == []
    assert wh.stored_rows("kept", "a") == 1 + 4 + 7 and wh.stored_rows("kept", "b") == 4
    assert spark.table("kept.a").count() == before == 4
    wh.commit("kept", unpublished, ["a"])
    assert spark.table("kept.a").count() == 7
    with pytest.raises(ValueError):
        wh.clean(keep=0)


def test_repeated_refreshes_leave_one_copy(spark, small_dir):
    rows = loads.warehouse_cleanup(spark, small_dir).collect()
    assert len(rows) == 15 and all(r.stored_rows == r.row_count for r in rows)
    raw = read_raw(spark, small_dir)
    assert {r.table_name: r.row_count for r in rows if r.layer == "bronze"} == {t: raw[t].count() for t in TABLE_ORDER}


def test_a_last_delivery_of_headers_only_empties_bronze(spark, tmp_path):
    lines = [
        ("d1/source_erp/loc_a101.csv", 1, "CID,CNTRY"),
        ("d1/source_erp/loc_a101.csv", 2, "AW-1,DE"),
        ("d2/source_erp/loc_a101.csv", 1, "CID,CNTRY"),
        ("d3/source_erp/loc_a101.csv", 1, "CID,CNTRY"),
        ("d3/source_erp/loc_a101.csv", 2, "AW-1,DE,surplus"),
    ]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(tmp_path / "extract_lines.parquet"))
    loads.bronze_load(spark, str(tmp_path)).collect()
    assert spark.table("bronze.erp_loc_a101").count() == 0


def test_bronze_copies_keep_every_character(spark, tmp_path):
    raw = dict(read_raw(spark, os.path.join(data_root(), "sf0.001")))
    padded = "x" * 48 + " " * 5
    raw["erp_px_cat_g1v2"] = spark.createDataFrame([(padded, None, None, None)], raw["erp_px_cat_g1v2"].schema)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_bronze_copy(wh, raw)
    assert wh.read("bronze", "erp_px_cat_g1v2").head().id == padded


def test_audit_names_tables_that_were_not_reached(spark, small_dir, monkeypatch):
    def broken(spark, base_dir):
        raw = dict(read_raw(spark, base_dir))
        raw["crm_cust_info"] = raw["crm_cust_info"].withColumn("cst_key", F.raise_error(F.lit("made-up failure")).cast("string"))
        return raw

    monkeypatch.setattr(loads, "read_raw", broken)
    rows = loads.load_audit(spark, small_dir).collect()
    assert len({(r.layer, r.table_name) for r in rows}) == len(rows) == 12
    assert {r.error_code for r in rows if r.layer == "silver"} == {"NOT_REACHED"}
