"""Reading CSV delivery files, the empty typed layer and the star join."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators.joins import star_join
from quarry.plans import loads
from quarry.plans.store import Warehouse
from quarry.schemas import BRONZE, TABLE_ORDER
from quarry.sources.extracts import parse_lines, typed_rows
from quarry.sources.files import read_extract
from tests.conftest import data_root


def _write_delivery(spark, folder, delivery, tmp_path):
    """Write one delivery's lines back out as CSV files (the lines as delivered)."""
    lines = spark.read.parquet(os.path.join(data_root(), folder, "extract_lines.parquet"))
    files = {}
    for r in lines.filter(F.col("file_name").startswith(delivery + "/")).collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    for name, rows in files.items():
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(line for _, line in sorted(rows)) + "\n", encoding="utf-8")
    return lines


def test_clean_delivery_files_read_like_the_line_parser(spark, tmp_path):
    lines = _write_delivery(spark, "sf0.01", "landing/load_00001", tmp_path)
    parsed = parse_lines(lines.filter(F.col("file_name").startswith("landing/load_00001/")))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    run_id, _ = loads.load_bronze_files(wh, str(tmp_path / "landing/load_00001"))
    for table in TABLE_ORDER:
        expected = sorted(map(tuple, typed_rows(parsed, table, keep=[]).collect()), key=str)
        assert sorted(map(tuple, wh.read("bronze", table, run_id).collect()), key=str) == expected, table


def test_bad_delivery_fails_and_keeps_previous_bronze(spark, tmp_path):
    _write_delivery(spark, "sf0.01", "landing/load_00001", tmp_path)
    _write_delivery(spark, "sf0.01", "landing/load_00002", tmp_path)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    good, _ = loads.load_bronze_files(wh, str(tmp_path / "landing/load_00001"))
    with pytest.raises(Exception):
        loads.load_bronze_files(wh, str(tmp_path / "landing/load_00002"))
    assert wh.current_run("bronze") == good


def test_quoted_empty_and_padding(spark, tmp_path):
    # made-up file with padded integers, quoted text and empty fields
    path = tmp_path / "cust_info.csv"
    path.write_text(
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        ' 5 ,K1,"Ann, ""Jr""", Lee ,"",,2020-01-31\n',
        encoding="utf-8",
    )
    rows = read_extract(spark, str(path), "crm_cust_info").collect()
    assert [tuple(r) for r in rows] == [(5, "K1", 'Ann, "Jr"', " Lee ", "", None, dt.date(2020, 1, 31))]
    path.write_text("cst_id,cst_key,a,b,c,d,e\n7,K,A,B,S,M,2020\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_extract(spark, str(path), "crm_cust_info").collect()


def test_define_layer_publishes_empty_typed_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.define_layer("bronze", BRONZE)
    for name, schema in BRONZE.items():
        df = wh.read("bronze", name)
        assert df.count() == 0 and [f.name for f in df.schema.fields] == schema.names


def test_star_join_keeps_unmatched_facts(spark):
    fact = spark.createDataFrame([(1, 10, 5), (2, None, 6), (3, 11, None)], "id int, product_key bigint, customer_key bigint")
    products = spark.createDataFrame([(10, "tent")], "product_key bigint, product_name string")
    customers = spark.createDataFrame([(5, "Ann"), (6, "Bo")], "customer_key bigint, first_name string")
    joined = star_join(fact, [(products, "product_key"), (customers, "customer_key")])
    got = sorted((r.id, r.product_name, r.first_name) for r in joined.collect())
    assert got == [(1, "tent", "Ann"), (2, None, "Bo"), (3, None, None)]


def test_blank_line_fails_a_strict_read_only(spark, tmp_path):
    path = tmp_path / "loc_a101.csv"
    path.write_text("CID,CNTRY\nAW-1,DE\n\nAW-2,US\n", encoding="utf-8")
    assert read_extract(spark, str(path), "erp_loc_a101", strict=False).count() == 2
    with pytest.raises(Exception, match="blank line"):
        read_extract(spark, str(path), "erp_loc_a101").collect()
