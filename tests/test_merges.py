"""Batch merges give the full silver build whatever the split and order."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import merges, silver
from quarry.session import RunSettings
from quarry.sources.tables import read_table
from tests.conftest import data_root


def _batches(df, n, seed):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n))).cache()
    return [tagged.filter(F.col("_b") == i).drop("_b") for i in range(n)]


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1, 0]])
def test_customer_upsert(spark, tmp_path, order):
    base = os.path.join(data_root(), "odd")
    raw = read_table(spark, base, "crm_cust_info")
    table = merges.customer_table(spark, str(tmp_path / "customers"), buckets=4)
    batches = _batches(raw, 3, len(order))
    for i in order:
        merges.upsert_customers(table, batches[i])
    expected = silver.build_customers(raw, RunSettings()).drop("dwh_creation_date")
    assert _bag(merges.merged_customers(table)) == _bag(expected)


@pytest.mark.parametrize("order", [[0, 1, 2], [1, 2, 0]])
def test_product_versions_merge(spark, tmp_path, order):
    base = os.path.join(data_root(), "odd")
    raw = read_table(spark, base, "crm_prd_info")
    table = merges.product_table(spark, str(tmp_path / "products"), buckets=4)
    batches = _batches(raw, 3, len(order))
    for i in order:
        merges.merge_product_versions(table, batches[i])
    expected = silver.build_products(raw, RunSettings()).drop("dwh_creation_date")
    assert _bag(merges.merged_products(table)) == _bag(expected)


def test_later_version_closes_earlier_one(spark, tmp_path):
    import datetime as dt

    table = merges.product_table(spark, str(tmp_path / "products"))
    schema = "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
    first = spark.createDataFrame([(1, "AB-CD-P1", "n", 5, "M", dt.date(2023, 1, 1), None)], schema)
    later = spark.createDataFrame([(2, "AB-CD-P1", "n", 6, "M", dt.date(2024, 3, 1), None)], schema)
    merges.merge_product_versions(table, first)
    merges.merge_product_versions(table, later)
    ends = {r.prd_id: r.prd_end_dt for r in merges.merged_products(table).collect()}
    assert ends == {1: dt.date(2024, 2, 29), 2: None}


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "crm_cust_info")
    table = merges.customer_table(spark, str(tmp_path / "customers"), buckets=8)
    merges.upsert_customers(table, raw)
    one_id = raw.filter(F.col("cst_id").isNotNull()).limit(1)
    before = table.folders()
    merges.upsert_customers(table, one_id)
    after = table.folders()
    assert {b for b in after if before.get(b) != after[b]} == set(table.touched(one_id, F.col("cst_id")))


def test_stopped_merge_can_be_run_again(spark, tmp_path):
    raw = read_table(spark, os.path.join(data_root(), "odd"), "crm_prd_info")
    table = merges.product_table(spark, str(tmp_path / "products"), buckets=4)
    first, second = _batches(raw, 2, 1)
    merges.merge_product_versions(table, first, "first")
    before = _bag(merges.merged_products(table))
    failing = second.withColumn("prd_nm", F.when(F.col("prd_nm") > "", F.raise_error(F.lit("made-up failure"))))
    with pytest.raises(Exception, match="made-up failure"):
        merges.merge_product_versions(table, failing, "second")
    assert _bag(merges.merged_products(table)) == before
    for _ in range(2):
        merges.merge_product_versions(table, second, "second")
    expected = silver.build_products(raw, RunSettings()).drop("dwh_creation_date")
    assert _bag(merges.merged_products(table)) == _bag(expected)
