"""Property tests: custom operators equal their window-function definitions on random tables."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.history import close_validity, first_per_key
from quarry.operators.keys import gapless_key
from quarry.operators.ranking import rank_within_groups
from quarry.plans import silver
from quarry.session import RunSettings
from quarry.sources.tables import read_raw
from tests.conftest import data_root

KEYS = st.sampled_from(["a", "b", None])
DATES = st.sampled_from([dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2021, 5, 1), None])
SMALL = st.sampled_from([1, 2, 3, None])
ROWS = st.lists(st.tuples(KEYS, DATES, SMALL), min_size=0, max_size=40)
SCHEMA = "k string, d date, v int"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


@SETTINGS
@given(rows=ROWS)
def test_first_per_key_property(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    order = [("d", "desc_nulls_first"), ("v", "asc_nulls_last")]
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_first(), F.col("v").asc_nulls_last())
    expected = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    got = first_per_key(df, ["k"], order)
    # rows equal under the order may differ only in nothing (all columns are ordered)
    assert _bag(got) == _bag(expected)


@SETTINGS
@given(rows=ROWS)
def test_close_validity_property(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_last(), F.col("v").asc_nulls_last())
    expected = df.withColumn("e", F.date_sub(F.lead("d").over(w), 1))
    got = close_validity(df, ["k"], "d", "e", ["v"], chunk_rows=3)
    assert _bag(got) == _bag(expected)


@SETTINGS
@given(rows=ROWS)
def test_rank_and_keys_property(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_last())
    assert _bag(rank_within_groups(df, ["k"], "v", "r", num_partitions=3)) == _bag(df.withColumn("r", F.rank().over(w)))
    order = [("k", "asc_nulls_last"), ("d", "asc_nulls_last"), ("v", "asc_nulls_last")]
    keyed = gapless_key(df, order, "key", num_partitions=3)
    assert sorted(r.key for r in keyed.collect()) == list(range(1, len(rows) + 1))


def test_silver_builds_keep_row_counts_and_one_open_version(spark):
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    built = silver.build_silver(raw, RunSettings())
    for name in ["crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]:
        assert built[name].count() == raw[name].count(), name
    products = silver.clean_products(raw["crm_prd_info"], keep_raw=True)
    dated = products.groupBy("_raw_key").agg(
        F.count_if(F.col("prd_start_dt").isNull()).alias("undated"), F.count_if(F.col("prd_end_dt").isNull()).alias("open")
    )
    assert dated.filter((F.col("undated") == 0) & (F.col("open") != 1)).count() == 0
