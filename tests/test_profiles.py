"""Sketch-based profiles against exact DuckDB figures, within their error bounds."""

import datetime as dt
import os

import pytest

from quarry.plans import profiles
from quarry.plans.silver import silver_sales
from quarry.schemas import BRONZE
from tests.compare import duckdb_rows
from tests.conftest import data_root


def _within(estimate, exact, rel):
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= rel * exact


def test_column_profile_is_exact_on_counts_and_close_on_distincts(spark):
    base = os.path.join(data_root(), "sf0.01")
    got = {(r.table_name, r.column_name): r for r in profiles.approx_column_profile(spark, base).collect()}
    assert len(got) == sum(len(s.fields) for s in BRONZE.values())
    for table, schema in BRONZE.items():
        for f in schema.fields:
            sql = f"SELECT count(*), count(*) - count({f.name}), count(DISTINCT {f.name}) FROM {table}"
            (rows, nulls, distinct), = duckdb_rows(sql, base)[1]
            r = got[(table, f.name)]
            assert (r.row_count, r.nulls) == (rows, nulls), (table, f.name)
            assert _within(r.approx_distinct, distinct, 0.05), (table, f.name, r.approx_distinct, distinct)


def test_distinct_customers_by_month(spark):
    base = os.path.join(data_root(), "odd")
    got = {r.order_month: r for r in profiles.approx_distinct_customers_by_month(spark, base).collect()}
    sql = (
        "SELECT CAST(date_trunc('month', sls_order_dt) AS DATE), count(*), "
        "count(DISTINCT sls_cust_id) FROM s_sales GROUP BY 1"
    )
    exact = duckdb_rows(sql, base, {"s_sales": silver_sales(spark, base).toArrow()})[1]
    assert len(exact) == len(got)
    for month, lines, distinct in exact:
        assert got[month].lines == lines
        assert _within(got[month].approx_customers, distinct, 0.05)


def test_order_value_quantiles(spark):
    base = os.path.join(data_root(), "odd")
    got = {r.order_year: r for r in profiles.approx_order_value_quantiles(spark, base).collect()}
    sql = """
    WITH orders AS (SELECT sls_ord_num, coalesce(sum(sls_sales), 0) AS v, min(sls_order_dt) AS d
               FROM s_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1),
    ranked AS (SELECT year(d) AS y, v, row_number() OVER (PARTITION BY year(d) ORDER BY v) AS r,
                      count(*) OVER (PARTITION BY year(d)) AS n FROM orders)
    SELECT y, max(n), min(v) FILTER (WHERE r >= ceil(0.5 * n)), min(v) FILTER (WHERE r >= ceil(0.9 * n))
    FROM ranked GROUP BY y
    """
    exact = duckdb_rows(sql, base, {"s_sales": silver_sales(spark, base).toArrow()})[1]
    assert len(exact) == len(got)
    for year, n, p50, p90 in exact:
        r = got[year]
        assert r.orders == n
        assert _within(r.p50, p50, 0.01) and _within(r.p90, p90, 0.01), (year, r, p50, p90)


def test_quantiles_of_sparse_values(spark):
    values = [-500, 0, 3, 1000, 5_000_000, 5_000_000, 7, 900_000, 40, 2]
    sales = spark.createDataFrame(
        [(f"SO{k}", v, dt.date(2024, 1, 1)) for k, v in enumerate(values)], "sls_ord_num string, sls_sales int, sls_order_dt date"
    )
    (row,) = profiles.order_value_quantiles(sales).collect()
    exact = sorted(values)
    assert (row.order_year, row.orders) == (2024, 10)
    assert row.p50 == pytest.approx(exact[4], rel=0.01) and row.p90 == pytest.approx(exact[8], rel=0.01)
