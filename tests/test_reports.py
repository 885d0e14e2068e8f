"""The sales reports against figures worked out by hand for a small star schema."""

import datetime as dt

import pytest

from quarry.plans import reports
from quarry.schemas import GOLD

JAN, FEB = dt.date(2024, 1, 10), dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def star(spark):
    customers = [
        (1, 11, "C1", "Ann", "Lee", "Germany", "Single", "Female", dt.date(1990, 5, 1), None),
        (2, 12, "C2", "Bo", "Ray", "Germany", "Married", "Male", None, None),
        (3, 13, "C3", "Cy", "Poe", None, "n/a", "n/a", dt.date(1950, 1, 1), None),
        (4, 14, "C4", "Di", "Fox", "France", "n/a", "Female", None, None),
    ]
    products = [
        (1, 21, "P1", "Tent", "A_B", "Camping", "Tents", "Yes", 5, "Road", JAN),
        (2, 22, "P2", "Stove", "A_C", "Camping", "Stoves", "No", 5, "Road", JAN),
        (3, 23, "P3", "Unsold", "A_C", "Water", "Bottles", "No", 5, "Touring", JAN),
    ]
    sales = [
        ("o1", 1, 1, JAN, dt.date(2024, 1, 12), dt.date(2024, 1, 20), 100, 2, 50),
        ("o1", 2, 1, JAN, dt.date(2024, 1, 25), dt.date(2024, 1, 20), 40, 1, 40),
        ("o2", 1, 2, FEB, None, dt.date(2024, 2, 9), 60, 1, 60),
        ("o3", None, 3, FEB, FEB, FEB, None, 1, None),
        ("o4", 2, None, None, None, None, 7, 1, 7),
    ]
    rows = {"dim_customers": customers, "dim_products": products, "fact_sales": sales}
    return {name: spark.createDataFrame(rows[name], GOLD[name]) for name in rows}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_months(star):
    assert _rows(reports.monthly_sales(star["fact_sales"])) == [
        (None, 7, 1, 1, 1),
        (JAN.replace(day=1), 140, 3, 1, 2),
        (FEB, 60, 2, 2, 2),
    ]


def test_categories_and_years(star):
    assert _rows(reports.category_year_sales(star["fact_sales"], star["dim_products"])) == sorted(
        [
            ("Camping", "Tents", 2024, 160, 3, 2),
            ("Camping", "Stoves", 2024, 40, 1, 1),
            ("Camping", "Stoves", None, 7, 1, 1),
            (None, None, 2024, 0, 1, 1),
        ],
        key=str,
    )


def test_countries(star):
    assert _rows(reports.country_sales(star["fact_sales"], star["dim_customers"])) == [("Germany", 200, 2, 2), (None, 7, 1, 2)]


def test_top_customers(star):
    got = reports.top_customers(star["fact_sales"], star["dim_customers"], k=2)
    assert _rows(got) == [(1, 1, 11, "Ann", "Lee", 140), (2, 2, 12, "Bo", "Ray", 60)]


def test_customer_summaries(star):
    assert _rows(reports.customer_summary(star["fact_sales"], star["dim_customers"])) == [
        (1, 11, JAN, JAN, 1, 2, 140),
        (2, 12, FEB, FEB, 1, 1, 60),
        (3, 13, FEB, FEB, 1, 1, 0),
        (4, 14, None, None, 0, 0, 0),
    ]


def test_products_ranked_within_categories(star):
    got = {r.product_number: r.asDict() for r in reports.product_ranking(star["fact_sales"], star["dim_products"]).collect()}
    assert [(got[p]["revenue"], got[p]["quantity"], got[p]["lines"]) for p in ("P1", "P2", "P3")] == [(160, 3, 2), (47, 2, 2), (0, 0, 0)]
    ranks = {p: next(v for k, v in row.items() if "rank" in k) for p, row in got.items()}
    assert ranks == {"P1": 1, "P2": 2, "P3": 1}


def test_shipping_delays(star):
    got = {r.order_month: tuple(r)[1:] for r in reports.shipping_delay(star["fact_sales"]).collect()}
    assert got == {None: (None, 0, 1, 1), JAN.replace(day=1): (8.5, 1, 0, 2), FEB: (0.0, 0, 1, 2)}


def test_order_totals(star):
    got = _rows(reports.order_summary(star["fact_sales"]))
    assert got == [("o1", JAN, 2, 140, 3, 1), ("o2", FEB, 1, 60, 1, 1), ("o3", FEB, 1, 0, 1, 1), ("o4", None, 1, 7, 1, 0)]


def test_rollup_has_subtotals(star):
    got = set(map(tuple, reports.line_category_rollup(star["fact_sales"], star["dim_products"]).collect()))
    assert got == {
        (0, None, None, 207, 5),
        (1, "Road", None, 207, 4),
        (1, None, None, 0, 1),
        (2, "Road", "Camping", 207, 4),
        (2, None, None, 0, 1),
    }


def test_ages_and_genders(star):
    got = reports.age_gender_sales(star["fact_sales"], star["dim_customers"], dt.date(2025, 1, 1))
    assert _rows(got) == [("25-34", "Female", 1, 140), ("65+", "n/a", 1, 0), (reports.UNKNOWN_AGE, "Male", 1, 60)]


def test_cohorts(star):
    assert _rows(reports.cohort_revenue(star["fact_sales"])) == [(2024, 2024, 3, 200, 4)]


def test_margins_take_the_cost_of_the_order_date(spark):
    day = lambda d: dt.date(2024, 1, d)
    products = [
        ("P1", "A", 10, day(1), day(9)),
        ("P1", "A", 20, day(10), None),
        ("P1", "B", 5, day(10), None),
        ("P1", "A", 15, day(10), None),
        ("P1", "A", 15, day(10), None),
    ]
    sales = [
        ("P1", day(9), 100, 2),
        ("P1", day(9), 100, 2),
        ("P1", day(10), 50, 1),
        ("P1", day(11), None, 1),
        ("P1", None, 8, 1),
        ("P2", day(11), 9, 1),
        (None, day(11), 9, 1),
    ]
    products = spark.createDataFrame(products, "prd_key string, cat_id string, prd_cost int, prd_start_dt date, prd_end_dt date")
    sales = spark.createDataFrame(sales, "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    assert _rows(reports.category_margin(sales, products)) == sorted(
        [("A", 2024, 250, 55, 195, 3, 1), (None, None, 0, 0, 0, 0, 1), (None, 2024, 0, 0, 0, 0, 2)], key=str
    )


def test_rfm_scores_share_classes_between_equals(spark):
    rows = [(k, k, None, JAN if k > 2 else None, k % 2 + 1, 1, k * 10) for k in range(1, 11)] + [(11, 11, None, None, 0, 0, 0)]
    names = "customer_key long, customer_id long, first_order date, last_order date, orders long, lines long, revenue long"
    got = {r.customer_key: tuple(r)[-3:] for r in reports.rfm_scores(spark.createDataFrame(rows, names)).collect()}
    # Two of ten buyers have no date, five have one order, and all revenues differ.
    assert got == {k: (2 if k > 2 else 1, 3 if k % 2 else 1, 1 + (k - 1) // 2) for k in range(1, 11)}
