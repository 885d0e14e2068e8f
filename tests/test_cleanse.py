"""Single-row cleansing rules on small hand-built inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import cleanse as C


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, fn, values, dtype="string"):
    return [r[0] for r in one_column(spark, values, dtype).select(fn(F.col("v"))).collect()]


def test_trim_keeps_tabs(spark):
    assert apply(spark, C.trim_spaces, [" Ada ", "\tBo ", None]) == ["Ada", "\tBo", None]


def test_marital_status(spark):
    got = apply(spark, C.marital_status, [" m ", "D", "s", "Single", "", None, "X"])
    assert got == ["Married", "Divorced", "Single", "n/a", "n/a", "n/a", "n/a"]


def test_crm_gender_rejects_full_words(spark):
    assert apply(spark, C.crm_gender, ["f ", "Male", None, " M"]) == ["Female", "n/a", "n/a", "Male"]


def test_product_line(spark):
    got = apply(spark, C.product_line, ["S ", "r", "Z", None, "M ", "t"])
    assert got == ["Other sale", "Road", "n/a", "n/a", "Mountain", "Touring"]


def test_erp_gender(spark):
    got = apply(spark, C.erp_gender, [" male ", "M", "x", None, " female ", "FEMALE", ""])
    assert got == ["Male", "Male", "n/a", "n/a", "Female", "Female", "n/a"]


def test_country_name(spark):
    got = apply(spark, C.country_name, ["de", " USA", " ", None, " france ", "FR", "United States", "GERMANY", ""])
    assert got == ["Germany", "United States", "n/a", "n/a", "france", "FR", "United States", "Germany", "n/a"]


def test_key_split(spark):
    df = one_column(spark, ["AB-CD-XY-1", "AB", None])
    rows = df.select(C.category_id_from_key("v"), C.product_number_from_key("v")).collect()
    assert [tuple(r) for r in rows] == [("AB_CD", "XY-1"), ("AB", ""), (None, None)]


def test_parse_int_date(spark):
    got = apply(spark, C.parse_int_date, [20240229, 0, 1234, 202401011, None], "int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None]


@pytest.mark.parametrize("bad", [20230230, 20241301, -1234567])
def test_parse_int_date_fails_on_impossible_dates(spark, bad):
    with pytest.raises(Exception):
        one_column(spark, [bad], "int").select(C.parse_int_date("v")).collect()
    assert apply(spark, lambda c: C.parse_int_date(c, strict=False), [bad], "int") == [None]


def test_strip_prefix(spark):
    got = apply(spark, lambda c: C.strip_prefix(c, "NAS"), ["NASX1", "NASNAS1", "NAS", "nasX1", None])
    assert got == ["X1", "NAS1", "", "nasX1", None]


def test_null_if_after(spark):
    as_of = dt.date(2025, 1, 1)
    got = apply(spark, lambda c: C.null_if_after(c, as_of), [dt.date(2025, 1, 2), as_of, dt.date(1900, 1, 1)], "date")
    assert got == [None, as_of, dt.date(1900, 1, 1)]


def test_remove_char(spark):
    assert apply(spark, lambda c: C.remove_char(c, "-"), ["C-U-1", None]) == ["CU1", None]


def test_first_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    assert [r[0] for r in df.select(C.first_known(["crm", "erp"])).collect()] == ["Male", "Female", "n/a"]


# amount, quantity, price -> repaired amount, repaired price, flagged by the amount check
REPAIRS = [
    (20, 2, 10, 20, 10, False),
    (None, 2, 10, 20, 10, False),
    (-5, 2, 10, 20, 10, False),
    (99, 2, 10, 20, 10, False),
    (20, 2, -10, 20, 10, False),
    (20, 2, None, 20, 10, False),
    (25, 2, None, 25, 12, True),
    (30, 2, -10, 20, 15, True),
    (20, 2, 0, 0, 10, True),
    (None, 2, -10, 20, None, False),
    (None, 2, None, None, None, True),
    (20, 0, None, 20, None, False),
    (20, 0, 10, 0, 10, True),
    (-7, 2, None, None, -3, True),
    (20, None, 10, 20, 10, False),
]


def test_amount_and_price_repairs_read_raw_values(spark):
    from quarry.plans.checks import sales_amount_violations

    raw = spark.createDataFrame(
        [(str(i), a, q, p) for i, (a, q, p, *_rest) in enumerate(REPAIRS)],
        "sls_ord_num string, sls_sales int, sls_quantity int, sls_price int",
    )
    fixed = raw.select(
        "sls_ord_num",
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    got = {r.sls_ord_num: (r.sls_sales, r.sls_price) for r in fixed.collect()}
    flagged = {r.sls_ord_num for r in sales_amount_violations(fixed).collect()}
    for i, (_a, _q, _p, amount, price, flag) in enumerate(REPAIRS):
        assert got[str(i)] == (amount, price), REPAIRS[i]
        assert (str(i) in flagged) == flag, REPAIRS[i]
