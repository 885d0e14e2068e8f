"""Tables that outlive a refresh: customer keys from a register, and the fact in yearly parts."""

import pytest
from pyspark.sql import functions as F

from quarry.plans.layers import Layers
from quarry.plans.stable_keys import DIMENSION, REGISTER, refresh_stable_customers
from quarry.plans.store import LayerWriteError, Warehouse
from quarry.plans.yearly import FACT, YEAR, publish_by_year, replace_years
from quarry.schemas import SILVER
from tests.test_plans import plan_text


def _silver(spark, ids, cid="C1"):
    rows = {
        "crm_cust_info": [(i, f"C{i}", "Ann", "Lee", "n/a", "n/a", None, None) for i in ids],
        "erp_cust_az12": [(cid, None, "n/a", None)] * 2,  # repeated, so one customer has two rows
        "erp_loc_a101": [],
    }
    return {name: spark.createDataFrame(rows[name], SILVER[name]) for name in rows}


def test_customers_keep_their_keys(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    keys = lambda ids: sorted((r.customer_id, r.customer_key) for r in refresh_stable_customers(wh, _silver(spark, ids)).collect())
    assert keys([5, 9]) == [(5, 1), (9, 2)]
    assert keys([9, 1, 7]) == [(1, 3), (1, 3), (7, 4), (9, 2)]
    assert keys([5, 1, 2]) == [(1, 3), (1, 3), (2, 5), (5, 1)]
    assert keys([5, 1, 2]) == [(1, 3), (1, 3), (2, 5), (5, 1)]
    assert keys([]) == []

    broken = _silver(spark, [5, 100])
    broken["erp_loc_a101"] = broken["erp_cust_az12"].select("cid", F.raise_error(F.lit("made-up failure")).cast("string").alias("cntry"))
    broken["crm_cust_info"] = _silver(spark, [1, 100])["crm_cust_info"]
    with pytest.raises(LayerWriteError):
        refresh_stable_customers(wh, broken)
    assert spark.table(f"gold.{REGISTER}").count() == 5 and spark.table(f"gold.{DIMENSION}").count() == 0


def test_years_are_replaced_alone(spark, small_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    silver = Layers(spark, small_dir).silver
    publish_by_year(wh, silver)
    named = lambda: spark.table(f"gold.{FACT}")
    count = lambda: {r[YEAR]: r["count"] for r in named().groupBy(YEAR).count().collect()}
    rows = lambda: sorted(map(tuple, named().collect()), key=str)
    before, counts = rows(), count()
    assert {2023, 2024, None} <= counts.keys() and named().schema[YEAR].dataType.simpleString() == "int"

    sales = silver["crm_sales_details"]
    replace_years(wh, sales, [2023, None])
    assert rows() == before

    # 2023 has lost all its lines, 2022 isn't replaced, and no line without a date is left.
    fewer = sales.filter("sls_order_dt >= DATE '2024-01-01' or (sls_order_dt is null and sls_sales < 0)")
    replace_years(wh, fewer, [2023, None])
    expected = {year: n for year, n in counts.items() if year not in (2023, None)}
    assert count() == expected
    replace_years(wh, sales, [2023, None])
    assert rows() == before
    publish_by_year(wh, silver)
    assert count() == counts

    scan = next(line for line in plan_text(named().where(f"{YEAR} = 2024")).splitlines() if "PartitionFilters" in line and YEAR in line)
    assert f"{YEAR}#" in scan and "= 2024" in scan
