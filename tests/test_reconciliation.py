"""Reconciliation of layers: lost and doubled rows show up even if they cancel out."""

from quarry.plans.reconciliation import layer_reconciliation, reconcile


def test_losses_and_copies_are_told_apart(spark):
    source = spark.createDataFrame([(1, 10), (1, 10), (2, None), (3, 5), (None, 1)], "id int, amount int")
    table = spark.createDataFrame([(1, 10), (2, None), (2, None), (3, 5), (3, 5)], "key int, amount int")
    assert tuple(reconcile(source, table, {"id": "key"}, ("amount", "amount")).first()) == (5, 5, 2, 2, 26, 20)
    assert tuple(reconcile(source, table, {}).first()) == (5, 5, 0, 0, None, None)
    assert tuple(reconcile(source.limit(0), table.limit(0), {"id": "key"}, ("amount", "amount")).first()) == (0,) * 6


def test_all_layers_add_up(spark, small_dir):
    rows = {(r.layer, r.table_name): r for r in layer_reconciliation(spark, small_dir).collect()}
    assert len(rows) == 9
    assert all(r.row_count == r.source_rows - r.dropped + r.added for r in rows.values())
    assert all(r.added == 0 for (layer, _), r in rows.items() if layer == "silver")
    sales, fact = rows["silver", "crm_sales_details"], rows["gold", "fact_sales"]
    assert sales.dropped == fact.dropped == 0 and sales.amount == fact.source_amount
    products = spark.table("silver.crm_prd_info")
    assert rows["gold", "dim_products"].dropped == products.filter("prd_end_dt IS NOT NULL").count()
    customers = spark.read.parquet(f"{small_dir}/crm_cust_info.parquet")
    kept = customers.select("cst_id").dropna().distinct().count()
    assert rows["silver", "crm_cust_info"].dropped == customers.count() - kept

def test_reconciling_moves_no_amounts(spark):
    rows = spark.createDataFrame([("a", 5), ("a", None), ("b", 2), (None, 1)], "k string, v int")
    kept = spark.createDataFrame([("a", 5), ("c", 3), ("c", 3), (None, 1)], "k string, v int")
    compared = reconcile(rows, kept, {"k": "k"}, ("v", "v"))
    assert [tuple(r) for r in compared.collect()] == [(4, 4, 2, 2, 8, 12)]
    assert "sum(source_amount" not in compared._jdf.queryExecution().executedPlan().toString()
