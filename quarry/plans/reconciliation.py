"""Row counts and sales amounts from layer to layer, so that lost or doubled rows show up."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.gold import GOLD_TABLES, publish_gold
from quarry.plans.loads import load_silver
from quarry.plans.store import Warehouse
from quarry.schemas import TABLE_ORDER
from quarry.session import RunSettings
from quarry.sources.tables import read_raw

#: Columns that a silver table takes over unchanged from its raw table, by which rows are followed.
SILVER_KEPT = {
    "crm_cust_info": ["cst_id"],
    "crm_prd_info": ["prd_id"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}

#: Per gold table: its silver table, and that table's columns under their gold names.
GOLD_KEPT = {
    "dim_customers": ("crm_cust_info", {"cst_id": "customer_id"}),
    "dim_products": (
        "crm_prd_info",
        {"prd_id": "product_id", "prd_key": "product_number", "cat_id": "category_id", "prd_start_dt": "start_date", "prd_end_dt": None},
    ),
    "fact_sales": (
        "crm_sales_details",
        {"sls_ord_num": "order_number", "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
         "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"},
    ),
}


def reconcile(source: DataFrame, table: DataFrame, kept: Mapping[str, str | None], amounts: tuple[str, str] | None = None) -> DataFrame:
    """One row on how the rows of ``table`` came from those of ``source``.

    ``kept`` names source columns and what they are called in ``table`` (None: always NULL there).
    Rows that agree in them are counted on both sides: those missing in ``table`` were dropped,
    those too many were added, so a loss isn't hidden by rows doubled elsewhere. Without such
    columns only the totals are compared. ``amounts`` are the columns to sum on each side.
    """
    before = source.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(kept)], F.lit(-1).alias("more"))
    after = table.select(
        *[F.col(c).alias(f"_k{i}") if c else F.lit(None).alias(f"_k{i}") for i, c in enumerate(kept.values())], F.lit(1).alias("more")
    )
    # Only the rows' common columns and a number move; the totals are added up where the rows are.
    alike = before.unionByName(after).groupBy(*[f"_k{i}" for i in range(len(kept))]).agg(F.sum("more").alias("more"))
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name)
    differences = alike.agg(total(F.greatest(-F.col("more"), F.lit(0)), "dropped"), total(F.greatest("more", F.lit(0)), "added"))

    def totals(rows: DataFrame, side: int, count: str, amount: str) -> DataFrame:
        value = total(F.col(amounts[side]).cast("bigint"), amount) if amounts else F.lit(None).cast("bigint").alias(amount)
        return rows.agg(F.count(F.lit(1)).alias(count), value)

    # Each of the three is one row.
    joined = differences.crossJoin(totals(source, 0, "source_rows", "source_amount")).crossJoin(totals(table, 1, "row_count", "amount"))
    return joined.select("source_rows", "row_count", "dropped", "added", "source_amount", "amount")


def reconcile_layers(raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> DataFrame:
    """A row per silver and gold table; silver is compared with raw, gold with silver."""
    rows = []
    for name in TABLE_ORDER:
        amounts = ("sls_sales", "sls_sales") if name == "crm_sales_details" else None
        kept = {c: c for c in SILVER_KEPT.get(name, [])}
        rows.append(("silver", name, reconcile(raw[name], silver[name], kept, amounts)))
    for name, (source, kept) in GOLD_KEPT.items():
        amounts = ("sls_sales", "sales_amount") if name == "fact_sales" else None
        rows.append(("gold", name, reconcile(silver[source], gold[name], kept, amounts)))
    tables = [row.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "*") for layer, name, row in rows]
    return functools.reduce(DataFrame.unionByName, tables)


def layer_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh silver and gold from the raw tables and reconcile the stored layers."""
    wh = Warehouse.shared(spark)
    raw = read_raw(spark, base_dir)
    silver_run, _ = load_silver(wh, raw, RunSettings())
    silver = wh.read_layer("silver", TABLE_ORDER, silver_run)
    gold_run, _ = publish_gold(wh, silver)
    return reconcile_layers(raw, silver, wh.read_layer("gold", GOLD_TABLES, gold_run))
