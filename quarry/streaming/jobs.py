"""Streaming jobs that feed the shared warehouse from the raw sales table of a folder.

Each job processes the files that are there and ends. The next call for the same folder
goes on from its checkpoint, so it adds only files that have arrived since.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.gold import GOLD_TABLES
from quarry.plans.layers import Layers
from quarry.plans.store import Warehouse, new_run_id
from quarry.schemas import GOLD, LOAD_TIME_COLUMN, SILVER
from quarry.streaming.sales import stream_daily_totals, stream_fact_enrichment, stream_sales_to_silver


def sales_path(base_dir: str) -> str:
    """The raw sales table, a file or a folder of files."""
    return f"{base_dir.rstrip('/')}/crm_sales_details.parquet"


def _resume(wh: Warehouse, job: str, base_dir: str, prepare: Callable[[str], None] = lambda run_id: None) -> str:
    """The run that ``job`` keeps for this source; ``prepare`` sets up a new one first.

    A run counts only once it is prepared, so a stop in between leads to another new run.
    """
    name = f"{job}-{hashlib.sha256(sales_path(base_dir).encode()).hexdigest()[:16]}"
    run_id = wh.current_runs("streams").get(name)
    if run_id is None:
        run_id = new_run_id()
        prepare(run_id)
        wh.commit("streams", run_id, [name])
    return run_id


def _make_current(wh: Warehouse, layer: str, run_id: str, tables: list[str]) -> None:
    current = wh.current_runs(layer)
    if any(current.get(t) != run_id for t in tables):
        wh.publish(layer, run_id, tables)


def sales_stream_to_silver(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw sales lines through the cleaning rules into the silver sales table."""
    wh = Warehouse.shared(spark)

    def prepare(run_id: str) -> None:
        empty = spark.createDataFrame([], SILVER["crm_sales_details"])
        wh.write_layer("silver", {"crm_sales_details": empty}, run_id, publish=False)

    run_id = _resume(wh, "sales_to_silver", base_dir, prepare)
    target = wh.run_path("silver", run_id, "crm_sales_details")
    lines = stream_sales_to_silver(spark, sales_path(base_dir), target, f"{wh.root}/streams/{run_id}")
    _make_current(wh, "silver", run_id, ["crm_sales_details"])
    return lines.drop(LOAD_TIME_COLUMN)


def fact_sales_stream_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw sales lines into the gold fact, with keys of dimensions built beforehand.

    The dimensions stay as they were when the stream first started, and are published with the fact.
    """
    wh = Warehouse.shared(spark)

    def prepare(run_id: str) -> None:
        tables = Layers(spark, base_dir).gold | {"fact_sales": spark.createDataFrame([], GOLD["fact_sales"])}
        wh.write_layer("gold", tables, run_id, publish=False)

    run_id = _resume(wh, "fact_sales", base_dir, prepare)
    dims = wh.read_layer("gold", ["dim_products", "dim_customers"], run_id)
    target = wh.run_path("gold", run_id, "fact_sales")
    checkpoint = f"{wh.root}/streams/{run_id}"
    fact = stream_fact_enrichment(spark, sales_path(base_dir), *dims.values(), target, checkpoint)
    _make_current(wh, "gold", run_id, GOLD_TABLES)
    return fact


def sales_stream_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw sales lines into stored running totals per order date."""
    wh = Warehouse.shared(spark)
    run_id = _resume(wh, "daily_totals", base_dir)
    state = f"{wh.root}/daily_totals/{run_id}"
    return stream_daily_totals(spark, sales_path(base_dir), state, f"{wh.root}/streams/{run_id}")
