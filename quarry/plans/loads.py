"""Layer jobs: bronze load, silver load, gold publication and the full refresh.

Every job writes through :class:`quarry.plans.store.Warehouse`, so a layer
is published all at once or not at all, and a rerun replaces it (full
refresh) instead of adding rows. Per-table row counts and timings go to the
warehouse's audit table.
"""

from __future__ import annotations

import types

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.checks import build_quality_summary, twenty_checks
from quarry.plans.gold import GOLD_TABLES, build_gold, publish_gold
from quarry.plans.silver import BUILDERS, build_silver
from quarry.plans.store import LAYER_ROW, NOT_REACHED, AuditRow, LayerWriteError, Warehouse
from quarry.schemas import TABLE_ORDER
from quarry.session import DEFAULT_AS_OF, RunSettings, new_run_dir
from quarry.sources.extracts import delivery_of, parse_lines, quarantine, table_of, typed_rows
from quarry.sources.files import read_delivery
from quarry.sources.tables import read_raw


def reproducible_run() -> RunSettings:
    """Load time captured now, once; run date fixed for reproducible results."""
    return RunSettings(as_of=DEFAULT_AS_OF, load_time=RunSettings.now().load_time)


def load_bronze_copy(wh: Warehouse, raw: dict[str, DataFrame]) -> tuple[str, list]:
    """Publish the six raw tables unchanged as the bronze layer (CRM first, then ERP)."""
    return wh.write_layer("bronze", {name: raw[name] for name in TABLE_ORDER})


def load_bronze_files(wh: Warehouse, delivery_folder: str) -> tuple[str, list]:
    """Publish one CSV delivery folder as the bronze layer; any bad row fails the load.

    The previous bronze layer stays current when the delivery fails.
    """
    tables = read_delivery(wh.spark, delivery_folder, strict=True)
    return wh.write_layer("bronze", {name: tables[name] for name in TABLE_ORDER}, check_widths=True)


def load_silver(wh: Warehouse, bronze: dict[str, DataFrame], run: RunSettings) -> tuple[str, list]:
    """Build and publish the six silver tables from bronze, with one load time."""
    builds = {name: (lambda name=name: BUILDERS[name](bronze[name], run)) for name in TABLE_ORDER}
    return wh.write_layer("silver", builds, check_widths=True)


def run_quality(wh: Warehouse, silver: dict[str, DataFrame], gold: dict[str, DataFrame], run: RunSettings):
    """Run the twenty checks on stored layers and store the summary."""
    layers = types.SimpleNamespace(silver=silver, gold=gold, run=run)
    summary = build_quality_summary(twenty_checks(layers))
    run_id, audit = wh.write_layer("quality", {"quality_run_summary": summary})
    return run_id, audit


def refresh(wh: Warehouse, raw: dict[str, DataFrame], run: RunSettings) -> dict[str, str]:
    """Raw tables through bronze, silver, gold and the checks; returns the run id per layer.

    Each stage reads the committed output of the previous one, so a restart
    after a failure finds every layer complete (old or new).
    """
    wh.create_layers()
    audit = []
    runs = {}
    try:
        runs["bronze"], a = load_bronze_copy(wh, raw)
        audit += a
        bronze = wh.read_layer("bronze", TABLE_ORDER, runs["bronze"])
        runs["silver"], a = load_silver(wh, bronze, run)
        audit += a
        silver = wh.read_layer("silver", TABLE_ORDER, runs["silver"])
        runs["gold"], a = publish_gold(wh, silver)
        audit += a
        gold = wh.read_layer("gold", GOLD_TABLES, runs["gold"])
        runs["quality"], a = run_quality(wh, silver, gold, run)
        audit += a
    except LayerWriteError as err:
        wh.record_audit(audit + err.audit)
        raise
    wh.record_audit(audit)
    return runs


# ---------------------------------------------------------------------------
# Queries over the raw tables in a folder; each writes to the shared warehouse.


def silver_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the silver layer from the raw tables; one row per table with its row count."""
    wh = Warehouse.shared(spark)
    wh.create_layers(["silver"])
    raw = read_raw(spark, base_dir)
    run_id, audit = load_silver(wh, raw, reproducible_run())
    wh.record_audit(audit)
    return wh.row_counts("silver", TABLE_ORDER, run_id).select("table_name", "row_count")


def gold_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star schema built from one silver run; one row per gold table."""
    wh = Warehouse.shared(spark)
    wh.create_layers(["gold"])
    silver = build_silver(read_raw(spark, base_dir), reproducible_run())
    run_id, audit = publish_gold(wh, silver)
    wh.record_audit(audit)
    return wh.row_counts("gold", GOLD_TABLES, run_id).select("table_name", "row_count")


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole warehouse from the raw tables; one row per written table."""
    wh = Warehouse.shared(spark)
    runs = refresh(wh, read_raw(spark, base_dir), reproducible_run())
    out = wh.row_counts("bronze", TABLE_ORDER, runs["bronze"])
    out = out.unionByName(wh.row_counts("silver", TABLE_ORDER, runs["silver"]))
    return out.unionByName(wh.row_counts("gold", GOLD_TABLES, runs["gold"]))


def warehouse_cleanup(spark: SparkSession, base_dir: str, keep: int = 1, refreshes: int = 2) -> DataFrame:
    """Refresh a warehouse of its own repeatedly, then remove the runs that were superseded.

    One row per table: the rows of its current run, and all that storage still holds for it.
    """
    wh = Warehouse(spark, f"{new_run_dir(spark, 'warehouse_cleanup')}/warehouse")
    raw = read_raw(spark, base_dir)
    for _ in range(refreshes):
        runs = refresh(wh, raw, reproducible_run())
    wh.clean(keep)
    tables = [(layer, t) for layer in ("bronze", "silver") for t in TABLE_ORDER] + [("gold", t) for t in GOLD_TABLES]
    rows = [(layer, t, wh.read(layer, t, runs[layer]).count(), wh.stored_rows(layer, t)) for layer, t in tables]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count long, stored_rows long")


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the bronze copy and the silver load; their audit rows, one per (layer, table).

    If the bronze copy fails, the silver tables' rows say that they were not reached.
    """
    wh = Warehouse.shared(spark)
    wh.create_layers(["bronze", "silver"])
    raw = read_raw(spark, base_dir)
    audit = []
    try:
        bronze_run, a = load_bronze_copy(wh, raw)
        audit += a
        silver_run, a = load_silver(wh, wh.read_layer("bronze", TABLE_ORDER, bronze_run), reproducible_run())
        audit += a
    except LayerWriteError as err:
        audit += err.audit
        if err.layer == "bronze":
            run_id, why = err.audit[0].run_id, "the bronze layer failed"
            audit += [AuditRow(run_id, "silver", name, None, 0.0, NOT_REACHED, why) for name in TABLE_ORDER]
    stored = wh.record_audit(audit).filter(F.col("table_name") != LAYER_ROW)
    return stored.select("layer", "table_name", "rows_written", "seconds", "error_code", "error_message")


def quality_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver and gold from the raw tables, run the twenty checks, store the summary."""
    wh = Warehouse.shared(spark)
    run = RunSettings()
    silver = build_silver(read_raw(spark, base_dir), run)
    gold = build_gold(silver)
    run_id, audit = run_quality(wh, silver, gold, run)
    wh.record_audit(audit)
    return wh.read("quality", "quality_run_summary", run_id)


# ---------------------------------------------------------------------------
# Loads from raw CSV delivery lines


def _extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/extract_lines.parquet")


def delivery_report(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines and the rows an all-or-nothing delivery load keeps.

    ``parsed`` has the data lines of ``lines``; files with nothing but a header count too.
    """
    headers = lines.filter(F.col("line_no") == 1).select(
        delivery_of(F.col("file_name")).alias("delivery"),
        "file_name",
        table_of(F.col("file_name")).alias("table_name"),
        F.lit(0).alias("data"),
        F.lit(0).alias("bad"),
    )
    data = parsed.select(
        "delivery", "file_name", "table_name", F.lit(1).alias("data"), F.col("reason").isNotNull().cast("int").alias("bad")
    )
    per_file = data.unionByName(headers.filter(F.col("table_name").isNotNull()))
    per_file = per_file.groupBy("delivery", "file_name", "table_name").agg(
        F.sum("data").alias("data_lines"), F.sum("bad").alias("bad_lines")
    )
    per_delivery = per_file.groupBy(F.col("delivery").alias("_d")).agg(F.sum("bad_lines").alias("_delivery_bad"))
    joined = per_file.join(per_delivery, F.col("delivery") == F.col("_d"))
    return joined.select(
        "file_name",
        "table_name",
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.col("bad_lines").cast("bigint").alias("bad_lines"),
        F.when(F.col("_delivery_bad") == 0, F.col("data_lines")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def last_complete_delivery(lines: DataFrame, parsed: DataFrame) -> str | None:
    """The last delivery folder, in folder order, without any bad line (one value).

    ``parsed`` has the data lines of ``lines``; a delivery with nothing but headers is complete.
    """
    known = lines.where(table_of(F.col("file_name")).isNotNull()).select(delivery_of(F.col("file_name")).alias("delivery"), F.lit(0).alias("bad"))
    bad = parsed.select("delivery", F.col("reason").isNotNull().cast("int").alias("bad"))
    per_delivery = known.unionByName(bad).groupBy("delivery").agg(F.max("bad").alias("bad"))
    return per_delivery.where("bad = 0").agg(F.max("delivery")).first()[0]


def bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load CSV deliveries into bronze, all or nothing per delivery; a report row per file.

    Deliveries are taken in folder order and each complete one replaces the
    bronze layer, so the last complete delivery is what bronze holds
    afterwards; it is written once, as one published layer.
    """
    wh = Warehouse.shared(spark)
    wh.create_layers(["bronze"])
    lines = _extract_lines(spark, base_dir)
    parsed = parse_lines(lines).checkpoint(eager=True)
    chosen = last_complete_delivery(lines, parsed)
    if chosen is not None:
        rows = parsed.filter(F.col("delivery") == chosen)
        tables = {t: typed_rows(rows, t, keep=[]) for t in TABLE_ORDER}
        _, audit = wh.write_layer("bronze", tables, check_widths=True)
        wh.record_audit(audit)
    return delivery_report(lines, parsed)


def extract_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set bad delivery lines aside in a side table and load the good lines to bronze.

    Good lines of all deliveries are loaded; the quarantine table is
    returned as stored.
    """
    wh = Warehouse.shared(spark)
    wh.create_layers(["bronze"])
    parsed = parse_lines(_extract_lines(spark, base_dir)).checkpoint(eager=True)
    run_id, audit = wh.write_layer("quarantine", {"extract_quarantine": quarantine(parsed)})
    tables = {t: typed_rows(parsed, t, keep=[]) for t in TABLE_ORDER}
    _, more = wh.write_layer("bronze", tables, check_widths=True)
    wh.record_audit(audit + more)
    return wh.read("quarantine", "extract_quarantine", run_id)


def parse_customer_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed customer rows from the good lines of every cust_info.csv delivery file."""
    return typed_rows(parse_lines(_extract_lines(spark, base_dir)), "crm_cust_info")


def parse_sales_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales rows from the good lines of every sales_details.csv delivery file."""
    return typed_rows(parse_lines(_extract_lines(spark, base_dir)), "crm_sales_details")


__all__ = [
    "bronze_load",
    "extract_quarantine",
    "gold_publish",
    "load_audit",
    "parse_customer_extract",
    "parse_sales_extract",
    "quality_run_summary",
    "silver_load",
    "warehouse_cleanup",
    "warehouse_refresh",
]
