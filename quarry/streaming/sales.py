"""Sales lines as a stream of files: cleaning, fact enrichment and daily totals.

All three jobs read new Parquet files of raw sales lines from a folder and
keep their progress in a checkpoint folder, so a restart after a stop
resumes where the last committed micro-batch ended: no line is lost or
doubled. No watermark is used: a line that arrives long after its order
date still counts.

Each micro-batch is written to a folder named after its batch id with
overwrite, so a replayed batch replaces its own output. Daily totals are
folded forward batch by batch (see :func:`stream_daily_totals`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.gold import build_fact_sales
from quarry.plans.silver import build_sales, clean_sales_columns
from quarry.plans.store import read_folder
from quarry.schemas import BRONZE
from quarry.session import RunSettings


def read_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines from the Parquet files in ``source_dir``, or from one file (declared schema)."""
    source = source_dir.rstrip("/")
    # Spark takes a plain path for a folder, but a pattern may match either.
    return spark.readStream.schema(BRONZE["crm_sales_details"]).parquet(f"{source[:-1]}[{source[-1]}]")


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_batch(batch: DataFrame, batch_id: int, target_dir: str) -> None:
    """Add a micro-batch to the table in ``target_dir``; a replayed one replaces itself."""
    batch.write.mode("overwrite").parquet(f"{target_dir}/batch-{batch_id}")


def stream_sales_to_silver(
    spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str, run: RunSettings | None = None
) -> DataFrame:
    """Clean each arriving line (dates, amount and price) and append it to ``target_dir``.

    Runs until all files present have been processed and returns the target
    table, stamped with the load time of the ``run`` that added each line. An
    8-character date integer that is no calendar date stops the stream with an error.
    """
    run = run or RunSettings.now()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(build_sales(batch, run), batch_id, target_dir)

    stream = read_sales_stream(spark, source_dir)
    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return read_folder(spark, target_dir)


def stream_fact_enrichment(
    spark: SparkSession,
    source_dir: str,
    dim_products: DataFrame,
    dim_customers: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Append arriving lines to the fact table, looking up keys in fixed, published dimensions.

    Each micro-batch is a static DataFrame inside ``foreachBatch``, so the
    same lookups as in the batch fact build apply.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(build_fact_sales(clean_sales_columns(batch), dim_products, dim_customers), batch_id, target_dir)

    stream = read_sales_stream(spark, source_dir)
    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return read_folder(spark, target_dir)


TOTALS_SCHEMA = "order_date date, lines bigint, revenue bigint, orders bigint"
PAIRS_SCHEMA = "order_date date, sls_ord_num string, batch_id bigint, order_month date"


def fold_batch(totals: DataFrame, seen_pairs: DataFrame, batch_pairs: DataFrame) -> DataFrame:
    """Totals after one batch, from the previous totals and the (date, order) pairs seen before.

    ``batch_pairs`` has one row per (order date, order number) of the batch
    with its lines and revenue. Only orders not seen before on that date add
    to ``orders``; lines and revenue always add. Dates the batch does not
    touch keep their row.
    """
    new_pairs = batch_pairs.join(
        seen_pairs,
        batch_pairs["order_date"].eqNullSafe(seen_pairs["order_date"])
        & (batch_pairs["sls_ord_num"] == seen_pairs["sls_ord_num"]),
        "left_anti",
    )
    added_orders = new_pairs.filter(F.col("sls_ord_num").isNotNull()).groupBy(
        F.col("order_date").alias("_a_date")
    ).agg(F.count(F.lit(1)).alias("_new_orders"))
    sums = batch_pairs.groupBy(F.col("order_date").alias("_i_date")).agg(
        F.sum("lines").alias("_lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("_revenue")
    )
    increments = sums.join(added_orders, F.col("_i_date").eqNullSafe(F.col("_a_date")), "left").select(
        "_i_date", "_lines", "_revenue", F.coalesce("_new_orders", F.lit(0)).alias("_orders")
    )
    joined = totals.join(increments, totals["order_date"].eqNullSafe(increments["_i_date"]), "full_outer")
    return joined.select(
        F.coalesce(totals["order_date"], F.col("_i_date")).alias("order_date"),
        (F.coalesce(totals["lines"], F.lit(0)) + F.coalesce(F.col("_lines"), F.lit(0))).cast("bigint").alias("lines"),
        (F.coalesce(totals["revenue"], F.lit(0)) + F.coalesce(F.col("_revenue"), F.lit(0))).cast("bigint").alias("revenue"),
        (F.coalesce(totals["orders"], F.lit(0)) + F.coalesce(F.col("_orders"), F.lit(0))).cast("bigint").alias("orders"),
    )


def stream_daily_totals(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain lines, revenue and distinct orders per order date while lines stream in.

    Each micro-batch is reduced to one row per (order date, order number).
    The totals of batch ``n`` are the totals of the latest earlier version
    plus the batch's increments, where an order counts only if its (date,
    order) pair was not stored by an earlier batch; the batch's pairs are
    then stored under its batch id. Work per batch therefore grows with
    the batch and the months it touches (stored pairs are partitioned by
    order month and read only for those months), not with the history. A replayed
    batch reads only versions and pairs of earlier batches and overwrites
    its own, so it is counted once.
    """
    pairs_dir, totals_dir = f"{state_dir}/pairs", f"{state_dir}/totals"

    def earlier(path: str, schema: str, batch_id: int) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path).filter(F.col("batch_id") < batch_id)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_sales_columns(batch)
        batch_pairs = cleaned.groupBy(F.col("sls_order_dt").alias("order_date"), "sls_ord_num").agg(
            F.count(F.lit(1)).alias("lines"), F.sum(F.col("sls_sales").cast("bigint")).alias("revenue")
        )
        batch_pairs = batch_pairs.checkpoint()  # used several times below
        # Months the batch touches: bounded by the calendar, so they can be
        # listed and used as partition filters on the stored pairs.
        months = [r[0] for r in batch_pairs.select(F.trunc("order_date", "month")).distinct().collect()]
        known = [m for m in months if m is not None]
        in_months = F.col("order_month").isin(known) if known else F.lit(False)
        if None in months:
            in_months = in_months | F.col("order_month").isNull()
        seen = earlier(pairs_dir, PAIRS_SCHEMA, batch_id).filter(in_months).select("order_date", "sls_ord_num")
        previous = earlier(totals_dir, TOTALS_SCHEMA + ", batch_id bigint", batch_id)
        last_id = previous.agg(F.max("batch_id")).head()[0]
        previous = previous.filter(F.col("batch_id") == F.lit(last_id)).drop("batch_id") if last_id is not None else (
            spark.createDataFrame([], TOTALS_SCHEMA)
        )
        folded = fold_batch(previous, seen, batch_pairs)
        folded.write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}")
        pairs = batch_pairs.select("order_date", "sls_ord_num", F.trunc("order_date", "month").alias("order_month"))
        pairs.write.mode("overwrite").partitionBy("order_month").parquet(f"{pairs_dir}/batch_id={batch_id}")

    stream = read_sales_stream(spark, source_dir)
    _run(stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir))
    return latest_totals(spark, totals_dir)


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The newest stored version of the daily totals."""
    versions = spark.read.schema(TOTALS_SCHEMA + ", batch_id bigint").parquet(totals_dir)
    last_id = versions.agg(F.max("batch_id")).head()[0]
    return versions.filter(F.col("batch_id") == F.lit(last_id)).drop("batch_id")
