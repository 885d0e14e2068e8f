"""Customers who seem to be registered twice, and products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.similar import similar_names
from quarry.plans.layers import Layers
from quarry.sources.tables import read_table

#: Products of an order that are paired in one piece; larger orders are split.
ORDER_BLOCK = 500


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Pairs of customers with one birth date and full names at most two edits apart.

    ``customers`` is the customer dimension. Rows without a name or birth date are passed
    over, case doesn't matter, and a pair is given once, however many rows its customers have.
    """
    name = F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name")
    known = customers.dropna(subset=["first_name", "last_name", "birthdate"])
    known = known.select("customer_id", "birthdate", name).distinct()
    x, y = (known.withColumnsRenamed({"customer_id": f"id_{side}", "name": f"name_{side}"}) for side in "xy")
    pairs = similar_names(known, "birthdate", "name").join(x, ["birthdate", "name_x"]).join(y, ["birthdate", "name_y"])
    # Two customers of one name meet in both orders.
    pairs = pairs.where("id_x < id_y or (id_x > id_y and name_x != name_y)")
    first, second = (F.struct(F.col(f"id_{side}").alias("id"), F.col(f"name_{side}").alias("name")) for side in "xy")
    return pairs.select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"), "distance").distinct().select(
        F.col("a.id").alias("customer_id_a"),
        F.col("b.id").alias("customer_id_b"),
        F.col("a.name").alias("name_a"),
        F.col("b.name").alias("name_b"),
        F.col("distance").cast("int").alias("distance"),
    )


def products_in_common(lines: DataFrame, order: str, product: str, block: int = ORDER_BLOCK) -> DataFrame:
    """How often each pair of products stands in one order, and its lift.

    A product counts once per order; lines without an order or product are passed over. The
    lift says how many times more often two products meet than if they were bought
    independently. The products of a large order are dealt into blocks, and each pair of
    blocks is a piece of work of its own.
    """
    bought = lines.select(F.col(order).alias("order_id"), F.col(product).alias("product")).dropna().distinct()
    large = bought.groupBy("order_id").count().where(F.col("count") > block)
    large = large.select("order_id", F.ceil(F.col("count") / block).alias("blocks"))
    dealt = bought.join(large, "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own, every = F.pmod(F.xxhash64("product"), F.col("blocks")), F.explode(F.expr("sequence(0, blocks - 1)"))
    a = dealt.select("order_id", F.col("product").alias("product_a"), own.alias("block_a"), every.alias("block_b"))
    b = dealt.select("order_id", F.col("product").alias("product_b"), own.alias("block_b"), every.alias("block_a"))
    pairs = a.join(b, ["order_id", "block_a", "block_b"]).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))

    each = bought.groupBy("product").agg(F.count("*").alias("n"))
    for side in "ab":
        pairs = pairs.join(each.withColumnsRenamed({"product": f"product_{side}", "n": f"orders_{side}"}), f"product_{side}")
    all_orders = bought.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def customer_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of the dimension who seem to be registered twice."""
    return duplicate_customers(Layers(spark, base_dir).gold["dim_customers"])


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products that customers buy in the same order."""
    lines = read_table(spark, base_dir, "crm_sales_details")
    return products_in_common(lines, "sls_ord_num", "sls_prd_key")
