"""A customer dimension whose keys never change, thanks to a stored register of keys.

The keys of ``gold.dim_customers`` number each refresh anew. Here a customer id gets its key
once: the register ``gold.customer_key_register`` keeps it from refresh to refresh, also while
the customer is missing, so stored facts and saved reports stay valid.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.joins import left_lookup, missing_reference
from quarry.operators.keys import gapless_key
from quarry.plans.gold import enrich_customers
from quarry.plans.store import Warehouse
from quarry.schemas import GOLD, LOAD_TIME_COLUMN, conform

REGISTER = "customer_key_register"
DIMENSION = "dim_customers_stable_keys"


def extend_register(register: DataFrame, ids: DataFrame) -> DataFrame:
    """``register`` (``customer_key, customer_id``) with the next free keys for ids that have none.

    New ids are numbered in ascending order, without gaps; NULL gets no key.
    """
    new = missing_reference(ids.select("customer_id").distinct(), "customer_id", register, "customer_id", copied=False)
    used = register.agg(F.coalesce(F.max("customer_key"), F.lit(0))).first()[0]
    numbered = gapless_key(new, [("customer_id", "asc_nulls_last")], "customer_key")
    return register.unionByName(numbered.withColumn("customer_key", F.col("customer_key") + used))


def refresh_stable_customers(wh: Warehouse, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the customer dimension under its stable keys; the dimension as stored.

    Register and dimension are published with one commit, so a failed refresh changes neither.
    Run one refresh at a time: of two at once, the later commit would replace the other's new keys.
    """
    if REGISTER in wh.current_runs("gold"):
        register = wh.read("gold", REGISTER)
    else:
        register = wh.spark.createDataFrame([], "customer_key long, customer_id long")
    customers = silver["crm_cust_info"]
    register = extend_register(register, customers.select(F.col("cst_id").alias("customer_id")))
    rows = enrich_customers(customers.drop(LOAD_TIME_COLUMN), silver["erp_cust_az12"], silver["erp_loc_a101"])
    keyed = left_lookup(rows, register.withColumnRenamed("customer_id", "_id"), "customer_id", "_id")
    run_id, _ = wh.write_layer("gold", {REGISTER: register, DIMENSION: conform(keyed, GOLD["dim_customers"])})
    return wh.read("gold", DIMENSION, run_id)
