"""Table layouts of the three layers and helpers that enforce them.

Every column is nullable and no key is enforced by storage; keys are checked
by the quality checks instead. Strings are limited to 50 characters in the
sources, which :func:`enforce_width` checks on write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TEXT = 50


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(columns: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."``."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw (bronze) tables: the file layouts of the six source extracts.
BRONZE = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING"),
    "erp_px_cat_g1v2": _schema("id STRING, cat STRING, subcat STRING, maintenance STRING"),
}

# Load order of the source systems: CRM first, then ERP.
TABLE_ORDER = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
]

LOAD_TIME_COLUMN = "dwh_creation_date"

SILVER = {
    "crm_cust_info": _schema(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE, "
        "dwh_creation_date TIMESTAMP_NTZ"
    ),
    "crm_prd_info": _schema(
        "prd_id BIGINT, cat_id STRING, prd_key STRING, prd_nm STRING, prd_cost INT, "
        "prd_line STRING, prd_start_dt DATE, prd_end_dt DATE, dwh_creation_date TIMESTAMP_NTZ"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt DATE, "
        "sls_ship_dt DATE, sls_due_dt DATE, sls_sales INT, sls_quantity INT, sls_price INT, "
        "dwh_creation_date TIMESTAMP_NTZ"
    ),
    "erp_cust_az12": _schema("cid STRING, bdate DATE, gen STRING, dwh_creation_date TIMESTAMP_NTZ"),
    "erp_loc_a101": _schema("cid STRING, cntry STRING, dwh_creation_date TIMESTAMP_NTZ"),
    "erp_px_cat_g1v2": _schema(
        "id STRING, cat STRING, subcat STRING, maintenance STRING, dwh_creation_date TIMESTAMP_NTZ"
    ),
}

GOLD = {
    "dim_customers": _schema(
        "customer_key BIGINT, customer_id BIGINT, customer_number STRING, first_name STRING, "
        "last_name STRING, country STRING, marital_status STRING, gender STRING, "
        "birthdate DATE, create_date DATE"
    ),
    "dim_products": _schema(
        "product_key BIGINT, product_id BIGINT, product_number STRING, product_name STRING, "
        "category_id STRING, category STRING, subcategory STRING, maintenance STRING, "
        "cost INT, product_line STRING, start_date DATE"
    ),
    "fact_sales": _schema(
        "order_number STRING, product_key BIGINT, customer_key BIGINT, order_date DATE, "
        "shipping_date DATE, due_date DATE, sales_amount INT, quantity INT, price INT"
    ),
}

#: What each gold column holds; stored as the column's comment.
GOLD_COMMENTS = {
    "dim_customers": {
        "customer_key": "Number of the row, which sales lines refer to",
        "customer_id": "The CRM's number for the customer",
        "customer_number": "Customer code that CRM and ERP share",
        "first_name": "Given name, trimmed",
        "last_name": "Family name, trimmed",
        "country": "Country the ERP has for the customer, by its full name",
        "marital_status": "Single, Married, Divorced, or n/a if unknown",
        "gender": "Female, Male, or n/a if neither system knows",
        "birthdate": "Date of birth; empty if the ERP's lies in the future",
        "create_date": "Day on which the CRM made the record",
    },
    "dim_products": {
        "product_key": "Number of the row, which sales lines refer to",
        "product_id": "The CRM's number for this version of the product",
        "product_number": "Product code as on sales lines",
        "product_name": "Name of the product",
        "category_id": "Code of category and subcategory",
        "category": "Name of the category",
        "subcategory": "Name of the subcategory",
        "maintenance": "Whether the subcategory's products need upkeep (Yes or No)",
        "cost": "Cost of one unit; 0 if the CRM has none",
        "product_line": "Line that the product is sold under",
        "start_date": "First day of the current version",
    },
    "fact_sales": {
        "order_number": "Order that the line belongs to",
        "product_key": "Row of dim_products; empty if the product is unknown",
        "customer_key": "Row of dim_customers; empty if the customer is unknown",
        "order_date": "Day of the order",
        "shipping_date": "Day on which the goods left",
        "due_date": "Day by which payment is due",
        "sales_amount": "Value of the line",
        "quantity": "Units sold",
        "price": "Price of one unit",
    },
}
for _table, _comments in GOLD_COMMENTS.items():
    for _field in GOLD[_table].fields:
        _field.metadata = {"comment": _comments[_field.name]}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, each cast to its declared type and with its comment."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata or {}) for f in schema.fields])


def enforce_width(c: Column | str, name: str, width: int = MAX_TEXT) -> Column:
    """Fail the job when a string is longer than ``width`` characters.

    Trailing spaces beyond the width are cut instead, as a fixed-width
    character column would store them.
    """
    c = F.col(c) if isinstance(c, str) else c
    stripped = F.rtrim(c)
    too_long = F.length(stripped) > width
    message = F.concat(F.lit(f"value too long for {name} (max {width}): "), stripped)
    return F.when(too_long, F.raise_error(message).cast("string")).otherwise(
        F.when(F.length(c) > width, F.substring(c, 1, width)).otherwise(c)
    )


def enforce_widths(df: DataFrame, width: int = MAX_TEXT) -> DataFrame:
    """Apply :func:`enforce_width` to every string column of ``df``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            cols.append(enforce_width(f.name, f.name, width).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
