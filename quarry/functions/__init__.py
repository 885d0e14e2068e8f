"""Column-level rules, built only from Spark's built-in expressions."""

from quarry.functions.cleanse import (
    country_name,
    crm_gender,
    category_id_from_key,
    erp_gender,
    first_known,
    marital_status,
    null_if_after,
    parse_int_date,
    product_line,
    product_number_from_key,
    remove_char,
    repair_amount,
    repair_price,
    strip_prefix,
    trim_spaces,
)
