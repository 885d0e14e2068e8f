"""Cleansing rules as ``Column -> Column`` functions.

Every rule is a built-in Spark expression, so it stays inside whole-stage
code generation and is pushed to executors with the rest of the projection.
Column names, code tables and dates are arguments, so the rules apply to any
table, not only the CRM and ERP extracts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"

# Code tables of the source systems: code (after trimming and upper-casing)
# to the readable value stored in silver.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married", "D": "Divorced"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "T": "Touring", "S": "Other sale"}
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country synonyms (trimmed, upper-cased) and the name they stand for.
COUNTRY_SYNONYMS = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove the space character (only ' ', not tabs) from both ends."""
    return F.trim(_col(c))


def normalized_code(c: Column | str) -> Column:
    """The lookup form of a code: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(_col(c)))


def decode(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a source code to its readable value; anything else (NULL too) is ``default``.

    The code is trimmed of spaces and upper-cased first, so ``' m '`` matches ``M``.
    """
    key = normalized_code(c)
    by_value: dict[str, list[str]] = {}
    for code, value in mapping.items():
        by_value.setdefault(value, []).append(code)
    out = None
    for value, codes in by_value.items():
        cond = key == codes[0] if len(codes) == 1 else key.isin(codes)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER_CODES)


def product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER_CODES)


def country_name(c: Column | str, synonyms: Mapping[str, str] = COUNTRY_SYNONYMS) -> Column:
    """Standardise a country: known synonyms become one name, blank or NULL is n/a.

    Any other value is only trimmed of spaces; its case and accents are kept.
    """
    c = _col(c)
    trimmed = F.trim(c)
    key = F.upper(trimmed)
    by_value: dict[str, list[str]] = {}
    for code, value in synonyms.items():
        by_value.setdefault(value, []).append(code)
    out = F.when(c.isNull() | (trimmed == ""), F.lit(UNKNOWN))
    for value, codes in by_value.items():
        out = out.when(key.isin(codes), F.lit(value))
    return out.otherwise(trimmed)


def category_id_from_key(key: Column | str) -> Column:
    """Characters 1-5 of a raw product key, with '-' replaced by '_'."""
    return F.replace(F.substring(_col(key), 1, 5), F.lit("-"), F.lit("_"))


def product_number_from_key(key: Column | str, start: int = 7) -> Column:
    """A raw product key from character ``start`` on ('' when shorter)."""
    key = _col(key)
    return F.substr(key, F.lit(start))


def parse_int_date(c: Column | str, strict: bool = True) -> Column:
    """Read an integer written as yyyymmdd.

    Only values whose decimal text (minus sign included) has exactly 8
    characters are parsed; any other length, and NULL, give NULL. With
    ``strict`` an 8-character value that is no calendar date fails the job;
    otherwise it gives NULL. The date is assembled from integer parts, which
    avoids formatting and parsing a string per value.
    """
    c = _col(c)
    eight_chars = ((c >= 10_000_000) & (c <= 99_999_999)) | ((c >= -9_999_999) & (c <= -1_000_000))
    if not strict:
        return F.when(eight_chars, F.try_to_date(c.cast("string"), "yyyyMMdd"))
    year = F.call_function("div", c, F.lit(10_000))
    month = F.call_function("div", c, F.lit(100)) % 100
    day = c % 100
    parsed = F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))
    invalid = F.raise_error(F.concat(F.lit("not a calendar date (yyyymmdd): "), c.cast("string"))).cast("date")
    return F.when(eight_chars, F.coalesce(parsed, invalid))


def repair_amount(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """A line amount that is NULL, not positive, or not quantity x |price| becomes that product.

    When the product is NULL a positive amount is kept.
    """
    amount, quantity, price = _col(amount), _col(quantity), _col(price)
    expected = quantity * F.abs(price)
    bad = amount.isNull() | (amount <= 0) | (amount != expected)
    return F.when(bad, expected).otherwise(amount)


def repair_price(amount: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """A price that is NULL or not positive becomes amount / quantity, truncated toward zero.

    The division reads the raw amount; quantity 0 or a NULL operand gives NULL.
    """
    amount, quantity, price = _col(amount), _col(quantity), _col(price)
    quotient = F.call_function("div", amount, F.nullif(quantity, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), quotient).otherwise(price)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def null_if_after(c: Column | str, as_of: _dt.date | Column) -> Column:
    """NULL when the date lies after ``as_of``; no lower bound."""
    c = _col(c)
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(c <= bound, c)


def remove_char(c: Column | str, char: str) -> Column:
    """Remove every occurrence of ``char``."""
    return F.replace(_col(c), F.lit(char), F.lit(""))


def first_known(cols: Iterable[Column | str], unknown: str = UNKNOWN) -> Column:
    """The first value that is neither NULL nor ``unknown``; ``unknown`` if none."""
    parts = [F.nullif(_col(c), F.lit(unknown)) for c in cols]
    return F.coalesce(*parts, F.lit(unknown))
