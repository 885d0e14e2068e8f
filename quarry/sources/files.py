"""Read source extracts delivered as CSV files.

The files are read as text fields first and typed afterwards, because the
CSV reader's own casting rejects padded integers and accepts a bare year
as a date. Unquoted empty fields are NULL and quoted empty strings stay ''
(the reader's NULL marker is set to a character that never occurs). A bad
row fails the read with its file and reason, like a strict bulk load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.schemas import BRONZE, MAX_TEXT, TABLE_ORDER
from quarry.sources.extracts import EXTRACT_FILES

_NULL_MARKER = "\u0000"
_INTEGER_TEXT = "^[+-]?[0-9]+$"
_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _typed(name: str, dtype: T.DataType):
    """(typed column, reason column or NULL) for one text field."""
    value = F.col(name)
    too_long = F.length(value) > MAX_TEXT
    if isinstance(dtype, T.StringType):
        return value, F.when(too_long, F.lit(f"{name}: longer than {MAX_TEXT} characters"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        trimmed = F.trim(value)
        typed = trimmed.try_cast(dtype)
        bad = value.isNotNull() & (~trimmed.rlike(_INTEGER_TEXT) | typed.isNull())
        return typed, F.when(bad | too_long, F.lit(f"{name}: not an integer"))
    typed = F.try_to_date(value, "yyyy-MM-dd")
    bad = value.isNotNull() & (~value.rlike(_DATE_TEXT) | typed.isNull())
    return typed, F.when(bad, F.lit(f"{name}: not a yyyy-MM-dd date"))


def _no_blank_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """No rows, but a failure if a file has a blank line, which the CSV reader passes over."""
    blank = F.trim(F.regexp_replace("value", "\r$", "")) == ""
    failure = F.raise_error(F.concat(F.lit("bad row in "), F.input_file_name(), F.lit(": blank line")))
    lines = spark.read.text(path).filter(F.when(blank, failure.cast("boolean")).otherwise(F.lit(False)))
    return lines.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, path: str, table: str, strict: bool = True) -> DataFrame:
    """Typed rows of the CSV file(s) at ``path`` that feed raw table ``table``.

    Fields are matched by position; the header line is skipped. With
    ``strict`` any bad row fails the job; otherwise bad rows are dropped
    and the rest kept.
    """
    schema = BRONZE[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("mode", "FAILFAST" if strict else "DROPMALFORMED")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    typed, reasons = zip(*[_typed(f.name, f.dataType) for f in schema.fields])
    reason = F.coalesce(*reasons)
    checked = raw.select(*[c.alias(f.name) for c, f in zip(typed, schema.fields)], reason.alias("_reason"))
    if strict:
        failure = F.raise_error(F.concat(F.lit("bad row in "), F.input_file_name(), F.lit(": "), F.col("_reason")))
        guard = F.when(F.col("_reason").isNotNull(), failure.cast("boolean")).otherwise(F.lit(True))
        return checked.filter(guard).drop("_reason").unionByName(_no_blank_lines(spark, path, schema))
    return checked.filter(F.col("_reason").isNull()).drop("_reason")


def read_delivery(spark: SparkSession, folder: str, strict: bool = True) -> dict[str, DataFrame]:
    """The six raw tables of one delivery folder (``source_crm/...``, ``source_erp/...``)."""
    by_table = {table: suffix for suffix, table in EXTRACT_FILES.items()}
    out = {}
    for table in TABLE_ORDER:
        suffix = by_table[table]
        area, name = suffix.split("/")
        stem, ext = name.rsplit(".", 1)
        # ERP files are delivered with upper-case names; match either case
        pattern = f"{folder.rstrip('/')}/{area}/{{{stem},{stem.upper()}}}.{{{ext},{ext.upper()}}}"
        out[table] = read_extract(spark, pattern, table, strict)
    return out
