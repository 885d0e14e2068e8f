"""Parse raw CSV delivery lines into typed rows, with a reason for every bad line.

A delivery is a folder of six CSV files, one per raw table; each input row
is one line of one file (``file_name, line_no, line``). Line 1 of a file is
its header. The splitting is done with built-in regular-expression and
higher-order array functions, so it runs inside Spark's generated code on
every executor; no Python runs per row.

CSV rules: comma separator, optional double quotes, a doubled quote inside
quotes stands for one quote, one trailing carriage return is ignored.
Unquoted empty fields are NULL; quoted empty strings are '' in text fields.
A data line is bad when it is blank, its quoting is broken, its field count
differs from its header's, a value is longer than 50 characters, an integer
field is not an optional sign and digits after trimming spaces (or does not
fit its type), a date field is no real yyyy-MM-dd date, or a quoted empty
string stands in a number or date field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.joins import left_lookup
from quarry.schemas import BRONZE, MAX_TEXT

#: File name within a delivery folder (compared in lower case) and the raw table it feeds.
EXTRACT_FILES = {
    "source_crm/cust_info.csv": "crm_cust_info",
    "source_crm/prd_info.csv": "crm_prd_info",
    "source_crm/sales_details.csv": "crm_sales_details",
    "source_erp/cust_az12.csv": "erp_cust_az12",
    "source_erp/loc_a101.csv": "erp_loc_a101",
    "source_erp/px_cat_g1v2.csv": "erp_px_cat_g1v2",
}

# One CSV field: a quoted string (doubled quotes inside) or unquoted text
# without commas and quotes.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE = f"{_FIELD}(?:,{_FIELD})*+"

_TYPE_CODES = {T.StringType: "s", T.IntegerType: "i", T.LongType: "l", T.DateType: "d"}
_INTEGER_TEXT = "^[+-]?[0-9]+$"
_DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _type_codes(table: str) -> list[str]:
    return [_TYPE_CODES[type(f.dataType)] for f in BRONZE[table].fields]


def table_of(file_name: Column) -> Column:
    """The raw table a delivery file feeds, by its last two path components; NULL if none."""
    lowered = F.lower(file_name)
    out = None
    for suffix, table in EXTRACT_FILES.items():
        cond = lowered.endswith("/" + suffix) | (lowered == suffix)
        out = F.when(cond, F.lit(table)) if out is None else out.when(cond, F.lit(table))
    return out


def delivery_of(file_name: Column) -> Column:
    """The delivery folder of a file: its path without the last two components."""
    return F.regexp_extract(file_name, "^(.*)/[^/]+/[^/]+$", 1)


def split_fields(text: Column) -> Column:
    """The line's fields as ``array<struct<value: string, quoted: boolean>>``.

    Quotes are removed and doubled quotes unescaped; an unquoted empty field
    is NULL.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD})"), 1)
    return F.transform(raw, _unquote)


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"')
    inner = F.replace(F.substr(f, F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).when(f == "", F.lit(None).cast("string")).otherwise(f)
    return F.struct(value.alias("value"), quoted.alias("quoted"))


def _field_problem(field: Column, code: Column) -> Column:
    """Why one typed field is bad, or NULL when it is fine."""
    value, quoted = field["value"], field["quoted"]
    trimmed = F.trim(value)
    is_number = code.isin("i", "l")
    fits = F.when(code == "i", trimmed.try_cast("int").isNotNull()).otherwise(trimmed.try_cast("bigint").isNotNull())
    return (
        F.when(F.length(value) > MAX_TEXT, F.lit(f"value longer than {MAX_TEXT} characters"))
        .when((is_number | (code == "d")) & quoted & (value == ""), F.lit("quoted empty string in a number or date field"))
        .when(is_number & value.isNotNull() & ~trimmed.rlike(_INTEGER_TEXT), F.lit("not an integer"))
        .when(is_number & value.isNotNull() & ~fits, F.lit("integer out of range"))
        .when(
            (code == "d") & value.isNotNull() & (~value.rlike(_DATE_TEXT) | F.try_to_date(value, "yyyy-MM-dd").isNull()),
            F.lit("not a yyyy-MM-dd date"),
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and validate every data line of every known delivery file.

    Returns ``file_name, delivery, table_name, line_no, line, fields, reason``
    for each data line (line 1 excluded); ``reason`` is NULL for good lines.
    Files that feed no known table are ignored. Each line is matched with
    its file's header by a join that spreads very large files over several
    tasks.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    typed = lines.select(
        "file_name", "line_no", "line", table_of(F.col("file_name")).alias("table_name"), text.alias("_text")
    ).filter(F.col("table_name").isNotNull())

    headers = typed.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_h_file"), F.size(split_fields(F.col("_text"))).alias("_header_fields")
    )
    data = typed.filter(F.col("line_no") > 1)
    data = left_lookup(data, headers, "file_name", "_h_file")

    codes = F.create_map(*[x for t in BRONZE for x in (F.lit(t), F.array(*[F.lit(c) for c in _type_codes(t)]))])
    fields = split_fields(F.col("_text"))
    problems = F.zip_with(fields, F.element_at(codes, F.col("table_name")), _field_problem)
    first_problem = F.try_element_at(F.filter(problems, lambda p: p.isNotNull()), F.lit(1))
    reason = (
        F.when(F.trim(F.col("_text")) == "", F.lit("blank line"))
        .when(~F.col("_text").rlike(f"^{_LINE}$"), F.lit("broken quoting"))
        .when(
            F.size(fields) != F.col("_header_fields"),
            F.format_string("%d fields, header has %d", F.size(fields), F.col("_header_fields")),
        )
        .when(F.size(fields) != F.size(F.element_at(codes, F.col("table_name"))), F.lit("field count differs from the table"))
        .otherwise(first_problem)
    )
    return data.select(
        "file_name",
        delivery_of(F.col("file_name")).alias("delivery"),
        "table_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        fields.alias("fields"),
        reason.alias("reason"),
    )


def typed_rows(parsed: DataFrame, table: str, keep: list[str] = ("file_name", "line_no")) -> DataFrame:
    """The good lines of files feeding ``table`` as typed rows (plus ``keep`` columns).

    Integers are read after trimming spaces; text keeps its padding. Spark may compute the
    values before it has dropped the bad lines, so text that fits no type gives NULL there.
    """
    good = parsed.filter((F.col("table_name") == table) & F.col("reason").isNull())
    cols = []
    for i, f in enumerate(BRONZE[table].fields):
        value = F.get("fields", F.lit(i))["value"]
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            value = F.trim(value).try_cast(f.dataType)
        elif isinstance(f.dataType, T.DateType):
            value = F.try_to_date(value, "yyyy-MM-dd")
        cols.append(value.alias(f.name))
    return good.select(*[F.col(k) for k in keep], *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Every bad data line: ``file_name, line_no, line, reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
