"""Delivery-line parsing against a plain Python reading of the same lines."""

import csv
import datetime as dt
import os
import re

import pytest

from quarry.schemas import BRONZE
from quarry.sources.extracts import EXTRACT_FILES, parse_lines, quarantine, typed_rows
from tests.conftest import data_root


def _table(file_name):
    lowered = file_name.lower()
    for suffix, table in EXTRACT_FILES.items():
        if lowered.endswith("/" + suffix):
            return table
    return None


def _split(text):
    """Fields of one CSV line with Python's reader: None for unquoted empty fields."""
    if not re.fullmatch(r'(?:"[^"]*(?:""[^"]*)*"|[^,"]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^,"]*))*', text):
        return None
    fields = next(csv.reader([text], quoting=csv.QUOTE_NOTNULL))
    quoted = [f.startswith('"') for f in re.findall(r'(?:^|,)("[^"]*(?:""[^"]*)*"|[^,"]*)', text)]
    return list(zip(fields, quoted))


def _typed(value, quoted, dtype):
    """The typed value, or raise ValueError when the field is bad."""
    if value is not None and len(value) > 50:
        raise ValueError("too long")
    kind = dtype.typeName()
    if kind == "string":
        return value
    if value is None:
        return None
    if quoted and value == "":
        raise ValueError("quoted empty")
    if kind in ("integer", "long"):
        text = value.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            raise ValueError("not an integer")
        number = int(text)
        limit = 2**31 if kind == "integer" else 2**63
        if not -limit <= number < limit:
            raise ValueError("out of range")
        return number
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError("not a date")
    return dt.date.fromisoformat(value)


def brute_force(lines):
    """(bad line keys, good typed rows per table) from collected lines."""
    headers = {}
    for r in lines:
        if r.line_no == 1:
            fields = _split(r.line[:-1] if r.line.endswith("\r") else r.line)
            headers[r.file_name] = len(fields) if fields is not None else -1
    bad, good = set(), {t: [] for t in BRONZE}
    for r in lines:
        table = _table(r.file_name)
        if table is None or r.line_no == 1:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        schema = BRONZE[table]
        fields = _split(text) if text.strip(" ") != "" else None
        if fields is None or len(fields) != headers.get(r.file_name) or len(fields) != len(schema.fields):
            bad.add((r.file_name, r.line_no))
            continue
        try:
            values = [_typed(v, q, f.dataType) for (v, q), f in zip(fields, schema.fields)]
        except ValueError:
            bad.add((r.file_name, r.line_no))
            continue
        good[table].append((r.file_name, r.line_no, *values))
    return bad, good


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_csv_reading(spark, folder):
    lines_df = spark.read.parquet(os.path.join(data_root(), folder, "extract_lines.parquet"))
    parsed = parse_lines(lines_df).cache()
    bad, good = brute_force(lines_df.collect())
    assert {(r.file_name, r.line_no) for r in quarantine(parsed).collect()} == bad
    for table in BRONZE:
        got = sorted(tuple(r) for r in typed_rows(parsed, table).collect())
        assert got == sorted(good[table]), table


def test_hand_made_lines(spark):
    # made-up delivery lines covering each kind of defect
    rows = [
        ("d/source_crm/cust_info.csv", 1, "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date"),
        ("d/source_crm/cust_info.csv", 2, ' 7 ,K1,"Ann, ""Jr""",  Lee ,"",,2020-01-31\r'),
        ("d/source_crm/cust_info.csv", 3, "8,K2,A,B,S,M,2020"),
        ("d/source_crm/cust_info.csv", 4, '"",K3,A,B,S,M,2020-01-01'),
        ("d/source_crm/cust_info.csv", 5, "N/A,K4,A,B,S,M,2020-01-01"),
        ("d/source_crm/cust_info.csv", 6, ""),
        ("d/source_crm/cust_info.csv", 7, "9,K5,A,B,S,M"),
        ("d/source_crm/cust_info.csv", 8, '10,K6,"broken,B,S,M,2020-01-01'),
        ("d/source_crm/cust_info.csv", 9, "11,K7,A,B,S,M,2021-02-30"),
        ("d/source_crm/cust_info.csv", 10, "99999999999999999999,K8,A,B,S,M,2021-02-03"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = parse_lines(lines)
    bad = {r.line_no: r.reason for r in quarantine(parsed).collect()}
    assert sorted(bad) == [3, 4, 5, 6, 7, 8, 9, 10]
    good = typed_rows(parsed, "crm_cust_info").collect()
    assert [tuple(r) for r in good] == [
        ("d/source_crm/cust_info.csv", 2, 7, "K1", 'Ann, "Jr"', "  Lee ", "", None, dt.date(2020, 1, 31))
    ]
