"""Exact figures for approximate results, from DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str, tables: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Columns and rows of ``sql`` over the Parquet files of a folder and further Arrow tables."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, rows in (tables or {}).items():
        con.register(name, rows)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()
