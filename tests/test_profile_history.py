"""Profiles kept from delivery to delivery, against exact counts of the same lines."""

from pyspark.sql import functions as F

from quarry.plans.profile_history import add_deliveries, column_profile_history, profile_history
from quarry.plans.store import Warehouse
from quarry.schemas import BRONZE
from quarry.sources.extracts import parse_lines, typed_rows


def _file(delivery, rows):
    name = f"{delivery}/source_erp/loc_a101.csv"
    return [(name, n, line) for n, line in enumerate(["CID,CNTRY", *rows], 1)]


def test_deliveries_are_added_one_by_one(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    add = lambda rows: add_deliveries(wh, spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    got = lambda: {(r.file_name[:2], r.column_name): tuple(r)[3:] for r in profile_history(wh).collect()}
    rounded = lambda: {key: tuple(map(round, figures)) for key, figures in got().items()}
    add(_file("d2", ["A,DE", 'B,""', "B,", "C,FR,surplus"]))
    assert rounded() == {("d2", "cid"): (3, 0, 2, 2), ("d2", "cntry"): (3, 1, 2, 2)}
    add(_file("d3", []) + _file("d1", ["X,DE", "A,de"]))
    later = {("d3", "cid"): (0, 0, 0, 3), ("d3", "cntry"): (0, 0, 0, 3)}
    assert rounded() == later | {
        ("d1", "cid"): (2, 0, 2, 2),
        ("d1", "cntry"): (2, 0, 2, 2),
        ("d2", "cid"): (3, 0, 2, 3),
        ("d2", "cntry"): (3, 1, 2, 3),
    }
    add(_file("d2", ["A,"]))
    assert rounded()["d2", "cntry"] == (1, 1, 0, 2)


def test_estimates_are_close(spark, small_dir):
    got = {(r.file_name, r.column_name): r for r in column_profile_history(spark, small_dir).collect()}
    rows = typed_rows(parse_lines(spark.read.parquet(f"{small_dir}/extract_lines.parquet")), "crm_sales_details").cache()
    names = [f.name for f in BRONZE["crm_sales_details"].fields]
    files = sorted(r.file_name for r in rows.select("file_name").distinct().collect())
    for file in files:
        exact = rows.filter(F.col("file_name") == file).agg(*[F.count_distinct(c).alias(c) for c in names]).first()
        so_far = rows.filter(F.col("file_name") <= file).agg(*[F.count_distinct(c).alias(c) for c in names]).first()
        for c in names:
            assert abs(got[file, c].approx_distinct - exact[c]) <= 0.05 * exact[c]
            assert abs(got[file, c].approx_distinct_so_far - so_far[c]) <= 0.05 * so_far[c]
