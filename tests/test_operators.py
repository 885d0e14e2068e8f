"""Operators on small hand-built tables, including NULLs, ties and repeated rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.history import close_validity, first_per_key, latest_per_key, overlapping_versions
from quarry.operators.joins import left_lookup, missing_reference, not_in
from quarry.operators.keys import gapless_key

D = dt.date


def test_latest_per_key_undated_wins_and_null_ids_drop(spark):
    rows = [
        (1, "a", D(2024, 1, 1)),
        (1, "b", D(2024, 2, 1)),
        (2, "c", D(2024, 2, 1)),
        (2, "d", None),
        (None, "e", D(2030, 1, 1)),
        (3, "z", D(2024, 1, 1)),
        (3, "y", D(2024, 1, 1)),
        (3, None, D(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, d date")
    got = {r.id: r.name for r in latest_per_key(df, ["id"], "d", ["name"]).collect()}
    assert got == {1: "b", 2: "d", 3: "y"}


def test_first_per_key_matches_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 20), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b"])) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    order = [("v", "desc_nulls_first"), ("s", "asc_nulls_last")]
    got = sorted(map(tuple, first_per_key(df, ["k"], order).collect()), key=str)
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_first(), F.col("s").asc_nulls_last())
    expected = df.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")
    assert got == sorted(map(tuple, expected.collect()), key=str)


def test_close_validity(spark):
    rows = [
        ("K", 1, D(2023, 1, 1)),
        ("K", 2, D(2024, 3, 1)),
        ("S", 3, D(2024, 1, 1)),
        ("S", 4, D(2024, 1, 1)),
        ("N", 5, D(2024, 1, 1)),
        ("N", 6, None),
        (None, 7, D(2024, 1, 1)),
        (None, 8, D(2024, 6, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, id int, start date")
    got = {r.id: r.end for r in close_validity(df, ["k"], "start", "end", ["id"]).collect()}
    assert got == {
        1: D(2024, 2, 29),
        2: None,
        3: D(2023, 12, 31),
        4: None,
        5: None,
        6: None,
        7: D(2024, 5, 31),
        8: None,
    }


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_gapless_key_equals_global_row_number(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(rnd.choice([None, 1, 2, 3, 4]), rnd.choice([None, "x", "y"]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [("a", "asc_nulls_last"), ("b", "asc_nulls_last"), ("c", "asc_nulls_last")]
    keyed = gapless_key(df, order, "k", num_partitions=partitions)
    got = sorted(tuple(r) for r in keyed.collect())
    w = Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last(), F.col("c").asc_nulls_last())
    expected = sorted(tuple(r) for r in df.select(F.row_number().over(w).cast("bigint").alias("k"), "*").collect())
    assert got == expected


def test_gapless_key_on_empty_input(spark):
    df = spark.createDataFrame([], "a int")
    assert gapless_key(df, [("a", "asc_nulls_last")], "k").count() == 0


@pytest.mark.parametrize(
    "parents,expected",
    [([1], [2]), ([1, None], []), ([], [1, 2, None])],
)
def test_not_in_follows_sql_null_semantics(spark, parents, expected):
    child = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    parent = spark.createDataFrame([(p,) for p in parents], "p int")
    got = sorted((r.v for r in not_in(child, "v", parent, "p").collect()), key=lambda x: (x is None, x))
    assert got == expected


def test_missing_reference_ignores_parent_nulls(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "v int")
    parent = spark.createDataFrame([(1,), (None,)], "p int")
    assert sorted(r.v for r in missing_reference(child, "v", parent, "p").collect()) == [2, 2]


def test_left_lookup_keeps_unmatched_rows_and_repeats_matches(spark):
    rnd = random.Random(5)
    # key 0 is a hot key holding about half of the left rows
    left = [(rnd.choice([0, 0, 0, 1, 2, 3, 4, None]), i) for i in range(2000)]
    right = [(0, "zero-a"), (0, "zero-b"), (1, "one"), (3, "three"), (None, "null")]
    l = spark.createDataFrame(left, "k int, i int")
    r = spark.createDataFrame(right, "rk int, name string")
    got = left_lookup(l, r, "k", "rk")
    plain = sorted(map(tuple, l.join(r, l["k"] == r["rk"], "left").collect()), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == plain


def test_lines_of_a_frequent_key_are_not_sorted(spark):
    lines = spark.range(3000).select(F.when(F.col("id") % 10 > 0, F.lit(1)).otherwise(F.col("id")).alias("k"), "id")
    keys = spark.range(3000).select(F.col("id").alias("key"), (F.col("id") * 2).alias("value"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        found = left_lookup(lines, keys, "k", "key")
        assert all(r.value == 2 * r.k for r in found.collect())
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set(threshold, before)


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_rank_within_groups_equals_sql_rank(spark, partitions):
    from quarry.operators.ranking import rank_within_groups

    rnd = random.Random(partitions)
    # group "big" holds most rows and a large tie at value 0; NULL group and NULL values included
    rows = [
        (i, rnd.choice(["big"] * 6 + ["small", None]), rnd.choice([0, 0, 0, 1, 2, 3, 5, 8, None]))
        for i in range(600)
    ]
    df = spark.createDataFrame(rows, "id int, g string, v bigint")
    got = sorted(tuple(r) for r in rank_within_groups(df, ["g"], "v", "r", num_partitions=partitions).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = sorted(tuple(r) for r in df.withColumn("r", F.rank().over(w)).collect())
    assert got == expected


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_close_validity_equals_lead_window(spark, seed):
    rnd = random.Random(seed)
    keys = ["A"] * 8 + ["B", "C", None]
    starts = [D(2020, 1, 1), D(2020, 6, 1), D(2021, 1, 1), None]
    # a hot key, repeated starts, NULL keys and starts, and exact copies
    rows = [(rnd.choice(keys), rnd.choice(starts), rnd.randint(1, 4), rnd.choice(["x", None])) for _ in range(300)]
    rows += [("A", D(2020, 6, 1), 2, "x")] * 25
    df = spark.createDataFrame(rows, "k string, s date, id int, t string")
    got = close_validity(df, ["k"], "s", "e", ["id", "t"], chunk_rows=7)
    w = Window.partitionBy("k").orderBy(
        F.col("s").asc_nulls_last(), F.col("id").asc_nulls_last(), F.col("t").asc_nulls_last()
    )
    expected = df.withColumn("e", F.date_sub(F.lead("s").over(w), 1))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_gapless_key_with_a_large_group_of_copies(spark):
    rnd = random.Random(11)
    # one row repeated 400 times among 200 distinct rows
    rows = [(rnd.randint(0, 50), f"r{i}") for i in range(200)] + [(25, "copy")] * 400
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    order = [("a", "asc_nulls_last"), ("b", "asc_nulls_last")]
    keyed = gapless_key(df, order, "k", num_partitions=4, chunk_rows=64)
    got = sorted(tuple(r) for r in keyed.collect())
    w = Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last())
    expected = sorted(tuple(r) for r in df.select(F.row_number().over(w).cast("bigint").alias("k"), "*").collect())
    assert got == expected


def test_overlaps_equal_a_count_of_each_day(spark):
    first = dt.date(2024, 1, 1)
    day = lambda n: first + dt.timedelta(n)
    pick = random.Random(5)
    rows = [(pick.choice(["a", "b", ""]), day(pick.randrange(40)), pick.choice([None, day(pick.randrange(40))])) for _ in range(30)]
    rows += [("a", None, None), (None, first, None), (None, first, None), ("once", first, None), ("b", day(3), day(3)), ("b", day(3), day(3))]
    expected = []
    for key in {k for k, _, _ in rows if k is not None}:
        valid = [sum(k == key and s is not None and s <= day(n) and (e is None or e >= day(n)) for k, s, e in rows) for n in range(60)]
        for n, count in enumerate(valid):
            if count > 1 and (n == 0 or valid[n - 1] != count):
                end = next((m for m in range(n, 60) if valid[m] != count), None)
                expected.append((key, day(n), end and day(end - 1), count))
    versions = spark.createDataFrame(rows, "k string, s date, e date")
    got = overlapping_versions(versions, "k", "s", "e")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
