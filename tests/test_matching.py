"""Duplicate customers, products bought together and changes between deliveries."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest

from quarry.operators.similar import similar_names
from quarry.plans.deliveries import customer_delivery_changes, delivery_changes
from quarry.plans.matching import customer_duplicates, duplicate_customers, products_bought_together, products_in_common
from quarry.sources.tables import read_table

DAY = datetime.date(1980, 5, 17)


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def _pairs(customers):
    out = set()
    known = {(r[0], r[3], f"{r[1]} {r[2]}".lower()) for r in customers if None not in r[1:]}
    for (a, day, x), (b, other, y) in itertools.product(known, known):
        if a < b and day == other and abs(len(x) - len(y)) <= 2 and _distance(x, y) <= 2:
            out.add((a, b, x, y, _distance(x, y)))
    return out


SCHEMA = "customer_id long, first_name string, last_name string, birthdate date"


def test_duplicate_customers_match_brute_force(spark):
    rng = random.Random(4)
    # Made-up names, many alike and many on the same day.
    names = [("Anna", "Öz"), ("ANNA", "Oz"), ("Ana", "Oz"), ("Al", "Li"), ("A", "L"), ("", ""), (None, "Oz"), ("Annamaria", "Özkan")]
    rows = [(k, *rng.choice(names), rng.choice([DAY, DAY, datetime.date(1990, 1, 1), None])) for k in range(80)]
    rows += [(100 + k, "".join(rng.choices("ab", k=4)), "x", DAY) for k in range(40)] + rows[:9]
    rows += [(5, rows[5][1], rows[5][2], datetime.date(1990, 1, 1))]  # one customer, two birth dates
    got = [tuple(r) for r in duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == _pairs(rows)


def _index_is_broadcast(df):
    """Whether the plan sends rows to every task that an explode made."""
    depth = None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        depth = None if depth is not None and indent <= depth else depth
        if depth is None and "BroadcastExchange" in line:
            depth = indent
        elif depth is not None and "Generate explode" in line:
            return True
    return False


@pytest.mark.parametrize("block", [0, 3, 1000])
def test_similar_names_in_groups_of_any_size(spark, block):
    rng = random.Random(7)
    rows = {(rng.choice("pqr"), "".join(rng.choices("ab", k=rng.randrange(1, 7)))) for _ in range(60)} | {("s", "alone"), ("t", "ab"), ("t", "ba")}
    found = similar_names(spark.createDataFrame([*rows, ("t", "ab"), ("t", None), (None, "ab")], "g string, n string"), "g", "n", block)
    assert not _index_is_broadcast(found)
    expected = [(g, a, b, _distance(a, b)) for (g, a), (h, b) in itertools.product(rows, rows) if g == h and a <= b and _distance(a, b) <= 2]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_thousands_of_customers_on_one_day(spark):
    rng = random.Random(1)
    rows = [(k, "".join(rng.choices("abcdefghij", k=8)), "smith", DAY) for k in range(6000)]
    rows += [(6000 + k, rows[k][1][1:], "Smith", DAY) for k in range(30)]
    got = {(r[0], r[1]) for r in duplicate_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(k, 6000 + k) for k in range(30)} <= got
    some = [row for row in rows if row[1][:1] in "ab"]
    assert {(r[0], r[1]) for r in _pairs(some)} == {pair for pair in got if set(pair) <= {row[0] for row in some}}


def _together(lines):
    orders = defaultdict(set)
    for order, product in lines:
        if order is not None and product is not None:
            orders[order].add(product)
    each = Counter(p for products in orders.values() for p in products)
    both = Counter(pair for products in orders.values() for pair in itertools.combinations(sorted(products), 2))
    return sorted((a, b, n, each[a], each[b], round(n * len(orders) / (each[a] * each[b]), 9)) for (a, b), n in both.items())


@pytest.mark.parametrize("block", [500, 3])
def test_products_in_one_order_match_brute_force(spark, block):
    rng = random.Random(2)
    lines = [(f"o{rng.randrange(30)}", f"p{rng.randrange(12)}") for _ in range(150)] + [("big", f"p{k}") for k in range(40)]
    lines += [(None, "p1"), ("o1", None), ("alone", "p1"), ("o1", "P1"), ("o1", "p1 ")]
    got = products_in_common(spark.createDataFrame(lines, "o string, p string"), "o", "p", block).collect()
    assert sorted((*r[:5], round(r[5], 9)) for r in got) == _together(lines)


def test_products_of_the_raw_table(spark, small_dir):
    lines = [(r[0], r[1]) for r in read_table(spark, small_dir, "crm_sales_details").select("sls_ord_num", "sls_prd_key").collect()]
    got = products_bought_together(spark, small_dir).collect()
    assert sorted((*r[:5], round(r[5], 9)) for r in got) == _together(lines)


CUSTOMER = "delivery string, cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def test_deliveries_are_compared_with_the_one_before(spark):
    rows = [
        ("d1/", 1, "K1", "Ann", "Lee", "M", "F", DAY),
        ("d1/", 2, "K2", "Bo", None, "S", None, None),
        ("d1/", 3, "K3", "Cy", "Poe", "S", "M", DAY),
        ("d2/", 1, "K1", " Ann ", "Lee", "m ", "F", DAY),  # only padding and case differ
        ("d2/", 2, "K2", "Bo", "Ray", "S", None, None),
        ("d2/", 2, "K0", "Old", "Ray", "S", None, DAY),  # an older record of the same customer
        ("d3/", None, "K9", "No", "Id", None, None, DAY),  # an empty list
        ("d5/", 3, "K3", "Cy", "Poe", "S", "M", DAY),
    ]
    got = {(r.delivery, r.cst_id): (r.change, r.cst_lastname) for r in delivery_changes(spark.createDataFrame(rows, CUSTOMER)).collect()}
    assert got == {
        ("d1/", 1): ("added", "Lee"),
        ("d1/", 2): ("added", None),
        ("d1/", 3): ("added", "Poe"),
        ("d2/", 2): ("changed", "Ray"),
        ("d2/", 3): ("removed", "Poe"),
        ("d3/", 1): ("removed", "Lee"),
        ("d3/", 2): ("removed", "Ray"),
        ("d5/", 3): ("added", "Poe"),
    }


def test_change_feed_rebuilds_every_delivery(spark, small_dir):
    feed = customer_delivery_changes(spark, small_dir).collect()
    state = set()
    for delivery in sorted({r.delivery for r in feed}):
        assert delivery.endswith("/")
        for r in (r for r in feed if r.delivery == delivery):
            assert (r.cst_id in state) == (r.change != "added")
            state = state - {r.cst_id} if r.change == "removed" else state | {r.cst_id}


def test_first_delivery_only_adds(spark, medium_dir):
    feed = customer_delivery_changes(spark, medium_dir).collect()
    first = min(r.delivery for r in feed)
    assert {r.change for r in feed if r.delivery == first} == {"added"}
    assert len(feed) == len({(r.delivery, r.cst_id) for r in feed})


def test_bad_lines_are_passed_over(spark, tmp_path):
    # Made-up delivery lines, some of them deliberately broken.
    header, good = "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date", "1,K1,Ann,Lee,M,F,2024-01-02"
    bad = ["N/A,K2,Bo,Ray,S,M,2024-01-02", "2,K2,Bo,Ray,S,M,2024-02-31", "3", "", '4,"K4,Cy,Poe,S,M,2024-01-02']
    rows = [("d1/source_crm/cust_info.csv", n, line) for n, line in enumerate([header, *bad, good], 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{tmp_path}/extract_lines.parquet")
    assert [(r.delivery, r.cst_id, r.change) for r in customer_delivery_changes(spark, str(tmp_path)).collect()] == [("d1/", 1, "added")]


def test_duplicates_of_the_raw_tables(spark, small_dir):
    rows = customer_duplicates(spark, small_dir).collect()
    assert all(r.customer_id_a < r.customer_id_b and _distance(r.name_a, r.name_b) == r.distance <= 2 for r in rows)
