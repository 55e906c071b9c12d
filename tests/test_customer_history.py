"""Dated versions of a customer's place, and the version each sale belongs to."""

from __future__ import annotations

import datetime as dt
import random

from starloom.plans.customer_history import sales_by_version
from util import rows_of

DAY = dt.date(2025, 1, 1)


def _day(n):
    return None if n is None else DAY + dt.timedelta(n)


def test_a_move_splits_sales_between_two_versions(spark, tmp_path):
    moves = spark.createDataFrame(
        [(1, "north", _day(0), 1), (1, "north", _day(3), 2), (1, "east", _day(9), 3), (1, "south", _day(9), 4), (1, "north", _day(12), 5),
         (2, "east", _day(5), 6), (2, None, _day(6), 7), (None, "east", _day(1), 8), (3, "west", None, 9)],
        "customer_key long, district string, day date, move_id long")
    sales = spark.createDataFrame(
        [(1, _day(8), 1.0), (1, _day(9), 2.0), (1, _day(9), 2.0), (1, _day(99), None), (2, _day(4), 8.0), (2, None, 8.0), (3, _day(4), 8.0), (None, _day(4), 8.0)],
        "customer_key long, day date, amount double")
    found = sales_by_version(moves, sales.withColumn("amount", sales.amount.cast("decimal(18,2)")), str(tmp_path))
    assert sorted(rows_of(found)) == [
        (1, "north", _day(0), _day(9), 1, 1.0), (1, "north", _day(12), None, 1, 0.0), (1, "south", _day(9), _day(12), 2, 4.0), (2, "east", _day(5), None, 0, 0.0)]
    assert spark.read.parquet(f"{tmp_path}/sales_without_version").count() == 4


def test_every_sale_finds_the_version_of_its_day(spark, tmp_path):
    rng = random.Random(6)
    moves = [(rng.randrange(4), rng.choice("abc"), _day(rng.randrange(60)), i) for i in range(80)]
    sales = [(rng.randrange(5), _day(rng.randrange(70)), rng.randrange(100)) for _ in range(900)]
    want = {}
    for key, day, amount in sales:
        known = [m for m in moves if m[0] == key and m[2] <= day]
        if known:
            district = max(known, key=lambda m: (m[2], m[3]))[1]
            n, total = want.get((key, district), (0, 0))
            want[key, district] = n + 1, total + amount
    found = sales_by_version(spark.createDataFrame(moves, "customer_key long, district string, day date, move_id long"),
                             spark.createDataFrame(sales, "customer_key long, day date, amount int"), str(tmp_path)).collect()
    got = {}
    for r in found:
        n, total = got.get((r.customer_key, r.district), (0, 0))
        got[r.customer_key, r.district] = n + r.sales, total + int(r.revenue)
        assert r.valid_to is None or any(o.customer_key == r.customer_key and o.valid_from == r.valid_to and o.district != r.district for o in found)
    assert {k: v for k, v in got.items() if v[0]} == want
