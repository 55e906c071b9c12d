"""Stored summaries: updates in any order and repeated equal one full build, and answers come from the summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import daily_summaries as S
from starloom.plans.music import read_log
from util import assert_same_rows, duck


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_deliveries_in_any_order_give_the_whole_cube(spark, scale, tmp_path, request):
    source = request.getfixturevalue(scale)
    log = read_log(spark, f"{source}/listen_log.parquet")
    parts = [log.where(F.abs(F.xxhash64("file_name")) % 3 == i) for i in (2, 0, 1)]
    for delivered in [*parts, parts[1]]:
        cube = S.update_listening_cube(delivered, str(tmp_path))
    assert_same_rows(cube, *duck(source, S.LISTENING_CUBE_SQL))
    by_place = S.listening_by_place(spark, source, str(tmp_path))
    assert_same_rows(by_place, *duck(source, S.LISTENING_BY_PLACE_SQL))
    assert all(file.startswith(f"file://{tmp_path}/cube") for file in by_place.inputFiles())


def test_a_corrected_file_without_plays_takes_its_plays_back(spark, sf0001, tmp_path):
    log = read_log(spark, f"{sf0001}/listen_log.parquet")
    name = log.agg(F.max("file_name")).first()[0]
    S.update_listening_cube(log, str(tmp_path))
    cube = S.update_listening_cube(log.where(F.col("file_name") == name).withColumn("page", F.lit("Home")), str(tmp_path))
    left = log.where((F.col("file_name") != name) & (F.col("page") == "NextSong")).distinct().count()
    assert S.listening_by(cube).first().plays == left


def test_rolling_users_are_close_to_exact_and_late_rows_touch_their_day_only(spark, sf001, tmp_path):
    log, path = read_log(spark, f"{sf001}/listen_log.parquet"), str(tmp_path / "users")
    late = F.col("userId") == log.where("userId != ''").agg(F.max("userId")).first()[0]
    S.store_user_sketches(log.where(~late), path)
    before = {f: os.path.getmtime(f[7:]) for f in spark.read.parquet(path).inputFiles()}
    S.store_user_sketches(log.where(late), path)
    after = set(spark.read.parquet(path).inputFiles())
    days = log.where(late).select(F.to_date(F.timestamp_millis("ts"))).distinct().count()
    assert len(before.keys() - after) == days < len(after)
    S.store_user_sketches(log, path)
    exact = {(day, n): users for day, n, users in duck(sf001, S.EXACT_ROLLING_USERS_SQL)[1]}
    rows = S.active_in_windows(spark.read.schema(S.SKETCHES).parquet(path)).collect()
    assert {(r.day, r.window_days) for r in rows} == set(exact) and len(rows) == len(exact)
    assert all(abs(r.users - exact[r.day, r.window_days]) <= max(1, 0.05 * exact[r.day, r.window_days]) for r in rows)


def test_estimates_hold_for_many_users(spark):
    rows = spark.range(2_000_000).select(F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 40).cast("int")).alias("day"), F.col("id").cast("string").alias("userId"))
    sketches = rows.groupBy("day").agg(F.hll_sketch_agg("userId", F.lit(S.SKETCH_BITS)).alias("users"))
    for r in S.active_in_windows(sketches).collect():
        exact = 50_000 * min(r.window_days, (r.day - r.day.replace(month=1, day=1)).days + 1)
        assert abs(r.users / exact - 1) < 0.05
