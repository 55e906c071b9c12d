"""Loads repeat safely: reruns, any day order, restart of the stream, period overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from starloom.plans import clickstream, music, trips, user_loads
from starloom.plans.trips import load_months
from starloom.schemas import LISTEN_LOG
from starloom.sources.catalog import reset_tables
from starloom.sources.logs import split_log_lines
from starloom.streaming import incremental
from starloom.streaming.incremental import current_fact, current_users, start_incremental_load
from util import rows_of


def _sorted(df):
    return sorted(rows_of(df), key=str)


def _batch_expected(spark, lines, catalog):
    good, bad = split_log_lines(lines, schema=LISTEN_LOG)
    rows = good.drop("line_no").withColumn("file_name", F.lit(None).cast("string")).distinct()
    fact = music.build_fact(rows.where(F.col("page") == "NextSong"), catalog)
    users = music.build_users(rows)
    return fact, users, bad


def test_incremental_load_restart_equals_batch(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    catalog = music.read_catalog(spark, f"{odd}/song_catalog.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    landing, wh, ck = str(tmp_path / "landing"), str(tmp_path / "wh"), str(tmp_path / "ck")
    os.makedirs(landing)

    def land(batch_names):
        for n in batch_names:
            part = lines.where(F.col("file_name") == n).coalesce(1)
            part.write.parquet(f"{landing}/{os.path.basename(n)}.staging")
            src = [f for f in os.listdir(f"{landing}/{os.path.basename(n)}.staging") if f.endswith(".parquet")][0]
            os.rename(f"{landing}/{os.path.basename(n)}.staging/{src}", f"{landing}/{os.path.basename(n)}.parquet")

    half = len(names) // 2
    land(names[:half])
    incremental.start_incremental_load(spark, f"{landing}/*.parquet", catalog, wh, ck, files_per_batch=1).awaitTermination()
    incremental.compact_incremental_tables(spark, wh)
    # Stopped here; more files arrive, and the stream restarts from its checkpoint.
    land(names[half:])
    incremental.start_incremental_load(spark, f"{landing}/*.parquet", catalog, wh, ck, files_per_batch=2)\
        .awaitTermination()
    assert len(spark.read.parquet(f"{wh}/user_candidates").inputFiles()) > 2
    incremental.compact_incremental_tables(spark, wh)
    days = spark.read.parquet(f"{wh}/songplays").select("day").distinct().count()
    assert len(incremental.current_fact(spark, wh).inputFiles()) == days
    assert len(spark.read.parquet(f"{wh}/quarantine").inputFiles()) == len(spark.read.parquet(f"{wh}/user_candidates").inputFiles()) == 1
    fact, users, bad = _batch_expected(spark, lines, catalog)
    got_fact = incremental.current_fact(spark, wh)
    assert _sorted(got_fact.drop("songplay_id")) == _sorted(fact.drop("songplay_id"))
    assert got_fact.select("songplay_id").distinct().count() == got_fact.count()
    assert _sorted(incremental.current_users(spark, wh)) == _sorted(users)
    assert _sorted(incremental.current_quarantine(spark, wh)) == _sorted(bad)


def test_incremental_batch_run_twice_is_idempotent(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/log_lines.parquet")
    catalog = music.read_catalog(spark, f"{odd}/song_catalog.parquet")
    run = incremental._process_batch(catalog, str(tmp_path))
    run(lines, 0)
    first = _sorted(incremental.current_fact(spark, str(tmp_path)))
    run(lines, 0)
    assert _sorted(incremental.current_fact(spark, str(tmp_path))) == first


def test_backfill_rerun_of_a_month_replaces_only_that_month(spark, odd, tmp_path):
    t = spark.read.schema(trips.TRIPS).parquet(f"{odd}/trips.parquet")
    target = str(tmp_path / "t")
    trips.load_months(t, "2025-06", "2025-12", target)
    before = _sorted(spark.read.parquet(target))
    trips.load_months(t, "2025-08", "2025-08", target)
    trips.load_months(t, "2025-06", "2025-12", target)
    assert _sorted(spark.read.parquet(target)) == before
    only_aug = spark.read.parquet(target).where("month = 8").count()
    assert only_aug == trips.trips_in_months(t, "2025-08", "2025-08").count()


def test_key_skew_profile_within_allowed_error(spark, sf001):
    got = {r.user_id: r.share for r in clickstream.key_skew_profile(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/listen_log.parquet")
    n = log.count()
    true = {r.userId: r.c / n for r in log.groupBy("userId").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert len(got) <= 10
    for k, share in got.items():
        assert abs(share - true[k]) <= 0.02
    for k, share in true.items():
        if share >= 0.05:
            assert k in got


def test_bad_log_lines_are_told_by_their_json(spark):
    # Log lines made up for this test, with whether each is good.
    lines = {'{"ts":1.76e12}': True, '{"itemInSession":3000000000}': True, '{"length":"NaN"}': False, "{'ts':1}": False,
             '\t{"ts":5} ': True, '{"ts":"5"}': False, '{"ts":null,"other":[1]}': True, '{"length":NaN}': False, "{}": True,
             '{"ts":1} x': False, '{"ts":1}{"ts":2}': False, "[1]": False, "7": False, "": False, '{"ts":true}': False, '{"artist":"x","ts":7': False}
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)] + [("f", 99, None)], "file_name string, line_no int, value string")
    good, bad = split_log_lines(rows)
    assert {r.line_no for r in good.collect()} == {i for i, ok in enumerate(lines.values()) if ok}
    assert {r.line_no for r in bad.collect()} == {i for i, ok in enumerate(lines.values()) if not ok} | {99}
    assert {r.line_no: r.ts for r in good.collect()}[0] == 1_760_000_000_000


def test_a_month_without_trips_any_more_is_emptied(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    low, high = trips.selectExpr("date_format(min(start_time), 'yyyy-MM')", "date_format(max(start_time), 'yyyy-MM')").first()
    target = str(tmp_path / "trips")
    load_months(trips, low, high, target)
    before = {tuple(r)[:2]: r["count"] for r in spark.read.parquet(target).groupBy("year", "month").count().collect()}
    gone = sorted(before)[1]
    load_months(trips.where(f"month(start_time) != {gone[1]}"), low, high, target)
    after = {tuple(r)[:2]: r["count"] for r in spark.read.parquet(target).groupBy("year", "month").count().collect()}
    assert after == {k: n for k, n in before.items() if k[1] != gone[1]}


def test_stream_goes_on_after_a_first_batch_without_plays(spark, sf001, tmp_path):
    catalog, lines = spark.read.parquet(f"{sf001}/song_catalog.parquet"), spark.read.parquet(f"{sf001}/log_lines.parquet")
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    for part in (lines.where("value not like '%NextSong%'"), lines.where("value like '%NextSong%'")):
        part.coalesce(1).write.mode("append").parquet(landing)
        start_incremental_load(spark, landing, catalog, warehouse, str(tmp_path / "checkpoint")).awaitTermination()
    assert current_fact(spark, warehouse).count() > 0 and current_users(spark, warehouse).count() > 0


def test_reset_empties_tables(spark, tmp_path):
    schema = spark.createDataFrame([(1,)], "a int").schema
    for _ in range(2):
        reset_tables(spark, "reset_test", {"t": (schema, str(tmp_path / "t"))})
        assert spark.table("reset_test.t").count() == 0
        spark.createDataFrame([(1,)], schema).write.insertInto("reset_test.t")


def test_months_without_trips_give_an_empty_table(spark, sf0001, tmp_path):
    stored = trips.trips_monthly_backfill(spark, sf0001, "1999-01", "1999-03", str(tmp_path))
    assert stored.columns[-2:] == ["year", "month"] and stored.isEmpty()


def test_monthly_users_overwrite_keeps_the_last_delivery_and_unknown_modes_fail(spark, sf0001, tmp_path):
    last = user_loads.monthly_users_load(spark, sf0001, "overwrite", str(tmp_path), "monthly_overwrite")
    stored = _sorted(last)
    log = music.read_log(spark, f"{sf0001}/listen_log.parquet")
    newest = log.agg(F.max(F.substring_index("file_name", "/", 3))).first()[0]
    assert stored == _sorted(music.build_user_levels(log.where(F.col("file_name").startswith(newest))))
    with pytest.raises(ValueError):
        user_loads.monthly_users_load(spark, sf0001, "merge", str(tmp_path), "monthly_overwrite")
    assert _sorted(spark.table("monthly_overwrite.users")) == stored
