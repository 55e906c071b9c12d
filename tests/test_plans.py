"""Physical plans: filters reach the scan, bucketed joins do not shuffle, no Python per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators.layout import write_for_lookup
from starloom.plans import clickstream, event_tables, music, ssb, trips, weblog
from util import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _lineorder(spark):
    rows = [(o, 1, o % 7, o % 11, o % 3, 19970101 + (o % 28), float(o % 50), float(o), o % 10, float(o))
            for o in range(2000)]
    schema = ("lo_orderkey long, lo_linenumber int, lo_custkey long, lo_partkey long, lo_suppkey long, "
              "lo_orderdate int, lo_quantity double, lo_extendedprice double, lo_discount int, lo_revenue double")
    return spark.createDataFrame(rows, schema).withColumns({
        "lo_extendedprice": F.col("lo_extendedprice").cast("decimal(18,2)"),
        "lo_revenue": F.col("lo_revenue").cast("decimal(18,2)")})


def test_date_filter_is_pushed_to_the_scan(spark, tmp_path):
    _lineorder(spark).write.parquet(str(tmp_path / "lo"))
    q = ssb.one_dim(spark.read.parquet(str(tmp_path / "lo")), 1997)
    plan = _plan(q)
    assert "PushedFilters" in plan and "lo_orderdate" in plan.split("PushedFilters")[1][:400]


def test_bucketed_join_has_no_exchange_on_the_key(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS plan_checks")
    parts = spark.createDataFrame([(p, f"p{p}", "PROMO", "Brand#1") for p in range(11)],
                                  "p_partkey long, p_name string, category string, brand string")
    laid = ssb.lay_out(spark, {"lineorder": _lineorder(spark), "part": parts}, str(tmp_path), "plan_checks", 4)
    q = ssb.colocated(laid["lineorder"], laid["part"])
    plan = _plan(q)
    assert "hashpartitioning(lo_partkey" not in plan and "hashpartitioning(p_partkey" not in plan
    assert q.count() == 28


JOBS = [music.fact_plays, music.dim_users, clickstream.plays_between_home_visits, clickstream.active_users,
        event_tables.session_item, trips.check_foreign_key, weblog.top_hosts, clickstream.key_skew_profile]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_runs_per_row(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in plan


def test_columns_are_pruned_at_the_scan(spark, sf0001):
    plan = _plan(music.dim_users(spark, sf0001))
    schema = plan.split("ReadSchema:")[1][:600]
    assert "userAgent" not in schema and "song" not in schema and "firstName" in schema


@pytest.mark.parametrize("job", [music.fact_plays, clickstream.plays_between_home_visits, music.dim_users,
                                 event_tables.song_listeners])
def test_results_do_not_depend_on_partition_count(spark, sf0001, job):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = sorted(rows_of(job(spark, sf0001)), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "11")
    b = sorted(rows_of(job(spark, sf0001)), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(clickstream.artist_reach_by_month(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2


def _rows_scanned(df) -> int:
    """How many rows the scan hands on: those of the row groups that it could not skip."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookups_read_a_small_part_of_the_stored_tables(spark, sf001, tmp_path):
    log = music.read_log(spark, f"{sf001}/listen_log.parquet")
    for name, (build, key, also) in event_tables.QUERY_TABLES.items():
        write_for_lookup(build(log), f"{tmp_path}/{name}", key, also, group_bytes=4096)
    items, sessions, listeners = (event_tables.query_table(spark, name, str(tmp_path)) for name in event_tables.QUERY_TABLES)
    event = log.where("artist is not null and userId != ''").orderBy("ts").first()
    lookups = [
        (items, event_tables.lookup_session_item(items, event.sessionId, event.itemInSession)),
        (sessions, event_tables.lookup_session_playlist(sessions, event.userId, event.sessionId)),
        (listeners, event_tables.lookup_song_listeners(listeners, event.song)),
    ]
    for table, found in lookups[:1] + lookups[2:]:
        assert 0 < _rows_scanned(found) < table.count() / 10
    rare = listeners.groupBy("userId").count().orderBy("count", "userId").first()[0]
    assert 0 < _rows_scanned(listeners.where(F.col("userId") == rare)) < listeners.count() / 4  # by its bloom filter
    assert lookups[1][1].count() > 0


def test_lookup_jobs_answer_from_given_tables(spark, sf0001, tmp_path):
    event_tables.session_query_tables(spark, sf0001, str(tmp_path))
    for job in (event_tables.session_item, event_tables.session_playlist, event_tables.song_listeners):
        stored = job(spark, sf0001, tables=str(tmp_path))
        assert all(str(tmp_path) in file for file in stored.inputFiles())
        assert sorted(rows_of(stored), key=str) == sorted(rows_of(job(spark, sf0001)), key=str)


def test_buckets_stay_within_the_number_that_spark_allows(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "204800")
    try:
        assert ssb.bucket_count(spark) == 100_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert ssb.bucket_count(spark) == int(before)
