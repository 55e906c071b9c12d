"""Merging small files: no row changes, few files remain, searches skip most of them, and stops do no harm."""

from __future__ import annotations

import os
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from starloom.operators import compaction, layout
from starloom.operators.layout import along_curve
from starloom.plans import play_log
from starloom.plans.music import read_log
from starloom.schemas import LISTEN_LOG_WITH_FILE
from starloom.sources.files import write_parquet
from util import rows_of


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _stored(spark, path):
    return play_log.read_play_log(spark, path).select(*LISTEN_LOG_WITH_FILE.names)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_merging_the_play_log_keeps_every_row(spark, scale, tmp_path, request):
    log, path = read_log(spark, f"{request.getfixturevalue(scale)}/listen_log.parquet"), str(tmp_path / "log")
    days = sorted(r[0] for r in log.select("file_name").distinct().collect())
    first = log.where(F.col("file_name") <= days[len(days) // 2])
    play_log.add_files(first, path)
    assert len(_stored(spark, path).inputFiles()) >= len(days) // 2
    play_log.compact(spark, path)
    assert _same(_stored(spark, path), first)
    files = set(_stored(spark, path).inputFiles())
    assert len(files) <= 8  # one for each month

    play_log.add_files(log, path)  # the first half comes again, with new files
    assert _same(_stored(spark, path), log)
    play_log.compact(spark, path)
    play_log.compact(spark, path)
    assert _same(_stored(spark, path), log)
    assert len(_stored(spark, path).inputFiles()) <= 8
    assert files & set(_stored(spark, path).inputFiles())  # months without new rows are left alone


@pytest.mark.parametrize("stop_at", range(1, 7))
def test_a_merge_stopped_at_any_write_loses_nothing(spark, sf0001, tmp_path, monkeypatch, stop_at):
    log, path = read_log(spark, f"{sf0001}/listen_log.parquet"), str(tmp_path / "log")
    log = log.where("ts < 1756684800000")  # before September
    play_log.add_files(log, path)
    writes = 0

    def stop(df, target, **options):
        nonlocal writes
        writes += 1
        if writes == stop_at:
            df.limit(0).write.mode("overwrite").parquet(target)
            raise InterruptedError
        write_parquet(df, target, **options)

    for module in (compaction, compaction.replace_folders.__globals__):
        (monkeypatch.setitem if isinstance(module, dict) else monkeypatch.setattr)(module, "write_parquet", stop)
    with pytest.raises(InterruptedError):
        play_log.compact(spark, path)
    monkeypatch.undo()
    if stop_at % 2:  # either a load or a merge comes next
        play_log.add_files(log, path)
    play_log.compact(spark, path)
    assert _same(_stored(spark, path), log)


def test_searches_for_a_day_and_for_a_user_skip_most_files(spark, sf001, tmp_path):
    log, path = read_log(spark, f"{sf001}/listen_log.parquet"), str(tmp_path / "curve")
    along_curve(log, ["ts", "userId"], 64).write.parquet(path)
    stored = spark.read.parquet(path)
    assert _same(stored, log) and len(stored.inputFiles()) == 64
    reach = stored.groupBy("_metadata.file_path").agg(F.min("ts"), F.max("ts"), F.min("userId"), F.max("userId")).collect()
    day = 24 * 3600 * 1000
    users = [r[0] for r in log.select("userId").distinct().collect()]
    noon = [r[0] for r in log.select((F.expr(f"ts div {day}") * day + day // 2).alias("noon")).distinct().collect()]
    # How many files could hold a value, by the minima and maxima that Parquet keeps.
    assert sum(sum(lo <= t <= hi for _, lo, hi, _, _ in reach) for t in noon) / len(noon) < 64 / 4
    assert sum(sum(lo <= u <= hi for *_, lo, hi in reach) for u in users) / len(users) < 64 / 4


def test_a_large_file_is_put_together_from_sorted_pieces(spark, sf0001, monkeypatch):
    monkeypatch.setattr(layout, "CURVE_PIECE_ROWS", 300)
    log = read_log(spark, f"{sf0001}/listen_log.parquet")
    laid, plan = along_curve(log, ["ts", "userId"], 2), StringIO()
    with redirect_stdout(plan):
        laid.explain()
    pieces = int(re.search(r"rangepartitioning\(.*?, (\d+)\)", plan.getvalue())[1])
    assert pieces >= log.count() / 300 and laid.rdd.getNumPartitions() == 2
    assert _same(laid, log)


def test_merged_files_keep_the_order_they_were_given(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(200).selectExpr("id * 77 % 200 AS v", "'2025-01' AS month", "CAST(id % 3 AS string) AS batch")
    rows.write.partitionBy("month", "batch").parquet(path)
    compaction.merge_batches(spark, path, rows.schema, "all", ["month"], lambda df, files: df.repartition(files).sortWithinPartitions("v"))
    merged = spark.read.schema(rows.schema).parquet(path)
    assert len(merged.inputFiles()) == 1 and [r.v for r in merged.collect()] == list(range(200))


def test_null_months_and_one_batch_are_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, None, 0), (1, None, 1), (2, "2025-01", 0), (None, "2025-02", 0), (None, "2025-02", 3)], "v int, month string, batch int")
    rows.write.partitionBy("month", "batch").parquet(path)
    compaction.merge_batches(spark, path, rows.schema, "3", ["month"])
    merged = spark.read.schema(rows.schema).parquet(path)
    assert sorted(rows_of(merged), key=str) == sorted([(1, None, 3), (1, None, 3), (2, "2025-01", 0), (None, "2025-02", 3), (None, "2025-02", 3)], key=str)
    assert {os.path.basename(os.path.dirname(f)) for f in merged.inputFiles()} == {"batch=0", "batch=3"}
