"""Plans that stay small when the tables grow: what is held in one task, shuffled, or left to few tasks."""

from __future__ import annotations

import os
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from starloom.plans import clickstream, lake, music, user_loads
from starloom.schemas import LISTEN_LOG_WITH_FILE, SONG_CATALOG
from starloom.sources import catalog


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    text = StringIO()
    with redirect_stdout(text):
        df.explain()
    return text.getvalue()


def _plays(spark, *rows: dict):
    play = {"page": "NextSong", "ts": 1_750_000_000_000, "userId": "5", "sessionId": 1, "itemInSession": 0}
    made_up = [{**dict.fromkeys(LISTEN_LOG_WITH_FILE.fieldNames()), **play, **row} for row in rows]
    return spark.createDataFrame(made_up, LISTEN_LOG_WITH_FILE)


def _songs(spark, *rows: tuple[str, str, str, str]):
    names = ("song_id", "title", "artist_id", "artist_name")
    return spark.createDataFrame([{**dict.fromkeys(SONG_CATALOG.fieldNames()), **dict(zip(names, row, strict=True))} for row in rows], SONG_CATALOG)


def test_whole_rows_are_dealt_to_tasks_before_repeats_are_looked_for(spark):
    log = _plays(spark, {"song": "A"}, {"song": "A"}, {"song": None}, {"song": ""}, {"firstName": "A"})
    distinct = music.plays(log)
    assert distinct.count() == 4
    assert "Aggregate" not in _plan(distinct).split("Exchange", 1)[1]


def test_only_the_columns_in_use_are_sent_and_held_to_find_repeats(spark, without_broadcast):
    log = _plays(spark, {"song": "A"}, {"song": "A"}, {"song": "B"}, {"firstName": "A"}, {"lastName": "A"})
    hours = clickstream.build_plays_per_hour(music.plays(log))
    assert "userAgent" not in _plan(hours).rsplit("Exchange", 1)[0]
    assert [r.plays for r in hours.collect()] == [4]


def test_a_fact_sends_no_columns_besides_its_own(spark, without_broadcast):
    log = _plays(spark, {"song": "A"}, {"song": "A"}, {"song": "B"}, {"firstName": "A"}, {"lastName": "A"})
    fact = music.build_fact(music.keyed_plays(log), _songs(spark, ("s1", "A", "a1", "Two")))
    assert "firstName" not in _plan(fact).split("Exchange hashpartitioning(sessionId", 1)[0]
    whole = music.build_fact(music.plays(log), _songs(spark, ("s1", "A", "a1", "Two")))
    assert sorted(fact.collect()) == sorted(whole.collect()) and fact.count() == 4


def test_plays_are_multiplied_by_equal_titles_only_after_the_last_shuffle(spark, without_broadcast):
    log = _plays(spark, {"song": "Rain", "artist": "Two"}, {"song": "Rain", "artist": "None"}, {"song": None, "artist": "Two"})
    catalog = _songs(spark, ("s1", "Rain", "a1", "Two"), ("s2", "Rain", "a2", "Two"), ("s3", "Rain", "a3", "Other"))
    fact = music.build_fact_by_name(music.plays(log), catalog)
    assert re.findall(r"Join \[(\w+)#", _plan(fact)) == ["song", "artist"]  # the upper join comes last
    found = sorted((r.song_id or "", r.artist_id or "") for r in fact.collect())
    assert found == sorted([(s, a) for s in ("s1", "s2", "s3") for a in ("a1", "a2", "")] + [("", "a1"), ("", "a2")])
    assert fact.select("songplay_id").distinct().count() == len(found)


def test_erasing_users_does_not_shuffle_the_table(spark, tmp_path, monkeypatch):
    kept = []
    replace = user_loads.replace_folders
    monkeypatch.setattr(user_loads, "replace_folders", lambda rows, *rest: (kept.append(_plan(rows)), replace(rows, *rest)))
    path = f"{tmp_path}/staging_events"
    _plays(spark, {"userId": "5"}, {"userId": "6"}, {"userId": "5"}).write.parquet(path)
    users = spark.createDataFrame([("5",)], "user string")
    assert user_loads.erase_from_table(users, path, LISTEN_LOG_WITH_FILE, "userId") == 2
    assert "BroadcastHashJoin" in kept[0] and "hashpartitioning" not in kept[0]
    assert [r.userId for r in spark.read.parquet(path).select(F.col("userId")).collect()] == ["6"]


def _compact(df) -> bool:
    return all(".zstd." in file for file in df.inputFiles())


def test_a_replaced_table_has_compact_files(spark, tmp_path):
    swapped = catalog.swap_table(spark, "compact_songs", _songs(spark, ("s1", "A", "a1", "Two")), str(tmp_path), "1")
    assert _compact(swapped) and swapped.count() == 1
    spark.sql("DROP TABLE compact_songs")


def test_the_lake_has_compact_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "RAW_SOURCES", {"song_catalog": lake.RAW_SOURCES["song_catalog"]})
    _songs(spark, ("s1", "A", "a1", "Two")).write.json(f"{tmp_path}/raw/song_catalog")
    loaded = lake.load_lake(spark, f"{tmp_path}/raw", f"{tmp_path}/lake")["song_catalog"]
    assert _compact(loaded) and loaded.count() == 1
