"""Operators on small rows built here, including NULLs, ties, repeats and empty input."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions.codes import round_cents, visa_category
from starloom.functions.text import whitespace_tokens
from starloom.functions.time import date_key, iso_weekday, monday_zero_weekday, sas_date, sunday_zero_weekday
from starloom.functions.weblog import access_log_fields
from starloom.operators import olap
from starloom.operators.keys import dense_index, number_within_key
from starloom.operators.relational import (anti_join_not_in, first_match_lookup, pick_per_key,
                                          rows_equal_to_max, top_k_per_group)
from starloom.operators.upsert import insert_ignore, upsert_columns, upsert_last_write
from starloom.operators.windows import running_marker_count
from starloom.plans import clickstream
from starloom.plans.normalization import from_3nf, to_1nf, to_2nf, to_3nf
from starloom.plans.reviews import decode_array, encode_array
from starloom.schemas import columns
from starloom.sources.files import read_csv_exact, write_csv
from starloom.sources.logs import map_json_line
from starloom.sources.logs import split_log_lines


def test_running_marker_count_equals_plain_window(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randrange(0, 5 * 86_400_000, 3_600_000), rnd.random() < 0.3)
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, ts long, m boolean")
    for newest_first in (False, True):
        order = F.col("ts").desc() if newest_first else F.col("ts").asc()
        w = Window.partitionBy("k").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        want = df.withColumn("n", F.sum(F.col("m").cast("long")).over(w))
        got = running_marker_count(df, ["k"], "ts", F.col("m"), "n", newest_first=newest_first,
                                   bucket_ms=86_400_000)
        assert sorted(got.collect()) == sorted(want.collect())


def test_plays_between_home_visits_edge_cases(spark):
    # A play sharing a ts with a Home belongs to the stretch that Home starts; plays
    # before the first Home form a stretch; a stretch with no play is left out.
    rows = [
        ("u1", 1, "NextSong"), ("u1", 2, "NextSong"), ("u1", 3, "Home"), ("u1", 3, "NextSong"),
        ("u1", 4, "Home"), ("u1", 5, "Home"), ("u1", 6, "NextSong"), ("u1", 7, "NextSong"),
        ("u1", 7, "NextSong"), ("", 8, "NextSong"), ("u2", 1, "Home"),
    ]
    log = spark.createDataFrame(rows, "userId string, ts long, page string").withColumn("x", F.lit(1))
    # u1 stretches: {1,2} -> 2, {3} -> 1, {4} -> 0 (dropped), {5,6,7} -> 2 (the repeat counts once)
    out = clickstream.build_plays_between_home_visits(log).collect()[0][0]
    assert abs(out - 5 / 3) < 1e-12


def test_pick_per_key_breaks_ties_by_values_and_skips_nothing(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, None), ("k", 2, "b"), ("j", 1, None)],
                               "key string, ts int, v string")
    out = dict(pick_per_key(df, ["key"], ["v"], ["ts"]).collect())
    assert out == {"k": "b", "j": None}
    first = dict(pick_per_key(df, ["key"], ["v"], ["ts"], latest=False).collect())
    assert first == {"k": "a", "j": None}


def test_first_match_lookup_never_multiplies(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "id int, name string")
    right = spark.createDataFrame([("x", "s2", "a2"), ("x", "s1", "a1"), (None, "s0", "a0")],
                                  "name string, song string, artist string")
    out = first_match_lookup(left, right, {"name": "name"}, ["song", "artist"], "song")
    assert sorted(out.collect()) == [(1, "x", "s1", "a1"), (2, "y", None, None), (3, None, None, None)]


def test_not_in_with_null_returns_nothing(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "p string")
    sub = spark.createDataFrame([("a",)], "p string")
    assert [r.p for r in anti_join_not_in(df, "p", sub, "p").collect()] == ["b"]
    sub_null = spark.createDataFrame([("a",), (None,)], "p string")
    assert anti_join_not_in(df, "p", sub_null, "p").count() == 0


def test_rows_equal_to_max_keeps_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n int")
    assert sorted(r.k for r in rows_equal_to_max(df, "n").collect()) == ["a", "b"]


def test_dense_index_matches_dense_rank(spark):
    rnd = random.Random(3)
    vals = [(rnd.choice(["b", "a", "é", "Z", "a ", None, "zz"]),) for _ in range(200)]
    df = spark.createDataFrame(vals, "v string")
    got = {r.v: r.i for r in dense_index(df, ["v"], "i", partitions=3).collect()}
    names = sorted({v for (v,) in vals if v is not None}, key=lambda s: s.encode())
    want = {v: i + 1 for i, v in enumerate(names)}
    if any(v is None for (v,) in vals):
        want[None] = len(names) + 1
    assert got == want


def test_insert_ignore_and_upserts_are_idempotent_and_batchable(spark):
    batch = spark.createDataFrame(
        [("u1", "Ann", "free", 2), ("u1", "Anne", "paid", 3), ("u2", "Bo", "free", 1), ("u1", "A", "free", 1)],
        "user_id string, name string, level string, seq int")
    once = upsert_columns(None, batch, ["user_id"], ["level"], ["seq"])
    assert sorted(once.collect()) == [("u1", "A", "paid"), ("u2", "Bo", "free")]
    twice = upsert_columns(once, batch, ["user_id"], ["level"], ["seq"])
    assert sorted(twice.collect()) == sorted(once.collect())
    first, second = batch.where("seq <= 2"), batch.where("seq > 2")
    chunked = upsert_columns(upsert_columns(None, first, ["user_id"], ["level"], ["seq"]),
                             second, ["user_id"], ["level"], ["seq"])
    assert sorted(chunked.collect()) == sorted(once.collect())
    ins = insert_ignore(None, batch, ["user_id"], ["seq"])
    assert sorted(ins.collect()) == [("u1", "A", "free"), ("u2", "Bo", "free")]
    assert sorted(insert_ignore(ins, batch, ["user_id"], ["seq"]).collect()) == sorted(ins.collect())
    last = upsert_last_write(None, batch, ["user_id"], ["seq"])
    assert sorted(last.collect()) == [("u1", "Anne", "paid"), ("u2", "Bo", "free")]


def test_cube_equals_grouping_sets_equals_union(spark):
    rows = [(1, "EU", 10), (1, "US", 5), (2, "EU", 7), (None, "EU", 1), (2, None, 2)]
    df = spark.createDataFrame(rows, "month int, country string, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    cube = olap.cube(df, ["month", "country"], "amount")
    gs = olap.grouping_sets(df, ["month", "country"], [[], ["month"], ["country"], ["month", "country"]], "amount")
    assert sorted(cube.collect(), key=str) == sorted(gs.collect(), key=str)
    stacked = olap.stacked_levels(df, ["month", "country"], "amount")
    assert sorted(cube.drop("gid").collect(), key=str) == sorted(stacked.collect(), key=str)
    total = olap.coarser_from_cube(cube, ["month", "country"], []).collect()
    assert [r.revenue for r in total] == [25]


def test_normal_forms_join_back_to_the_input(spark):
    purchases = spark.createDataFrame(
        [(1, "Amanda", "Sam", 2000, ["Rubber Soul", "Let it Be"]), (2, "Toby", "Sam", 2000, ["My Generation"]),
         (3, "Max", None, 2018, ["Meet the Beatles", "Help!", None]), (4, "Nil", "Bob", 2018, [])],
        "transaction_id int, customer_name string, cashier_name string, year int, albums array<string>")
    nf1 = to_1nf(purchases, "albums", "album_name")
    assert nf1.count() == 6
    header, detail = to_2nf(nf1, "transaction_id", ["customer_name", "cashier_name", "year"], "album_name", "n")
    lookup, header3 = to_3nf(header, "cashier_name", "cashier_id")
    # Transaction 4 bought nothing, so it has no 1NF row and its cashier never reaches the header.
    assert sorted(lookup.collect(), key=str) == sorted([(1, "Sam"), (2, None)], key=str)
    back = from_3nf(header3, lookup, "cashier_name", "cashier_id").join(detail, "transaction_id")
    assert sorted(back.select(*nf1.columns).collect(), key=str) == sorted(nf1.collect(), key=str)


def test_array_literal_round_trip(spark):
    # Made-up element values with separators, quotes, backslashes and NULLs.
    arrays = [(["a,b", 'say "hi"', "back\\slash", None, "", "{x}"],), ([],), (None,), (["NULL"],)]
    df = spark.createDataFrame(arrays, "a array<string>")
    back = df.select(decode_array(encode_array("a")).alias("a"))
    got = [r.a for r in back.collect()]
    assert got[:3] == [a for (a,) in arrays[:3]]
    # The bare word NULL is the NULL element; a quoted "NULL" stays text.
    assert got[3] == ["NULL"]


def test_csv_round_trip_keeps_nulls_blanks_and_quotes(spark, tmp_path):
    rows = [("x", None, 1), ("", 'q"uo,te', None), (None, "line\nbreak é ", 3), ("  trail  ", "\\", 4), ("\\N", "\\\\N", 5)]
    df = spark.createDataFrame(rows, "a string, b string, n int")
    write_csv(df, str(tmp_path / "c"), quote_all=True)
    back = read_csv_exact(spark, str(tmp_path / "c"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_json_paths_fill_columns_and_judge_numbers(spark):
    # Made-up lines: nested and renamed fields, numbers written in other ways, and values that are not numbers.
    lines = [('{"user": {"Id": "7"}, "t": 1.76e12}', True), ('{"t": null, "user": {"id": "8"}}', True), ('{}', True),
             ('{"t": "5"}', False), ('{"t": 1.5}', False), ('{"t": 99999999999999999999}', False), ("{'t': 1}", False),
             ('{"t": 1} {"t": 2}', False), ("[1]", False), ("", False), (None, False)]
    df = spark.createDataFrame(lines, "value string, expected boolean")
    record, good = map_json_line("value", columns("ts bigint, user_id string"), {"ts": "$.t", "user_id": "$.user.Id"})
    rows = df.select("value", "expected", good.alias("good"), record.alias("r")).collect()
    assert [(r.value, r.good) for r in rows] == [(r.value, r.expected) for r in rows]
    assert [tuple(r.r) for r in rows[:3]] == [(1_760_000_000_000, "7"), (None, None), (None, None)]


def test_time_and_code_functions(spark):
    df = spark.createDataFrame([(20566.0, 1.0, 1_767_139_200_000), (None, 9.0, 0), (1e12, None, 0)],
                               "d double, v double, ts long")
    out = df.select(sas_date("d").alias("d"), visa_category("v").alias("v"),
                    date_key(F.to_date(F.timestamp_millis("ts"))).alias("k"),
                    iso_weekday(F.timestamp_millis("ts")).alias("w")).collect()
    assert out[0] == (dt.date(2016, 4, 22), "business", 20251231, 3)
    assert out[1][0] is None and out[1][1] == "unknown"
    assert out[2][0] is None and out[2][1] == "unknown"
    cents = spark.createDataFrame([(0.125,), (44473.56,), (None,)], "x double").select(round_cents("x")).collect()
    assert [str(r[0]) if r[0] is not None else None for r in cents] == ["0.13", "44473.56", None]


def test_access_log_fields(spark):
    # Made-up log lines: a '-' size, a missing protocol, an offset that crosses midnight and junk.
    lines = [
        '10.0.0.1 - - [01/Jul/2025:23:10:05 -0200] "GET /a?b=%20 HTTP/1.0" 304 -',
        'h2 - bob [02/Jul/2025:00:00:01 +0900] "POST /x" 200 100',
        "garbage \x00 line", "",
        'h3 - - [02/Jul/2025:00:00:01 +0900] "GET /y HTTP/1.1" 200 9',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    f = access_log_fields("value")
    out = df.select(*[c.alias(n) for n, c in f.items()]).collect()
    assert [r.parsed for r in out] == [True, True, False, False, True]
    assert out[0].date_time == dt.datetime(2025, 7, 2, 1, 10, 5) and out[0].local_date == dt.date(2025, 7, 1)
    assert out[0].content_size == 0 and out[0].protocol == "HTTP/1.0"
    assert out[1].protocol is None and out[1].date_time == dt.datetime(2025, 7, 1, 15, 0, 1)
    assert out[1].user_id == "bob" and out[4].content_size == 9


def test_log_line_parsing_flags_bad_lines(spark):
    # Made-up raw lines: truncated, quoted number, extra field, trailing text, not an object.
    lines = ['{"ts":1,"userId":"1","page":"NextSong"}', '{"ts":"1"}', '{"ts":1', '{"ts":1,"zz":2}',
             '{"ts":1} x', '[{"ts":1}]', '{"length":200,"itemInSession":null}', "null"]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no int, value string")
    good, bad = split_log_lines(df)
    assert sorted(r.line_no for r in good.collect()) == [0, 3, 6]
    assert sorted(r.line_no for r in bad.collect()) == [1, 2, 4, 5, 7]


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([(" Word word,  word\nWord ",), (None,), ("",)], "t string")
    out = [r[0] for r in df.select(whitespace_tokens("t")).collect()]
    assert out == [["Word", "word,", "word", "Word"], None, []]


def test_role_playing_join_required_and_optional(spark):
    from starloom.operators.relational import role_playing_join

    films = spark.createDataFrame([(1, 10, None), (2, 11, 10), (3, 99, None)],
                                  "film_id int, language_id int, original_language_id int")
    langs = spark.createDataFrame([(10, "English"), (11, "Italian")], "language_id int, name string")
    out = role_playing_join(films, langs, "language_id",
                            {"language_id": ("language_", True), "original_language_id": ("original_", False)},
                            ["name"])
    assert sorted((r.film_id, r.language_name, r.original_name) for r in out.collect()) == [
        (1, "English", None), (2, "Italian", "English")]


def test_load_dimension_rejects_unknown_mode(spark, tmp_path):
    import pytest

    from starloom.sources.catalog import load_dimension, reset_tables

    schema = spark.createDataFrame([], "k int, v string").schema
    reset_tables(spark, "dims_test", {"d": (schema, str(tmp_path / "d"))})
    rows = spark.createDataFrame([(1, "a")], schema)
    load_dimension(spark, "dims_test.d", rows)
    load_dimension(spark, "dims_test.d", rows, "append")
    assert spark.table("dims_test.d").count() == 2
    load_dimension(spark, "dims_test.d", rows)
    assert spark.table("dims_test.d").count() == 1
    with pytest.raises(ValueError):
        load_dimension(spark, "dims_test.d", rows, "merge")


def test_numbers_do_not_repeat_when_exchanges_are_not_shared(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(60_000).select((F.col("id") % 2).alias("k"), F.rand(5).alias("v"))
        numbered = number_within_key(rows, "k", ["v"], "n", partitions=7)
        assert numbered.groupBy("k").agg(F.countDistinct("n"), F.max("n")).orderBy("k").collect() == [(0, 30_000, 30_000), (1, 30_000, 30_000)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_number_within_key_matches_row_number(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), rnd.choice(["b", "a", "c", None, "é"])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = number_within_key(df, "k", ["v"], "n", partitions=4)
    assert sorted(((r.k, str(r.v)) for r in got.collect())) == sorted((k, str(v)) for k, v in rows)
    by_key = {}
    for r in got.collect():
        by_key.setdefault(r.k, []).append((r.n, r.v))
    for k, items in by_key.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        vals = [v for _, v in items]
        key = [(v is None, v.encode() if v is not None else b"") for v in vals]
        assert key == sorted(key)


def test_top_k_per_group_equals_sorting_each_group(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randrange(6), f"n{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v int, name string")
    got = top_k_per_group(df, ["g"], 4, [F.col("v").desc(), F.col("name").asc()]).collect()
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:4]
        want += [(g, v, name, i + 1) for i, (_, v, name) in enumerate(ordered)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


_PLAY_SCHEMA = "userId string, sessionId long, itemInSession int, ts long, level string, length double"


def test_session_length_bands_and_first_level(spark):
    rows = [
        # session 1 of u1: 3 plays, level of the first play (free) counts, though it later turns paid
        ("u1", 1, 0, 1000, "free", 60.0), ("u1", 1, 1, 2000, "paid", 120.0), ("u1", 1, 2, 3000, "paid", None),
        # session 1 of u2 (same session id, other user): one play at the same ts as item 1, item order decides
        ("u2", 1, 1, 5000, "paid", 30.0),
        # session 2 of u2: the first play has no level, so the next one supplies it
        ("u2", 2, 0, 7000, None, 30.0), ("u2", 2, 0, 7000, "free", 30.0),
        # anonymous plays are not sessions of a user
        ("", 9, 0, 100, "free", 10.0),
    ]
    df = spark.createDataFrame(rows, _PLAY_SCHEMA)
    got = {(r.level, r.min_plays, r.max_plays): (r.sessions, r.avg_plays, round(r.avg_minutes, 6))
           for r in clickstream.build_session_length_by_level(df).collect()}
    assert got == {
        ("free", 2, 4): (2, 2.5, round((3.0 + 1.0) / 2, 6)),
        ("paid", 1, 1): (1, 1.0, 0.5),
    }
    # a session of 100 plays or more falls in the open band
    many = spark.createDataFrame([("u", 1, i, i, "paid", 60.0) for i in range(120)], _PLAY_SCHEMA)
    (r,) = clickstream.build_session_length_by_level(many).collect()
    assert (r.min_plays, r.max_plays, r.sessions, r.avg_plays, r.avg_minutes) == (100, None, 1, 120.0, 120.0)


def test_artist_reach_counts_distinct_listeners_and_breaks_ties_by_name(spark):
    day = 1_750_000_000_000  # 2025-06-15 UTC
    rows = [("u1", "B", day), ("u1", "B", day + 1), ("u2", "B", day), ("u1", "A", day), ("u2", "A", day),
            ("u3", "C", day), ("", "C", day), ("u4", None, day), ("u5", "D", day + 40 * 86_400_000)]
    df = spark.createDataFrame(rows, "userId string, artist string, ts long")
    got = [(str(r.month), r.rank, r.artist, r.listeners)
           for r in clickstream.build_artist_reach_by_month(df, k=2).orderBy("month", "rank").collect()]
    assert got == [("2025-06-01", 1, "A", 2), ("2025-06-01", 2, "B", 2), ("2025-07-01", 1, "D", 1)]


def test_late_arrival_profile_counts_rows_by_days_late(spark):
    day_ms = 86_400_000
    june_10 = 1_749_513_600_000  # 2025-06-10 00:00 UTC
    f = "log_data/2025/06/2025-06-10-events.json"
    rows = [(f, june_10 + 5), (f, june_10 + 5), (f, june_10 - 1), (f, june_10 - 2 * day_ms),
            (f, june_10 - 5 * day_ms), (f, None), ("log_data/unnamed.json", june_10)]
    df = spark.createDataFrame(rows, "file_name string, ts long")
    got = {str(r.file_day): tuple(r)[1:] for r in clickstream.build_late_arrival_profile(df).collect()}
    assert got == {"2025-06-10": (6, 3, 1, 1, 1, 5), "None": (1, 0, 0, 0, 0, None)}


def test_range_numbering_is_exact_when_range_bounds_come_from_a_partial_sample(spark):
    # Many input splits and more rows than the range sample holds, so each branch would sample differently
    # if the range exchange were not shared.
    df = spark.range(0, 200_000, numPartitions=16).select(
        (F.col("id") % 3).alias("k"), (F.col("id") * 7919 % 100_003).alias("v"))
    got = number_within_key(df, "k", ["v"], "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("v")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    dense = dense_index(df, ["v"], "n")
    want_dense = df.select("v").distinct().withColumn("n", F.dense_rank().over(Window.orderBy("v")))
    assert dense.exceptAll(want_dense.select(*dense.columns)).count() == 0


def test_scale_settings_size_shuffles_from_input_and_cores():
    from starloom.session import scale_settings
    big = scale_settings(total_cores=8000, input_bytes=100 * 1024**4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (512 * 1024**2)
    assert big["spark.sql.adaptive.enabled"] == "true" and big["spark.sql.exchange.reuse"] == "true"
    mid = scale_settings(total_cores=800, input_bytes=10 * 1024**4)
    assert int(mid["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // (512 * 1024**2)
    small = scale_settings(total_cores=8, input_bytes=1024)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_stay_bands_keep_every_record_once(spark):
    from starloom.plans.arrivals import build_stay_length_by_visa
    a = dt.date(2016, 4, 1)
    rows = [("student", a, a), ("student", a, a + dt.timedelta(days=7)), ("student", a, a + dt.timedelta(days=8)),
            ("student", a, a + dt.timedelta(days=180)), ("student", a, a + dt.timedelta(days=181)),
            ("student", a, a + dt.timedelta(days=400)), ("student", a, None), ("student", a, a - dt.timedelta(days=2)),
            ("unknown", None, a)]
    fact = spark.createDataFrame(rows, "visa_category string, arrival_date date, departure_date date")
    got = {(r.visa_category, r.stay_band): (r.min_days, r.max_days, r.arrivals, r.avg_days)
           for r in build_stay_length_by_visa(fact).collect()}
    assert got == {
        ("student", "0-0 days"): (0, 0, 1, 0.0),
        ("student", "1-7 days"): (1, 7, 1, 7.0),
        ("student", "8-30 days"): (8, 30, 1, 8.0),
        ("student", "91-180 days"): (91, 180, 1, 180.0),
        ("student", "181+ days"): (181, None, 2, 290.5),
        ("student", "no departure"): (None, None, 1, None),
        ("student", "departs before arrival"): (None, None, 1, None),
        ("unknown", "no arrival date"): (None, None, 1, None),
    }
    assert sum(v[2] for v in got.values()) == len(rows)


def test_error_rate_by_hour_uses_each_line_offset(spark):
    from starloom.plans.weblog import build_error_rate_by_hour, parsed_requests
    # made-up log lines for the test; the last one does not parse and is left out
    lines = [
        'a - - [01/Jul/1995:23:30:00 -0400] "GET /x HTTP/1.0" 200 10',
        'b - - [02/Jul/1995:03:59:59 +0000] "GET /y HTTP/1.0" 404 -',
        'c - - [02/Jul/1995:05:10:00 +0100] "GET /z" 500 0',
        'broken line',
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {str(r.hour): (r.requests, r.client_errors, r.server_errors, r.error_share)
           for r in build_error_rate_by_hour(parsed_requests(df)).collect()}
    assert got == {"1995-07-02 03:00:00": (2, 1, 0, 0.5), "1995-07-02 04:00:00": (1, 0, 1, 1.0)}


def test_station_hour_profile_counts_each_side_once_per_distinct_trip(spark):
    from starloom.plans.trips import build_station_hour_profile
    t = dt.datetime
    rows = [
        (1, t(2019, 5, 1, 8, 10), t(2019, 5, 1, 8, 40), 10, 20),
        (1, t(2019, 5, 1, 8, 10), t(2019, 5, 1, 8, 40), 10, 20),  # the same trip loaded twice
        (2, t(2019, 5, 2, 8, 5), t(2019, 5, 2, 9, 5), 10, None),   # no end station: its arrival is left out
        (3, t(2019, 5, 2, 17, 0), t(2019, 5, 2, 17, 30), 20, 10),
    ]
    df = spark.createDataFrame(rows, "trip_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
                                     "from_station_id int, to_station_id int")
    got = {(r.station_id, r.hour): (r.departures, r.arrivals, r.active_days, r.avg_departures, r.avg_arrivals)
           for r in build_station_hour_profile(df).collect()}
    assert got == {
        (10, 8): (2, 0, 2, 1.0, 0.0), (10, 17): (0, 1, 2, 0.0, 0.5),
        (20, 8): (0, 1, 2, 0.0, 0.5), (20, 17): (1, 0, 2, 0.5, 0.0),
    }


def test_repeat_listeners_need_two_distinct_days(spark):
    day = 86_400_000
    t0 = 1_750_000_000_000  # 2025-06-15 15:06 UTC
    rows = [("u1", "S", "A", t0), ("u1", "S", "A", t0 + 1000), ("u2", "S", "A", t0), ("u2", "S", "A", t0 + day),
            ("u3", "S", "B", t0), ("u3", "S", "B", t0 + 2 * day), ("", "S", "A", t0), ("", "S", "A", t0 + day),
            ("u4", None, "A", t0)]
    df = spark.createDataFrame(rows, "userId string, song string, artist string, ts long")
    got = {(r.song, r.artist): (r.listeners, r.repeat_listeners)
           for r in clickstream.build_repeat_listeners_by_song(df).collect()}
    assert got == {("S", "A"): (2, 1), ("S", "B"): (1, 1)}


def test_weekday_numberings(spark):
    row = spark.sql("SELECT DATE'2025-06-01' AS sunday, DATE'2025-06-02' AS monday, CAST(NULL AS DATE) AS none").select(
        *[f(c) for f in (iso_weekday, monday_zero_weekday, sunday_zero_weekday) for c in ("sunday", "monday", "none")]).first()
    assert tuple(row) == (7, 1, None, 6, 0, None, 0, 1, None)
