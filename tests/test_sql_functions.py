"""SQL helpers: same answers as the DataFrame jobs, and no Python in the plan."""

from __future__ import annotations

import os
import re
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from starloom.functions.sql import register_sql_functions
from starloom.functions.weblog import access_log_fields
from starloom.plans import clickstream, music, weblog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plays_per_hour_in_sql_equals_the_job(spark, sf001):
    register_sql_functions(spark)
    music.read_log(spark, os.path.join(sf001, "listen_log.parquet")).createOrReplaceTempView("log_for_sql")
    got = spark.sql("""
        SELECT get_hour(ts) AS hour, count(*) AS plays
        FROM (SELECT DISTINCT * FROM log_for_sql WHERE page = 'NextSong') GROUP BY get_hour(ts)
    """)
    want = clickstream.plays_per_hour(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in _plan(got)


def test_page_flag_is_zero_for_other_and_null_pages(spark):
    register_sql_functions(spark)
    rows = spark.sql("""
        SELECT page_flag(p, 'Home') AS f FROM VALUES ('Home'), ('home'), ('Submit Downgrade'), (NULL) AS t(p)
    """).collect()
    assert [r.f for r in rows] == [1, 0, 0, 0]


def test_parse_access_line_matches_the_typed_parser(spark, sf0001):
    register_sql_functions(spark)
    lines = spark.read.parquet(os.path.join(sf0001, "access_log.parquet"))
    fields = access_log_fields("value")
    mapped = lines.select(
        "value", F.expr("parse_access_line(value)").alias("m"), fields["parsed"].alias("parsed"),
        fields["host"].alias("host"), fields["endpoint"].alias("endpoint"),
        fields["response_code"].alias("code"), fields["content_size"].alias("size"))
    parsed = mapped.where("parsed")
    bad = parsed.where(
        (F.col("m")["host"] != F.col("host")) | (F.col("m")["endpoint"] != F.col("endpoint"))
        | (F.col("m")["response_code"].cast("int") != F.col("code"))
        | (F.col("m")["content_size"].cast("long") != F.col("size")))
    assert parsed.count() > 0 and bad.count() == 0
    # made-up junk lines for the test: they do not parse and give NULL
    junk = spark.sql("SELECT parse_access_line(l) AS m FROM VALUES (''), ('not a log line'), (NULL) AS t(l)")
    assert all(r.m is None for r in junk.collect())
    one = spark.sql("""SELECT parse_access_line('h1 - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 304 -') AS m""")
    m = one.first().m
    assert m["date_time"] == "01/Jul/1995:00:00:01 -0400" and m["content_size"] == "0" and m["protocol"] == "HTTP/1.0"


def _term(value):
    """The decoded search term by plain Python; None if it cannot be decoded."""
    if re.search("%(?![0-9A-Fa-f]{2})", value):
        return None
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode().strip(" ").lower()
    except UnicodeDecodeError:
        return None


def test_search_terms_equal_plain_python(spark, sf001):
    wanted = {}
    for r in weblog.parsed_requests(spark.read.parquet(f"{sf001}/access_log.parquet")).collect():
        if r.endpoint.startswith("/search?"):
            pairs = [p.partition("=") for p in r.endpoint[8:].split("&")]
            q = next((value for name, _, value in pairs if name == "q"), None)
            if q is not None and _term(q) != "":
                wanted.setdefault(_term(q), []).append(r.host)
    assert len(wanted) > 1
    found = {r.term: (r.searches, r.hosts) for r in weblog.search_terms(spark, sf001).collect()}
    assert found == {term: (len(hosts), len(set(hosts))) for term, hosts in wanted.items()}


def test_odd_addresses(spark):
    register_sql_functions(spark)
    cases = {"caf%C3%A9": "café", "a+b%20": "a b ", "%G1": None, "%+1": None, "50%": None, "%FF": None, "": "", "é=%3D": "é==", "%EF%BF%BD": "\ufffd"}
    rows = spark.createDataFrame([(v,) for v in cases], "v string").selectExpr("v", "url_text(v) AS t").collect()
    assert {r.v: r.t for r in rows} == cases
    row = spark.sql("SELECT url_parameters('/s?q=1&q=2&x&=y&a=b=c') AS a, url_parameters('/s') AS b, url_parameters('/s?') AS c").first()
    assert row.a == {"q": "1", "x": "", "": "y", "a": "b=c"} and row.b == {} and row.c == {"": ""}
