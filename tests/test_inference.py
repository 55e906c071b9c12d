"""Types found in raw JSON lines. The lines are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from starloom.sources.inference import LOG_FIELDS_SQL, describe_fields, infer_log_schema, split_by_schema
from util import assert_same_rows, duck

FIRST_FILE = ['{"id": 1, "n": 5, "name": "a", "tags": ["x"], "none": null}', '{"id": 2, "n": -7, "on": true}']
SECOND_FILE = ['{"id": "3", "n": 0.5, "Name": "b", "big": 99999999999999999999, "on": null}', '{"n": 1e3, "tags": {"k": 1}}', '{}', "[1]", '{"id": 4', "", None, "7", '{"a": 1} {"b": 2}']


def test_a_field_that_changes_its_type_is_reported_and_loaded_wide(spark):
    lines = spark.createDataFrame([(f, v) for f, part in enumerate([FIRST_FILE, SECOND_FILE]) for v in part], "name int, value string")
    fields = {r.field: (r.data_type, r.value_types, r.filled) for r in describe_fields(lines).collect()}
    assert fields == {
        "id": ("string", ["bigint", "string"], 3), "n": ("double", ["bigint", "double"], 4), "name": ("string", ["string"], 1),
        "Name": ("string", ["string"], 1), "tags": ("string", ["string"], 2), "none": ("string", [], 0), "on": ("boolean", ["boolean"], 1),
        "big": ("double", ["double"], 1)}
    good, bad = split_by_schema(lines, {name: kind for name, (kind, *_) in fields.items()})
    rows = good.orderBy("name", "id").collect()
    assert good.count() == 5 and bad.count() == 6
    assert {(r.id, r.n) for r in rows} == {("1", 5.0), ("2", -7.0), ("3", 0.5), (None, 1000.0), (None, None)}
    clash = [c for c in good.columns if c.lower().startswith("name")]
    assert len(clash) == 3 and len({c.lower() for c in clash}) == 3


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_fields_of_the_log_lines(spark, scale, tmp_path, request):
    source = request.getfixturevalue(scale)
    assert_same_rows(infer_log_schema(spark, source, str(tmp_path)), *duck(source, LOG_FIELDS_SQL))
    lines, loaded = spark.read.parquet(f"{source}/log_lines.parquet"), spark.read.parquet(f"{tmp_path}/lines")
    bad = spark.read.parquet(f"{tmp_path}/bad_lines")
    assert loaded.count() + bad.count() == lines.count() and bad.count() > 0
    texts = {(r.file_name, r.line_no): json.loads(r.value) for r in lines.join(bad.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").collect()}
    for r in loaded.where(F.col("page") == "NextSong").limit(200).collect():
        line = texts[r.file_name, r.line_no]
        assert (r.song, r.length, str(r.ts)) == (line.get("song"), line.get("length"), str(line["ts"]))
