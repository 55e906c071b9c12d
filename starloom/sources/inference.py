"""Find the fields and types of raw JSON lines that come without a schema, and load the lines with types that fit.

Spark's own inference picks a type without saying where values disagree. Here every
value of every line is counted by field and type, in one aggregation that is partial
in each task, so the report covers all rows and a field that changes its type shows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from starloom.session import read_table, run_dir
from starloom.sources.files import write_parquet
from starloom.sources.logs import STRICT, is_one_object

_TYPES = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType(), "string": StringType()}


def value_type(value: Column) -> Column:
    """The column type that a JSON value needs; NULL for a JSON null."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", None).when(kind == "BOOLEAN", "boolean").when(kind == "BIGINT", "bigint")
            .when(kind.rlike("^(DOUBLE|FLOAT|DECIMAL.*)$"), "double").otherwise("string"))


def describe_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """One row per top-level field of JSON lines, with the types of its values and the type that holds them all.

    ``value_types`` is sorted, and empty if all values are null. Whole numbers
    widen to doubles beside other numbers; any other mixture is text.
    ``filled`` counts the values that are not null.
    """
    parsed = F.try_parse_json(value)
    fields = lines.where(is_one_object(F.col(value), parsed)).select(F.explode(F.try_variant_get(parsed, "$", "map<string,variant>")).alias("field", "v"))
    described = fields.select("field", value_type(F.col("v")).alias("t")).groupBy("field").agg(
        F.sort_array(F.collect_set("t")).alias("value_types"), F.count("t").alias("filled"))
    types = F.col("value_types")
    widest = (F.when(F.size(types) == 1, F.get(types, F.lit(0)))
              .when(types == F.array(F.lit("bigint"), F.lit("double")), "double").otherwise("string"))
    return described.select("field", widest.alias("data_type"), "value_types", "filled")


def column_names(fields: list[str]) -> list[str]:
    """The fields' names as columns of one table: a name that differs from an earlier one in case only gets a number."""
    names: list[str] = []
    for field in fields:
        name, n = field, 1
        while name.lower() in {other.lower() for other in names}:
            n += 1
            name = f"{field}_{n}"
        names.append(name)
    return names


def _struct(names: Iterable[str], kinds: Iterable[str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in zip(names, kinds, strict=True)])


def split_by_schema(lines: DataFrame, fields: dict[str, str], value: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: JSON lines as columns of the given types, and the unchanged rows of all other lines.

    Fields named like a column of ``lines`` get a number behind their name.
    """
    one = F.coalesce(is_one_object(F.col(value), F.try_parse_json(value)), F.lit(False))
    kept = [c for c in lines.columns if c != value]
    names = column_names([*kept, *fields])[len(kept):]
    good = lines.where(one).select(*kept, F.from_json(value, _struct(list(fields), fields.values()), STRICT).cast(_struct(names, fields.values())).alias("_record"))
    return good.select(*kept, "_record.*"), lines.where(~one)


def infer_log_schema(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Describe the raw log lines' fields, and load the lines with these types; what is no JSON object goes to ``bad_lines``."""
    lines, out = read_table(spark, source_dir, "log_lines"), out_dir or run_dir(spark, "inferred-log")
    write_parquet(describe_fields(lines), f"{out}/fields")
    fields = spark.read.parquet(f"{out}/fields")
    good, bad = split_by_schema(lines, {r.field: r.data_type for r in fields.orderBy("field").collect()})  # a schema's worth of rows
    write_parquet(good, f"{out}/lines")
    write_parquet(bad, f"{out}/bad_lines")
    return fields


# ---------------------------------------------------------------- reference SQL

LOG_FIELDS_SQL = """
WITH good AS (SELECT CAST(value AS JSON) AS j FROM log_lines WHERE json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'),
f AS (SELECT k AS field, json_type(json_extract(j, '$."' || k || '"')) AS t FROM (SELECT j, unnest(json_keys(j)) AS k FROM good)),
typed AS (SELECT field, CASE WHEN t = 'NULL' THEN NULL WHEN t = 'BOOLEAN' THEN 'boolean' WHEN t IN ('UBIGINT', 'BIGINT') THEN 'bigint'
                             WHEN t = 'DOUBLE' THEN 'double' ELSE 'string' END AS t FROM f),
d AS (SELECT field, coalesce(list_sort(list(DISTINCT t) FILTER (t IS NOT NULL)), []) AS value_types, count(t) AS filled FROM typed GROUP BY field)
SELECT field, CASE WHEN len(value_types) = 1 THEN value_types[1] WHEN value_types = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS data_type,
       value_types, filled FROM d
"""
