"""Data-quality checks.

Each check returns a small DataFrame of results computed by aggregates on the
executors; only those few result rows ever reach the driver, and
:func:`raise_on_failure` turns a failed row into an exception.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

REPORT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("check", StringType()),
    StructField("observed", LongType()),
    StructField("passed", BooleanType()),
])


class DataQualityError(ValueError):
    """A data-quality check failed."""


def has_rows(df: DataFrame, table: str) -> DataFrame:
    """``has_rows``: observed = row count, passed if above 0."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit("has_rows").alias("check"),
        F.col("observed").cast("long").alias("observed"), (F.col("observed") > 0).alias("passed"))


def unique_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """``unique_key``: observed = key values that occur more than once; passed if 0."""
    repeated = df.groupBy(*key).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit("unique_key").alias("check"),
        F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def repeated_keys(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Key values that occur in more than one row, with their row count; NULL keys are skipped."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def orphans(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Fact rows whose non-NULL ``col`` is missing from ``dim``; NULL keys pass."""
    keys = dim.select(F.col(dim_col).alias("_k")).distinct()
    return fact.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_k"), "left_anti")


def foreign_key(fact: DataFrame, table: str, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """``fk_<col>``: observed = orphan fact rows; passed if 0."""
    return orphans(fact, col, dim, dim_col).agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit(table).alias("table_name"), F.lit(f"fk_{col}").alias("check"),
        F.col("observed").cast("long").alias("observed"), (F.col("observed") == 0).alias("passed"))


def null_counts(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """One row per column: NULL count, whether it is required, and whether it passed.

    All columns are counted in a single pass over the table.
    """
    req = set(required)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"),
                 F.lit(c in req).alias("required"))
        for c in df.columns
    ]))
    return counts.select(stacked.alias("r")).select("r.*").withColumn(
        "passed", ~F.col("required") | (F.col("nulls") == 0))


def schema_mismatches(spark: SparkSession, table: str, observed: StructType, expected: StructType) -> DataFrame:
    """Columns missing, extra or of another type; names compare case-insensitively.

    Both schemas are metadata, so this builds a small table and touches no data.
    """
    obs = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in observed.fields}
    exp = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in expected.fields}
    rows = []
    for low, (name, typ) in exp.items():
        if low not in obs:
            rows.append((table, name, typ, None))
        elif obs[low][1] != typ:
            rows.append((table, name, typ, obs[low][1]))
    for low, (name, typ) in obs.items():
        if low not in exp:
            rows.append((table, name, None, typ))
    schema = "table_name string, column_name string, expected string, observed string"
    return spark.createDataFrame(rows, schema)


def raise_on_failure(report: DataFrame, passed: str = "passed") -> None:
    """Raise :class:`DataQualityError` listing the failed rows of a check report."""
    failed = report.where(~F.col(passed)).collect()
    if failed:
        raise DataQualityError("data-quality checks failed: " + "; ".join(str(r.asDict()) for r in failed))


def union_reports(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
