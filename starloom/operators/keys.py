"""Surrogate keys and dense numbering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import run_dir
from starloom.sources.files import write_parquet


def row_key(*cols: str | Column) -> Column:
    """A 64-bit key hashed from columns: repeatable, independent of partitioning."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def scan_order_id() -> Column:
    """A unique 64-bit id per row, fixed by the scan's file splits.

    Place it right after a read so that a retried task recomputes the same ids.
    """
    return F.monotonically_increasing_id()


def _numbered_ranges(df: DataFrame, key: Sequence[str], order: Sequence[str], partitions: int | None) -> tuple[DataFrame, DataFrame]:
    """Rows numbered within their range and key, and how many rows of a key stand in the ranges before.

    The range bounds come from a sample, so two evaluations need not agree on
    them. The numbered rows are therefore written once, to the shared folder.
    """
    spark = df.sparkSession
    ordering = [F.col(c).asc_nulls_last() for c in (*key, *order)]
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    local = F.row_number().over(Window.partitionBy("_part", *key).orderBy(*ordering))
    numbered = df.repartitionByRange(n, *ordering).withColumn("_part", F.spark_partition_id()).withColumn("_local", local)
    path = run_dir(spark, "numbered")
    write_parquet(numbered, path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    counts = numbered.groupBy("_part", *key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return numbered, counts.select("_part", *key, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def dense_index(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``order`` 1, 2, ... in ascending (byte) order, NULL last.

    A global ``dense_rank`` sorts everything in one task.  Here the distinct
    values are range-partitioned, numbered inside each range, and shifted by
    the number of values in the ranges before it, of which there is one row
    for each range.
    """
    numbered, offsets = _numbered_ranges(df.select(*order).distinct(), [], order, partitions)
    return numbered.join(offsets, "_part").select(*order, (F.col("_offset") + F.col("_local")).cast("int").alias(name))


def number_within_key(df: DataFrame, key: str, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` (NULL last), without one task per key.

    A window partitioned by the key sorts a key's rows in one task, so a key
    holding a third of all rows would be a single straggler.  Here rows are
    range-partitioned on (key, order), numbered inside each range, and
    shifted by the key's row count in the ranges before it. Rows with a NULL
    key are left out.
    """
    numbered, offsets = _numbered_ranges(df, [key], order, partitions)
    return numbered.join(offsets, ["_part", key]).withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop("_part", "_local", "_offset")
