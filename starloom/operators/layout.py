"""Physical layout: distribution keys, sort keys and per-access-path tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Each column's values are dealt into at most two to this power ranges when rows are laid along a curve.
CURVE_BITS = 6
#: Rows sampled to find ranges of equal size. Only the layout depends on them.
CURVE_SAMPLE = 20_000
#: Rows that a task sorts at once, on average, when rows are laid along a curve. Wide log rows of this number take about 250 MB.
CURVE_PIECE_ROWS = 500_000


def distribute_and_sort(
    df: DataFrame,
    spark: SparkSession,
    table: str,
    path: str,
    buckets: int,
    distkey: str,
    sortkey: Sequence[str] = (),
) -> DataFrame:
    """KEY distribution: write ``df`` bucketed on ``distkey`` and sorted by ``sortkey``.

    Two tables bucketed alike on the join key join without an ``Exchange``,
    and the sort key lets Parquet min/max statistics skip row groups.  The
    table is registered in the session catalog over ``path`` and returned.

    Rows are first hash-partitioned on the key into as many partitions as
    buckets (the same hash bucketing uses), so each task writes one bucket
    file instead of every task writing a file for every bucket.
    """
    shaped = df.repartition(buckets, distkey)
    writer = shaped.write.mode("overwrite").format("parquet").option("path", path).bucketBy(buckets, distkey)
    if sortkey:
        writer = writer.sortBy(*sortkey)
    writer.saveAsTable(table)
    return spark.table(table)


def write_for_lookup(df: DataFrame, path: str, key: Sequence[str], also: Sequence[str] = (), group_bytes: int = 16 * 1024 * 1024) -> None:
    """Store a table so that finding the rows of a key reads little of it.

    Files hold ranges of ``key`` and are sorted by it, so the minima and maxima of
    files and row groups tell where a key's rows are, and a key with very many
    rows is spread over several tasks. The columns in ``also`` get bloom filters:
    a search by one of them skips the row groups that lack the value.
    """
    writer = df.repartitionByRange(*key).sortWithinPartitions(*key).write.mode("overwrite").option("parquet.block.size", group_bytes)
    for column in also:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true").option(f"parquet.bloom.filter.adaptive.enabled#{column}", "true")
    writer.parquet(path)


def _range_number(column: str, bounds: Sequence) -> Column:
    """How many of the sorted ``bounds`` a value reaches, found by halving; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    half = len(bounds) // 2
    return (F.when(F.col(column) >= F.lit(bounds[half]), half + 1 + _range_number(column, bounds[half + 1:]))
            .otherwise(_range_number(column, bounds[:half])))


def along_curve(df: DataFrame, columns: Sequence[str], files: int, within: Sequence[str] = ()) -> DataFrame:
    """Rows dealt to ``files`` tasks so that near values of every one of ``columns`` meet in few of them.

    Each column's values are dealt into ranges that hold equally many rows, and
    the bits of the range numbers are interleaved (a Z-order curve). A piece of
    the curve covers a small part of each column's values, so the minima and
    maxima that Parquet keeps let a filter on any of the columns skip most files
    of a large table. A value with very many rows takes whole ranges for itself
    and is split by the other columns. ``within`` orders the rows of a task further.
    """
    sampled = df.select(*columns).orderBy(F.rand(7)).limit(CURVE_SAMPLE).collect()
    ranges = {}
    for place, column in enumerate(columns):
        values = sorted(row[place] for row in sampled if row[place] is not None)
        steps = 1 << CURVE_BITS
        bounds = sorted({values[len(values) * i // steps] for i in range(1, steps)}) if values else []
        ranges[f"_range_{place}"] = _range_number(column, bounds)
    bits = [F.shiftleft(F.shiftright(F.col(name), bit).bitwiseAND(F.lit(1)), bit * len(columns) + place)
            for place, name in enumerate(ranges) for bit in range(CURVE_BITS)]
    order = ["_curve", *columns, *within]
    pieces = max(1, -(-df.count() // (files * CURVE_PIECE_ROWS)))
    laid = (df.withColumns(ranges).withColumn("_curve", reduce(Column.bitwiseOR, bits))
            .repartitionByRange(files * pieces, *order).sortWithinPartitions(*order).drop("_curve", *ranges))
    if pieces == 1:
        return laid
    return laid.withColumn("_file", F.floor(F.spark_partition_id() / pieces).cast("int")).repartitionById(files, "_file").drop("_file")
