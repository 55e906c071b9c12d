"""Running counts over time per key, split so that a hot key is not one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def running_marker_count(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    marker: Column,
    name: str,
    newest_first: bool = False,
    bucket_ms: int = DAY_MS,
) -> DataFrame:
    """Add ``name``: per key, the number of marker rows at or before each row's ``ts``.

    This is ``SUM(marker) OVER (PARTITION BY key ORDER BY ts RANGE UNBOUNDED
    PRECEDING)`` (or ``ORDER BY ts DESC`` when ``newest_first``); a marker counts
    itself and rows sharing its ``ts``.  A per-key window would sort a whole key
    in one task, so the key is split into time buckets of ``bucket_ms``
    (``ts`` is epoch milliseconds): markers are counted per bucket, a small
    window over the bucket totals gives each bucket's offset, and a window over
    ``(key, bucket)`` adds the count inside the bucket.  Rows sharing a ``ts``
    share a bucket, so the RANGE frame is kept exactly.
    """
    flag = F.when(marker, F.lit(1)).otherwise(F.lit(0)).cast("long")
    bucket = F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long")
    # Rows without a time have no place in the order; leaving them out here lets both branches share one exchange.
    base = df.withColumn("_flag", flag).withColumn("_bucket", bucket).where(F.col("_bucket").isNotNull())
    totals = base.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_bucket_markers"))
    bucket_order = F.col("_bucket").desc() if newest_first else F.col("_bucket").asc()
    before = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_bucket", F.coalesce(F.sum("_bucket_markers").over(before), F.lit(0)).alias("_offset")
    )
    ts_order = F.col(ts).desc() if newest_first else F.col(ts).asc()
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(ts_order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    local = base.withColumn("_local", F.sum("_flag").over(inside))
    out = local.join(offsets, [*keys, "_bucket"]).withColumn(name, F.col("_offset") + F.col("_local"))
    return out.drop("_flag", "_bucket", "_bucket_markers", "_offset", "_local")


def previous_row(df: DataFrame, keys: Sequence[str], ts: str, values: Sequence[str], name: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """Add ``name``: per key, ``ts`` and ``values`` of the row before each row, as a struct; NULL for a key's first row.

    ``ts`` (epoch milliseconds) is unique within a key. As in
    :func:`running_marker_count`, time buckets split a hot key: a window inside
    each bucket finds the neighbour, and the last row of the bucket before
    stands in for the first row's.
    """
    base = df.withColumn("_bucket", F.floor(F.col(ts) / F.lit(bucket_ms)).cast("long")).where(F.col("_bucket").isNotNull())
    row = F.struct(ts, *values)
    last = base.groupBy(*keys, "_bucket").agg(F.max(row).alias("_last"))
    carried = last.select(*keys, "_bucket", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carried"))
    near = F.lag(row).over(Window.partitionBy(*keys, "_bucket").orderBy(ts))
    joined = base.withColumn("_near", near).join(carried, [*keys, "_bucket"])
    return joined.withColumn(name, F.coalesce("_near", "_carried")).drop("_bucket", "_near", "_carried")
