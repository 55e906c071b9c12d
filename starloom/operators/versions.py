"""Dated versions of changing attributes, and the version that was valid at a given date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated_versions(records: DataFrame, key: str, value: str, day: str, order: str) -> DataFrame:
    """``(key, value, valid_from, valid_to)``: the runs of successive days on which a key keeps a value.

    A record tells the value of a key from ``day`` on. Of a key's records on one
    day the one with the greatest ``order`` counts. ``valid_to`` is the next
    version's first day and itself outside; the last version has NULL. Records
    with a NULL in any of these columns are left out.
    """
    daily = records.dropna(subset=[key, value, day, order]).groupBy(key, day).agg(F.max_by(value, order).alias(value))
    by_day = Window.partitionBy(key).orderBy(day)  # a key has one row a day at most
    changes = daily.withColumn("_before", F.lag(value).over(by_day)).where(~F.col("_before").eqNullSafe(F.col(value)))
    return changes.select(key, value, F.col(day).alias("valid_from"), F.lead(day).over(by_day).alias("valid_to"))


def with_valid_version(daily: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """``daily`` with ``valid_from`` of the version of its key that is valid on ``day``; NULL if there is none.

    ``daily`` should have few rows for each key and day, such as sums: rows and
    versions of a key are put in one order, where each row follows its version.
    """
    starts = versions.select(key, F.col("valid_from").alias(day), F.col("valid_from").alias("_start"))
    rows = daily.withColumn("_row", F.lit(True)).unionByName(starts, allowMissingColumns=True)
    until = Window.partitionBy(key).orderBy(F.col(day).asc_nulls_first(), F.col("_row").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = F.when(F.col(day).isNotNull() & F.col(key).isNotNull(), F.last("_start", ignorenulls=True).over(until))
    return rows.withColumn("valid_from", found).where("_row").drop("_row", "_start")
