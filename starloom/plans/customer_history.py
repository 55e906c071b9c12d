"""Revenue by the place where a customer lived at the time of the sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.versions import dated_versions, with_valid_version
from starloom.sources.files import write_parquet


def sales_by_version(moves: DataFrame, sales: DataFrame, out: str) -> DataFrame:
    """Sales and revenue of each dated version of a customer's place.

    ``moves`` has ``customer_key``, ``district``, ``day`` and ``move_id``, the
    order of moves on one day; ``sales`` has ``customer_key``, ``day`` and
    ``amount``. The versions are stored in ``customer_versions`` below ``out``,
    and sales on days without a valid version in ``sales_without_version``.
    """
    spark = moves.sparkSession
    write_parquet(dated_versions(moves, "customer_key", "district", "day", "move_id"), f"{out}/customer_versions")
    versions = spark.read.parquet(f"{out}/customer_versions")

    # Summed by day first, a customer with very many sales has no more rows than days.
    daily = sales.groupBy("customer_key", "day").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("revenue"))
    credited = (with_valid_version(daily, versions, "customer_key", "day").where("valid_from is not null")
                .groupBy("customer_key", "valid_from").agg(F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue")))

    first = versions.groupBy("customer_key").agg(F.min("valid_from").alias("first_day"))
    early = sales.join(first, "customer_key", "left").where("first_day is null or day is null or day < first_day").select(*sales.columns)
    write_parquet(early, f"{out}/sales_without_version")

    money = "decimal(28,2)"
    return versions.join(credited, ["customer_key", "valid_from"], "left").select(
        "customer_key", "district", "valid_from", "valid_to", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.col("revenue").cast(money), F.lit(0).cast(money)).alias("revenue"))
