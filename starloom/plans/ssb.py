"""Star-schema benchmark: laying tables out for co-located joins and date pruning, and its queries.

Inputs are ``lineorder`` (lo_orderkey, lo_linenumber, lo_custkey, lo_partkey,
lo_suppkey, lo_orderdate as a yyyymmdd int, lo_quantity, lo_extendedprice,
lo_discount in percent, lo_revenue) and the dimensions ``part`` (p_partkey,
category, brand), ``supplier`` and ``customer`` (key, city, region).

Layout: ``lineorder`` and ``part`` are bucketed alike on the part key, so
their join needs no shuffle; ``lineorder`` is sorted by order date inside
each bucket, so a date range skips row groups by their min/max statistics.
How the small dimensions are joined is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.layout import distribute_and_sort
from starloom.sources.files import write_parquet

LINEORDER_COLUMNS = (
    "lo_orderkey", "lo_linenumber", "lo_custkey", "lo_partkey", "lo_suppkey", "lo_orderdate",
    "lo_quantity", "lo_extendedprice", "lo_discount", "lo_revenue",
)


def bucket_count(spark: SparkSession) -> int:
    """As many buckets as the session has shuffle partitions, within the number that Spark allows."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets", "100000")))


def lay_out(spark: SparkSession, tables: dict[str, DataFrame], root: str, database: str,
            buckets: int | None = None, plain_copies: bool = True) -> dict[str, DataFrame]:
    """Write the laid-out tables (bucketed, sorted) and, optionally, plain copies for comparison.

    There are :func:`bucket_count` buckets, unless ``buckets`` is given.
    """
    buckets = buckets or bucket_count(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = {
        "lineorder": distribute_and_sort(tables["lineorder"], spark, f"{database}.lineorder",
                                         f"{root}/dist/lineorder", buckets, "lo_partkey", ["lo_orderdate"]),
        "part": distribute_and_sort(tables["part"], spark, f"{database}.part", f"{root}/dist/part",
                                    buckets, "p_partkey", ["p_partkey"]),
    }
    for name in ("supplier", "customer", "dates"):
        if name in tables:
            write_parquet(tables[name], f"{root}/dist/{name}")
            out[name] = spark.read.parquet(f"{root}/dist/{name}")
    if plain_copies:
        for name, df in tables.items():
            write_parquet(df, f"{root}/plain/{name}")
    return out


def one_dim(lineorder: DataFrame, year: int = 1997) -> DataFrame:
    """Discount revenue for one year, discounts 1-3, quantity under 24 (NULL if no line)."""
    lines = lineorder.where(
        F.col("lo_orderdate").between(year * 10000 + 101, year * 10000 + 1231)
        & F.col("lo_discount").between(1, 3) & (F.col("lo_quantity") < 24))
    return lines.agg(F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("decimal(38,2)").alias("revenue"))


def two_dim(lineorder: DataFrame, part: DataFrame, supplier: DataFrame, category: str, region: str) -> DataFrame:
    """Revenue by year and brand for one part category and one supplier region."""
    parts = part.where(F.col("category") == category).select(F.col("p_partkey").alias("lo_partkey"), "brand")
    supps = supplier.where(F.col("region") == region).select(F.col("s_suppkey").alias("lo_suppkey"))
    lines = lineorder.join(parts, "lo_partkey").join(supps, "lo_suppkey", "left_semi")
    return lines.groupBy((F.col("lo_orderdate") / 10000).cast("int").alias("year"), "brand").agg(
        F.sum("lo_revenue").cast("decimal(28,2)").alias("revenue")).select("revenue", "year", "brand")


def drill(lineorder: DataFrame, customer: DataFrame, supplier: DataFrame, cities: list[str],
          year: int, month: int) -> DataFrame:
    """Revenue between customers and suppliers of the given cities in one month, by city pair and year."""
    lo, hi = year * 10000 + month * 100 + 1, year * 10000 + month * 100 + 31
    cust = customer.where(F.col("city").isin(cities)).select(
        F.col("c_custkey").alias("lo_custkey"), F.col("city").alias("c_city"))
    supp = supplier.where(F.col("city").isin(cities)).select(
        F.col("s_suppkey").alias("lo_suppkey"), F.col("city").alias("s_city"))
    lines = lineorder.where(F.col("lo_orderdate").between(lo, hi)).join(cust, "lo_custkey").join(supp, "lo_suppkey")
    out = lines.groupBy("c_city", "s_city", (F.col("lo_orderdate") / 10000).cast("int").alias("year")).agg(
        F.sum("lo_revenue").cast("decimal(28,2)").alias("revenue"))
    return out.orderBy(F.col("year").asc(), F.col("revenue").desc(), "c_city", "s_city")


def colocated(lineorder: DataFrame, part: DataFrame) -> DataFrame:
    """Discount revenue per order date over lines whose part exists.

    When both inputs are the bucketed tables, the semi join on the part key
    reads matching buckets side by side with no ``Exchange``.
    """
    lines = lineorder.join(part.select(F.col("p_partkey").alias("lo_partkey")), "lo_partkey", "left_semi")
    out = lines.groupBy("lo_orderdate").agg(
        F.sum(F.col("lo_extendedprice") * F.col("lo_discount")).cast("decimal(38,2)").alias("revenue"))
    return out.orderBy("lo_orderdate")
