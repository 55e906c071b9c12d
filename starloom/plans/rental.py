"""The rental star (date, customer, movie, store and the sales fact) and OLAP over it.

Inputs are the normalized tables of a rental business, as DataFrames with
these columns:

* ``payments``: payment_id, customer_id, film_id, store_id, amount (decimal), payment_date (date)
* ``films``: film_id, title, rating, brand, size, rental_rate
* ``customers``: customer_id, name, segment, district, city_id
* ``stores``: store_id, name, city_id
* ``cities``: city_id, city, country_id
* ``countries``: country_id, country

Slice, dice, roll-up and drill-down are plain filters and groupings on the
star; aggregates are summed as decimals so they do not depend on order.
Where a question needs only one dimension, the fact is first summed per that
dimension's key, so the join sees one row per key instead of one per sale.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.time import date_key, date_key_to_date, is_weekend
from starloom.operators import olap
from starloom.operators.relational import top_k


def _as_of(as_of: dt.date | str | None):
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def build_dim_customer(customers: DataFrame, cities: DataFrame, countries: DataFrame,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """Customers whose city and country exist, flattened, stamped with ``as_of`` validity dates."""
    d = _as_of(as_of)
    joined = customers.join(cities, "city_id").join(countries, "country_id")
    return joined.select(
        F.col("customer_id").alias("customer_key"), "name", "district", "city", "country", "segment",
        d.alias("start_date"), d.alias("end_date"))


def build_dim_store(stores: DataFrame, cities: DataFrame, countries: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Stores whose city and country exist, with validity dates."""
    d = _as_of(as_of)
    joined = stores.join(cities, "city_id").join(countries, "country_id")
    return joined.select(F.col("store_id").alias("store_key"), "name", "city", "country",
                         d.alias("start_date"), d.alias("end_date"))


def build_dim_movie(films: DataFrame) -> DataFrame:
    """One row per film."""
    return films.select(F.col("film_id").alias("movie_key"), "title", "rating", "brand", "size", "rental_rate")


def kept_payments(payments: DataFrame, dim_customer: DataFrame | None, dim_movie: DataFrame | None,
                  dim_store: DataFrame | None) -> DataFrame:
    """Payments whose customer, film and store are in their dimensions (semi joins).

    Leave out a dimension that the question joins anyway: that join drops the
    others' payments too, so the dimension is joined once.
    """
    for dim, key, column in ((dim_customer, "customer_key", "customer_id"), (dim_movie, "movie_key", "film_id"), (dim_store, "store_key", "store_id")):
        if dim is not None:
            payments = payments.join(dim.select(F.col(key).alias(column)), column, "left_semi")
    return payments


def build_fact_sales(kept: DataFrame) -> DataFrame:
    """One row per kept payment, keyed to its date, customer, movie and store."""
    return kept.select(
        F.col("payment_id").alias("sales_key"), date_key("payment_date").alias("date_key"),
        F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"), F.col("amount").alias("sales_amount"))


def build_dim_date(fact: DataFrame) -> DataFrame:
    """One row per payment date of the fact, with its calendar parts."""
    days = (fact.where(F.col("date_key").isNotNull()).select("date_key").distinct()
            .withColumn("date", date_key_to_date("date_key")))
    return days.select(
        "date_key", "date", F.year("date").cast("int").alias("year"), F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"), F.dayofmonth("date").cast("int").alias("day"),
        F.weekofyear("date").cast("int").alias("week"), is_weekend("date").alias("is_weekend"))


# ---------------------------------------------------------------- OLAP


def _revenue(df: DataFrame, name: str = "revenue") -> DataFrame:
    # Sums of sums widen the decimal; the published precision is 28 digits.
    return df.withColumn(name, F.col(name).cast("decimal(28,2)"))


def _month_of(key: str = "date_key") -> F.Column:
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def _day_of(key: str = "date_key") -> F.Column:
    return (F.col(key) % 100).cast("int")


def _year_of(key: str = "date_key") -> F.Column:
    return (F.col(key) / 10000).cast("int")


def sales_cells(fact: DataFrame, dim_movie: DataFrame, dim_customer: DataFrame,
                movie_cols: Sequence[str] = (), customer_cols: Sequence[str] = (),
                date_parts: Sequence[str] = (), where: F.Column | None = None) -> DataFrame:
    """Revenue by the named attributes and date parts.

    Each dimension is joined once, with the attributes asked for, and ``where``
    restricts them before the join. The fact is then summed by the output
    columns in every task before anything is shuffled for the sum.
    """
    parts = {"day": _day_of(), "month": _month_of(), "year": _year_of()}
    rows = fact.select("movie_key", "customer_key", "sales_amount", *[parts[p].alias(p) for p in date_parts])
    if movie_cols:
        rows = rows.join(dim_movie.select("movie_key", *movie_cols), "movie_key")
    if customer_cols:
        rows = rows.join(dim_customer.select("customer_key", *customer_cols), "customer_key")
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*date_parts, *movie_cols, *customer_cols).agg(F.sum("sales_amount").alias("revenue"))


def cuboid(fact: DataFrame, dim_movie: DataFrame, dim_customer: DataFrame, place: str = "city",
           where: F.Column | None = None, k: int = 20) -> DataFrame:
    """Top ``k`` revenue cells by day of month, rating and a customer place level.

    ``place`` is ``city`` (base cuboid), ``country`` (roll-up) or ``district``
    (drill-down); ``where`` restricts rows before grouping (slice, dice).
    """
    grouped = sales_cells(fact, dim_movie, dim_customer, ["rating"], [place], ["day"], where)
    return _revenue(top_k(grouped, k, [F.col("revenue").desc_nulls_first(), F.col("day").asc_nulls_last(), F.col("rating").asc_nulls_last(),
                                       F.col(place).asc_nulls_last()]).select("day", "rating", place, "revenue"))


def top_titles(fact: DataFrame, dim_movie: DataFrame, k: int = 10) -> DataFrame:
    grouped = sales_cells(fact, dim_movie, None, ["title"])
    return _revenue(top_k(grouped, k, [F.col("revenue").desc_nulls_first(), F.col("title").asc_nulls_last()]))


def top_cities(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    grouped = sales_cells(fact, None, dim_customer, (), ["city"])
    return _revenue(top_k(grouped, k, [F.col("revenue").desc_nulls_first(), F.col("city").asc_nulls_last()]))


def revenue_title_city_month(fact: DataFrame, dim_movie: DataFrame, dim_customer: DataFrame,
                             k: int = 10) -> DataFrame:
    grouped = sales_cells(fact, dim_movie, dim_customer, ["title"], ["city"], ["month"])
    return _revenue(top_k(grouped, k, [F.col("month").asc_nulls_last(), F.col("revenue").desc_nulls_first(), F.col("title").asc_nulls_last(),
                                       F.col("city").asc_nulls_last()]).select("title", "city", "month", "revenue"))


def _month_country(fact: DataFrame, dim_customer: DataFrame, with_year: bool = False) -> DataFrame:
    parts = ["year", "month"] if with_year else ["month"]
    return sales_cells(fact, None, dim_customer, (), ["country"], parts)


def revenue_grouping_sets(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cells = _month_country(fact, dim_customer)
    return _revenue(olap.grouping_sets(cells, ["month", "country"],
                                       [[], ["month"], ["country"], ["month", "country"]], "revenue"))


def revenue_cube(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _revenue(olap.cube(_month_country(fact, dim_customer), ["month", "country"], "revenue"))


def revenue_cube_by_union(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    cells = _month_country(fact, dim_customer).withColumn("month", F.col("month").cast("string"))
    return _revenue(olap.stacked_levels(cells, ["month", "country"], "revenue"))


def revenue_cube_by_year(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return _revenue(olap.cube(_month_country(fact, dim_customer, with_year=True), ["year", "month", "country"],
                              "revenue"))
