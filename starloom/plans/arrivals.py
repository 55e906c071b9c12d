"""Visitor arrivals and city demographics: denormalized tables for state-level analysis."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.codes import ratio, truncate_to_int, truncate_to_long, visa_category
from starloom.functions.time import sas_date
from starloom.operators.quality import DataQualityError
from starloom.operators.relational import lookup_join
from starloom.schemas import CITY_DEMOGRAPHICS
from starloom.session import read_table, run_dir
from starloom.sources.catalog import external_table
from starloom.sources.files import write_partitioned

# Lower bounds, in days, of the stay bands: same day, 1-7, 8-30, 31-90, 91-180, 181 and more.
STAY_BANDS = (0, 1, 8, 31, 91, 181)
NO_DEPARTURE = "no departure"
DEPARTS_BEFORE_ARRIVAL = "departs before arrival"
NO_ARRIVAL_DATE = "no arrival date"

ARRIVAL_COLUMNS = (
    "id", "year", "month", "state", "age", "gender", "arrival_date", "departure_date",
    "visa_category", "country", "continent",
)


def build_fact_arrivals(arrivals: DataFrame, country_codes: DataFrame, continents: DataFrame) -> DataFrame:
    """Arrival records cast to integers, SAS dates decoded, visa class named, residence added.

    A country listed on two continents takes the alphabetically first, so
    every record stays one row; unknown codes and countries give NULL.
    """
    first_continent = continents.groupBy("country_name").agg(F.min("continent").alias("continent"))
    typed = arrivals.select(
        truncate_to_long("cicid").alias("id"), truncate_to_int("i94yr").alias("year"),
        truncate_to_int("i94mon").alias("month"), F.col("i94addr").alias("state"),
        truncate_to_int("i94bir").alias("age"), "gender",
        sas_date("arrdate").alias("arrival_date"), sas_date("depdate").alias("departure_date"),
        visa_category("i94visa").alias("visa_category"),
        truncate_to_long("i94res").cast("string").alias("_res"))
    with_country = lookup_join(typed, country_codes, {"_res": "country_id"}, ["country"])
    with_continent = lookup_join(with_country, first_continent, {"country": "country_name"}, ["continent"])
    return with_continent.select(*ARRIVAL_COLUMNS)


def build_dim_demographics(demo: DataFrame) -> DataFrame:
    """Every demographics row with ``race_percent``: the group's share of the city, 0 to 1."""
    return demo.withColumn("race_percent", ratio("count", "total_population"))


def build_arrivals_by_state(arrivals: DataFrame, demo: DataFrame) -> DataFrame:
    """Arrivals per destination code beside the population of that state's cities.

    A city counts once, with the largest population among its rows.
    """
    per_code = (arrivals.where(F.col("i94addr").isNotNull()).groupBy(F.col("i94addr").alias("state_code"))
                .agg(F.count(F.lit(1)).alias("arrivals")))
    cities = demo.groupBy("city", "state_code").agg(F.max("total_population").alias("pop"))
    per_state = cities.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cities"), F.sum("pop").cast("long").alias("population"))
    out = per_code.join(per_state, "state_code", "left")
    return out.select("state_code", "arrivals", F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
                      "population")


def build_stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Arrivals per visa category and band of stay length, with the mean stay in each band.

    A stay is the days from arrival to departure.  Records with no arrival
    date, no departure date, or a departure before the arrival are kept, each
    in a band of its own with NULL bounds, so every record is counted once.
    One partial aggregate: a category holding most records costs a row per task.
    """
    stay = F.datediff("departure_date", "arrival_date")
    band = sum((stay >= lo).cast("int") for lo in STAY_BANDS)
    lows = F.array(*[F.lit(lo) for lo in STAY_BANDS])
    highs = F.array(*[F.lit(hi - 1) for hi in STAY_BANDS[1:]], F.lit(None).cast("int"))
    low, high = F.element_at(lows, band), F.element_at(highs, band)
    label = F.when(high.isNull(), F.format_string("%d+ days", low)).otherwise(
        F.format_string("%d-%d days", low, high))
    valid = stay >= 0
    rows = fact.select(
        "visa_category",
        F.when(F.col("arrival_date").isNull(), F.lit(NO_ARRIVAL_DATE))
        .when(F.col("departure_date").isNull(), F.lit(NO_DEPARTURE))
        .when(~valid, F.lit(DEPARTS_BEFORE_ARRIVAL)).otherwise(label).alias("stay_band"),
        F.when(valid, low).cast("int").alias("min_days"), F.when(valid, high).cast("int").alias("max_days"),
        F.when(valid, stay).alias("_stay"))
    return rows.groupBy("visa_category", "stay_band", "min_days", "max_days").agg(
        F.count(F.lit(1)).alias("arrivals"), F.avg("_stay").alias("avg_days"))


def build_visitor_destinations(arrivals: DataFrame) -> DataFrame:
    """Arrivals per visa category, ten-year age group and state, with the state's share of the group."""
    groups = arrivals.groupBy(
        visa_category("i94visa").alias("visa_category"),
        (F.floor(truncate_to_int("i94bir") / 10) * 10).cast("int").alias("age_group"),
        F.col("i94addr").alias("state")).agg(F.count("*").alias("arrivals"))
    whole = F.sum("arrivals").over(Window.partitionBy("visa_category", "age_group"))
    return groups.withColumn("share", F.col("arrivals") / whole)


def _tables(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "arrivals"), read_table(spark, source_dir, "country_codes"),
            read_table(spark, source_dir, "continents"),
            spark.read.schema(CITY_DEMOGRAPHICS).parquet(f"{source_dir.rstrip('/')}/city_demographics.parquet"))


def fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalized arrivals: one row per record."""
    arrivals, codes, continents, _ = _tables(spark, source_dir)
    return build_fact_arrivals(arrivals, codes, continents)


def dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """City demographics with each group's share of the population."""
    return build_dim_demographics(_tables(spark, source_dir)[3])


def arrivals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals per destination state and the population of its cities."""
    arrivals, _, _, demo = _tables(spark, source_dir)
    return build_arrivals_by_state(arrivals, demo)


def visitor_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where visitors of each age group and visa category go."""
    return build_visitor_destinations(read_table(spark, source_dir, "arrivals"))


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long visitors stay, per visa category: arrivals per band of days and the mean stay."""
    arrivals, codes, continents, _ = _tables(spark, source_dir)
    return build_stay_length_by_visa(build_fact_arrivals(arrivals, codes, continents))


def _write_counted(df: DataFrame, path: str, partition_by: list[str], salt: list[str]) -> int:
    obs = Observation(f"written_{uuid.uuid4().hex[:6]}")
    write_partitioned(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, partition_by, salt_cols=salt)
    return int(obs.get["rows"])


def arrivals_star_build(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Write arrivals (by year, month) and demographics (by state), register them, verify counts.

    Rows are counted as they are written and compared with a count of the
    registered table, whose partitions are discovered from the folders.
    """
    arrivals, codes, continents, demo = _tables(spark, source_dir)
    root = out_dir or run_dir(spark, "arrivals")
    db = database or f"arrivals_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    outputs = {
        "immigration": (build_fact_arrivals(arrivals, codes, continents), ["year", "month"], ["id"]),
        "demographics": (build_dim_demographics(demo), ["state_code"], ["city", "race"]),
    }
    for name, (df, parts, salt) in outputs.items():
        path = f"{root}/{name}"
        written = _write_counted(df, path, parts, salt)
        table = external_table(spark, f"{db}.{name}", path, df.schema, parts)
        stored = table.count()
        if stored != written:
            raise DataQualityError(f"{name}: wrote {written} rows, table has {stored}")
    return spark.table(f"{db}.immigration").select(*ARRIVAL_COLUMNS)


# ---------------------------------------------------------------- reference SQL

FACT_ARRIVALS_SQL = """
WITH cont AS (SELECT country_name, min(continent) AS continent FROM continents GROUP BY country_name)
SELECT CAST(trunc(a.cicid) AS BIGINT) AS id, CAST(trunc(a.i94yr) AS INT) AS year,
       CAST(trunc(a.i94mon) AS INT) AS month, a.i94addr AS state, CAST(trunc(a.i94bir) AS INT) AS age,
       a.gender,
       CAST(DATE '1960-01-01' + CAST(trunc(a.arrdate) AS INT) AS DATE) AS arrival_date,
       CAST(DATE '1960-01-01' + CAST(trunc(a.depdate) AS INT) AS DATE) AS departure_date,
       CASE a.i94visa WHEN 1 THEN 'business' WHEN 2 THEN 'pleasure' WHEN 3 THEN 'student' ELSE 'unknown' END
           AS visa_category,
       c.country, cont.continent
FROM arrivals a
LEFT JOIN country_codes c ON c.country_id = CAST(CAST(trunc(a.i94res) AS BIGINT) AS VARCHAR)
LEFT JOIN cont ON cont.country_name = c.country
"""

DIM_DEMOGRAPHICS_SQL = """
SELECT *, CASE WHEN total_population = 0 THEN NULL ELSE count / total_population END AS race_percent
FROM city_demographics
"""

ARRIVALS_BY_STATE_SQL = """
WITH a AS (SELECT i94addr AS state_code, count(*) AS arrivals FROM arrivals WHERE i94addr IS NOT NULL GROUP BY 1),
c AS (SELECT city, state_code, max(total_population) AS pop FROM city_demographics GROUP BY 1, 2),
s AS (SELECT state_code, count(*) AS cities, CAST(sum(pop) AS BIGINT) AS population FROM c GROUP BY 1)
SELECT a.state_code, a.arrivals, coalesce(s.cities, 0) AS cities, s.population
FROM a LEFT JOIN s USING (state_code)
"""

STAY_LENGTH_BY_VISA_SQL = """
WITH f AS (
    SELECT CASE i94visa WHEN 1 THEN 'business' WHEN 2 THEN 'pleasure' WHEN 3 THEN 'student' ELSE 'unknown' END
               AS visa_category,
           CAST(DATE '1960-01-01' + CAST(trunc(arrdate) AS INT) AS DATE) AS a,
           CAST(DATE '1960-01-01' + CAST(trunc(depdate) AS INT) AS DATE) AS d
    FROM arrivals
),
s AS (SELECT visa_category, a, d, datediff('day', a, d) AS stay FROM f),
b AS (
    SELECT visa_category, stay,
           CASE WHEN a IS NULL THEN 'no arrival date' WHEN d IS NULL THEN 'no departure'
                WHEN stay < 0 THEN 'departs before arrival'
                WHEN stay >= 181 THEN '181+ days' WHEN stay >= 91 THEN '91-180 days'
                WHEN stay >= 31 THEN '31-90 days' WHEN stay >= 8 THEN '8-30 days'
                WHEN stay >= 1 THEN '1-7 days' ELSE '0-0 days' END AS stay_band,
           CASE WHEN stay >= 181 THEN 181 WHEN stay >= 91 THEN 91 WHEN stay >= 31 THEN 31
                WHEN stay >= 8 THEN 8 WHEN stay >= 1 THEN 1 WHEN stay >= 0 THEN 0 END AS min_days,
           CASE WHEN stay >= 181 THEN NULL WHEN stay >= 91 THEN 180 WHEN stay >= 31 THEN 90
                WHEN stay >= 8 THEN 30 WHEN stay >= 1 THEN 7 WHEN stay >= 0 THEN 0 END AS max_days
    FROM s
)
SELECT visa_category, stay_band, CAST(min_days AS INT) AS min_days, CAST(max_days AS INT) AS max_days,
       count(*) AS arrivals, avg(CASE WHEN stay >= 0 THEN stay END) AS avg_days
FROM b GROUP BY 1, 2, 3, 4
"""

VISITOR_DESTINATIONS_SQL = f"""
SELECT visa_category, CAST(floor(age / 10.0) * 10 AS INT) AS age_group, state, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY visa_category, CAST(floor(age / 10.0) * 10 AS INT)) AS share
FROM ({FACT_ARRIVALS_SQL}) GROUP BY 1, 2, 3
"""
