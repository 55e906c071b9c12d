"""Bike-share trips: monthly period loads, validated loads, station traffic and checks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.quality import null_counts, orphans, raise_on_failure, repeated_keys, union_reports
from starloom.operators.relational import role_playing_join
from starloom.schemas import STATIONS, TRIPS, TRIPS_REQUIRED
from starloom.session import run_dir
from starloom.sources.catalog import create_table_if_missing, load_table, replace_table_as
from starloom.sources.files import write_parquet


def _trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(TRIPS).parquet(f"{source_dir.rstrip('/')}/trips.parquet")


def _stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.schema(STATIONS).parquet(f"{source_dir.rstrip('/')}/stations.parquet")


def _month(s: str) -> dt.date:
    y, m = s.split("-")[:2]
    return dt.date(int(y), int(m), 1)


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


# ---------------------------------------------------------------- builders


def trips_in_months(trips: DataFrame, first: str, last: str) -> DataFrame:
    """Distinct trips starting (local wall-clock) in months ``first``..``last``, with year and month."""
    lo, hi = _month(first), _next_month(_month(last))
    lo_ts = F.lit(dt.datetime(lo.year, lo.month, 1)).cast("timestamp_ntz")
    hi_ts = F.lit(dt.datetime(hi.year, hi.month, 1)).cast("timestamp_ntz")
    kept = trips.where((F.col("start_time") >= lo_ts) & (F.col("start_time") < hi_ts)).distinct()
    return kept.withColumns({"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")})


def load_months(trips: DataFrame, first: str, last: str, target: str) -> None:
    """Load each month of the range into its own partition, replacing only those months.

    One job covers the whole range.  Dynamic partition overwrite replaces
    exactly the months present, and months of the range that have no trips any
    more are emptied, so loading one month again, or the whole range again,
    gives the same table.  Rows are range
    partitioned on the start time, so each task writes into one or two month
    folders and a busy month is split over several tasks.
    """
    rows = trips_in_months(trips, first, last)
    write_parquet(rows.repartitionByRange("start_time"), target, partition_by=["year", "month"], dynamic=True)
    low, high = _month(first), _month(last)
    loaded = trips.sparkSession.read.schema(rows.schema).parquet(target).select("year", "month").where(
        (F.col("year") * 100 + F.col("month")).between(low.year * 100 + low.month, high.year * 100 + high.month))
    for year, month in loaded.distinct().join(rows.select("year", "month").distinct(), ["year", "month"], "left_anti").collect():
        write_parquet(rows.drop("year", "month").limit(0), f"{target}/year={year}/month={month}")


def build_station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station, for station ids that have both.

    Counts are per id; each distinct (id, name) spelling of a departure
    station gets its own row with the id's counts.
    """
    t = trips.distinct()
    deps = t.groupBy(F.col("from_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_departures"))
    arrs = t.groupBy(F.col("to_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("num_arrivals"))
    names = t.select(F.col("from_station_id").alias("station_id"),
                     F.col("from_station_name").alias("station_name")).distinct()
    return names.join(deps, "station_id").join(arrs, "station_id").select(
        "station_id", "station_name", "num_departures", "num_arrivals")


def build_station_daily_balance(trips: DataFrame) -> DataFrame:
    """Per station and local day: departures, arrivals and their difference (departures - arrivals).

    A trip departs on the day of its start and arrives on the day of its end;
    exact repeated rows count once.  Stations with only departures or only
    arrivals on a day appear with 0 for the other side.
    """
    t = trips.distinct()
    deps = t.groupBy(F.col("from_station_id").alias("station_id"), F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("departures"))
    arrs = t.groupBy(F.col("to_station_id").alias("station_id"), F.to_date("end_time").alias("day")).agg(
        F.count(F.lit(1)).alias("arrivals"))
    both = deps.join(arrs, ["station_id", "day"], "full")
    return both.select("station_id", "day", F.coalesce("departures", F.lit(0)).alias("departures"),
                       F.coalesce("arrivals", F.lit(0)).alias("arrivals")).withColumn(
        "net", F.col("departures") - F.col("arrivals"))


def build_station_hour_profile(trips: DataFrame) -> DataFrame:
    """Per station and hour of day: departures and arrivals, in total and per day the station was active.

    Each distinct trip is a departure at its start station (start time) and an
    arrival at its end station (end time), in local wall-clock time.  A
    station is active on a day with any departure or arrival.  Events with no
    station or time are left out.  Events are counted per (station, day,
    hour) with partial aggregates, so a station with a large share of trips
    costs one row per cell and task before each shuffle.
    """
    sides = F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("start_time").alias("event_time"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("to_station_id").alias("station_id"), F.col("end_time").alias("event_time"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))
    events = trips.distinct().select(F.inline(sides)).where(F.col("station_id").isNotNull() & F.col("event_time").isNotNull())
    cells = events.groupBy("station_id", F.to_date("event_time").alias("day"), F.hour("event_time").cast("int").alias("hour")).agg(
        F.sum("dep").cast("long").alias("departures"), F.sum("arr").cast("long").alias("arrivals"))
    active = cells.select("station_id", "day").distinct().groupBy("station_id").agg(
        F.count(F.lit(1)).alias("active_days"))
    per_hour = cells.groupBy("station_id", "hour").agg(
        F.sum("departures").cast("long").alias("departures"), F.sum("arrivals").cast("long").alias("arrivals"))
    return per_hour.join(active, "station_id").select(
        "station_id", "hour", "departures", "arrivals", "active_days",
        (F.col("departures") / F.col("active_days")).alias("avg_departures"),
        (F.col("arrivals") / F.col("active_days")).alias("avg_arrivals"))


def build_foreign_key_report(trips: DataFrame, stations: DataFrame) -> DataFrame:
    parts = []
    for col in ("from_station_id", "to_station_id"):
        n = orphans(trips, col, stations, "id").agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(n.select(F.lit(col).alias("column_name"), F.col("orphans").cast("long"),
                              (F.col("orphans") == 0).alias("passed")))
    return union_reports(parts)


# ---------------------------------------------------------------- jobs


def trips_monthly_backfill(spark: SparkSession, source_dir: str, first: str | None = None,
                           last: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Backfill trips month by month (``'yyyy-mm'``); defaults to the months the trips span."""
    trips = _trips(spark, source_dir)
    if first is None or last is None:
        lo, hi = trips.agg(F.min("start_time"), F.max("start_time")).first()
        first, last = first or f"{lo:%Y-%m}", last or f"{hi:%Y-%m}"
    target = (out_dir or run_dir(spark, "trips")) + "/trips_by_month"
    load_months(trips, first, last, target)
    lo, hi = _month(first), _month(last)
    stored = spark.read.schema(trips_in_months(trips, first, last).schema).parquet(target)
    in_range = (F.col("year") * 100 + F.col("month")).between(lo.year * 100 + lo.month, hi.year * 100 + hi.month)
    return stored.where(in_range).select(*TRIPS.fieldNames(), "year", "month")


def trips_load_and_validate(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            database: str | None = None) -> DataFrame:
    """Create the trips and stations tables if missing, truncate and load them, and check rows."""
    root = out_dir or run_dir(spark, "trips_load")
    db = database or f"bikeshare_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    inputs = {"trips": (_trips(spark, source_dir), TRIPS), "stations": (_stations(spark, source_dir), STATIONS)}
    parts = []
    for name, (df, schema) in inputs.items():
        table = f"{db}.{name}"
        create_table_if_missing(spark, table, schema, f"{root}/{name}")
        load_table(spark, table, df, overwrite=True)
        n = spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(n.select(F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")))
    report = union_reports(parts)
    write_parquet(report, f"{root}/load_report")
    report = spark.read.parquet(f"{root}/load_report")
    raise_on_failure(report)
    return report


def station_traffic(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                    database: str = "bikeshare") -> DataFrame:
    """Departures and arrivals per station; replaces the station_traffic table."""
    root = out_dir or run_dir(spark, "trips")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return replace_table_as(build_station_traffic(_trips(spark, source_dir)), f"{database}.station_traffic",
                            f"{root}/station_traffic")


def youngest_rider(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the table of riders born after 2000; return the latest birth year."""
    root = out_dir or run_dir(spark, "trips")
    young = _trips(spark, source_dir).where(F.col("birthyear") > 2000)
    write_parquet(young, f"{root}/younger_riders")
    stored = spark.read.parquet(f"{root}/younger_riders")
    return stored.agg(F.max("birthyear").cast("int").alias("birthyear"))


def station_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour of day, per active day, to schedule rebalancing runs."""
    return build_station_hour_profile(_trips(spark, source_dir))


def station_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and their mean duration between each pair of stations, with the places of both, to see the busiest routes.

    Trips are summed per pair before the stations are looked up. A trip must
    start at a listed station; it may end at a retired one, which has no place.
    """
    routes = _trips(spark, source_dir).distinct().groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tripduration").cast("double").alias("mean_duration"))
    placed = role_playing_join(routes, _stations(spark, source_dir), "id",
                               {"from_station_id": ("from_", True), "to_station_id": ("to_", False)}, ["name", "city"])
    return placed.select("from_station_id", "to_station_id", "from_name", "from_city", "to_name", "to_city", "trips", "mean_duration")


def station_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures minus arrivals per station and day, to plan where bikes must be moved."""
    return build_station_daily_balance(_trips(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs per trips column, and whether each required column is free of them."""
    return null_counts(_trips(spark, source_dir), TRIPS_REQUIRED)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip ids carried by more than one row."""
    return repeated_keys(_trips(spark, source_dir), "trip_id", "rows")


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips whose station ids are missing from the station list."""
    return build_foreign_key_report(_trips(spark, source_dir), _stations(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

TRIPS_BY_MONTH_SQL = """
SELECT DISTINCT *, CAST(year(start_time) AS INT) AS year, CAST(month(start_time) AS INT) AS month FROM trips
"""

STATION_TRAFFIC_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
d AS (SELECT from_station_id AS station_id, count(*) AS num_departures FROM t GROUP BY 1),
a AS (SELECT to_station_id AS station_id, count(*) AS num_arrivals FROM t GROUP BY 1),
n AS (SELECT DISTINCT from_station_id AS station_id, from_station_name AS station_name FROM t)
SELECT n.station_id, n.station_name, d.num_departures, a.num_arrivals
FROM n JOIN d USING (station_id) JOIN a USING (station_id)
"""

STATION_DAILY_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
d AS (SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, count(*) AS departures FROM t GROUP BY 1, 2),
a AS (SELECT to_station_id AS station_id, CAST(end_time AS DATE) AS day, count(*) AS arrivals FROM t GROUP BY 1, 2)
SELECT coalesce(d.station_id, a.station_id) AS station_id, coalesce(d.day, a.day) AS day,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       coalesce(departures, 0) - coalesce(arrivals, 0) AS net
FROM d FULL JOIN a ON d.station_id = a.station_id AND d.day = a.day
"""

YOUNGEST_RIDER_SQL = "SELECT CAST(max(birthyear) AS INT) AS birthyear FROM trips WHERE birthyear > 2000"

TRIPS_LOAD_SQL = """
SELECT 'trips' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM trips
UNION ALL SELECT 'stations', count(*), count(*) > 0 FROM stations
"""

_REQUIRED = ", ".join(f"'{c}'" for c in TRIPS_REQUIRED)
TRIPS_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"'{c}' IN ({_REQUIRED}) AS required, "
    f"NOT ('{c}' IN ({_REQUIRED})) OR count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM trips"
    for c in TRIPS.fieldNames())

REPEATED_TRIP_IDS_SQL = """
SELECT trip_id, count(*) AS rows FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
"""

STATION_ORPHANS_SQL = """
SELECT 'from_station_id' AS column_name, count(*) AS orphans, count(*) = 0 AS passed FROM trips
WHERE from_station_id IS NOT NULL AND from_station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION ALL
SELECT 'to_station_id', count(*), count(*) = 0 FROM trips
WHERE to_station_id IS NOT NULL AND to_station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
"""

STATION_ROUTES_SQL = """
SELECT from_station_id, to_station_id, f.name AS from_name, f.city AS from_city, t.name AS to_name, t.city AS to_city,
       count(*) AS trips, avg(CAST(tripduration AS DOUBLE)) AS mean_duration
FROM (SELECT DISTINCT * FROM trips) JOIN stations f ON f.id = from_station_id LEFT JOIN stations t ON t.id = to_station_id
GROUP BY ALL
"""

STATION_HOUR_PROFILE_SQL = """
WITH t AS (SELECT DISTINCT * FROM trips),
e AS (
    SELECT from_station_id AS station_id, start_time AS event_time, 1 AS dep, 0 AS arr FROM t
    UNION ALL
    SELECT to_station_id, end_time, 0, 1 FROM t
),
k AS (SELECT * FROM e WHERE station_id IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT station_id, count(DISTINCT CAST(event_time AS DATE)) AS active_days FROM k GROUP BY 1),
h AS (
    SELECT station_id, CAST(hour(event_time) AS INT) AS hour, CAST(sum(dep) AS BIGINT) AS departures,
           CAST(sum(arr) AS BIGINT) AS arrivals
    FROM k GROUP BY 1, 2
)
SELECT h.station_id, hour, departures, arrivals, active_days,
       departures / active_days AS avg_departures, arrivals / active_days AS avg_arrivals
FROM h JOIN days USING (station_id)
"""
