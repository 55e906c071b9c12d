"""Small stored summaries of the play log that answer questions without reading the log again.

Each daily file, or each day, has a summary of its own, and summaries add up. So an
update reads only what arrived, a repeated delivery replaces its earlier summary
instead of adding to it, and the order of deliveries does not matter.

* The listening cube holds plays and minutes by month, level and location for each
  delivered file. Their sums over all files and all coarser levels are stored too.
* The active-user sketches hold one HyperLogLog sketch of bounded size for each
  day. Merged over any days, they estimate the distinct users of these days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.olap import coarser_from_cube
from starloom.plans.music import plays, read_log
from starloom.session import run_dir, use_utc
from starloom.sources.files import read_if_stored, write_parquet

DIMENSIONS = ("month", "level", "location")
CELLS = StructType([StructField("month", DateType()), StructField("level", StringType()), StructField("location", StringType()),
                    StructField("plays", LongType()), StructField("minutes", DoubleType()), StructField("delivery", StringType())])

#: Sketches of 2 to this power registers estimate counts with a standard error of about 0.8 %.
SKETCH_BITS = 14
WINDOW_DAYS = (7, 30)
SKETCHES = StructType([StructField("users", BinaryType()), StructField("day", DateType())])


def _day() -> F.Column:
    return F.to_date(epoch_ms_to_timestamp("ts"))


# ---------------------------------------------------------------- listening cube


def listening_cells(log: DataFrame) -> DataFrame:
    """Plays and minutes of each delivered file by month, level and location; repeated rows count once."""
    rows = plays(log).select(F.trunc(_day(), "month").alias("month"), "level", "location", "length",
                             F.translate("file_name", "/", "_").alias("delivery"))
    return rows.groupBy("delivery", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("plays"), F.coalesce(F.sum(F.col("length") / 60), F.lit(0.0)).alias("minutes")).select(*CELLS.names)


def update_listening_cube(log: DataFrame, root: str) -> DataFrame:
    """Bring the cube below ``root`` up to date with newly delivered files, and return it.

    Only ``log``, the rows of these files, and the small cells of earlier
    deliveries are read. Run again after a stop, it gives the same cube.
    """
    spark = log.sparkSession
    # A partition that a file no longer has rows for would stay, so each file brings an empty cell that clears it.
    empty = log.select(F.translate("file_name", "/", "_").alias("delivery")).distinct()
    cells = listening_cells(log).unionByName(empty, allowMissingColumns=True)
    write_parquet(cells.repartition("delivery"), f"{root}/cells", partition_by=["delivery"], dynamic=True)
    stored = spark.read.schema(CELLS).parquet(f"{root}/cells").where(F.col("plays").isNotNull())
    totals = stored.groupBy(*DIMENSIONS).agg(F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"))
    cube = totals.cube(*DIMENSIONS).agg(
        F.sum("plays").alias("plays"), F.sum("minutes").alias("minutes"), F.grouping_id(*DIMENSIONS).cast("int").alias("gid"))
    write_parquet(cube.where("plays > 0").repartition("gid"), f"{root}/cube")
    return read_listening_cube(spark, root)


def read_listening_cube(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/cube")


def listening_by(cube: DataFrame, *dimensions: str) -> DataFrame:
    """Plays and minutes by any of month, level and location, looked up in the cube."""
    return coarser_from_cube(cube, DIMENSIONS, dimensions).select(*dimensions, "plays", "minutes")


def listening_cube_upkeep(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored cube after all deliveries."""
    use_utc(spark)
    return update_listening_cube(read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet"), out_dir or run_dir(spark, "listening-cube"))


def listening_by_place(spark: SparkSession, source_dir: str, cube_dir: str | None = None) -> DataFrame:
    """Plays and minutes by location and level, from the stored cube in ``cube_dir``; without one it is built first."""
    cube = read_listening_cube(spark, cube_dir) if cube_dir else listening_cube_upkeep(spark, source_dir)
    return listening_by(cube, "location", "level")


# ---------------------------------------------------------------- active users


def store_user_sketches(log: DataFrame, path: str) -> None:
    """Add the users of ``log`` to the sketches of their days; other days' sketches are not touched."""
    spark = log.sparkSession
    named = log.where((F.col("userId") != "") & F.col("ts").isNotNull())
    fresh = named.groupBy(_day().alias("day")).agg(F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("users"))
    earlier = read_if_stored(spark, path, SKETCHES).withColumn("touched", F.lit(False))
    merged = earlier.unionByName(fresh.withColumn("touched", F.lit(True))).groupBy("day").agg(
        F.hll_union_agg("users").alias("users"), F.max("touched").alias("touched")).where("touched").drop("touched")
    # A table cannot be overwritten while it is read, so the touched days go through a copy. Adding users twice changes nothing.
    write_parquet(merged, f"{path}_merged")
    write_parquet(spark.read.schema(SKETCHES).parquet(f"{path}_merged").repartition("day"), path, partition_by=["day"], dynamic=True)


def active_in_windows(sketches: DataFrame, window_days: Sequence[int] = WINDOW_DAYS) -> DataFrame:
    """Per day with activity and window length, the estimated distinct users of the days up to it."""
    windows = F.explode(F.array(*map(F.lit, window_days))).alias("window_days")
    ends = sketches.select(F.col("day").alias("end"))
    reach = sketches.select("day", "users", windows)
    counted = reach.select("window_days", "users", F.explode(F.expr("sequence(day, date_add(day, window_days - 1))")).alias("end"))
    return (counted.join(ends, "end", "left_semi").groupBy(F.col("end").alias("day"), "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))


def rolling_active_users(spark: SparkSession, source_dir: str, window_days: Sequence[int] = WINDOW_DAYS, out_dir: str | None = None) -> DataFrame:
    """Store a sketch of each day's users, and answer every window from the sketches."""
    use_utc(spark)
    path = f"{out_dir or run_dir(spark, 'user-sketches')}/users_by_day"
    store_user_sketches(read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet"), path)
    return active_in_windows(spark.read.schema(SKETCHES).parquet(path), window_days)


# ---------------------------------------------------------------- reference SQL

LISTENING_CUBE_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
r AS (SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, level, location, length FROM p)
SELECT month, level, location, count(*) AS plays, coalesce(sum(length / 60), 0) AS minutes,
       CAST(grouping_id(month, level, location) AS INTEGER) AS gid
FROM r GROUP BY CUBE (month, level, location) HAVING count(*) > 0
"""

LISTENING_BY_PLACE_SQL = """
SELECT location, level, count(*) AS plays, coalesce(sum(length / 60), 0) AS minutes
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') GROUP BY location, level
"""

EXACT_ROLLING_USERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(make_timestamp(ts * 1000) AS DATE) AS day, userId FROM listen_log WHERE userId <> ''),
w AS (SELECT unnest([7, 30]) AS window_days)
SELECT d.day, window_days, count(DISTINCT a.userId) AS users
FROM (SELECT DISTINCT day FROM a) d CROSS JOIN w JOIN a ON a.day <= d.day AND a.day > d.day - CAST(window_days AS INTEGER)
GROUP BY d.day, window_days
"""
