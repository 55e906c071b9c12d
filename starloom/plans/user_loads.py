"""Loading users from monthly deliveries, and erasing users from the stored star."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.rewrite import discard_replacement, finish_replacement, partition_folder, replace_folders
from starloom.plans.music import named_plays, read_catalog, read_log
from starloom.plans.star_loads import load_warehouse
from starloom.schemas import LISTEN_LOG_WITH_FILE, SONGPLAYS, USERS
from starloom.session import run_dir, use_utc
from starloom.sources.catalog import load_dimension, reset_tables
from starloom.sources.files import write_parquet

# What a delivery does with the rows already stored, and the load mode that does it.
UPDATE_MODES = {"insert": "append", "overwrite": "truncate"}


def load_users_by_month(spark: SparkSession, log: DataFrame, table: str, update_mode: str = "insert") -> DataFrame:
    """Load the distinct listeners of each month's delivery into ``table``, all months in one pass.

    A row belongs to the ``yyyy/mm`` folder of its ``file_name``. ``insert``
    appends, so a listener found in three months is stored three times;
    ``overwrite`` empties the table before each month.
    """
    mode = UPDATE_MODES[update_mode]
    delivered = log.withColumn("delivery", F.regexp_extract("file_name", r"(\d{4}/\d{2})/[^/]*$", 1)).where("delivery != ''")
    if mode == "truncate":  # every delivery empties the table, so only the last one's rows can remain
        last = delivered.agg(F.max("delivery")).first()[0]
        delivered = delivered.where(F.col("delivery") == last)
    listeners = named_plays(delivered).select(
        "delivery", F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    load_dimension(spark, table, listeners.distinct().drop("delivery"), mode)
    return spark.table(table)


def monthly_users_load(spark: SparkSession, source_dir: str, update_mode: str = "insert", out_dir: str | None = None,
                       database: str = "music_monthly") -> DataFrame:
    """Fill an empty users table from all monthly deliveries; an unknown mode fails before it is touched."""
    if update_mode not in UPDATE_MODES:
        raise ValueError(f"unknown update mode {update_mode!r}; use one of {tuple(UPDATE_MODES)}")
    use_utc(spark)
    log = read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet")
    reset_tables(spark, database, {"users": (USERS, f"{out_dir or run_dir(spark, 'monthly-users')}/users")})
    return load_users_by_month(spark, log, f"{database}.users", update_mode)


# ---------------------------------------------------------------- erasure


# The stored tables with personal data: schema, user column, and the columns whose folders are replaced one by one.
PERSONAL_TABLES: dict[str, tuple[StructType, str, list[str]]] = {
    "staging_events": (LISTEN_LOG_WITH_FILE, "userId", []),
    "songplays": (SONGPLAYS, "user_id", ["year", "month"]),
    "users": (USERS, "user_id", []),
}


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def erase_from_table(users: DataFrame, path: str, schema: StructType, user_column: str, partition_by: Sequence[str] = ()) -> int:
    """Take the rows of ``users`` (one column, ``user``) out of the table at ``path``; returns how many went.

    Only the partitions that hold such rows are written anew. A stop in between
    loses nothing: the next run completes the replacement before its own work.
    """
    spark = users.sparkSession
    users = F.broadcast(users)  # a request names few users; the tables are not shuffled to find them
    finish_replacement(spark, path, schema, write_parquet)
    table = _stored(spark, path, schema).withColumn("_folder", partition_folder(partition_by))
    named = table[user_column] == users["user"]
    held = {r._folder: r.n for r in table.join(users, named, "left_semi").groupBy("_folder").agg(F.count(F.lit(1)).alias("n")).collect()}
    if held:
        kept = table.where(F.col("_folder").isin(list(held))) if partition_by else table
        replace_folders(kept.join(users, named, "left_anti").drop("_folder"), path, partition_by, list(held), write_parquet)
    return sum(held.values())


def erase_from_star(spark: SparkSession, paths: dict[str, str], user_ids: Sequence[str]) -> DataFrame:
    """Remove all rows of the given users from a stored star; per table, the rows removed and left."""
    users = spark.createDataFrame([(u,) for u in set(user_ids)], "user string")
    removed = {name: erase_from_table(users, paths[name], schema, column, partition_by)
               for name, (schema, column, partition_by) in PERSONAL_TABLES.items()}
    counts = [(name, removed.get(name, 0), (_stored(spark, path, PERSONAL_TABLES[name][0]) if name in removed
                                            else spark.read.parquet(path)).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")


def erase_users(spark: SparkSession, source_dir: str, user_ids: Sequence[str] | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Build and store the star, then erase users from it; by default the one with the least id."""
    use_utc(spark)
    root = source_dir.rstrip("/")
    log = read_log(spark, f"{root}/listen_log.parquet")
    out = out_dir or run_dir(spark, "erasure")
    for name in PERSONAL_TABLES:  # the tables are built anew, so what a stopped run meant to replace no longer counts
        discard_replacement(spark, f"{out}/{name}")
    paths = load_warehouse(spark, log, read_catalog(spark, f"{root}/song_catalog.parquet"), out)
    if user_ids is None:
        user_ids = [r[0] for r in log.where("userId != ''").agg(F.min("userId")).collect() if r[0] is not None]
    return erase_from_star(spark, paths, user_ids)


# ---------------------------------------------------------------- reference SQL

USERS_OF_EACH_MONTH_SQL = r"""
SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT DISTINCT regexp_extract(file_name, '(\d{4}/\d{2})/[^/]*$', 1) AS month, userId AS user_id,
           firstName AS first_name, lastName AS last_name, gender, level
    FROM listen_log WHERE page = 'NextSong' AND userId <> ''
)
"""
