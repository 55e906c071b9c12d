"""The stored play log: daily files are added as they come and merged into few, well-ordered files.

The log is stored by the UTC month of ``ts``. A daily file adds a batch of its own to
each month that it has rows of. Compaction merges a month's batches and lays the
rows out along a curve through time and users, so that a search for a day and a
search for a user each skip most files of a large month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.compaction import TARGET_FILE_BYTES, finish_merge, merge_batches
from starloom.operators.layout import along_curve
from starloom.plans.music import read_log
from starloom.schemas import LISTEN_LOG_WITH_FILE
from starloom.session import run_dir, use_utc
from starloom.sources.files import read_if_stored, write_partitioned

STORED_LOG = StructType([*LISTEN_LOG_WITH_FILE, StructField("month", StringType()), StructField("batch", StringType())])
#: The batch that holds the merged rows of a month.
MERGED = "merged"


def _by_time_and_user(rows: DataFrame, files: int) -> DataFrame:
    return along_curve(rows, ["ts", "userId"], files)


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log with all columns of the delivered one. Filters on ``ts`` should come with one on ``month``."""
    return read_if_stored(spark, path, STORED_LOG)


def add_files(log: DataFrame, path: str) -> None:
    """Store the rows of one or more daily files, a batch for each file and month.

    Storing a file again replaces its batches. A file that was merged already is left out.
    """
    spark = log.sparkSession
    finish_merge(spark, path, STORED_LOG, _by_time_and_user)
    month = F.date_format(epoch_ms_to_timestamp("ts"), "yyyy-MM")
    rows = log.withColumns({"month": month, "batch": F.translate("file_name", "/", "_")})
    merged = read_play_log(spark, path).where(F.col("batch") == MERGED).select("month", "file_name").distinct()
    rows = rows.join(F.broadcast(merged), ["month", "file_name"], "left_anti").select(*STORED_LOG.names)
    write_partitioned(rows, path, ["month", "batch"], files_per_partition=1, dynamic=True)


def compact(spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Merge the batches of all months that got new ones, in files of about ``target_bytes``."""
    merge_batches(spark, path, STORED_LOG, MERGED, ["month"], _by_time_and_user, target_bytes)


def compact_play_log(spark: SparkSession, source_dir: str, target_bytes: int = TARGET_FILE_BYTES, out_dir: str | None = None) -> DataFrame:
    """Store the play log file by file, merge it, and return the stored table."""
    use_utc(spark)
    path = f"{out_dir or run_dir(spark, 'play-log')}/listen_log"
    add_files(read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet"), path)
    compact(spark, path, target_bytes)
    return read_play_log(spark, path).select(*LISTEN_LOG_WITH_FILE.names)


# ---------------------------------------------------------------- reference SQL

STORED_LOG_SQL = f"SELECT {', '.join(LISTEN_LOG_WITH_FILE.names)} FROM listen_log"
