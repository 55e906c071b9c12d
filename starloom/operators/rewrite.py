"""Replace folders of a stored Parquet table in a way that survives a stop at any point.

Parquet files cannot be overwritten while they are read. So the rows that
shall stand in the replaced folders are first written beside the table. Then the
list of these folders is written, and from there on the job is decided: should it
stop, :func:`finish_replacement` carries it out. Before that point the table is
untouched, so a stopped job can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources.files import read_if_stored, write_parquet

Writer = Callable[[DataFrame, str], None]
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Stands for the whole of a table without partitions.
WHOLE = "."


def partition_folder(columns: Sequence[str]) -> Column:
    """The folder below a table that holds a row, given its partition columns; ``WHOLE`` if the table has none.

    The columns' values must be free of signs that folder names escape.
    """
    parts = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit(NULL_FOLDER))) for c in columns]
    return F.concat_ws("/", *parts) if parts else F.lit(WHOLE)


def _pending(spark: SparkSession, path: str) -> list[str]:
    return [r.folder for r in read_if_stored(spark, f"{path}_pending", StructType([StructField("folder", StringType())])).collect()]


def _set_pending(spark: SparkSession, path: str, folders: Sequence[str]) -> None:
    write_parquet(spark.createDataFrame([(f,) for f in folders], "folder string").coalesce(1), f"{path}_pending")


def finish_replacement(spark: SparkSession, path: str, schema: StructType, write: Writer) -> None:
    """Carry out a replacement that was decided but not completed; else do nothing."""
    folders = _pending(spark, path)
    staged = spark.read.schema(StructType([*schema, StructField("_folder", StringType())])).parquet(f"{path}_staged") if folders else None
    for folder in folders:
        gone = [part.split("=")[0] for part in folder.split("/") if "=" in part]
        write(staged.where(F.col("_folder") == folder).drop("_folder", *gone), path if folder == WHOLE else f"{path}/{folder}")
    if folders:
        discard_replacement(spark, path)
        write_parquet(spark.createDataFrame([], staged.schema), f"{path}_staged")


def discard_replacement(spark: SparkSession, path: str) -> None:
    """Forget a decided replacement, for a table that is built anew."""
    _set_pending(spark, path, [])


def replace_folders(rows: DataFrame, path: str, partition_by: Sequence[str], folders: Sequence[str], write: Writer) -> None:
    """Let ``rows`` stand in the given folders of the table at ``path``, in place of what they hold.

    ``rows`` may read the table itself. A listed folder without rows becomes
    empty. ``write`` gets one folder's rows, without the columns that its name
    tells, and the path to overwrite.
    """
    spark = rows.sparkSession
    write_parquet(spark.createDataFrame([], rows.schema), f"{path}_staged")  # what a stopped job left
    for folder in folders:  # one by one, so that no task has to sort its rows by folder
        one = rows.where(partition_folder(partition_by) == folder).withColumn("_folder", F.lit(folder))
        write_parquet(one, f"{path}_staged", partition_by=["_folder"], dynamic=True)
    _set_pending(spark, path, folders)
    finish_replacement(spark, path, rows.schema, write)
