"""Intermediate tables that the operators share between their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import run_dir

#: Python workers get texts in batches of about this size.
BATCH_SIZE = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Let the size of the texts end a batch for Python workers, not only their number, unless the session has a limit of its own.

    A task holds a batch several times over, in Spark and in its worker, and ten thousand documents can be long.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, BATCH_SIZE)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later jobs then start from files that survive a lost executor, and the
    planner knows the table's true size.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
