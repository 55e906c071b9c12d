"""Session settings and output folders shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Epoch milliseconds, calendar parts and day boundaries are all defined in
    UTC, and a caller's session may carry any zone, so every job sets it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables, cut lineage or keep stream checkpoints put them
    under this folder, because it is visible to every executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def scale_settings(total_cores: int, input_bytes: int, split_bytes: int = 256 * 1024 * 1024,
                   shuffle_bytes: int = 512 * 1024 * 1024) -> dict[str, str]:
    """Session settings for a large run, sized from the cluster's cores and the bytes the jobs read.

    * Scans split files into ``split_bytes`` pieces, so a 100 TB read is
      about 400,000 tasks of a size every executor holds.
    * Shuffles start with one partition per ``shuffle_bytes`` of input (at
      least two per core); adaptive execution then merges small partitions
      and splits skewed join and rebalance partitions at run time from
      measured sizes. Larger ``shuffle_bytes`` give fewer, larger partitions.
    * The planner broadcasts a join side only below 64 MiB measured at run
      time.
    * Times are UTC, as every job assumes.

    Apply with ``SparkSession.builder.config(map=scale_settings(...))`` or
    ``spark.conf.set`` for each item.
    """
    partitions = max(2 * total_cores, -(-input_bytes // shuffle_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.exchange.reuse": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }
