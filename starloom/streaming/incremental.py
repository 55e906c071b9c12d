"""Bring the song-play fact and users up to date from newly arrived raw log lines.

A file stream over the landing folder delivers new files in micro-batches.
Each batch is parsed with the declared log schema; lines that do not parse go
to a quarantine, and good plays become fact rows and user candidates.  Every
write of batch ``N`` replaces only partitions tagged with ``N``, so when a
batch is run again after a failure (``foreachBatch`` is at-least-once) it
replaces its own output instead of adding to it.  With the stream's
checkpoint this makes the load restartable at any point: the final tables
equal one batch run over all lines.

* The fact is partitioned by play day and batch.  A new batch drops plays
  already loaded by an earlier batch, reading only the days the batch
  touches, so identical lines delivered in two files count once.
* Compaction merges the batches of each day, and of users and quarantine, once
  the stream has ended; a later stream goes on from there.
* Users are merge-on-read: each batch appends, per user, its latest play;
  :func:`current_users` resolves the latest play over all batches.  The play
  with the greatest ``ts`` wins whatever file it came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.compaction import TARGET_FILE_BYTES, Arrange, finish_merge, merge_batches
from starloom.operators.relational import pick_per_key
from starloom.plans.music import FACT_COLUMNS, LATEST_ORDER, PLAY_PAGE, build_fact, read_catalog
from starloom.schemas import LISTEN_LOG, LOG_LINES, STAR
from starloom.session import run_dir, use_utc
from starloom.sources.files import read_if_stored, write_parquet
from starloom.sources.logs import split_log_lines

USER_COLUMNS = ("userId", "firstName", "lastName", "gender", "level")
_BATCH = StructField("batch", LongType())
CANDIDATES = StructType([*(LISTEN_LOG[c] for c in dict.fromkeys([*USER_COLUMNS, *LATEST_ORDER])), _BATCH])


def _latest_candidates(rows: DataFrame, files: int) -> DataFrame:
    """Of each user only the latest play counts, so the merged table stays as small as the users are few."""
    others = [c for c in CANDIDATES.names if c not in ("userId", "ts")]
    return pick_per_key(rows, ["userId"], [*others, "ts"], LATEST_ORDER).select(*CANDIDATES.names).repartition(files)


# The tables that grow by batches: schema, partition columns above the batch, and how merged rows are arranged.
GROWING_TABLES: dict[str, tuple[StructType, list[str], Arrange]] = {
    "songplays": (StructType([*STAR["songplays"], StructField("day", DateType()), _BATCH]), ["day"], DataFrame.repartition),
    "user_candidates": (CANDIDATES, [], _latest_candidates),
    "quarantine": (StructType([*LOG_LINES, _BATCH]), [], DataFrame.repartition),
}


def compact_incremental_tables(spark: SparkSession, warehouse: str, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Merge the small files that the stream's batches left in fact, users and quarantine.

    Call it when the stream has ended without an error: a batch that Spark
    means to run again must still be one of its own.
    """
    newest = [read_if_stored(spark, f"{warehouse}/{name}", schema).agg(F.max("batch")).first()[0] for name, (schema, *_) in GROWING_TABLES.items()]
    for name, (schema, partition_by, arrange) in GROWING_TABLES.items():
        merge_batches(spark, f"{warehouse}/{name}", schema, str(max((b for b in newest if b is not None), default=0)), partition_by, arrange, target_bytes)


def _process_batch(catalog: DataFrame, warehouse: str):
    fact_path, users_path, bad_path = f"{warehouse}/songplays", f"{warehouse}/user_candidates", f"{warehouse}/quarantine"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        tag = F.lit(int(batch_id)).cast("long")
        good, bad = split_log_lines(batch, schema=LISTEN_LOG)
        write_parquet(bad.withColumn("batch", tag), bad_path, partition_by=["batch"], dynamic=True)
        # Identical text is one line: the parsed fields, without the file, identify it.
        rows = good.drop("line_no").withColumn("file_name", F.lit(None).cast("string")).distinct()
        play_rows = rows.where(F.col("page") == PLAY_PAGE)
        fact = build_fact(play_rows, catalog).withColumn("day", F.to_date("start_time"))
        if batch_id > 0:
            # The folder can hold no file yet, so it is read with a schema. The days a
            # batch touches come from its plays' times, without the catalog join.
            day = F.to_date(epoch_ms_to_timestamp("ts"))
            days = [r[0] for r in play_rows.select(day.alias("day")).distinct().collect()]
            earlier = (spark.read.schema(fact.withColumn("batch", tag).schema).parquet(fact_path)
                       .where(F.col("day").isin(days) & (F.col("batch") < tag)).select("day", "songplay_id"))
            fact = fact.join(earlier, ["day", "songplay_id"], "left_anti")
        write_parquet(fact.withColumn("batch", tag), fact_path, partition_by=["day", "batch"], dynamic=True)
        named = play_rows.where(F.col("userId") != "")
        latest = pick_per_key(named, ["userId"], [*USER_COLUMNS[1:], *LATEST_ORDER[1:], "ts"], LATEST_ORDER)
        write_parquet(latest.withColumn("batch", tag), users_path, partition_by=["batch"], dynamic=True)

    return run


def start_incremental_load(spark: SparkSession, landing: str, catalog: DataFrame, warehouse: str,
                           checkpoint: str, files_per_batch: int = 1000):
    """Start the stream over ``landing`` (a folder or glob of log-line Parquet files).

    Runs every file available now, in order, and stops; call it again when
    new files arrive.  Returns the ``StreamingQuery``.
    """
    use_utc(spark)
    for name, (schema, _, arrange) in GROWING_TABLES.items():
        finish_merge(spark, f"{warehouse}/{name}", schema, arrange)
    lines = (spark.readStream.schema(LOG_LINES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing))
    return (lines.writeStream.foreachBatch(_process_batch(catalog, warehouse))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(STAR["songplays"]).parquet(f"{warehouse}/songplays").select(*FACT_COLUMNS)


def current_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Users resolved from all batches' candidates: the latest play wins."""
    cands = spark.read.schema(CANDIDATES).parquet(f"{warehouse}/user_candidates")
    picked = pick_per_key(cands, ["userId"], list(USER_COLUMNS[1:]), list(LATEST_ORDER))
    return picked.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def current_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(LOG_LINES).parquet(f"{warehouse}/quarantine").select(*LOG_LINES.names)


def incremental_star_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the raw log lines into fact, users and quarantine; return the fact."""
    root = source_dir.rstrip("/")
    out = out_dir or run_dir(spark, "incremental")
    catalog = read_catalog(spark, f"{root}/song_catalog.parquet")
    # A glob lets a single Parquet file be watched like a landing folder.
    query = start_incremental_load(spark, f"{root}/log_lines.parque[t]", catalog, f"{out}/warehouse",
                                   f"{out}/checkpoint")
    query.awaitTermination()
    compact_incremental_tables(spark, f"{out}/warehouse")
    return current_fact(spark, f"{out}/warehouse")
