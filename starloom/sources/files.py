"""Readers and writers for the file formats the pipelines meet.

Schemas are declared in pipelines and inferred only for exploration; every
reader here returns a lazy DataFrame, so filters and projections placed after
it reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# How NULL is spelled in exported CSV, so that it differs from the empty string.
NULL_MARKER = "\\N"
#: Codec of large stored tables: smaller files than Spark's default for little more time.
COMPACT = "zstd"


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None,
              recursive: bool = False, glob: str | None = None) -> DataFrame:
    """JSON lines with a declared schema, or inferred when ``schema`` is None.

    ``recursive`` reads every file below a root folder and ``glob`` keeps only
    file names matching it (for example ``*.json``).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(paths if isinstance(paths, str) else list(paths))


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None,
             sep: str = ",", header: bool = True, infer: bool = False, multiline: bool = False) -> DataFrame:
    """Delimited text with a separator and optional header.

    Quotes are escaped by doubling, as CSV writers do.  Compressed files
    (``.gz``, ``.bz2``) are read by their extension; a gzip file is one task,
    so split large loads into several parts.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def read_text(spark: SparkSession, paths: str | Sequence[str], line_end: str | None = None) -> DataFrame:
    """One row per line in a ``value`` column; gzip included. Any usual line end counts unless one is given."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep=line_end)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                  dynamic: bool = False, compression: str | None = None) -> None:
    """Write Parquet, optionally partitioned.

    ``dynamic`` replaces only the partitions present in ``df`` and keeps the
    others, which makes a period load repeatable.
    """
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], files_per_partition: int = 4,
                      mode: str = "overwrite", dynamic: bool = False, salt_cols: Sequence[str] = (),
                      compression: str | None = None) -> None:
    """Write Parquet partitioned by columns, with files sized to their folder.

    Rows are rebalanced on the partition columns plus a hash salt taking
    ``files_per_partition`` values (of ``salt_cols``, or of the whole row).
    With adaptive execution on, the rebalance splits a hot folder into as many
    tasks as its bytes need and packs small folders together, so a value
    holding a third of all rows is written by many tasks and a folder never
    collects one small file from every input task; without it the salt still
    spreads each folder over several tasks.
    """
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(files_per_partition)))
    shaped = salted.hint("rebalance", *partition_by, "_salt").drop("_salt")
    write_parquet(shaped, path, partition_by=partition_by, mode=mode, dynamic=dynamic, compression=compression)


def write_small_folders(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write Parquet partitioned by columns that give very many folders with few rows each.

    The work lies in the folders, not in the bytes. So the folders are dealt evenly
    to as many tasks as a shuffle has partitions, however small the table is, and each
    task moves its own files into place (version 2 of Hadoop's committer) instead of
    leaving all moves to the driver. A repeated task writes files of the same names.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *partition_by).write.mode("overwrite").partitionBy(*partition_by)
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path))


def read_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read Parquet back, discovering ``key=value`` partition folders."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else list(path)))


def read_if_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _texts_replaced(df: DataFrame, pattern: str, by: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, by) for c in texts}) if texts else df


def write_csv(df: DataFrame, path: str, header: bool = True, quote_all: bool = False, mode: str = "overwrite",
              sep: str = ",", compression: str | None = None) -> None:
    """CSV with a header; ``quote_all`` quotes every field.

    NULL is written as ``\\N`` (as PostgreSQL's COPY does) and the empty
    string as ``""``, and blanks around values are kept, so a read back with
    :func:`read_csv_exact` gives the same values. A text that itself reads
    ``\\N`` gets one more backslash.
    """
    (_texts_replaced(df, r"^(\\+N)\z", r"\\$1").write.mode(mode).option("header", header).option("quoteAll", quote_all)
     .option("escape", '"').option("nullValue", NULL_MARKER).option("emptyValue", '""').option("sep", sep)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path, compression=compression))


def read_csv_exact(spark: SparkSession, paths: str | Sequence[str], schema: StructType, header: bool = True,
                   sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_csv` back with the same values.

    Quoted fields may hold separators, quotes and line breaks; ``\\N`` is
    NULL and ``""`` is the empty string.
    """
    rows = (spark.read.schema(schema).option("header", header).option("escape", '"').option("sep", sep)
            .option("multiLine", "true").option("emptyValue", "").option("nullValue", NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(paths if isinstance(paths, str) else list(paths)))
    return _texts_replaced(rows, r"^\\(\\+N)\z", "$1")
