"""Merge the files that many loads leave in a partitioned Parquet table.

Such a table has a ``batch`` folder for every load, below the folders of its
other partition columns. Compaction merges the batches of a folder into one, in
files of about a given size, so that the number of files follows from the amount of
data. Folders with a single batch are left as they are, which keeps the work in
proportion to what arrived since the last compaction.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.rewrite import WHOLE, finish_replacement, partition_folder, replace_folders
from starloom.sources.files import write_parquet

TARGET_FILE_BYTES = 256 * 1024 * 1024

#: Arranges the rows of one folder for the given number of files.
Arrange = Callable[[DataFrame, int], DataFrame]


def batches_by_folder(table: DataFrame) -> dict[str, set[str]]:
    """The batches in each folder of a table, from the names of its files."""
    held: dict[str, set[str]] = {}
    for file in table.inputFiles():
        folders = [unquote(unquote(part)) for part in file.split("/") if "=" in part]  # quoted as a folder, and again as an address
        held.setdefault("/".join(folders[:-1]) or WHOLE, set()).add(folders[-1].split("=", 1)[1])
    return held


def _merging_writer(target_bytes: int, arrange: Arrange) -> Callable[[DataFrame, str], None]:
    def write(rows: DataFrame, path: str) -> None:
        files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
        size = files.agg(F.sum("file_size")).first()[0] or 0
        label = rows.select("batch").first()
        arranged = arrange(rows, max(1, round(size / target_bytes)))
        # All rows have one label. Given as a constant, it spares Spark a sort of each file by it, which would also undo the arrangement.
        write_parquet(arranged.withColumn("batch", F.lit(label and label[0]).cast(rows.schema["batch"].dataType)), path, partition_by=["batch"])

    return write


def merge_batches(spark: SparkSession, path: str, schema: StructType, label: str, partition_by: Sequence[str] = (),
                  arrange: Arrange = DataFrame.repartition, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Merge the batches in every folder of the table at ``path`` that has more than one, under the batch name ``label``.

    ``schema`` names all columns, with ``batch`` among them; ``partition_by``
    names the partition columns above it. No load may run meanwhile. A stop at
    any point loses and doubles nothing once this, or :func:`finish_merge`, has run again.
    """
    write = _merging_writer(target_bytes, arrange)
    finish_replacement(spark, path, schema, write)
    table = spark.read.schema(schema).parquet(path)
    many = [folder for folder, batches in batches_by_folder(table).items() if len(batches) > 1]
    if many:
        rows = table.where(partition_folder(partition_by).isin(many)).withColumn("batch", F.lit(label).cast(schema["batch"].dataType))
        replace_folders(rows, path, partition_by, many, write)


def finish_merge(spark: SparkSession, path: str, schema: StructType, arrange: Arrange = DataFrame.repartition,
                 target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Complete a merge that was stopped; else do nothing. Loads that read the table call it first."""
    finish_replacement(spark, path, schema, _merging_writer(target_bytes, arrange))
