"""Catalog tables over Parquet folders: create, load, replace and describe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources.files import COMPACT, write_parquet


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table_if_missing(spark: SparkSession, table: str, schema: StructType, location: str,
                            partition_by: Sequence[str] = ()) -> None:
    """``CREATE TABLE IF NOT EXISTS`` as Parquet at ``location``, DDL generated from a schema."""
    part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet{part} LOCATION '{location}'")


def external_table(spark: SparkSession, table: str, location: str, schema: StructType,
                   partition_by: Sequence[str] = ()) -> DataFrame:
    """Register partitioned Parquet files for SQL and discover their partitions.

    Without partition recovery a partitioned table over existing folders
    reads as empty.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_table_if_missing(spark, table, schema, location, partition_by)
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def load_table(spark: SparkSession, table: str, df: DataFrame, overwrite: bool = True) -> None:
    """Truncate and load (``overwrite``) or append; columns are matched by position."""
    cols = [f.name for f in spark.table(table).schema.fields]
    df.select(*cols).write.insertInto(table, overwrite=overwrite)


def replace_table_as(df: DataFrame, table: str, location: str) -> DataFrame:
    """``DROP TABLE; CREATE TABLE t AS q``: rebuild a derived table from a query."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(table)
    return df.sparkSession.table(table)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Name a DataFrame as a temporary view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The table if the catalog has it, else None."""
    return spark.table(table) if spark.catalog.tableExists(table) else None


def swap_table(spark: SparkSession, table: str, df: DataFrame, root: str, version: str) -> DataFrame:
    """Write ``df`` to a new folder and repoint ``table`` at it.

    Parquet cannot be overwritten from itself, so a keyed load that reads the
    current table writes its result to ``{root}/{table}/{version}`` and the
    catalog entry is moved there; readers see the old or the new version,
    never a half-written one.
    """
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}/{version}"
    write_parquet(df, location, mode="errorifexists", compression=COMPACT)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def reset_tables(spark: SparkSession, database: str, tables: dict[str, tuple[StructType, str]],
                 drop: bool = True) -> None:
    """Create a namespace and its tables idempotently; ``drop`` replaces existing tables by empty ones.

    ``tables`` maps a table name to its schema and folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, (schema, location) in tables.items():
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        create_table_if_missing(spark, f"{database}.{name}", schema, location)
        if drop:  # dropping an external table keeps its files
            load_table(spark, f"{database}.{name}", spark.createDataFrame([], schema), overwrite=True)


LOAD_MODES = ("truncate", "append")


def load_dimension(spark: SparkSession, table: str, df: DataFrame, mode: str = "truncate") -> None:
    """Load a dimension by truncate-and-load (the default) or append; any other mode is an error."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown load mode {mode!r}; use one of {LOAD_MODES}")
    load_table(spark, table, df, overwrite=(mode == "truncate"))
