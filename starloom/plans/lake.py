"""Raw files of every source, each in its own format, as typed lake tables with a data dictionary."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starloom.operators.quality import union_reports
from starloom.schemas import (
    ACCESS_LOG, ARRIVALS, CITY_DEMOGRAPHICS, CONTINENTS, COUNTRY_CODES, LISTEN_LOG_WITH_FILE, SONG_CATALOG, STATIONS, TRIPS,
)
from starloom.session import use_utc
from starloom.sources.files import COMPACT, read_csv_exact, read_json, read_text, write_parquet


def _lines(spark: SparkSession, path: str, _: StructType) -> DataFrame:
    return read_text(spark, path, line_end="\n")


_nested_json = partial(read_json, recursive=True)

# Per table: its files below the raw folder, declared schema and reader.
RAW_SOURCES: dict[str, tuple[str, StructType, Callable[..., DataFrame]]] = {
    "listen_log": ("listen_log", LISTEN_LOG_WITH_FILE, _nested_json),
    "song_catalog": ("song_catalog", SONG_CATALOG, _nested_json),
    "trips": ("trips/*", TRIPS, read_csv_exact),
    "stations": ("stations", STATIONS, read_csv_exact),
    "access_log": ("access_log", ACCESS_LOG, _lines),
    "arrivals": ("arrivals", ARRIVALS, read_csv_exact),
    "city_demographics": ("city_demographics", CITY_DEMOGRAPHICS, partial(read_csv_exact, sep=";")),
    "country_codes": ("country_codes", COUNTRY_CODES, read_csv_exact),
    "continents": ("continents", CONTINENTS, read_csv_exact),
}


def load_lake(spark: SparkSession, raw: str, lake: str) -> dict[str, DataFrame]:
    """Read the raw files below ``raw`` with their declared schemas and store each source as Parquet below ``lake``."""
    use_utc(spark)
    for table, (files, schema, read) in RAW_SOURCES.items():
        write_parquet(read(spark, f"{raw}/{files}", schema), f"{lake}/{table}", compression=COMPACT)
    return {table: spark.read.schema(schema).parquet(f"{lake}/{table}") for table, (_, schema, _) in RAW_SOURCES.items()}


def describe_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per column: type, rows, NULLs, empty texts and the longest text, in one pass over the table."""
    described = []
    for position, field in enumerate(df.schema.fields, 1):
        value, text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
        described.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"), F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("nulls"),
            (F.count_if(value == "") if text else F.lit(0).cast("long")).alias("empty_texts"),
            (F.max(F.char_length(value)) if text else F.lit(None).cast("int")).alias("max_length")))
    return df.agg(F.array(*described).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """The columns of all tables, described."""
    return union_reports([describe_columns(df, table) for table, df in tables.items()])
