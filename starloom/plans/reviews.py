"""Product reviews: delimited text to a compressed columnar table, and a filtered lookup.

The list column travels through the text file as an array literal
(``{"a","b"}``, every element quoted, quotes and backslashes escaped), the
way PostgreSQL writes arrays, so that commas inside elements survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starloom.sources.files import read_csv_exact, write_csv, write_parquet

REVIEW_COLUMNS = ("customer_id", "review_date", "product_id", "product_title", "product_group",
                  "similar_product_ids")
_ELEMENT = r'"(?:[^"\\]|\\.)*"|NULL'


def encode_array(col: str | Column) -> Column:
    """``array<string>`` to an array literal; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    quoted = F.transform(c, lambda e: F.coalesce(F.concat(
        F.lit('"'), F.regexp_replace(F.regexp_replace(e, r"\\", r"\\\\"), '"', r'\\"'), F.lit('"')), F.lit("NULL")))
    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(quoted, ","), F.lit("}")))


def decode_array(col: str | Column) -> Column:
    """Inverse of :func:`encode_array`."""
    c = F.col(col) if isinstance(col, str) else col
    elements = F.regexp_extract_all(c, F.lit(_ELEMENT), 0)

    def unquote(e: Column) -> Column:
        inner = F.regexp_extract(e, r'(?s)^"(.*)"$', 1)
        return F.when(e != "NULL", F.regexp_replace(inner, r"(?s)\\(.)", "$1"))

    return F.when(c.isNotNull(), F.transform(elements, unquote))


def to_columnar(spark: SparkSession, reviews: DataFrame, root: str, codec: str = "zstd") -> DataFrame:
    """Write reviews as delimited text, load them into compressed Parquet, and read that back."""
    text_schema = StructType([StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType)
                              for f in reviews.schema.fields])
    arrays = [f.name for f in reviews.schema.fields if isinstance(f.dataType, ArrayType)]
    as_text = reviews.withColumns({a: encode_array(a) for a in arrays})
    write_csv(as_text, f"{root}/reviews_csv", header=False)
    loaded = read_csv_exact(spark, f"{root}/reviews_csv", text_schema, header=False)
    write_parquet(loaded.withColumns({a: decode_array(a) for a in arrays}), f"{root}/reviews_columnar",
                  compression=codec)
    return spark.read.parquet(f"{root}/reviews_columnar")


def customer_reviews(reviews: DataFrame, customer: str, prefix: str, lo: str, hi: str) -> DataFrame:
    """One customer's reviews of titles starting with ``prefix``, dated ``lo``..``hi`` inclusive."""
    rows = reviews.where(
        (F.col("customer_id") == customer) & F.col("product_title").startswith(prefix)
        & F.col("review_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return rows.select(*REVIEW_COLUMNS[:5])
