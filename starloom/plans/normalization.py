"""Normal forms and denormalization of store purchases.

``to_1nf`` turns a list-valued column into one row per element; ``to_2nf``
splits the rows into a header table and a numbered detail table;
``to_3nf`` moves a dependent attribute into its own keyed table.  Joining the
pieces back gives the input again.  ``denormalize`` goes the other way and
pre-joins tables into one wide table so a report needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import dense_index, number_within_key


def to_1nf(df: DataFrame, array_col: str, element: str) -> DataFrame:
    """One row per element of ``array_col`` (a row with an empty list gives none)."""
    others = [c for c in df.columns if c != array_col]
    return df.select(*others, F.explode(array_col).alias(element))


def to_2nf(rows: DataFrame, key: str, header_cols: Sequence[str], item: str,
           number: str) -> tuple[DataFrame, DataFrame]:
    """``(header, detail)``: one header row per key; detail rows numbered 1, 2, ... per key.

    Items are numbered in byte order of ``item``, NULL last; equal items get consecutive
    numbers.  Numbering is split over ranges of (key, item), so a very large
    transaction is not numbered by a single task.
    """
    header = rows.select(key, *header_cols).distinct()
    detail = number_within_key(rows.select(key, item), key, [item], number)
    return header, detail.select(key, number, item)


def to_3nf(header: DataFrame, attr: str, id_col: str) -> tuple[DataFrame, DataFrame]:
    """``(lookup, header)``: distinct ``attr`` values numbered 1, 2, ... in byte order, and the
    header with ``id_col`` in place of ``attr``.

    Numbering is distributed: ranges are numbered in parallel and offset.
    """
    lookup = dense_index(header, [attr], id_col).select(id_col, F.col(attr).alias("_value"))
    cols = [id_col if c == attr else c for c in header.columns]
    rewritten = header.join(lookup, header[attr].eqNullSafe(lookup["_value"])).select(*cols)
    return lookup.withColumnRenamed("_value", attr), rewritten


def from_3nf(header: DataFrame, lookup: DataFrame, attr: str, id_col: str) -> DataFrame:
    """Undo :func:`to_3nf`."""
    cols = [attr if c == id_col else c for c in header.columns]
    return header.join(lookup, id_col).select(*cols)


def denormalize(base: DataFrame, joins: Sequence[tuple[DataFrame, str | list[str]]], cols: Sequence[str]) -> DataFrame:
    """Pre-join ``base`` with each ``(table, on)`` (inner) and keep ``cols``."""
    out = base
    for table, on in joins:
        out = out.join(table, on)
    return out.select(*cols)


def total_by(df: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Sum of ``measure`` per ``key`` (partial, then final aggregate)."""
    return df.groupBy(key).agg(F.sum(measure).alias(name))
