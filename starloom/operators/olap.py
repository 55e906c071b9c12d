"""Cubes, grouping sets and their stacked-union form, computed from one pre-aggregate.

The fact is first reduced to the finest cell (a partial + final hash
aggregate).  Every coarser cell is then a sum over that small table, so the
``Expand`` of grouping sets multiplies cells, not fact rows.  Sums of decimals
are exact, so the two-level sum equals the one-level sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _finest(df: DataFrame, dims: Sequence[str], measure: str, name: str) -> DataFrame:
    return df.groupBy(*dims).agg(F.sum(measure).alias(name))


def grouping_sets(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    measure: str,
    name: str = "revenue",
    gid: str = "gid",
) -> DataFrame:
    """Sum ``measure`` for each grouping set; ``gid`` has a bit per rolled-up dimension.

    The first dimension is the highest bit, as in SQL ``grouping_id()``.
    Rolled-up columns are NULL and ``gid`` tells them from real NULLs.
    """
    fine = _finest(df, dims, measure, "_m")
    out = fine.groupingSets([[F.col(d) for d in s] for s in sets], *[F.col(d) for d in dims]).agg(
        F.sum("_m").alias(name), F.grouping_id(*dims).cast("int").alias(gid)
    )
    return out


def cube(df: DataFrame, dims: Sequence[str], measure: str, name: str = "revenue", gid: str = "gid") -> DataFrame:
    """Sum ``measure`` over every subset of ``dims``, with ``gid`` as in :func:`grouping_sets`."""
    fine = _finest(df, dims, measure, "_m")
    return fine.cube(*dims).agg(F.sum("_m").alias(name), F.grouping_id(*dims).cast("int").alias(gid))


def stacked_levels(
    df: DataFrame, dims: Sequence[str], measure: str, name: str = "revenue"
) -> DataFrame:
    """The cube written as one aggregate per subset of ``dims``, stacked with NULL padding."""
    fine = _finest(df, dims, measure, "_m")
    parts = []
    for r in range(len(dims), -1, -1):
        for subset in combinations(dims, r):
            level = fine.groupBy(*subset).agg(F.sum("_m").alias(name))
            parts.append(level)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*dims, name)


def coarser_from_cube(cube_df: DataFrame, dims: Sequence[str], keep: Sequence[str], gid: str = "gid") -> DataFrame:
    """Answer a coarser aggregate from a stored cube by selecting the matching ``gid``."""
    n = len(dims)
    want = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in keep)
    return cube_df.where(F.col(gid) == want).drop(gid)
