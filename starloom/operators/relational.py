"""Projections, de-duplication, keyed picks and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    order: Sequence[str | Column],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the values of the row that is greatest (or least) in ``order``.

    Built on ``max_by``/``min_by`` over a struct, so the aggregation is partial
    on the map side: a key that holds a third of all rows is reduced to one row
    per task before the shuffle and causes no skew.  Ties in ``order`` between
    rows that differ elsewhere are broken by the values themselves, so the
    result does not depend on partitioning.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    vals = F.struct(*[F.col(v) for v in values])
    ordering = F.struct(*order_cols, vals)
    picker = F.max_by if latest else F.min_by
    out = df.groupBy(*keys).agg(picker(vals, ordering).alias("_picked"))
    return out.select(*keys, *[F.col(f"_picked.{v}").alias(v) for v in values])


def distinct_wide_rows(df: DataFrame, near: Sequence[str] = ()) -> DataFrame:
    """The distinct rows of a wide table in which few rows repeat.

    A plain ``distinct`` sends and holds every column, whatever is asked of its
    result, and first gathers the rows of a whole input split in memory. Here rows are
    dealt to tasks and compared by a 128-bit digest of all columns, so only the columns
    that are used later are sent and held beside it.

    Rows that agree in the columns ``near`` stay together on their way, in their old
    order. Where they share long values, these are compressed well. Each task holds all
    rows of such a group, so groups must be small.
    """
    # The hash skips NULLs, so each column is followed by whether it is NULL.
    whole = [part for c in df.columns for part in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    digest = {f"_digest_{seed}": F.xxhash64(F.lit(seed), *whole) for seed in (1, 2)}
    return df.withColumns(digest).repartition(*(near or ["_digest_1"])).dropDuplicates([*near, *digest]).drop(*digest)


def first_match_lookup(
    left: DataFrame,
    right: DataFrame,
    on: dict[str, str],
    take: Sequence[str],
    order: str,
) -> DataFrame:
    """Left join that finds at most one right row per left row.

    ``on`` maps left columns to right columns.  Among several right rows with
    the same key the one with the least ``order`` wins; its ``take`` columns are
    added, or NULLs when nothing matches.  The right side is cut to one row per
    key first, so the join never multiplies left rows.
    """
    rkeys = list(on.values())
    vals = F.struct(*[F.col(c) for c in take])
    best = (right.groupBy(*rkeys)
            .agg(F.min_by(vals, F.struct(F.col(order), vals)).alias("_best"))
            .select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rkeys)],
                    *[F.col(f"_best.{c}").alias(c) for c in take]))
    cond = [left[lk] == best[f"_k{i}"] for i, lk in enumerate(on.keys())]
    joined = left.join(best, cond, "left")
    return joined.drop(*[f"_k{i}" for i in range(len(rkeys))])


def lookup_join(df: DataFrame, lookup: DataFrame, on: dict[str, str], keep: Sequence[str]) -> DataFrame:
    """Replace codes by labels, keeping unmatched rows; the lookup must be unique on its key."""
    rkeys = list(on.values())
    lk = lookup.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(rkeys)], *keep)
    cond = [df[left_col] == lk[f"_k{i}"] for i, left_col in enumerate(on.keys())]
    return df.join(lk, cond, "left").drop(*[f"_k{i}" for i in range(len(rkeys))])


def anti_join_not_in(df: DataFrame, col: str, sub: DataFrame, sub_col: str) -> DataFrame:
    """Rows whose ``col`` is NOT IN the values of ``sub_col``, with SQL's NULL rules.

    A NULL in the subquery makes every comparison unknown, so no row is
    returned; a NULL ``col`` is never returned.  Without NULLs this is a plain
    ``left_anti`` join against the distinct values.
    """
    values = sub.select(F.col(sub_col).alias("_v")).distinct()
    has_null = sub.where(F.col(sub_col).isNull()).select(F.lit(1)).exists()
    kept = df.where(F.col(col).isNotNull()).join(values, F.col(col) == F.col("_v"), "left_anti")
    return kept.where(~has_null)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; give a total order so ties are stable.

    Spark plans this as ``TakeOrderedAndProject``: each task keeps its own k
    best rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: Sequence[Column],
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (give a total order), numbered 1..k in ``rank``.

    A row number filtered to ``k`` lets Spark keep only ``k`` rows per group
    in each task before the shuffle (a partial window group limit), so even a
    group holding a third of all rows sends at most ``k`` rows per task.
    """
    numbered = df.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return numbered.where(F.col(rank) <= k)


def rows_equal_to_max(df: DataFrame, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the overall maximum; ties are all kept.

    The maximum is a scalar subquery: one partial aggregate per task, one value.
    """
    return df.where(F.col(measure) == df.agg(F.max(measure)).scalar())


def role_playing_join(df: DataFrame, lookup: DataFrame, key: str, roles: dict[str, tuple[str, bool]],
                      take: Sequence[str]) -> DataFrame:
    """Join one lookup several times, once per role.

    ``roles`` maps a foreign-key column of ``df`` to ``(prefix, required)``;
    a required role is an inner join, an optional one a left join.  The
    lookup's ``take`` columns come back prefixed per role.
    """
    out = df
    for fk, (prefix, required) in roles.items():
        side = lookup.select(F.col(key).alias(f"_{prefix}_key"), *[F.col(c).alias(f"{prefix}{c}") for c in take])
        out = out.join(side, out[fk] == side[f"_{prefix}_key"], "inner" if required else "left").drop(
            f"_{prefix}_key")
    return out
