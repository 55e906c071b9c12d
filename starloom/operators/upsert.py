"""Keyed loads on Parquet: insert-ignore, column upserts and last-write-wins.

Parquet has no MERGE, so each load is a pure function of ``(target, batch)``
that returns the new table; the caller writes it to a new location.  Order
comes from explicit columns of the batch, never from file or row order, which
a DataFrame does not have.  Order columns that are not key columns are used
for ordering only and are left out of the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.relational import pick_per_key


def _result_columns(batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> list[str]:
    return [c for c in batch.columns if c in key or c not in order]


def insert_ignore(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO NOTHING``: add unseen keys; the first write wins.

    Within the batch, the first row per key in ``order`` is the one inserted.
    """
    cols = _result_columns(batch, key, order)
    values = [c for c in cols if c not in key]
    first = pick_per_key(batch, key, values, order, latest=False) if values else batch.select(*key).distinct()
    first = first.select(*cols)
    if target is None:
        return first
    new = first.join(target.select(*key), list(key), "left_anti")
    return target.select(*cols).unionByName(new)


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    update: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO UPDATE SET update``.

    New keys are inserted with their first row in ``order``; for every key in
    the batch the ``update`` columns take the batch's last row in ``order``;
    the other columns keep their first write (the target's, if the key was
    already there).
    """
    cols = _result_columns(batch, key, order)
    keep = [c for c in cols if c not in key and c not in update]
    last = pick_per_key(batch, key, list(update), order, latest=True)
    first = pick_per_key(batch, key, keep, order, latest=False) if keep else batch.select(*key).distinct()
    incoming = first.join(last, list(key)).select(*cols)
    if target is None:
        return incoming
    t = target.select(*cols)
    kept_old = t.join(incoming.select(*key), list(key), "left_anti")
    updated = t.select(*key, *keep).join(incoming.select(*key, *update), list(key))
    fresh = incoming.join(t.select(*key), list(key), "left_anti")
    return kept_old.unionByName(updated.select(*cols)).unionByName(fresh)


def upsert_last_write(
    target: DataFrame | None,
    batch: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """A row with the same key replaces the earlier one (last write in ``order`` wins).

    Target rows count as written before every batch row.
    """
    cols = _result_columns(batch, key, order)
    values = [c for c in cols if c not in key]
    staged = batch.withColumn("_gen", F.lit(1))
    if target is not None:
        old = target.select(*cols).withColumn("_gen", F.lit(0))
        for c in order:
            if c not in cols:
                old = old.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        staged = old.unionByName(staged)
    return pick_per_key(staged, key, values, ["_gen", *order], latest=True).select(*cols)
