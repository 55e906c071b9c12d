"""Each job against the same question written as SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starloom.plans import arrivals, listeners, music, text


def test_artists_take_all_values_from_one_catalog_row(spark, odd):
    artists = music.dim_artists(spark, odd)
    cat = spark.read.parquet(f"{odd}/song_catalog.parquet").selectExpr(
        "artist_id", "artist_name AS name", "artist_location AS location",
        "artist_latitude AS latitude", "artist_longitude AS longitude").distinct()
    assert artists.count() == cat.select("artist_id").distinct().count()
    cond = [artists[c].eqNullSafe(cat[c]) for c in artists.columns]
    assert artists.join(cat, cond, "left_semi").count() == artists.count()
