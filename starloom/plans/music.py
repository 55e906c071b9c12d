"""The music-play star schema: songs, artists, users, time and the song-play fact.

Input is the app's activity log (one row per user action, ``ts`` in epoch
milliseconds) and the song catalog.  A play is a row whose ``page`` is
``NextSong``; exact repeated rows are one play.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.codes import hash_key
from starloom.functions.time import calendar_parts, epoch_ms_to_second, epoch_ms_to_timestamp
from starloom.operators.keys import row_key
from starloom.operators.relational import distinct_wide_rows, first_match_lookup, pick_per_key
from starloom.schemas import LISTEN_LOG_WITH_FILE, SONG_CATALOG
from starloom.session import use_utc

PLAY_PAGE = "NextSong"
# Order that decides a user's latest row: time, then session, then position in session.
LATEST_ORDER = ("ts", "sessionId", "itemInSession")
# Log rows that agree in these columns are nearly always copies.
EVENT_KEY = ("sessionId", "userId", "itemInSession", "ts")
FACT_COLUMNS = (
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent", "year", "month",
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored activity log (with the file each row arrived in), declared schema."""
    return spark.read.schema(LISTEN_LOG_WITH_FILE).parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The song catalog, declared schema."""
    return spark.read.schema(SONG_CATALOG).parquet(path)


def plays(log: DataFrame) -> DataFrame:
    """Distinct play rows: ``page = 'NextSong'``, exact repeats once."""
    return distinct_events(log.where(F.col("page") == PLAY_PAGE))


def keyed_plays(log: DataFrame) -> DataFrame:
    """:func:`plays` with a hash of the whole row (``_row``), so that a fact needs no other columns than its own.

    A session's plays share their place and browser, which are the longest values of a fact.
    """
    keyed = log.where(F.col("page") == PLAY_PAGE).withColumn("_row", row_key(*LISTEN_LOG_WITH_FILE.fieldNames()))
    return distinct_wide_rows(keyed, near=["sessionId", "userId"])


def distinct_events(log: DataFrame) -> DataFrame:
    """Rows of the log, exact repeats once."""
    return distinct_wide_rows(log)


def _narrow(play_rows: DataFrame) -> DataFrame:
    """The columns that the fact and its lookups need, with a hash (``_row``) in place of the whole row."""
    row = F.col("_row") if "_row" in play_rows.columns else row_key(*LISTEN_LOG_WITH_FILE.fieldNames())
    return play_rows.select(*EVENT_KEY, "song", "artist", "length", "level", "location", "userAgent", row.alias("_row"))


def _play_id(*extra: str) -> F.Column:
    # Derived from session, user, item and time; a hash of the whole row (and
    # of the matched ids, where one play gives several rows) keeps it unique
    # when two different rows share those four values.
    return hash_key(*EVENT_KEY, "_row", *extra)


def _fact_columns(df: DataFrame, start_time: F.Column, id_extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        _play_id(*id_extra).alias("songplay_id"),
        start_time.alias("start_time"),
        F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    ).withColumns({"year": F.year("start_time").cast("int"), "month": F.month("start_time").cast("int")})


def build_fact(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Song-play fact: song and artist found by exact title, artist name and duration.

    Among several catalog rows with the same three values the lowest
    ``song_id`` wins and ``artist_id`` comes from that row; no match gives
    NULLs.  The catalog is cut to one row per key before the join, so a play
    is never multiplied.  ``start_time`` keeps milliseconds.
    """
    found = first_match_lookup(
        _narrow(play_rows), catalog,
        on={"song": "title", "artist": "artist_name", "length": "duration"},
        take=["song_id", "artist_id"], order="song_id",
    )
    return _fact_columns(found, epoch_ms_to_timestamp("ts"))


def build_fact_by_name(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact with title and artist name matched independently; one play can give several rows.

    Many songs share a title, while few artists share a name. So each play first
    gets its artists as one list, and is multiplied only after the last shuffle.
    """
    rows = _narrow(play_rows)
    songs = catalog.select("song_id", F.col("title").alias("_title")).distinct()
    artists = catalog.groupBy(F.col("artist_name").alias("_name")).agg(F.collect_set(F.struct("artist_id")).alias("_artists"))
    joined = (rows.join(artists, rows["artist"] == artists["_name"], "left")
              .join(songs, rows["song"] == songs["_title"], "left"))
    return _fact_columns(joined.select(*rows.columns, "song_id", F.inline_outer("_artists")), epoch_ms_to_timestamp("ts"), ("song_id", "artist_id"))


def build_fact_exact_all(play_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fact joined to every distinct catalog row with equal title, artist and duration.

    ``start_time`` is truncated to whole seconds.
    """
    cat = catalog.distinct().select(
        F.col("title").alias("_t"), F.col("artist_name").alias("_a"), F.col("duration").alias("_d"),
        "song_id", "artist_id")
    rows = _narrow(play_rows)
    cond = [rows["song"] == cat["_t"], rows["artist"] == cat["_a"], rows["length"] == cat["_d"]]
    joined = rows.join(cat, cond, "left")
    return _fact_columns(joined, epoch_ms_to_second("ts"), ("song_id", "artist_id"))


def build_missed_songs(play_rows: DataFrame, catalog: DataFrame, max_gap: float = 0.1) -> DataFrame:
    """Played songs that no catalog row matches exactly, with the least song id that a looser match finds.

    The looser match ignores case and durations that differ by ``max_gap``
    seconds at most. Plays are counted per song before any join.
    """
    played = play_rows.groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    exact = catalog.select("title", "artist_name", "duration").distinct()
    missed = played.join(exact, [played["song"] == exact["title"], played["artist"] == exact["artist_name"],
                                 played["length"] == exact["duration"]], "left_anti")
    loose = (catalog.groupBy(F.lower("title").alias("_title"), F.lower("artist_name").alias("_artist"), "duration")
             .agg(F.min("song_id").alias("song_id")))
    near = [F.lower("song") == F.col("_title"), F.lower("artist") == F.col("_artist"),
            F.abs(F.col("duration") - F.col("length")) <= max_gap]
    return missed.join(loose, near, "left").groupBy("song", "artist", "length", "plays").agg(F.min("song_id").alias("song_id"))


def build_users(log: DataFrame) -> DataFrame:
    """Users: each user's attributes at their latest play (ts, then session, then item)."""
    picked = pick_per_key(named_plays(log), ["userId"], ["firstName", "lastName", "gender", "level"], LATEST_ORDER)
    return _user_columns(picked)


def named_plays(log: DataFrame) -> DataFrame:
    """Plays of users that are signed in."""
    return log.where((F.col("page") == PLAY_PAGE) & (F.col("userId") != ""))


def _user_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


def build_users_last_event(log: DataFrame) -> DataFrame:
    """Users from their latest event of any kind, kept only when that event is a play."""
    named = log.where(F.col("userId") != "")
    picked = pick_per_key(named, ["userId"], ["page", "firstName", "lastName", "gender", "level"], LATEST_ORDER)
    return _user_columns(picked.where(F.col("page") == PLAY_PAGE))


def build_user_levels(log: DataFrame) -> DataFrame:
    """One row per distinct user, name, gender and level seen in plays."""
    return _user_columns(named_plays(log)).distinct()


def build_time(log: DataFrame) -> DataFrame:
    """Time: one row per distinct play ``ts``, with its UTC calendar parts."""
    times = log.where(F.col("page") == PLAY_PAGE).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    return times.select(start.alias("start_time")).withColumns(calendar_parts("start_time"))


def build_songs(catalog: DataFrame) -> DataFrame:
    """Songs: one row per song id (a song id always carries the same values)."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artists(catalog: DataFrame) -> DataFrame:
    """Artists: one row per artist id; name, location and coordinates from one catalog row.

    The row with the least ``song_id`` supplies all four values, so they always
    come from the same row even where an artist's rows disagree.
    """
    picked = pick_per_key(
        catalog, ["artist_id"],
        ["artist_name", "artist_location", "artist_latitude", "artist_longitude"],
        ["song_id"], latest=False)
    return picked.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))


def log_file_for_day(day: dt.date | str) -> str:
    """The daily log file name of a day: ``log_data/yyyy/mm/yyyy-mm-dd-events.json``."""
    d = dt.date.fromisoformat(str(day))
    return f"log_data/{d:%Y}/{d:%m}/{d:%Y-%m-%d}-events.json"


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    root = source_dir.rstrip("/")
    return read_log(spark, f"{root}/listen_log.parquet"), read_catalog(spark, f"{root}/song_catalog.parquet")


def fact_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play fact, one row per distinct play, lowest matching song id."""
    log, catalog = _inputs(spark, source_dir)
    return build_fact(keyed_plays(log), catalog)


def repair_song_matches(spark: SparkSession, source_dir: str, max_gap: float = 0.1) -> DataFrame:
    """Played songs missing from the fact's catalog lookup, with a likely song for each."""
    log, catalog = _inputs(spark, source_dir)
    return build_missed_songs(plays(log), catalog, max_gap)


def fact_plays_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play fact matched on title and artist name independently."""
    log, catalog = _inputs(spark, source_dir)
    return build_fact_by_name(keyed_plays(log), catalog)


def fact_plays_exact_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song-play fact keeping every exact catalog match, times in whole seconds."""
    log, catalog = _inputs(spark, source_dir)
    return build_fact_exact_all(keyed_plays(log), catalog)


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension from each user's latest play."""
    log, _ = _inputs(spark, source_dir)
    return build_users(log)


def dim_users_last_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose latest event of any kind is a play, with that play's attributes."""
    log, _ = _inputs(spark, source_dir)
    return build_users_last_event(log)


def dim_user_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users dimension with one row per user and level seen in plays."""
    log, _ = _inputs(spark, source_dir)
    return build_user_levels(log)


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension over distinct play times."""
    log, _ = _inputs(spark, source_dir)
    return build_time(log)


def dim_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs dimension from the catalog."""
    _, catalog = _inputs(spark, source_dir)
    return build_songs(catalog)


def dim_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists dimension from the catalog."""
    _, catalog = _inputs(spark, source_dir)
    return build_artists(catalog)


def weekday_weekend_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, plays on weekdays (Mon-Fri) and at weekends (Sat-Sun), UTC.

    The fact has exactly one row per distinct play, so the counts are taken
    from the distinct plays and their start time; the song lookup does not
    change them and is left out of the plan.
    """
    log, _ = _inputs(spark, source_dir)
    p = plays(log).where(F.col("userId") != "").select(
        F.col("userId").alias("user_id"), epoch_ms_to_timestamp("ts").alias("start_time"))
    weekend = F.weekday("start_time") >= 5
    return p.groupBy("user_id").agg(
        F.count_if(~weekend).alias("weekday_plays"), F.count_if(weekend).alias("weekend_plays"))


def lookup_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many fact rows found their song and their artist."""
    fact = fact_plays(spark, source_dir)
    return fact.agg(F.count(F.lit(1)).alias("plays"), F.count("song_id").alias("with_song"),
                    F.count("artist_id").alias("with_artist"))


# ---------------------------------------------------------------- reference SQL
# The same questions as plain SQL over the input tables, used to test the jobs.

_LATEST_PLAY_SQL = """
    SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, page
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY userId
            ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                     {extra}firstName DESC, lastName DESC, gender DESC, level DESC) AS rn
        FROM listen_log WHERE userId <> '' {where}
    ) WHERE rn = 1
"""

USERS_AT_LATEST_PLAY_SQL = (
    "SELECT user_id, first_name, last_name, gender, level FROM ("
    + _LATEST_PLAY_SQL.format(extra="", where="AND page = 'NextSong'") + ")"
)

USERS_LATEST_EVENT_IS_PLAY_SQL = (
    "SELECT user_id, first_name, last_name, gender, level FROM ("
    + _LATEST_PLAY_SQL.format(extra="page DESC, ", where="") + ") WHERE page = 'NextSong'"
)

USER_LEVELS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND userId <> ''
"""

PLAY_TIMES_SQL = """
SELECT epoch_ms(ts) AS start_time,
       CAST(hour(epoch_ms(ts)) AS INT) AS hour, CAST(day(epoch_ms(ts)) AS INT) AS day,
       CAST(weekofyear(epoch_ms(ts)) AS INT) AS week, CAST(month(epoch_ms(ts)) AS INT) AS month,
       CAST(year(epoch_ms(ts)) AS INT) AS year, CAST(isodow(epoch_ms(ts)) AS INT) AS weekday
FROM (SELECT DISTINCT ts FROM listen_log WHERE page = 'NextSong')
"""

CATALOG_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
"""

WEEKDAY_WEEKEND_PLAYS_SQL = """
SELECT userId AS user_id,
       count(*) FILTER (WHERE isodow(epoch_ms(ts)) <= 5) AS weekday_plays,
       count(*) FILTER (WHERE isodow(epoch_ms(ts)) >= 6) AS weekend_plays
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
WHERE userId <> ''
GROUP BY userId
"""

# The fact, without its open-valued songplay_id, as the lookup defines it.
FACT_WITHOUT_ID_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
best AS (
    SELECT title, artist_name, duration, min(song_id) AS song_id,
           arg_min(artist_id, song_id) AS artist_id
    FROM song_catalog GROUP BY title, artist_name, duration
)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, best.song_id, best.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INT) AS year, CAST(month(epoch_ms(p.ts)) AS INT) AS month
FROM p LEFT JOIN best
  ON p.song = best.title AND p.artist = best.artist_name AND p.length = best.duration
"""

LOOKUP_MATCH_RATE_SQL = (
    "SELECT count(*) AS plays, count(song_id) AS with_song, count(artist_id) AS with_artist FROM ("
    + FACT_WITHOUT_ID_SQL + ")"
)

# Every exact catalog match of each play, times in whole seconds, without the open-valued id.
FACT_EXACT_ALL_WITHOUT_ID_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
c AS (SELECT DISTINCT * FROM song_catalog)
SELECT date_trunc('second', epoch_ms(p.ts)) AS start_time, p.userId AS user_id, p.level, c.song_id, c.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INT) AS year, CAST(month(epoch_ms(p.ts)) AS INT) AS month
FROM p LEFT JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
"""

# Title and artist name matched independently, without the open-valued id.
FACT_BY_NAME_WITHOUT_ID_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
s AS (SELECT DISTINCT song_id, title FROM song_catalog),
a AS (SELECT DISTINCT artist_id, artist_name FROM song_catalog)
SELECT epoch_ms(p.ts) AS start_time, p.userId AS user_id, p.level, s.song_id, a.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(epoch_ms(p.ts)) AS INT) AS year, CAST(month(epoch_ms(p.ts)) AS INT) AS month
FROM p LEFT JOIN s ON p.song = s.title LEFT JOIN a ON p.artist = a.artist_name
"""

MISSED_SONGS_SQL = """
WITH p AS (
    SELECT song, artist, length, count(*) AS plays
    FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') GROUP BY ALL
),
m AS (SELECT * FROM p WHERE NOT EXISTS (
    SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length))
SELECT m.song, m.artist, m.length, m.plays, min(c.song_id) AS song_id
FROM m LEFT JOIN song_catalog c
  ON lower(c.title) = lower(m.song) AND lower(c.artist_name) = lower(m.artist) AND abs(c.duration - m.length) <= 0.1
GROUP BY ALL
"""
