"""Event-log query tables: one table per access path, unique on its key.

Each table is built for one question (a session's item, a user's session, a
song's listeners).  It is unique on its key with the last write winning and is
stored in the order of its key, so a lookup filters the stored table and reads
few of its row groups; the log is not read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.layout import write_for_lookup
from starloom.operators.relational import pick_per_key
from starloom.plans.music import read_log
from starloom.session import run_dir, use_utc
from starloom.sources.files import read_csv_exact, write_csv

# Write order of the event files: a later row with the same key replaces an earlier one.
WRITE_ORDER = ("file_name", "ts", "sessionId", "itemInSession")
CONSOLIDATED_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "sessionId", "song", "userId",
)


def build_consolidated(log: DataFrame) -> DataFrame:
    """Plays with an artist, reduced to the eleven event columns; repeats kept."""
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != "")).select(*CONSOLIDATED_COLUMNS)


def _events(log: DataFrame) -> DataFrame:
    return log.where(F.col("artist").isNotNull())


def build_session_items(log: DataFrame) -> DataFrame:
    """By session item: ``(sessionId, itemInSession) -> artist, song, length``."""
    return pick_per_key(_events(log), ["sessionId", "itemInSession"], ["artist", "song", "length"], WRITE_ORDER)


def build_user_sessions(log: DataFrame) -> DataFrame:
    """By user session: ``(userId, sessionId, itemInSession) -> artist, song, firstName, lastName``."""
    return pick_per_key(_events(log), ["userId", "sessionId", "itemInSession"],
                        ["artist", "song", "firstName", "lastName"], WRITE_ORDER)


def build_song_listeners(log: DataFrame) -> DataFrame:
    """By song: ``(song, userId) -> firstName, lastName``."""
    return pick_per_key(_events(log), ["song", "userId"], ["firstName", "lastName"], WRITE_ORDER)


def lookup_session_item(items: DataFrame, session: int, item: int) -> DataFrame:
    return (items.where((F.col("sessionId") == session) & (F.col("itemInSession") == item))
            .select("artist", "song", "length"))


def lookup_session_playlist(sessions: DataFrame, user: str, session: int) -> DataFrame:
    return (sessions.where((F.col("userId") == user) & (F.col("sessionId") == session))
            .select("itemInSession", "artist", "song", "firstName", "lastName").orderBy("itemInSession"))


def lookup_song_listeners(listeners: DataFrame, song: str) -> DataFrame:
    return listeners.where(F.col("song") == song).select("userId", "firstName", "lastName")


# ---------------------------------------------------------------- jobs


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet")


def consolidate_event_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the daily event files into one all-quoted CSV data set and read it back."""
    log = _log(spark, source_dir)
    target = (out_dir or run_dir(spark, "consolidated_events")) + "/event_datafile"
    rows = build_consolidated(log)
    write_csv(rows, target, header=True, quote_all=True)
    return read_csv_exact(spark, target, rows.schema)


# Each query table: how it is built, its key in storage order, and other columns to search by.
QUERY_TABLES: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str], list[str]]] = {
    "session_items": (build_session_items, ["sessionId", "itemInSession"], []),
    "user_sessions": (build_user_sessions, ["userId", "sessionId", "itemInSession"], ["sessionId"]),
    "song_listeners": (build_song_listeners, ["song", "userId"], ["userId"]),
}


def store_query_table(log: DataFrame, name: str, root: str) -> None:
    build, key, also = QUERY_TABLES[name]
    write_for_lookup(build(log), f"{root}/{name}", key, also)


def query_table(spark: SparkSession, name: str, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}")


def session_query_tables(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three query tables in the order of their keys; return the session-item table."""
    log = _log(spark, source_dir)
    root = out_dir or run_dir(spark, "session_tables")
    for name in QUERY_TABLES:
        store_query_table(log, name, root)
    return query_table(spark, "session_items", root)


def _table_or_new(log: DataFrame, name: str, tables: str | None) -> DataFrame:
    """The query table below ``tables``; without such a folder it is stored in a new one first."""
    root = tables or run_dir(log.sparkSession, "session_tables")
    if tables is None:
        store_query_table(log, name, root)
    return query_table(log.sparkSession, name, root)


def _earliest_event(log: DataFrame, cols: list[str], named: bool = False) -> list:
    events = _events(log)
    if named:
        events = events.where(F.col("userId") != "")
    row = events.orderBy(*WRITE_ORDER).select(*cols).first()
    return list(row) if row else [None] * len(cols)


def session_item(spark: SparkSession, source_dir: str, session: int | None = None,
                 item: int | None = None, tables: str | None = None) -> DataFrame:
    """Artist, song and length at one position of one session.

    Without parameters the position of the first event written is asked for.
    ``tables`` is a folder that :func:`session_query_tables` has filled.
    """
    log = _log(spark, source_dir)
    if session is None or item is None:
        session, item = _earliest_event(log, ["sessionId", "itemInSession"])
    return lookup_session_item(_table_or_new(log, "session_items", tables), session, item)


def session_playlist(spark: SparkSession, source_dir: str, user: str | None = None,
                     session: int | None = None, tables: str | None = None) -> DataFrame:
    """A user's session in play order.  Defaults to the first named user's first session written."""
    log = _log(spark, source_dir)
    if user is None or session is None:
        user, session = _earliest_event(log, ["userId", "sessionId"], named=True)
    return lookup_session_playlist(_table_or_new(log, "user_sessions", tables), user, session)


def most_played_title(log: DataFrame) -> str | None:
    row = (_events(log).groupBy("song").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("song").asc()).select("song").first())
    return row[0] if row else None


def song_listeners(spark: SparkSession, source_dir: str, song: str | None = None, tables: str | None = None) -> DataFrame:
    """Everyone who played a song, once each.  Defaults to the most played title."""
    log = _log(spark, source_dir)
    if song is None:
        song = most_played_title(log)
    return lookup_song_listeners(_table_or_new(log, "song_listeners", tables), song)


# ---------------------------------------------------------------- reference SQL

CONSOLIDATED_EVENTS_SQL = """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId
FROM listen_log WHERE artist IS NOT NULL AND artist <> ''
"""

_LAST_WRITE = """
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}
        ORDER BY file_name DESC, ts DESC, sessionId DESC, itemInSession DESC, {vals}) AS rn
    FROM listen_log WHERE artist IS NOT NULL
) WHERE rn = 1
"""

SESSION_ITEMS_SQL = (
    "SELECT sessionId, itemInSession, artist, song, length FROM ("
    + _LAST_WRITE.format(key="sessionId, itemInSession", vals="artist DESC, song DESC, length DESC") + ")"
)

SESSION_ITEM_SQL = (
    "WITH pick AS (SELECT sessionId, itemInSession FROM listen_log WHERE artist IS NOT NULL "
    "ORDER BY file_name, ts, sessionId, itemInSession LIMIT 1) "
    "SELECT artist, song, length FROM (" + SESSION_ITEMS_SQL + ") t "
    "JOIN pick USING (sessionId, itemInSession)"
)

SESSION_PLAYLIST_SQL = (
    "WITH pick AS (SELECT userId, sessionId FROM listen_log WHERE artist IS NOT NULL AND userId <> '' "
    "ORDER BY file_name, ts, sessionId, itemInSession LIMIT 1) "
    "SELECT itemInSession, artist, song, firstName, lastName FROM ("
    + _LAST_WRITE.format(key="userId, sessionId, itemInSession",
                         vals="artist DESC, song DESC, firstName DESC, lastName DESC")
    + ") t JOIN pick USING (userId, sessionId) ORDER BY itemInSession"
)

SONG_LISTENERS_SQL = (
    "WITH pick AS (SELECT song FROM listen_log WHERE artist IS NOT NULL GROUP BY song "
    "ORDER BY count(*) DESC, song LIMIT 1) "
    "SELECT userId, firstName, lastName FROM ("
    + _LAST_WRITE.format(key="song, userId", vals="firstName DESC, lastName DESC")
    + ") t JOIN pick USING (song)"
)
