"""Clickstream analytics over the activity log: plays, pages, users and listening metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.relational import pick_per_key, rows_equal_to_max, top_k_per_group
from starloom.operators.windows import running_marker_count
from starloom.plans.music import LATEST_ORDER, PLAY_PAGE, distinct_events, plays, read_log
from starloom.session import read_table, use_utc

HOME_PAGE = "Home"
UPGRADE_PAGE = "Submit Upgrade"
CANCEL_PAGE = "Cancellation Confirmation"
ADVERT_PAGE = "Roll Advert"
# Time slice that splits one user's rows for the running count: ten minutes keeps a slice of a
# user holding a third of a very large log to a size one task can sort.
STRETCH_BUCKET_MS = 600_000
# Lower bounds of the plays-per-session bands: 1, 2-4, 5-9, 10-19, 20-49, 50-99, 100 and more.
SESSION_BANDS = (1, 2, 5, 10, 20, 50, 100)
# Artists listed per month by reach.
REACH_TOP_K = 10
# The day in a daily log file's name, ``log_data/yyyy/mm/yyyy-mm-dd-events.json``.
FILE_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})-events"


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet")


def _utc_day(ts: str = "ts") -> F.Column:
    return F.to_date(epoch_ms_to_timestamp(ts))


# ---------------------------------------------------------------- builders


def build_plays_per_hour(play_rows: DataFrame) -> DataFrame:
    return (play_rows.groupBy(F.hour(epoch_ms_to_timestamp("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def build_plays_by_level_and_hour(play_rows: DataFrame) -> DataFrame:
    """Plays per subscription level and UTC hour of day."""
    return (play_rows.groupBy("level", F.hour(epoch_ms_to_timestamp("ts")).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def build_top_artist(play_rows: DataFrame) -> DataFrame:
    counts = play_rows.where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    return rows_equal_to_max(counts, "plays")


def build_plays_between_home_visits(log: DataFrame, newest_first: bool = False) -> DataFrame:
    """Mean plays per stretch between home visits.

    A Home row starts a stretch; rows sharing its ``ts`` belong to it, rows
    before the first Home form a stretch, and stretches without plays are
    left out.  The stretch number is a running count of Home rows, computed
    per user in time buckets so that a heavy user is spread over many tasks.
    """
    rows = distinct_events(log.where(F.col("userId") != "")).select("userId", "ts", "page")
    marked = running_marker_count(rows, ["userId"], "ts", F.col("page") == HOME_PAGE, "stretch",
                                  newest_first=newest_first, bucket_ms=STRETCH_BUCKET_MS)
    per_stretch = (marked.where(F.col("page") == PLAY_PAGE).groupBy("userId", "stretch")
                   .agg(F.count(F.lit(1)).alias("n")))
    return per_stretch.agg(F.avg("n").cast("double").alias("avg_plays"))


def build_pages_not_visited_anonymous(log: DataFrame) -> DataFrame:
    pages = log.select("page").distinct()
    anonymous = log.where(F.col("userId") == "").select("page").distinct()
    return pages.join(anonymous, "page", "left_anti")


def build_female_listener_count(log: DataFrame) -> DataFrame:
    return (log.where((F.col("gender") == "F") & (F.col("userId") != ""))
            .agg(F.count_distinct("userId").alias("female_users")))


def build_users_by_gender(log: DataFrame) -> DataFrame:
    latest = pick_per_key(log.where(F.col("userId") != ""), ["userId"], ["gender"], LATEST_ORDER)
    return latest.groupBy("gender").agg(F.count(F.lit(1)).alias("users"))


def build_play_count_by_song(play_rows: DataFrame) -> DataFrame:
    return play_rows.where(F.col("song").isNotNull()).groupBy("song").agg(F.count(F.lit(1)).alias("plays"))


def build_describe_lengths(play_rows: DataFrame) -> DataFrame:
    lengths = play_rows.where(F.col("length").isNotNull())
    return lengths.agg(
        F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean"), F.stddev_samp("length").alias("stddev"),
        F.min("length").alias("min"), F.max("length").alias("max"))


def build_daily_listening(play_rows: DataFrame) -> DataFrame:
    per_user = (play_rows.where(F.col("userId") != "")
                .groupBy(_utc_day().alias("day"), "userId")
                .agg(F.count(F.lit(1)).alias("songs"), F.coalesce(F.sum("length"), F.lit(0.0)).alias("secs")))
    return per_user.groupBy("day").agg(
        F.sum("songs").cast("long").alias("songs"), F.avg(F.col("secs") / 60.0).alias("avg_minutes"))


def build_active_users(log: DataFrame) -> DataFrame:
    """Daily and monthly active users, from one pass over the log.

    Each user has one row per month with its active days, 31 at most. Spread
    out with a NULL for the month itself, these rows give both counts.
    """
    active = log.where((F.col("userId") != "") & F.col("ts").isNotNull()).select(_utc_day().alias("day"), "userId")
    per_user = active.groupBy(F.trunc("day", "month").alias("month"), "userId").agg(F.collect_set("day").alias("days"))
    spread = per_user.select("month", F.explode(F.concat("days", F.array(F.lit(None).cast("date")))).alias("day"))
    counts = spread.groupBy("month", "day").agg(F.count(F.lit(1)).alias("dau"))
    mau = F.max(F.when(F.col("day").isNull(), F.col("dau"))).over(Window.partitionBy("month"))
    return counts.withColumn("mau", mau).where(F.col("day").isNotNull()).select("day", "dau", "mau", (F.col("dau") / F.col("mau")).alias("share"))


def build_subscription_mix(log: DataFrame) -> DataFrame:
    """Per month: paying and free listeners and adverts.

    One row per (month, user) carries the user's flags and advert count, so
    the distinct counts become sums in a second partial aggregate instead of
    an ``Expand`` that copies every row once per distinct count.
    """
    rows = distinct_events(log.where(F.col("userId") != ""))
    play = F.col("page") == PLAY_PAGE
    per_user = rows.groupBy(F.trunc(_utc_day(), "month").alias("month"), "userId").agg(
        F.max((play & (F.col("level") == "paid")).cast("int")).alias("paid"),
        F.max((play & (F.col("level") == "free")).cast("int")).alias("free"),
        F.count_if(F.col("page") == ADVERT_PAGE).alias("ads"))
    return per_user.groupBy("month").agg(
        F.sum("paid").cast("long").alias("paid_users"), F.sum("free").cast("long").alias("free_users"),
        F.sum("ads").cast("long").alias("ads"))


def build_cohort_conversion(log: DataFrame, months: int = 3) -> DataFrame:
    """Share of each first-seen month's users who upgrade or cancel within ``months``.

    A user's window starts at their first row, so any upgrade row lies after
    the start; the question is only whether the first one falls before the
    window's end.  One aggregation per user answers it without a join.
    """
    per_user = log.where(F.col("userId") != "").groupBy("userId").agg(
        F.min("ts").alias("start"),
        F.min(F.when(F.col("page") == UPGRADE_PAGE, F.col("ts"))).alias("upgrade"),
        F.min(F.when(F.col("page") == CANCEL_PAGE, F.col("ts"))).alias("cancel"))
    start = epoch_ms_to_timestamp("start")
    end = start + F.make_interval(F.lit(0), F.lit(months))

    def within(c: str) -> F.Column:
        return F.coalesce(epoch_ms_to_timestamp(c) < end, F.lit(False))

    flagged = per_user.select(
        F.trunc(F.to_date(start), "month").alias("cohort"),
        within("upgrade").cast("int").alias("up"), within("cancel").cast("int").alias("cancel"))
    return flagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("users"), F.avg("up").alias("upgrade_rate"), F.avg("cancel").alias("cancel_rate"))


def build_key_skew_profile(log: DataFrame, key: str = "userId", fraction: float = 0.05,
                           seed: int = 42, k: int = 10) -> DataFrame:
    """The ``k`` keys with the largest share of a repeatable sample of rows.

    The sample keeps a row when a seeded hash of its content falls below
    ``fraction``, so it does not depend on partitioning or task retries.
    Counting is a partial aggregate, so a key with a third of all rows costs
    one row per task.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in log.columns]), F.lit(buckets))
    sample = log.where(h < F.lit(int(fraction * buckets)))
    counts = sample.groupBy(F.col(key).alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    total = sample.agg(F.count(F.lit(1))).scalar()
    shares = counts.select("user_id", (F.col("n") / total).alias("share"))
    return shares.orderBy(F.col("share").desc(), F.col("user_id").asc()).limit(k)


def build_log_time_span(log: DataFrame) -> DataFrame:
    rows = distinct_events(log)
    play = F.col("page") == PLAY_PAGE
    return rows.agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"), epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
        F.count_if(play).alias("plays"), (F.sum(F.when(play, F.col("length"))) / 3600.0).alias("total_hours"))


def build_log_time_span_by_month(log: DataFrame) -> DataFrame:
    """Per UTC month: first and last event, plays and listening hours (exact repeats once)."""
    rows = distinct_events(log)
    play = F.col("page") == PLAY_PAGE
    return rows.groupBy(F.trunc(_utc_day(), "month").alias("month")).agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_ts"), epoch_ms_to_timestamp(F.max("ts")).alias("last_ts"),
        F.count_if(play).alias("plays"), (F.sum(F.when(play, F.col("length"))) / 3600.0).alias("total_hours"))


def build_session_length_by_level(play_rows: DataFrame) -> DataFrame:
    """Sessions per subscription level and band of plays per session, with mean plays and minutes.

    A session is a known user's ``(userId, sessionId)``; its level is that of
    its first play (by time, then position in the session, NULLs last).  Both
    steps are partial aggregates, so a session or user holding a third of all
    plays costs one row per task before the shuffle.
    """
    def nulls_last(*cols: str) -> list[F.Column]:
        return [part for c in cols for part in (F.col(c).isNull().alias(f"_{c}_null"), F.col(c))]

    first = F.min(F.struct(*nulls_last("ts", "itemInSession", "level")))
    per_session = play_rows.where(F.col("userId") != "").groupBy("userId", "sessionId").agg(
        first["level"].alias("level"), F.count(F.lit(1)).alias("plays"),
        (F.coalesce(F.sum("length"), F.lit(0.0)) / 60.0).alias("minutes"))
    band = sum((F.col("plays") >= lo).cast("int") for lo in SESSION_BANDS)
    lows = F.array(*[F.lit(lo) for lo in SESSION_BANDS])
    highs = F.array(*[F.lit(hi - 1) for hi in SESSION_BANDS[1:]], F.lit(None).cast("int"))
    banded = per_session.select(
        "level", "plays", "minutes",
        F.element_at(lows, band).cast("int").alias("min_plays"), F.element_at(highs, band).cast("int").alias("max_plays"))
    return banded.groupBy("level", "min_plays", "max_plays").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("plays").alias("avg_plays"), F.avg("minutes").alias("avg_minutes"))


def build_artist_reach_by_month(play_rows: DataFrame, k: int = REACH_TOP_K) -> DataFrame:
    """Per UTC month, the ``k`` artists with the most distinct known listeners; ties by artist name.

    The distinct (month, artist, listener) rows are shuffled on all three
    columns, so a heavily played artist is spread over many tasks; the count
    per (month, artist) is then partial, and the per-month ranking keeps only
    ``k`` rows per task before its shuffle.
    """
    listens = (play_rows.where((F.col("userId") != "") & F.col("artist").isNotNull())
               .select(F.trunc(_utc_day(), "month").alias("month"), "artist", "userId").distinct())
    reach = listens.groupBy("month", "artist").agg(F.count(F.lit(1)).alias("listeners"))
    ranked = top_k_per_group(reach, ["month"], k, [F.col("listeners").desc(), F.col("artist").asc()])
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "artist", "listeners")


def build_late_arrival_profile(log: DataFrame) -> DataFrame:
    """Per daily log file: rows delivered, rows of earlier days and how many days late they are.

    The file's day comes from its name and a row's day is the UTC day of its
    ``ts``.  Rows are counted as delivered, exact repeats included, because
    the question is about delivery.  A name without a day groups under NULL.
    """
    found = F.regexp_extract("file_name", FILE_DAY_PATTERN, 1)
    file_day = F.when(found != "", F.to_date(found))
    late = F.datediff(file_day, _utc_day())
    days = log.select(file_day.alias("file_day"), late.alias("_late"))
    return days.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > 0).alias("late_rows"),
        F.count_if(F.col("_late") == 1).alias("late_1_day"),
        F.count_if(F.col("_late") == 2).alias("late_2_days"),
        F.count_if(F.col("_late") >= 3).alias("late_3_or_more_days"),
        F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_days_late"))


def build_repeat_listeners_by_song(play_rows: DataFrame) -> DataFrame:
    """Per song (title and artist): distinct known listeners and those who played it on two or more UTC days.

    Distinct (song, listener, day) rows are shuffled on all of them, so a hot
    song is spread over its listeners; days per listener and then listeners
    per song are partial aggregates.
    """
    days = (play_rows.where((F.col("userId") != "") & F.col("song").isNotNull())
            .select("song", "artist", "userId", _utc_day().alias("day")).distinct())
    per_listener = days.groupBy("song", "artist", "userId").agg(F.count(F.lit(1)).alias("_days"))
    return per_listener.groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("listeners"), F.count_if(F.col("_days") >= 2).alias("repeat_listeners"))


# ---------------------------------------------------------------- jobs


def plays_per_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays by UTC hour of day."""
    return build_plays_per_hour(plays(_log(spark, source_dir)))


def plays_by_level_and_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per subscription level and UTC hour, to compare free and paid listening."""
    return build_plays_by_level_and_hour(plays(_log(spark, source_dir)))


def top_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most played artist(s) and the play count."""
    return build_top_artist(plays(_log(spark, source_dir)))


def plays_between_home_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean number of plays between two home-page visits."""
    return build_plays_between_home_visits(_log(spark, source_dir))


def pages_not_visited_anonymous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages no anonymous visitor ever visited."""
    return build_pages_not_visited_anonymous(_log(spark, source_dir))


def female_listener_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users recorded as female."""
    return build_female_listener_count(_log(spark, source_dir))


def users_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users counted once, by the gender of their latest row."""
    return build_users_by_gender(_log(spark, source_dir))


def play_count_by_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays per song title."""
    return build_play_count_by_song(plays(_log(spark, source_dir)))


def describe_play_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of play lengths."""
    return build_describe_lengths(plays(_log(spark, source_dir)))


def daily_listening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs per day and mean minutes per active user."""
    return build_daily_listening(plays(_log(spark, source_dir)))


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and monthly active users and their ratio."""
    return build_active_users(_log(spark, source_dir))


def subscription_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paying and free listeners and adverts shown, per month."""
    return build_subscription_mix(_log(spark, source_dir))


def cohort_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upgrade and cancellation rates in the first three months, per first-seen month."""
    return build_cohort_conversion(_log(spark, source_dir))


def key_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The heaviest user keys in a 5% sample of the log."""
    return build_key_skew_profile(_log(spark, source_dir))


def log_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last event time, number of plays and total listening hours."""
    return build_log_time_span(_log(spark, source_dir))


def log_time_span_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: first and last event, plays and listening hours, to watch freshness per month."""
    return build_log_time_span_by_month(_log(spark, source_dir))


def session_length_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long free and paid sessions run: sessions per band of plays, mean plays and minutes."""
    return build_session_length_by_level(plays(_log(spark, source_dir)))


def artist_reach_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the ten artists with the most distinct listeners, ties by name."""
    return build_artist_reach_by_month(plays(_log(spark, source_dir)))


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per daily log file, the rows that belong to earlier days and how late they are."""
    return build_late_arrival_profile(_log(spark, source_dir))


def repeat_listeners_by_song(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per song, listeners and those who came back to it on another day, to tell lasting songs from one-offs."""
    return build_repeat_listeners_by_song(plays(_log(spark, source_dir)))


INPUT_TABLES = (
    "listen_log", "log_lines", "song_catalog", "trips", "stations", "access_log",
    "arrivals", "city_demographics", "country_codes", "continents",
)


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each input table, repeats included (Parquet footers answer most of it)."""
    parts = [read_table(spark, source_dir, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL

_PLAYS = "(SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')"

PLAYS_PER_HOUR_SQL = f"""
SELECT CAST(hour(epoch_ms(ts)) AS INT) AS hour, count(*) AS plays FROM {_PLAYS} GROUP BY 1
"""

PLAYS_BY_LEVEL_AND_HOUR_SQL = f"""
SELECT level, CAST(hour(epoch_ms(ts)) AS INT) AS hour, count(*) AS plays FROM {_PLAYS} GROUP BY 1, 2
"""

TOP_ARTIST_SQL = f"""
WITH c AS (SELECT artist, count(*) AS plays FROM {_PLAYS} WHERE artist IS NOT NULL GROUP BY artist)
SELECT artist, plays FROM c WHERE plays = (SELECT max(plays) FROM c)
"""

PLAYS_BETWEEN_HOME_VISITS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE userId <> ''),
s AS (
    SELECT userId, page,
           sum(CASE WHEN page = 'Home' THEN 1 ELSE 0 END) OVER (
               PARTITION BY userId ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
    FROM r
)
SELECT CAST(avg(n) AS DOUBLE) AS avg_plays
FROM (SELECT userId, stretch, count(*) AS n FROM s WHERE page = 'NextSong' GROUP BY 1, 2)
"""

PAGES_NOT_VISITED_ANONYMOUS_SQL = """
SELECT DISTINCT page FROM listen_log
WHERE page NOT IN (SELECT page FROM listen_log WHERE userId = '')
"""

FEMALE_LISTENER_COUNT_SQL = """
SELECT count(DISTINCT userId) AS female_users FROM listen_log WHERE gender = 'F' AND userId <> ''
"""

USERS_BY_GENDER_SQL = """
SELECT gender, count(*) AS users FROM (
    SELECT userId, gender, row_number() OVER (
        PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, gender DESC) AS rn
    FROM listen_log WHERE userId <> ''
) WHERE rn = 1 GROUP BY gender
"""

PLAY_COUNT_BY_SONG_SQL = f"""
SELECT song, count(*) AS plays FROM {_PLAYS} WHERE song IS NOT NULL GROUP BY song
"""

DESCRIBE_PLAY_LENGTHS_SQL = f"""
SELECT count(*) AS n, avg(length) AS mean, stddev_samp(length) AS stddev, min(length) AS min, max(length) AS max
FROM {_PLAYS} WHERE length IS NOT NULL
"""

DAILY_LISTENING_SQL = f"""
SELECT day, CAST(sum(songs) AS BIGINT) AS songs, avg(secs / 60.0) AS avg_minutes FROM (
    SELECT CAST(epoch_ms(ts) AS DATE) AS day, userId, count(*) AS songs, coalesce(sum(length), 0) AS secs
    FROM {_PLAYS} WHERE userId <> '' GROUP BY 1, 2
) GROUP BY day
"""

ACTIVE_USERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(epoch_ms(ts) AS DATE) AS day, userId FROM listen_log WHERE userId <> ''),
d AS (SELECT day, count(*) AS dau FROM a GROUP BY day),
m AS (SELECT date_trunc('month', day) AS mon, count(DISTINCT userId) AS mau FROM a GROUP BY 1)
SELECT d.day, d.dau, m.mau, d.dau / m.mau AS share FROM d JOIN m ON date_trunc('month', d.day) = m.mon
"""

SUBSCRIPTION_MIX_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_users,
       count(DISTINCT userId) FILTER (WHERE page = 'NextSong' AND level = 'free') AS free_users,
       count(*) FILTER (WHERE page = 'Roll Advert') AS ads
FROM (SELECT DISTINCT * FROM listen_log WHERE userId <> '') GROUP BY 1
"""

COHORT_CONVERSION_SQL = """
WITH u AS (
    SELECT userId, epoch_ms(min(ts)) AS start,
           epoch_ms(min(ts) FILTER (WHERE page = 'Submit Upgrade')) AS up,
           epoch_ms(min(ts) FILTER (WHERE page = 'Cancellation Confirmation')) AS cancel
    FROM listen_log WHERE userId <> '' GROUP BY userId
)
SELECT CAST(date_trunc('month', start) AS DATE) AS cohort, count(*) AS users,
       avg(CASE WHEN up < start + INTERVAL 3 MONTH THEN 1 ELSE 0 END) AS upgrade_rate,
       avg(CASE WHEN cancel < start + INTERVAL 3 MONTH THEN 1 ELSE 0 END) AS cancel_rate
FROM u GROUP BY 1
"""

LOG_TIME_SPAN_SQL = """
SELECT epoch_ms(min(ts)) AS first_ts, epoch_ms(max(ts)) AS last_ts,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       sum(length) FILTER (WHERE page = 'NextSong') / 3600.0 AS total_hours
FROM (SELECT DISTINCT * FROM listen_log)
"""

LOG_TIME_SPAN_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, epoch_ms(min(ts)) AS first_ts,
       epoch_ms(max(ts)) AS last_ts, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       sum(length) FILTER (WHERE page = 'NextSong') / 3600.0 AS total_hours
FROM (SELECT DISTINCT * FROM listen_log) GROUP BY 1
"""

SESSION_LENGTH_BY_LEVEL_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE userId <> ''),
f AS (
    SELECT userId, sessionId, level FROM (
        SELECT userId, sessionId, level, row_number() OVER (
            PARTITION BY userId, sessionId ORDER BY ts NULLS LAST, itemInSession NULLS LAST, level NULLS LAST) AS rn
        FROM p
    ) WHERE rn = 1
),
s AS (
    SELECT userId, sessionId, count(*) AS plays, coalesce(sum(length), 0) / 60.0 AS minutes FROM p GROUP BY 1, 2
),
b AS (
    SELECT f.level, plays, minutes,
           CASE WHEN plays >= 100 THEN 100 WHEN plays >= 50 THEN 50 WHEN plays >= 20 THEN 20
                WHEN plays >= 10 THEN 10 WHEN plays >= 5 THEN 5 WHEN plays >= 2 THEN 2 ELSE 1 END AS min_plays
    FROM s JOIN f USING (userId, sessionId)
)
SELECT level, CAST(min_plays AS INT) AS min_plays,
       CAST(CASE min_plays WHEN 1 THEN 1 WHEN 2 THEN 4 WHEN 5 THEN 9 WHEN 10 THEN 19 WHEN 20 THEN 49
                           WHEN 50 THEN 99 END AS INT) AS max_plays,
       count(*) AS sessions, avg(plays) AS avg_plays, avg(minutes) AS avg_minutes
FROM b GROUP BY 1, 2, 3
"""

ARTIST_REACH_BY_MONTH_SQL = f"""
WITH r AS (
    SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, artist, count(DISTINCT userId) AS listeners
    FROM {_PLAYS} WHERE userId <> '' AND artist IS NOT NULL GROUP BY 1, 2
)
SELECT month, CAST(rank AS INT) AS rank, artist, listeners FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY listeners DESC, artist) AS rank FROM r
) WHERE rank <= 10
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH d AS (
    SELECT CAST(nullif(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})-events', 1), '') AS DATE) AS file_day,
           CAST(epoch_ms(ts) AS DATE) AS day
    FROM listen_log
),
l AS (SELECT file_day, datediff('day', day, file_day) AS late FROM d)
SELECT file_day, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS late_rows,
       count(*) FILTER (WHERE late = 1) AS late_1_day, count(*) FILTER (WHERE late = 2) AS late_2_days,
       count(*) FILTER (WHERE late >= 3) AS late_3_or_more_days, max(late) FILTER (WHERE late > 0) AS max_days_late
FROM l GROUP BY file_day
"""

REPEAT_LISTENERS_BY_SONG_SQL = f"""
WITH d AS (
    SELECT DISTINCT song, artist, userId, CAST(epoch_ms(ts) AS DATE) AS day
    FROM {_PLAYS} WHERE userId <> '' AND song IS NOT NULL
),
u AS (SELECT song, artist, userId, count(*) AS days FROM d GROUP BY 1, 2, 3)
SELECT song, artist, count(*) AS listeners, count(*) FILTER (WHERE days >= 2) AS repeat_listeners
FROM u GROUP BY 1, 2
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INPUT_TABLES)
