"""Each listener over time: churn signals, listening around downgrades, subscription periods; and the song chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.time import epoch_ms_to_timestamp
from starloom.operators.windows import previous_row, running_marker_count
from starloom.plans.clickstream import ADVERT_PAGE, CANCEL_PAGE, STRETCH_BUCKET_MS, UPGRADE_PAGE
from starloom.plans.music import PLAY_PAGE, distinct_events, plays, read_log
from starloom.session import run_dir, use_utc
from starloom.sources.catalog import sql_over_view
from starloom.sources.files import write_partitioned

DOWNGRADE_PAGE = "Submit Downgrade"
THUMBS_DOWN_PAGE = "Thumbs Down"
# Places in a month's song chart.
CHART_PLACES = 40


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_log(spark, f"{source_dir.rstrip('/')}/listen_log.parquet")


def _month() -> F.Column:
    return F.trunc(epoch_ms_to_timestamp("ts"), "month")


def build_churn_signals(log: DataFrame) -> DataFrame:
    """Per user and month: plays, thumbs down, adverts, and whether the user left.

    A user leaves by a downgrade or cancellation that no later upgrade of the
    month takes back; one at the same ``ts`` does not.
    """
    page = F.col("page")
    left = F.max(F.when(page.isin(DOWNGRADE_PAGE, CANCEL_PAGE), F.col("ts")))
    back = F.max(F.when(page == UPGRADE_PAGE, F.col("ts")))
    return (distinct_events(log.where(F.col("userId") != ""))
            .groupBy(F.col("userId").alias("user_id"), _month().alias("month")).agg(
                F.count_if(page == PLAY_PAGE).alias("plays"), F.count_if(page == THUMBS_DOWN_PAGE).alias("thumbs_down"),
                F.count_if(page == ADVERT_PAGE).alias("adverts"),
                F.coalesce(left >= F.coalesce(back, left), F.lit(False)).alias("churned")))


def build_downgrade_phases(log: DataFrame) -> DataFrame:
    """Listening per user between downgrades; phase 0 follows the last one, higher phases are earlier."""
    rows = distinct_events(log.where(F.col("userId") != "")).select("userId", "ts", "page")
    marked = running_marker_count(rows, ["userId"], "ts", F.col("page") == DOWNGRADE_PAGE, "phase",
                                  newest_first=True, bucket_ms=STRETCH_BUCKET_MS)
    return marked.groupBy(F.col("userId").alias("user_id"), "phase").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("first_time"), epoch_ms_to_timestamp(F.max("ts")).alias("last_time"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"))


def build_level_history(log: DataFrame) -> DataFrame:
    """Periods of one subscription level per user; ``valid_to`` is the start of the next one.

    Where rows share a ``ts``, the latest session and item give the level. Only
    changes of level reach the window over a user's whole history.
    """
    order = F.struct("sessionId", "itemInSession", "level")
    moments = log.where(F.col("userId") != "").groupBy("userId", "ts").agg(F.max_by("level", order).alias("level"))
    seen = previous_row(moments, ["userId"], "ts", ["level"], "before", bucket_ms=STRETCH_BUCKET_MS)
    changes = seen.where(F.col("before").isNull() | ~F.col("before.level").eqNullSafe(F.col("level")))
    following = F.lead("ts").over(Window.partitionBy("userId").orderBy("ts"))
    return changes.select(F.col("userId").alias("user_id"), "level", epoch_ms_to_timestamp("ts").alias("valid_from"),
                          epoch_ms_to_timestamp(following).alias("valid_to"))


def build_song_chart(play_rows: DataFrame, places: int = CHART_PLACES) -> DataFrame:
    """The most played songs of each month with their place in the month before; case is ignored."""
    counts = (play_rows.where("song is not null and artist is not null")
              .groupBy(_month().alias("month"), F.lower("song").alias("title"), F.lower("artist").alias("artist"))
              .agg(F.count("*").alias("plays")))
    ranking = Window.partitionBy("month").orderBy(F.desc("plays"), "title", "artist")
    chart = counts.withColumn("place", F.row_number().over(ranking)).where(F.col("place") <= places)
    song = Window.partitionBy("title", "artist").orderBy("month")
    month_before = F.lag("month").over(song) == F.add_months("month", -1).cast("date")
    return chart.select("month", "place", "title", "artist", "plays",
                        F.when(month_before, F.lag("place").over(song)).alias("previous_place"))


# ---------------------------------------------------------------- jobs


def user_churn_signals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the churn table, partitioned by month, and return it."""
    signals = build_churn_signals(_log(spark, source_dir))
    path = f"{out_dir or run_dir(spark, 'churn')}/user_churn_signals"
    write_partitioned(signals, path, ["month"], salt_cols=["user_id"])
    return spark.read.schema(signals.schema).parquet(path).select(*signals.columns)


def downgrade_phases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listening before and after each user's downgrades."""
    return build_downgrade_phases(_log(spark, source_dir))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated history of each user's subscription level."""
    return build_level_history(_log(spark, source_dir))


def monthly_song_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly song chart, left behind as the SQL view ``song_chart``."""
    return sql_over_view(build_song_chart(plays(_log(spark, source_dir))), "song_chart", "SELECT * FROM song_chart")


# ---------------------------------------------------------------- reference SQL

CHURN_SIGNALS_SQL = """
WITH r AS (
    SELECT DISTINCT *, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month
    FROM listen_log WHERE userId <> ''
)
SELECT userId AS user_id, month, count(*) FILTER (page = 'NextSong') AS plays,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Roll Advert') AS adverts,
       coalesce(bool_or(page IN ('Submit Downgrade', 'Cancellation Confirmation') AND NOT EXISTS (
           SELECT 1 FROM r u WHERE u.userId = r.userId AND u.month = r.month AND u.page = 'Submit Upgrade' AND u.ts > r.ts
       )), false) AS churned
FROM r GROUP BY ALL
"""

DOWNGRADE_PHASES_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE userId <> ''),
p AS (
    SELECT userId, ts, page, CAST(count(*) FILTER (page = 'Submit Downgrade') OVER (
        PARTITION BY userId ORDER BY ts DESC RANGE UNBOUNDED PRECEDING) AS BIGINT) AS phase
    FROM r
)
SELECT userId AS user_id, phase, make_timestamp(min(ts) * 1000) AS first_time, make_timestamp(max(ts) * 1000) AS last_time,
       count(*) FILTER (page = 'NextSong') AS plays
FROM p GROUP BY userId, phase
"""

LEVEL_HISTORY_SQL = """
WITH m AS (
    SELECT userId, ts, level FROM listen_log WHERE userId <> ''
    QUALIFY row_number() OVER (PARTITION BY userId, ts ORDER BY sessionId DESC NULLS LAST, itemInSession DESC NULLS LAST, level DESC NULLS LAST) = 1
),
c AS (
    SELECT * FROM m WINDOW w AS (PARTITION BY userId ORDER BY ts)
    QUALIFY row_number() OVER w = 1 OR level IS DISTINCT FROM lag(level) OVER w
)
SELECT userId AS user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY userId ORDER BY ts) * 1000) AS valid_to
FROM c
"""

SONG_CHART_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
n AS (
    SELECT CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS month, lower(song) AS title, lower(artist) AS artist, count(*) AS plays
    FROM p GROUP BY ALL
),
c AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, title, artist) AS INT) AS place, title, artist, plays
    FROM n QUALIFY place <= 40
)
SELECT c.*, b.place AS previous_place
FROM c LEFT JOIN c b ON b.title = c.title AND b.artist = c.artist AND b.month = c.month - INTERVAL 1 MONTH
"""
