"""Web server access logs in Common Log Format: parse, rank hosts, endpoints and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import register_sql_functions
from starloom.functions.weblog import access_log_fields
from starloom.operators.relational import top_k
from starloom.operators.windows import previous_row, running_marker_count
from starloom.session import run_dir, use_utc
from starloom.sources.files import write_parquet

# A host's next request after a longer pause starts a new visit.
VISIT_PAUSE_SECONDS = 1800

PARSED_COLUMNS = (
    "host", "client_identd", "user_id", "date_time", "local_date",
    "method", "endpoint", "protocol", "response_code", "content_size",
)


def mark_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Every line with its parsed fields and a ``parsed`` flag (one projection, no UDF)."""
    fields = access_log_fields(value)
    return lines.select(F.col(value), *[c.alias(n) for n, c in fields.items()])


def parsed_requests(lines: DataFrame, value: str = "value") -> DataFrame:
    """The lines that parse, as nine typed columns."""
    return mark_lines(lines, value).where("parsed").select(*PARSED_COLUMNS)


def split_access_log(lines: DataFrame, out: str, value: str = "value") -> tuple[DataFrame, DataFrame]:
    """Write parsed rows and unparsed lines in one pass over the input; return both, read back.

    The marked lines are written once, partitioned by the ``parsed`` flag, so
    the input is scanned and parsed a single time for both outputs.
    """
    marked = mark_lines(lines, value).withColumn("parsed_ok", F.col("parsed").cast("int")).drop("parsed")
    write_parquet(marked, f"{out}/access_log_marked", partition_by=["parsed_ok"])
    stored = lines.sparkSession.read.parquet(f"{out}/access_log_marked")
    good = stored.where(F.col("parsed_ok") == 1).select(*PARSED_COLUMNS)
    bad = stored.where(F.col("parsed_ok") == 0).select(value)
    return good, bad


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{source_dir.rstrip('/')}/access_log.parquet")


def parse_access_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed requests; lines that do not parse are written to a second output."""
    good, _ = split_access_log(_lines(spark, source_dir), out_dir or run_dir(spark, "access_log"))
    return good


def top_hosts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most requests."""
    counts = parsed_requests(_lines(spark, source_dir)).groupBy("host").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("host").asc()])


def top_endpoints(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested endpoints, compared as written."""
    counts = parsed_requests(_lines(spark, source_dir)).groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, k, [F.col("count").desc(), F.col("endpoint").asc()])


def largest_responses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest responses by numeric size, repeats kept."""
    rows = parsed_requests(_lines(spark, source_dir)).select("endpoint", "content_size")
    return top_k(rows, k, [F.col("content_size").desc(), F.col("endpoint").asc()])


def endpoint_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests per endpoint by status class (2xx, 3xx, 4xx, 5xx, other), to find broken paths."""
    req = parsed_requests(_lines(spark, source_dir))
    cls = (F.col("response_code") / 100).cast("int")
    return req.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(cls == 2).alias("ok_2xx"),
        F.count_if(cls == 3).alias("redirect_3xx"), F.count_if(cls == 4).alias("client_error_4xx"),
        F.count_if(cls == 5).alias("server_error_5xx"))


def build_host_visits(requests: DataFrame, pause_seconds: int = VISIT_PAUSE_SECONDS) -> DataFrame:
    """Visits per host: runs of requests with no pause longer than ``pause_seconds`` between them.

    Requests of one moment are added up first, and a host's moments are split
    into days, so a proxy with a large share of all requests is many tasks' work.
    """
    moments = (requests.groupBy("host", F.unix_millis("date_time").alias("ms"))
               .agg(F.count("*").alias("requests"), F.sum("content_size").alias("bytes")))
    seen = previous_row(moments, ["host"], "ms", [], "before")
    opens = F.col("before").isNull() | (F.col("ms") - F.col("before.ms") > 1000 * pause_seconds)
    visits = running_marker_count(seen.select("host", "ms", "requests", "bytes", opens.alias("opens")), ["host"], "ms", F.col("opens"), "visit")
    return visits.groupBy("host", "visit").agg(
        F.timestamp_millis(F.min("ms")).alias("started"), F.timestamp_millis(F.max("ms")).alias("ended"),
        F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes")).drop("visit")


def host_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each host's visits, to see how often and how long the site is used."""
    return build_host_visits(parsed_requests(_lines(spark, source_dir)))


SEARCH_TERMS = """
WITH searches AS (
    SELECT host, try_element_at(url_parameters(endpoint), 'q') AS q FROM {requests} WHERE startswith(endpoint, '/search?')
), terms AS (SELECT host, lower(trim(url_text(q))) AS term FROM searches WHERE q IS NOT NULL)
SELECT term, count(*) AS searches, count(DISTINCT host) AS hosts FROM terms WHERE term IS NULL OR term != '' GROUP BY term
"""


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """What visitors search for, by searches and by hosts that made them; NULL stands for terms that cannot be decoded."""
    register_sql_functions(spark)
    return spark.sql(SEARCH_TERMS, requests=parsed_requests(_lines(spark, source_dir)))


# ---------------------------------------------------------------- reference SQL

_CLF = (r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] '
        r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)$')

PARSED_REQUESTS_SQL = f"""
WITH m AS (
    SELECT regexp_extract(value, '{_CLF}', ['host', 'ident', 'usr', 'stamp', 'off', 'method', 'endpoint',
                                            'protocol', 'status', 'size']) AS g
    FROM access_log WHERE regexp_full_match(value, '{_CLF}')
)
SELECT g.host AS host, g.ident AS client_identd, g.usr AS user_id,
       CAST(strptime(g.stamp || ' ' || g.off, '%d/%b/%Y:%H:%M:%S %z') AT TIME ZONE 'UTC' AS TIMESTAMP) AS date_time,
       CAST(strptime(substr(g.stamp, 1, 11), '%d/%b/%Y') AS DATE) AS local_date,
       g.method AS method, g.endpoint AS endpoint, nullif(g.protocol, '') AS protocol,
       CAST(g.status AS INT) AS response_code,
       CASE WHEN g.size = '-' THEN 0 ELSE TRY_CAST(g.size AS BIGINT) END AS content_size
FROM m
"""

TOP_HOSTS_SQL = f"""
SELECT host, count(*) AS count FROM ({PARSED_REQUESTS_SQL}) GROUP BY host ORDER BY count DESC, host LIMIT 10
"""

TOP_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS count FROM ({PARSED_REQUESTS_SQL})
GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 10
"""

LARGEST_RESPONSES_SQL = f"""
SELECT endpoint, content_size FROM ({PARSED_REQUESTS_SQL}) ORDER BY content_size DESC, endpoint LIMIT 10
"""


def build_error_rate_by_hour(requests: DataFrame) -> DataFrame:
    """Per UTC hour: requests, client (4xx) and server (5xx) errors, and the share that failed.

    One partial aggregate over the parsed requests; an hour holding most
    traffic costs one row per task before the shuffle.
    """
    cls = (F.col("response_code") / 100).cast("int")
    per_hour = requests.groupBy(F.date_trunc("hour", "date_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(cls == 4).alias("client_errors"),
        F.count_if(cls == 5).alias("server_errors"))
    return per_hour.withColumn(
        "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))


def error_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests and failures per UTC hour, to spot a bad deploy or an outage."""
    return build_error_rate_by_hour(parsed_requests(_lines(spark, source_dir)))


ENDPOINT_STATUS_MIX_SQL = f"""
SELECT endpoint, count(*) AS requests,
       count(*) FILTER (WHERE response_code // 100 = 2) AS ok_2xx,
       count(*) FILTER (WHERE response_code // 100 = 3) AS redirect_3xx,
       count(*) FILTER (WHERE response_code // 100 = 4) AS client_error_4xx,
       count(*) FILTER (WHERE response_code // 100 = 5) AS server_error_5xx
FROM ({PARSED_REQUESTS_SQL}) GROUP BY endpoint
"""

ERROR_RATE_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', date_time) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE response_code // 100 = 4) AS client_errors,
       count(*) FILTER (WHERE response_code // 100 = 5) AS server_errors,
       (count(*) FILTER (WHERE response_code // 100 = 4) + count(*) FILTER (WHERE response_code // 100 = 5))
           / count(*) AS error_share
FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1
"""

HOST_VISITS_SQL = f"""
WITH r AS (SELECT host, date_time, content_size FROM ({PARSED_REQUESTS_SQL})),
o AS (
    SELECT *, CASE WHEN date_time - lag(date_time) OVER (PARTITION BY host ORDER BY date_time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM r
),
v AS (SELECT *, sum(opens) OVER (PARTITION BY host ORDER BY date_time ROWS UNBOUNDED PRECEDING) AS visit FROM o)
SELECT host, min(date_time) AS started, max(date_time) AS ended, count(*) AS requests, CAST(sum(content_size) AS BIGINT) AS bytes
FROM v GROUP BY host, visit
"""
