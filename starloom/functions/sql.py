"""Named helpers for SQL users, defined as Spark SQL functions.

Analysts querying the activity and access logs from SQL call a few small
helpers: the hour of a play, a 0/1 flag for a page, a log line split into its
fields.  Registered here as session SQL functions whose bodies are built-in
expressions, they are inlined into the plan like any other expression, so no
Python runs per row and whole-stage code generation covers them.

    register_sql_functions(spark)
    spark.sql("SELECT get_hour(ts) AS hour, count(*) FROM log WHERE page = 'NextSong' GROUP BY 1")
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starloom.functions.weblog import COMMON_LOG_FORMAT

# Keys of the map a parsed access-log line gives, with the group of COMMON_LOG_FORMAT that fills each.
ACCESS_LINE_KEYS = (
    ("host", 1), ("client_identd", 2), ("user_id", 3), ("method", 6), ("endpoint", 7), ("protocol", 8),
    ("response_code", 9),
)


def _raw(text: str) -> str:
    """``text`` as a Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError("a raw SQL literal cannot hold a single quote")
    return f"r'{text}'"


def _access_line_body() -> str:
    pattern = _raw(COMMON_LOG_FORMAT)

    def group(i: int) -> str:
        return f"regexp_extract(line, {pattern}, {i})"

    pairs = [f"'{key}', {group(i)}" for key, i in ACCESS_LINE_KEYS]
    pairs.append(f"'date_time', concat({group(4)}, ' ', {group(5)})")
    pairs.append(f"'content_size', CASE {group(10)} WHEN '-' THEN '0' ELSE {group(10)} END")
    return f"CASE WHEN line RLIKE {pattern} THEN map({', '.join(pairs)}) END"


# The parameters of an address: what follows the first '?', split at '&'; the first of equal names counts.
_PAIRS = "split(substr(endpoint, instr(endpoint, '?') + 1), '&')"
_URL_PARAMETERS = f"""CASE WHEN instr(endpoint, '?') > 0 THEN map_from_entries(transform(
    filter({_PAIRS}, (p, i) -> array_position(transform({_PAIRS}, n -> substring_index(n, '=', 1)), substring_index(p, '=', 1)) = i + 1),
    p -> struct(substring_index(p, '=', 1), if(instr(p, '=') > 0, substr(p, instr(p, '=') + 1), ''))))
    ELSE map() END"""
# The bytes of a value, written in hexadecimal part by part, so that what is no UTF-8 is seen.
_URL_TEXT = r"""CASE WHEN value NOT RLIKE '%(?![0-9A-Fa-f]{2})' THEN try_validate_utf8(CAST(unhex(array_join(transform(
    regexp_extract_all(translate(value, '+', ' '), '%[0-9A-Fa-f]{2}|[^%]+', 0), p -> if(startswith(p, '%'), substr(p, 2), hex(p))), '')) AS STRING)) END"""


def sql_function_definitions() -> dict[str, str]:
    """Name -> ``(params) RETURNS type RETURN body`` of every function :func:`register_sql_functions` adds."""
    return {
        # Hour of day (0-23) of an epoch-millisecond time, in the session time zone.
        "get_hour": "(ts BIGINT) RETURNS INT RETURN hour(timestamp_millis(ts))",
        # 1 when the page is the named one, else 0 (also for a NULL page).
        "page_flag": "(page STRING, name STRING) RETURNS INT RETURN CAST(coalesce(page = name, false) AS INT)",
        # The fields of a Common Log Format line as text, size '-' as '0'; NULL when the line does not parse.
        "parse_access_line": f"(line STRING) RETURNS MAP<STRING, STRING> RETURN {_access_line_body()}",
        # The parameters of a requested address by name, values as written.
        "url_parameters": f"(endpoint STRING) RETURNS MAP<STRING, STRING> RETURN {_URL_PARAMETERS}",
        # The text of a parameter's value: '+' is a blank and %XX a byte; NULL for a broken escape or bytes that are not UTF-8.
        "url_text": f"(value STRING) RETURNS STRING RETURN {_URL_TEXT}",
    }


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the helpers as temporary functions of ``spark``; returns their names."""
    defs = sql_function_definitions()
    for name, body in defs.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(defs)
