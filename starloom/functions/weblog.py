"""Common Log Format parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path [protocol]" status size
COMMON_LOG_FORMAT = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) ([+-]\d{4})\] '
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)$'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_DATE_FORMAT = "dd/MMM/yyyy"


# No field holds a blank, so the fields of a matched line can be written side by side and split again.
FIELDS_APART = " ".join(f"${i}" for i in range(1, 11))


def access_log_fields(col: str | Column) -> dict[str, Column]:
    """The nine typed fields of a log line, plus ``parsed`` (did the line parse).

    ``date_time`` is the UTC instant after applying the line's offset and
    ``local_date`` the date as written.  A size of '-' becomes 0 and an absent
    protocol is NULL.  The fields are meaningful only where ``parsed`` is true.
    """
    line = F.col(col) if isinstance(col, str) else col
    matched_line = F.regexp_replace(line, COMMON_LOG_FORMAT, FIELDS_APART)
    fields = F.split(F.rtrim(matched_line, F.lit("\n")), " ")
    stamp = F.get(fields, F.lit(3))
    date_time = F.try_to_timestamp(F.concat_ws(" ", stamp, F.get(fields, F.lit(4))), F.lit(LOG_TIME_FORMAT))
    local_date = F.to_date(F.try_to_timestamp(F.substring(stamp, 1, 11), F.lit(LOG_DATE_FORMAT)))
    size = F.get(fields, F.lit(9))
    protocol = F.get(fields, F.lit(7))
    matched = F.coalesce(matched_line != line, F.lit(False))
    return {
        "host": F.get(fields, F.lit(0)),
        "client_identd": F.get(fields, F.lit(1)),
        "user_id": F.get(fields, F.lit(2)),
        "date_time": date_time,
        "local_date": local_date,
        "method": F.get(fields, F.lit(5)),
        "endpoint": F.get(fields, F.lit(6)),
        "protocol": F.when(protocol != "", protocol),
        "response_code": F.get(fields, F.lit(8)).try_cast("int"),
        "content_size": F.when(size == "-", F.lit(0).cast("long")).otherwise(size.try_cast("long")),
        "parsed": matched & date_time.isNotNull() & (size.try_cast("long").isNotNull() | (size == "-")),
    }
