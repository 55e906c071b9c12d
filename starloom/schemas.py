"""Declared schemas of the raw inputs and of the star tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(),
    "date": DateType(),
}


def columns(spec: str) -> StructType:
    """A flat schema from ``"name type, name type"``, types as Spark writes them."""
    fields = []
    for name, typ in re.findall(r"(\w+) (decimal\(\d+,\d+\)|\w+)", spec):
        dec = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(dec[1]), int(dec[2])) if dec else _SIMPLE[typ]))
    return StructType(fields)

# The app's JSON activity log, in the order a JSON reader infers its fields.
LISTEN_LOG_FIELDS = (
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, "
    "page string, registration double, sessionId bigint, song string, status int, "
    "ts bigint, userAgent string, userId string"
)
LISTEN_LOG = columns(LISTEN_LOG_FIELDS)
# The same log as stored with the daily file each row arrived in.
LISTEN_LOG_WITH_FILE = columns(LISTEN_LOG_FIELDS + ", file_name string")

# Numeric fields of a raw log line: anything but a JSON number or null there makes the line bad.
LOG_NUMERIC_FIELDS = ("ts", "sessionId", "itemInSession", "status", "length", "registration")

# One raw log line as delivered: the file, its line number and the text.
LOG_LINES = columns("file_name string, line_no int, value string")

SONG_CATALOG = columns(
    "artist_id string, artist_latitude double, artist_location string, artist_longitude double, "
    "artist_name string, duration double, num_songs int, song_id string, title string, year int"
)

SONGPLAYS = columns(
    "songplay_id string, start_time timestamp, user_id string, level string, song_id string, "
    "artist_id string, session_id bigint, location string, user_agent string, year int, month int"
)
USERS = columns(
    "user_id string, first_name string, last_name string, gender string, level string"
)
SONGS = columns("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = columns(
    "artist_id string, name string, location string, latitude double, longitude double"
)
TIME = columns(
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday int"
)
STAR = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}

TRIPS = columns(
    "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, bikeid int, "
    "tripduration decimal(16,2), from_station_id int, from_station_name string, to_station_id int, "
    "to_station_name string, usertype string, gender string, birthyear int"
)
TRIPS_REQUIRED = (
    "trip_id", "start_time", "end_time", "bikeid", "tripduration",
    "from_station_id", "from_station_name", "to_station_id", "to_station_name",
)
STATIONS = columns(
    "id int, name string, city string, latitude decimal(9,6), longitude decimal(9,6), "
    "dpcapacity int, online_date timestamp_ntz"
)

ACCESS_LOG = columns("value string")

ARRIVALS = columns(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, biryear double, gender string, airline string, admnum double, "
    "fltno string, visatype string"
)

COUNTRY_CODES = columns("country_id string, country string")

CONTINENTS = columns("continent string, country_name string")

CITY_DEMOGRAPHICS = columns(
    "city string, state string, median_age double, male_population int, female_population int, "
    "total_population int, number_of_veterans int, foreign_born int, average_household_size double, "
    "state_code string, race string, count int"
)
