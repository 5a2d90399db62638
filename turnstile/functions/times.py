"""Kickoff time and date expressions. Nothing here depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    split,
    substring,
    trunc,
    unix_seconds,
    when,
)

# The vendor formats kickoffs as "2024-03-02 19:30:00 UTC" or, in older records, "2024-03-02T19:30:00Z".
KICKOFF_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d UTC|T\d\d:\d\d:\d\dZ)\z"

SECONDS_PER_DAY = 86_400


def parse_kickoff(text: Column) -> Column:
    """Parse a kickoff time as a UTC `timestamp_ntz`; null for unrecognized formats and invalid dates."""
    return when(
        text.rlike(KICKOFF_PATTERN),
        substring(text, 1, len("yyyy-MM-dd HH:mm:ss")).try_cast("timestamp_ntz"),
    )


def format_to_minute(utc_ntz: Column) -> Column:
    """Format a `timestamp_ntz` as yyyy-MM-dd HH:mm."""
    return substring(utc_ntz.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def utc_to_instant(utc_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` to a `timestamp`, interpreting it as UTC."""
    return concat(utc_ntz.cast("string"), lit("Z")).cast("timestamp")


def to_local_date(utc_ntz: Column, time_zone: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the local date in `time_zone`, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), time_zone, utc_ntz).cast("date")


def is_valid_time_zone(spark: SparkSession, time_zone: Column) -> Column:
    """Return whether Spark recognizes the time zone ID. Converting to an unknown one would fail the job."""
    java = spark.sparkContext._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds())
    return array_contains(split(lit(zone_ids), ","), time_zone)


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    utc_date = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return trunc(utc_date, "week")
