"""Instants rendered as wall-clock time of a zone, independent of the session zone.

Load and delivery times are stored as instants.  Reports show them as UTC or
Moscow wall-clock time; these expressions derive the wall clock from the
instant's epoch microseconds, so the result does not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone of the business: load start and end times are reported in it.
BUSINESS_ZONE = "Europe/Moscow"


def utc_wall_clock(instant: Column) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return utc_wall_clock(instant).cast("date")


def zone_wall_clock(instant: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))
