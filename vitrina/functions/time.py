"""Calendar helpers.

Timestamps are instants (``TimestampType``).  Calendar days and months are
taken in the shop's zone.  The helpers assume the session zone is UTC, which
every job in :mod:`vitrina.plans` sets before building its plan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The shop's calendar zone.
SHOP_ZONE = "Europe/Madrid"


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def instant(value: str | _dt.datetime) -> Column:
    """A timestamp literal for an instant given in UTC (``'2026-07-01 00:00:00'``)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(value)))


def local_date(ts: Column, zone: str = SHOP_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def local_month(ts: Column, zone: str = SHOP_ZONE) -> Column:
    """First day of the calendar month of an instant in ``zone``."""
    return F.trunc(local_date(ts, zone), "month")


def seconds(interval_seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(interval_seconds))
