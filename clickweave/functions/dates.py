"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_to_local_date(micros: str | Column, tz: str = "America/New_York") -> Column:
    """Calendar date in ``tz`` of an instant given as epoch microseconds.

    The instant is placed on a zone-free timestamp and converted from UTC
    to ``tz`` explicitly, so the answer is the same whatever
    ``spark.sql.session.timeZone`` says.
    """
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_wall_clock = F.timestamp_add("MICROSECOND", _col(micros), epoch)
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock))


def week_ending_sunday(d: str | Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``d``: its Sunday.

    ``weekday`` counts Monday as 0, so a Sunday maps onto itself.
    """
    day = _col(d)
    return F.date_add(day, 6 - F.weekday(day))


def month_end(d: str | Column) -> Column:
    """Label of the calendar month holding ``d``: its last day."""
    return F.last_day(_col(d))
