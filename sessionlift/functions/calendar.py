"""Clock times and gaps from epoch seconds. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays count from Monday as 0, and weeks follow ISO 8601.
CALENDAR_PARTS = {
    "hour": F.hour,
    "day": F.dayofmonth,
    "weekday": F.weekday,
    "month": F.month,
    "week": F.weekofyear,
}


def to_utc_timestamp(epoch_seconds: Column) -> Column:
    """The UTC clock time, as a timestamp without zone."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL 1 SECOND") * epoch_seconds
    )


def hours_since(own: Column, other: Column, fill: int | None = None) -> Column:
    """``own - other`` in whole hours, rounded down, so -90 minutes is -2; ``fill`` if there is no other."""
    return F.coalesce(F.floor((own - other) / 3600), F.lit(fill).cast("long"))
