"""Column expressions for trips: durations, speed, CO2 and calendar fields.

Every function returns a native Spark ``Column`` so that the expressions stay
inside whole-stage code generation.  Timestamps are ``timestamp_ntz`` wall-clock
times; none of these expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(pickup: ColumnOrName = "pickup_ts", dropoff: ColumnOrName = "dropoff_ts") -> Column:
    """Signed elapsed seconds from pickup to dropoff, fractions included.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no
    time-zone or daylight-saving shift; its decimal cast is exact seconds.
    """
    return duration_seconds_exact(pickup, dropoff).cast("double")


def duration_seconds_exact(pickup: ColumnOrName, dropoff: ColumnOrName) -> Column:
    return (_col(dropoff) - _col(pickup)).cast("decimal(20,6)")


def wall_micros(ts: ColumnOrName) -> Column:
    """A wall-clock time as microseconds since 1970, whatever the session's time zone."""
    return (duration_seconds_exact(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), ts) * 1_000_000).cast("bigint")


def hour_boundaries(pickup: ColumnOrName = "pickup_ts", dropoff: ColumnOrName = "dropoff_ts") -> Column:
    """Signed number of clock-hour boundaries crossed between two wall-clock times.

    10:59:59 to 11:00:00 crosses one boundary; 10:00 to 10:00 the next day
    crosses 24.  This is 24 x calendar days + dropoff hour - pickup hour.
    """
    p, d = _col(pickup), _col(dropoff)
    return F.datediff(F.to_date(d), F.to_date(p)) * F.lit(24) + F.hour(d) - F.hour(p)


def trip_co2_kgs(distance: ColumnOrName = "trip_distance", grams_per_mile: ColumnOrName = "co2_grams_per_mile") -> Column:
    """Kilograms of CO2 for a trip: miles x grams per mile / 1000, unrounded."""
    return _col(distance) * _col(grams_per_mile).cast("double") / F.lit(1000.0)


def avg_mph(
    distance: ColumnOrName = "trip_distance",
    pickup: ColumnOrName = "pickup_ts",
    dropoff: ColumnOrName = "dropoff_ts",
) -> Column:
    """Average miles per hour; NULL unless the elapsed time is positive. No cap."""
    seconds = duration_seconds(pickup, dropoff)
    return F.when(seconds > 0, _col(distance) / (seconds / F.lit(3600.0)))


def hour_of_day(ts: ColumnOrName = "pickup_ts") -> Column:
    """Hour of the wall-clock time, 0 to 23."""
    return F.hour(_col(ts)).cast("bigint")


def day_of_week(ts: ColumnOrName = "pickup_ts") -> Column:
    """Weekday, Sunday 0 to Saturday 6 (Spark's ``dayofweek`` counts Sunday as 1)."""
    return (F.dayofweek(_col(ts)) - F.lit(1)).cast("bigint")


def week_of_year(ts: ColumnOrName = "pickup_ts") -> Column:
    """ISO-8601 week number, 1 to 53; early January may belong to week 52 or 53."""
    return F.weekofyear(_col(ts)).cast("bigint")


def month_of_year(ts: ColumnOrName = "pickup_ts") -> Column:
    """Month number, 1 to 12."""
    return F.month(_col(ts)).cast("bigint")


def calendar_year(ts: ColumnOrName = "pickup_ts") -> Column:
    """Calendar year of a wall-clock time, as ``int``."""
    return F.year(_col(ts)).cast("int")


def calendar_month(ts: ColumnOrName = "pickup_ts") -> Column:
    """Calendar month of a wall-clock time, as ``int``."""
    return F.month(_col(ts)).cast("int")


# Short English names of weekdays (Sunday first) and months (January first),
# used to label report buckets.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def period_label(period: ColumnOrName, bucket: ColumnOrName) -> Column:
    """Readable label of a calendar bucket.

    Hours read 1 to 24 (hour + 1), weekdays Sun to Sat, months Jan to Dec and
    weeks keep their number.
    """
    p, b = _col(period), _col(bucket)
    weekdays = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    months = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return (
        F.when(p == "hour", (b + 1).cast("string"))
        .when(p == "day", F.try_element_at(weekdays, (b + 1).cast("int")))
        .when(p == "week", b.cast("string"))
        .when(p == "month", F.try_element_at(months, b.cast("int")))
    )
