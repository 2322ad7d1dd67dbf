"""Cleaning rules as column predicates.

A raw trip is kept when it has riders, a plausible distance and a plausible
duration.  Each rule is a plain comparison, NULL when its input is NULL, so
that ``where`` drops such rows and Catalyst pushes the comparisons down to
the Parquet scan.  :func:`failed` turns a rule into a never-NULL test for
the rows that fail it.  Spark orders NaN above every number, so NaN
passengers pass and NaN distances fail, as they should.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabcarbon.functions.trip_columns import duration_seconds, hour_boundaries


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules.

    ``max_hour_boundaries`` limits the clock-hour boundaries a trip may cross
    (24 by default, so up to 24:59:59 may pass).  When ``max_seconds`` is set,
    elapsed seconds are limited instead.
    """

    min_passengers_exclusive: float = 0.0
    min_distance_exclusive: float = 0.0
    max_distance: float = 100.0
    max_hour_boundaries: int = 24
    max_seconds: float | None = None


DEFAULT_RULES = CleaningRules()
SECONDS_RULES = CleaningRules(max_seconds=86400.0)


def passengers_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    return F.col("passenger_count") > F.lit(rules.min_passengers_exclusive)


def distance_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    d = F.col("trip_distance")
    return (d > F.lit(rules.min_distance_exclusive)) & (d <= F.lit(rules.max_distance))


def duration_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    if rules.max_seconds is not None:
        within = duration_seconds() <= F.lit(float(rules.max_seconds))
    else:
        within = hour_boundaries() <= F.lit(rules.max_hour_boundaries)
    return F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull() & within


def failed(rule: Column) -> Column:
    """True exactly when a row does not pass ``rule`` (a NULL outcome fails)."""
    return ~F.coalesce(rule, F.lit(False))


def is_valid(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when a raw trip passes every rule; NULL or false otherwise."""
    return passengers_ok(rules) & distance_ok(rules) & duration_ok(rules)


def first_failed_rule(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a raw trip fails, in rule order; NULL when valid."""
    return (
        F.when(failed(passengers_ok(rules)), F.lit("passengers"))
        .when(failed(distance_ok(rules)), F.lit("distance"))
        .when(failed(duration_ok(rules)), F.lit("duration"))
    )


# The four checks run on a table after cleaning.  NULL never counts and
# negative values are not violations of these checks.
def violation_checks(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    d = F.col("trip_distance")
    return {
        "zero_passengers": F.col("passenger_count") == F.lit(0.0),
        "zero_distance": d == F.lit(0.0),
        "long_distance": d > F.lit(rules.max_distance),
        "long_duration": hour_boundaries() > F.lit(rules.max_hour_boundaries),
    }
