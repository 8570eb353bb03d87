"""Parameters shared by the time-dependent reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

#: Session setting that fixes the report date for a run (``yyyy-MM-dd``).
AS_OF_CONF = "spark.revlens.asOf"
#: Report date used when neither an argument nor the session gives one: the
#: last day of the data window the platform's snapshots cover, so that
#: repeated runs agree instead of drifting with the wall clock.
DEFAULT_AS_OF = dt.date(2022, 12, 31)


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """The report date: the argument, else the session setting, else the
    default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of
