"""Date and timestamp expressions over zone-less text timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exact text form of a zone-less timestamp, ``yyyy-MM-dd HH:mm:ss``.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
#: Exact text form of an ISO date, ``yyyy-MM-dd``.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def strict_timestamp(text: Column) -> Column:
    """``TIMESTAMP_NTZ`` for text written exactly as ``yyyy-MM-dd HH:mm:ss``
    naming a real calendar time; null otherwise (date-only, ``T`` or ``/``
    forms, impossible days or hours)."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def leading_iso_date(text: Column) -> Column:
    """``DATE`` of the text before the first space when it is a valid
    ``yyyy-MM-dd`` date; null otherwise."""
    head = F.substring_index(text, " ", 1)
    return F.when(head.rlike(DATE_PATTERN), head.try_cast("date"))


def leading_year(text: Column) -> Column:
    """The four-digit year a text starts with (``yyyy-``), else null."""
    return F.when(text.rlike(r"^\d{4}-"), F.substring(text, 1, 4).cast("int"))


def as_date_literal(as_of: dt.date | str) -> Column:
    """A date literal, so Catalyst folds every use of it into a constant."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def whole_months_between(earlier: Column, later: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (``earlier <= later``).

    Calendar months are counted and one is taken off when moving ``earlier``
    forward by that many months (clamped to the month end) passes ``later``.
    This is how calendar libraries count months.  It differs from truncating
    ``months_between`` near month ends: 2020-01-30 to 2021-02-28 is 13 whole
    months here, while ``months_between`` gives 12.97.
    """
    months = (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    return F.when(F.add_months(earlier, months) > later, months - 1).otherwise(months)


def months_ago(day: Column, as_of: Column) -> Column:
    """Signed whole months from ``day`` back to ``as_of``; negative for days
    after ``as_of``."""
    return F.when(day <= as_of, whole_months_between(day, as_of)).otherwise(
        -whole_months_between(as_of, day))
