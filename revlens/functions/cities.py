"""City normalisation for per-city reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_city(city: Column) -> Column:
    """City trimmed of surrounding white space and lower-cased; null when
    the result is empty."""
    norm = F.lower(F.regexp_replace(city, r"^\s+|\s+$", ""))
    return F.when(norm != "", norm)


#: DuckDB form of :func:`normalized_city` for reference SQL.
NORMALIZED_CITY_SQL = "nullif(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), '')"
