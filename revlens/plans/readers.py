"""Typed readers for written reports.

Each reader locates a report by its exact folder, reads all of its part
files with Spark's CSV reader (quoted commas stay inside their field),
takes fields by position and converts them.  Rows where a conversion fails
or that are too short are dropped; extra fields are ignored.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.decode import flag_to_bool, to_double, to_int, to_long
from revlens.functions.dates import strict_timestamp
from revlens.sources.reports import scan_report_fields


#: Text columns are taken as written; a null there does not drop the row.
_TEXT_COLUMNS = {"city", "name"}


def _typed(spark: SparkSession, root: str, name: str, fields: int,
           columns: dict[str, Column]) -> DataFrame:
    """Report ``name`` with ``columns`` computed from fields ``f0..`` and a
    ``kept`` flag: long enough and every converted column non-null."""
    raw = scan_report_fields(spark, root, name, fields)
    typed = raw.select(*[c.alias(n) for n, c in columns.items()], "short_row")
    ok = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in columns
                                     if n not in _TEXT_COLUMNS], ~F.col("short_row"))
    return typed.withColumn("kept", ok).drop("short_row")


def _f(i: int) -> Column:
    return F.col(f"f{i}")


#: Report name to (number of fields, column builders over the text fields).
_SPECS: dict[str, tuple[int, dict[str, Callable[[], Column]]]] = {
    "business_by_city": (2, {"city": lambda: _f(0), "count": lambda: to_long(_f(1))}),
    "business_by_is_open": (2, {"is_open": lambda: flag_to_bool(_f(0)), "count": lambda: to_long(_f(1))}),
    "trending_businesses": (5, {"name": lambda: _f(1), "city": lambda: _f(2),
                                "positive_review_count": lambda: to_long(_f(3)),
                                "checkin_count": lambda: to_long(_f(4))}),
    "checkin_stats": (6, {"year": lambda: to_int(_f(2)), "month": lambda: to_int(_f(3)),
                          "day": lambda: to_int(_f(4)), "hour": lambda: to_int(_f(5))}),
    "user_details": (5, {"review_count": lambda: to_long(_f(1)),
                         "average_stars": lambda: to_double(_f(2)),
                         "tenure_years": lambda: to_int(_f(3)), "friends_count": lambda: to_int(_f(4))}),
    "business_checkins": (6, {"name": lambda: _f(0), "city": lambda: _f(1),
                              "is_open": lambda: flag_to_bool(_f(2)),
                              "review_count": lambda: to_long(_f(3)), "stars": lambda: to_double(_f(4)),
                              "checkin_count": lambda: to_long(_f(5))}),
}

#: Reports that have a typed reader, in read-back order.
READABLE_REPORTS = tuple(_SPECS)


def typed_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All data rows of report ``name`` typed, with a ``kept`` flag."""
    fields, builders = _SPECS[name]
    return _typed(spark, root, name, fields, {n: b() for n, b in builders.items()})


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of report ``name`` its reader keeps."""
    return typed_report(spark, root, name).where("kept").drop("kept")


def read_business_by_city(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "business_by_city")


def read_business_by_is_open(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "business_by_is_open")


def read_trending_businesses(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "trending_businesses")


def read_checkin_stats(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "checkin_stats")


def read_user_details(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "user_details")


def read_business_checkins(spark: SparkSession, root: str) -> DataFrame:
    return read_report(spark, root, "business_checkins")


def load_reports_back(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows dropped per readable report under ``root``; a
    missing report raises.  All six reads run as one job."""
    parts = [typed_report(spark, root, name)
             .agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(~F.col("kept"), 1)).alias("dropped"))
             for name in READABLE_REPORTS]
    return reduce(DataFrame.unionByName, parts)


def convert_text_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert all-text columns to ``schema`` and drop every row in which a
    non-null field fails its conversion; nulls stay null.

    Numbers must be written as numbers (integers for integral types),
    timestamps exactly as ``yyyy-MM-dd HH:mm:ss`` naming a real time.
    Conversions are explicit checks rather than a permissive reader mode,
    so counting and collecting the result always agree.
    """
    converted, failed = [], []
    for field in schema.fields:
        text = F.col(field.name)
        t = field.dataType
        if isinstance(t, T.StringType):
            value = text
        elif isinstance(t, T.LongType):
            value = to_long(text)
        elif isinstance(t, T.IntegerType):
            value = to_int(text)
        elif isinstance(t, (T.DoubleType, T.FloatType)):
            value = to_double(text).cast(t)
        elif isinstance(t, T.TimestampNTZType):
            value = strict_timestamp(text)
        elif isinstance(t, T.BooleanType):
            value = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        else:
            value = text.try_cast(t)
        converted.append(value.alias(field.name))
        failed.append(text.isNotNull() & value.isNull())
    any_failed = reduce(lambda a, b: a | b, failed)
    return df.where(~any_failed).select(converted)
