"""Declared schemas of the four source datasets and the raw delivery table.

Jobs read with these schemas rather than inferring one, so a malformed line
cannot reorder or retype columns, and columns are addressed by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
])

USER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("yelping_since", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

CHECKIN = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

RAW_LINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("line", T.StringType()),
])

#: Table name to declared schema.
TABLES: dict[str, T.StructType] = {
    "businesses": BUSINESS,
    "users": USER,
    "reviews": REVIEW,
    "checkins": CHECKIN,
    "raw_lines": RAW_LINE,
}

#: Delivered dataset name to (table name, key field, schema).
DATASETS: dict[str, tuple[str, str, T.StructType]] = {
    "business": ("businesses", "business_id", BUSINESS),
    "user": ("users", "user_id", USER),
    "review": ("reviews", "review_id", REVIEW),
    "checkin": ("checkins", "business_id", CHECKIN),
}
