"""Data-quality reports over the raw tables: dangling references and
per-column profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.sources import tables

#: Texts of more characters are counted by their digest.
LONG_TEXT = 64


def reference_orphans(name: str, refs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for a reference column: rows with a non-null reference,
    those matching no key, and the distinct unmatched values.

    References are counted per value before the join, so a value used by a
    third of all rows reaches the join as one row.
    """
    per_value = refs.where(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
    known = keys.select(F.col("key").alias("ref")).distinct().withColumn("known", F.lit(True))
    joined = per_value.join(known, "ref", "left")
    orphan = F.col("known").isNull()
    return joined.agg(
        F.lit(name).alias("reference"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphans"),
        F.count(F.when(orphan, 1)).alias("distinct_orphans"))


def orphan_references(reviews: DataFrame, checkins: DataFrame, businesses: DataFrame,
                      users: DataFrame) -> DataFrame:
    """Dangling business and user references of reviews and check-ins."""
    business_keys = businesses.select(F.col("business_id").alias("key"))
    user_keys = users.select(F.col("user_id").alias("key"))
    parts = [
        reference_orphans("reviews.business_id",
                          reviews.select(F.col("business_id").alias("ref")), business_keys),
        reference_orphans("reviews.user_id", reviews.select(F.col("user_id").alias("ref")), user_keys),
        reference_orphans("checkins.business_id",
                          checkins.select(F.col("business_id").alias("ref")), business_keys),
    ]
    return reduce(DataFrame.unionByName, parts)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: rows, nulls, exact distinct non-null values and,
    for text columns, empty or blank values.

    The table is unpivoted to (column, value) and counted per distinct value
    first, which merges map-side; the per-column figures then come from
    that much smaller table.  Long texts go by their digest.  Doubles compare by value (``-0.0`` is ``0.0``).
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]

    def as_text(field: T.StructField) -> F.Column:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        return c.cast("string").alias(field.name)

    long = (df.select([as_text(f) for f in df.schema.fields])
            .unpivot([], df.columns, "column_name", "value"))
    short = F.when(F.length("value") > LONG_TEXT, F.sha2("value", 256)).otherwise(F.col("value"))
    per_value = (long.select("column_name", short.alias("value"), F.col("value").rlike(r"^\s*$").alias("blank"))
                 .groupBy("column_name", "value", "blank").agg(F.count(F.lit(1)).alias("n")))
    is_text = F.col("column_name").isin(text_cols)
    return (per_value.groupBy("column_name")
            .agg(F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                 F.count("value").alias("distinct_values"),
                 F.sum(F.when(F.col("blank"), F.col("n")).otherwise(0)).alias("blank_text"))
            .select(F.lit(name).alias("table_name"), "column_name", "rows",
                    F.col("nulls").cast("bigint").alias("nulls"), "distinct_values",
                    F.when(is_text, F.col("blank_text")).cast("bigint").alias("blank_text")))


def table_quality_profile(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables in one result."""
    return reduce(DataFrame.unionByName,
                  [column_profile(name, df) for name, df in tables_by_name.items()])


def orphan_references_job(spark: SparkSession, source: str) -> DataFrame:
    return orphan_references(tables.reviews(spark, source), tables.checkins(spark, source),
                             tables.businesses(spark, source), tables.users(spark, source))


def table_quality_profile_job(spark: SparkSession, source: str) -> DataFrame:
    return table_quality_profile({name: tables.load_table(spark, source, name)
                                  for name in ("businesses", "users", "reviews", "checkins")})


ORPHAN_REFERENCES_SQL = """
SELECT 'reviews.business_id' AS reference, count(*) AS rows,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)) AS orphans,
  count(DISTINCT r.business_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = r.business_id)) AS distinct_orphans
FROM reviews r WHERE r.business_id IS NOT NULL
UNION ALL
SELECT 'reviews.user_id', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id)),
  count(DISTINCT r.user_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = r.user_id))
FROM reviews r WHERE r.user_id IS NOT NULL
UNION ALL
SELECT 'checkins.business_id', count(*),
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = c.business_id)),
  count(DISTINCT c.business_id) FILTER (WHERE NOT EXISTS (SELECT 1 FROM businesses b WHERE b.business_id = c.business_id))
FROM checkins c WHERE c.business_id IS NOT NULL
"""


def table_quality_profile_sql(columns: dict[str, list[tuple[str, bool]]]) -> str:
    """Reference SQL (DuckDB) for :func:`table_quality_profile`; ``columns``
    maps each table to its (column, is_text) pairs."""
    parts = []
    for table, cols in columns.items():
        for col, is_text in cols:
            blank = (f"count(*) FILTER (WHERE regexp_matches({col}, '^\\s*$'))" if is_text
                     else "NULL::BIGINT")
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({col}) AS nulls, count(DISTINCT {col}) AS distinct_values, "
                         f"{blank} AS blank_text FROM {table}")
    return "\nUNION ALL\n".join(parts)
