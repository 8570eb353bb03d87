"""Business reports: ranking, counts per city and per open flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources import tables
from revlens.sources.reports import publish_report


def business_by_reviews(businesses: DataFrame) -> DataFrame:
    """Every business by listed stars, then stated review count, both
    descending with nulls last; no row dropped."""
    return (businesses.select("name", "city", "stars", "review_count")
            .orderBy(F.desc("stars"), F.desc("review_count")))


def business_by_city(businesses: DataFrame) -> DataFrame:
    """Businesses per exact city value (null is one group), largest first."""
    return businesses.groupBy("city").count().orderBy(F.desc("count"))


def business_by_is_open(businesses: DataFrame) -> DataFrame:
    """Businesses per open flag value (null is one group)."""
    return businesses.groupBy("is_open").count()


def business_by_reviews_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the business_by_reviews report and return its rows."""
    return publish_report(spark, business_by_reviews(tables.businesses(spark, source)),
                          "business_by_reviews", sink, ordered=True)


def business_by_city_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the business_by_city report and return its rows."""
    return publish_report(spark, business_by_city(tables.businesses(spark, source)),
                          "business_by_city", sink, ordered=True)


def business_by_is_open_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Write the business_by_is_open report and return its rows."""
    return publish_report(spark, business_by_is_open(tables.businesses(spark, source)),
                          "business_by_is_open", sink)


BUSINESS_BY_REVIEWS_SQL = """
SELECT name, city, stars, review_count FROM businesses
ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST
"""

BUSINESS_BY_CITY_SQL = """
SELECT city, count(*) AS count FROM businesses GROUP BY city ORDER BY count DESC
"""

BUSINESS_BY_IS_OPEN_SQL = """
SELECT is_open, count(*) AS count FROM businesses GROUP BY is_open
"""


def category_business_stats(businesses: DataFrame) -> DataFrame:
    """Per listed category: businesses, open businesses and mean listed
    stars.  ``categories`` packs category names joined by commas; each item
    is trimmed and blank items are skipped, and a business listing a
    category twice counts once for it."""
    from revlens.functions.lists import nonblank_items

    per_business = (businesses.where(F.col("categories").isNotNull())
                    .select("business_id", "is_open", "stars",
                            F.explode(F.array_distinct(nonblank_items(F.col("categories")))).alias("category")))
    return (per_business.groupBy("category")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("is_open") == 1, 1)).alias("open"),
                 F.avg("stars").alias("mean_stars")))


def category_business_stats_job(spark: SparkSession, source: str) -> DataFrame:
    return category_business_stats(tables.businesses(spark, source))


CATEGORY_BUSINESS_STATS_SQL = """
WITH rows_ AS (SELECT row_number() OVER () AS rid, * FROM businesses WHERE categories IS NOT NULL),
items AS (
  SELECT DISTINCT rid, is_open, stars, trim(c) AS category
  FROM rows_, unnest(string_split(categories, ',')) AS t(c))
SELECT category, count(*) AS businesses, count(*) FILTER (WHERE is_open = 1) AS open,
       avg(stars) AS mean_stars
FROM items WHERE category <> '' GROUP BY category
"""
