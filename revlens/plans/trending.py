"""Trending businesses: many recent positive reviews and many recent
check-ins.

The whole report is one plan.  Reviews are filtered and counted per
business before any join, and packed check-in lists are reduced to a
number inside each row, so the joins see one small row per business.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import as_date_literal, leading_iso_date, months_ago
from revlens.functions.lists import computed_once
from revlens.operators.lists import count_where
from revlens.plans.checkins import (MIN_RECENT_CHECKINS, RECENT_CHECKIN_MONTHS, checkin_days,
                                    recent_checkins)
from revlens.plans.params import resolve_as_of
from revlens.plans.words import POSITIVE_ABOVE
from revlens.sources import tables
from revlens.sources.reports import publish_report

#: A business needs more positive reviews than this to trend.
MIN_POSITIVE_REVIEWS = 5
#: Reviews younger than this many whole months are recent.
RECENT_REVIEW_MONTHS = 13


def recent_positive_reviews(reviews: DataFrame, as_of: dt.date | str,
                            months: int = RECENT_REVIEW_MONTHS) -> DataFrame:
    """Reviews above 3 stars under ``months`` whole months old as of
    ``as_of``, with their signed age in months (future dates included)."""
    day = leading_iso_date(F.col("date"))
    age = months_ago(day, as_date_literal(as_of))
    return (reviews.where((F.col("stars") > POSITIVE_ABOVE) & F.col("business_id").isNotNull()
                          & F.col("date").isNotNull())
            .select("business_id", "stars", age.alias("months_ago"))
            .where(F.col("months_ago").isNotNull() & (F.col("months_ago") < months)))


def trending_businesses(reviews: DataFrame, checkins: DataFrame, businesses: DataFrame,
                        as_of: dt.date | str,
                        min_reviews: int = MIN_POSITIVE_REVIEWS,
                        min_checkins: int = MIN_RECENT_CHECKINS) -> DataFrame:
    """Businesses with more than ``min_reviews`` recent positive reviews and
    a check-in row with more than ``min_checkins`` recent check-ins, ranked
    by reviews then check-ins; name and city must be known."""
    positive = (recent_positive_reviews(reviews, as_of).groupBy("business_id")
                .agg(F.count(F.lit(1)).alias("positive_reviews"))
                .where(F.col("positive_reviews") > min_reviews))
    busy = recent_checkins(checkins, as_of, min_checkins)
    listing = (businesses.select("business_id", "name", "city")
               .where(F.col("name").isNotNull() & F.col("city").isNotNull()))
    return (positive.join(busy, "business_id").join(listing, "business_id")
            .select("business_id", "name", "city", "positive_reviews", "checkins")
            .orderBy(F.desc("positive_reviews"), F.desc("checkins")))


def month_ends(first_month: str, last_month: str) -> list[dt.date]:
    """Last days of the months ``first_month`` to ``last_month`` (``yyyy-MM``)."""
    y, m = map(int, first_month.split("-"))
    ly, lm = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def trending_backfill(reviews: DataFrame, checkins: DataFrame, businesses: DataFrame,
                      first_month: str = "2022-01", last_month: str = "2022-12",
                      min_reviews: int = MIN_POSITIVE_REVIEWS,
                      min_checkins: int = MIN_RECENT_CHECKINS) -> DataFrame:
    """The trending report at every month end from ``first_month`` to
    ``last_month``, in one plan, with rows dated after each ``as_of``
    excluded for that date.

    Each review and each check-in row is checked against the short, fixed
    list of report dates inside its own row and tagged with the dates it
    counts for; a review counts for at most 13 month ends, so the data grows
    by a bounded factor and nothing is paired across rows.
    """
    dates = month_ends(first_month, last_month)
    date_array = F.array(*[F.lit(d) for d in dates])

    day = leading_iso_date(F.col("date"))
    review_dates = F.filter(date_array, lambda a: (day <= a) & (months_ago(day, a) < RECENT_REVIEW_MONTHS))
    positive = (reviews.where((F.col("stars") > POSITIVE_ABOVE) & F.col("business_id").isNotNull()
                              & F.col("date").isNotNull())
                .select("business_id", F.explode(review_dates).alias("as_of"))
                .groupBy("as_of", "business_id").agg(F.count(F.lit(1)).alias("positive_reviews"))
                .where(F.col("positive_reviews") > min_reviews))

    per_date = F.transform(date_array, lambda a: F.struct(
        a.alias("as_of"),
        count_where(F.col("days"), lambda d: (d <= a) & (months_ago(d, a) < RECENT_CHECKIN_MONTHS)).alias("checkins")))
    listed = checkins.where(F.col("business_id").isNotNull() & F.col("date").isNotNull())
    busy = (computed_once(listed, "days", checkin_days(F.col("date")))
            .select("business_id", F.explode(per_date).alias("c"))
            .select("business_id", "c.as_of", "c.checkins")
            .where(F.col("checkins") > min_checkins))

    listing = (businesses.select("business_id", "name", "city")
               .where(F.col("name").isNotNull() & F.col("city").isNotNull()))
    return (positive.join(busy, ["as_of", "business_id"]).join(listing, "business_id")
            .select("as_of", "business_id", "name", "city", "positive_reviews", "checkins"))


def write_backfill(report: DataFrame, path: str) -> str:
    """Write the backfill with one partition folder per ``as_of``; a rerun
    replaces only the partitions it produces."""
    (report.hint("rebalance", "as_of").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(path))
    return path


def recent_positive_reviews_job(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return recent_positive_reviews(tables.reviews(spark, source), resolve_as_of(spark, as_of))


def trending_businesses_job(spark: SparkSession, source: str, as_of=None,
                            sink: str | None = None) -> DataFrame:
    """Write the trending_businesses report (one plan, no temporary report)
    and return its rows."""
    report = trending_businesses(tables.reviews(spark, source), tables.checkins(spark, source),
                                 tables.businesses(spark, source), resolve_as_of(spark, as_of))
    return publish_report(spark, report, "trending_businesses", sink, ordered=True)


def trending_backfill_job(spark: SparkSession, source: str, first_month: str = "2022-01",
                          last_month: str = "2022-12", sink: str | None = None) -> DataFrame:
    """Run the backfill, write it partitioned by ``as_of`` under ``sink`` (a
    fresh work folder when not given) and return the written rows."""
    from revlens.session import new_work_folder

    path = sink or new_work_folder(spark, "trending_backfill")
    report = trending_backfill(tables.reviews(spark, source), tables.checkins(spark, source),
                               tables.businesses(spark, source), first_month, last_month)
    write_backfill(report, path)
    # Read with the report's schema: an empty backfill leaves no data files.
    return (spark.read.schema(report.schema).parquet(path)
            .select("as_of", "business_id", "name", "city", "positive_reviews", "checkins"))


def recent_positive_reviews_sql(as_of: str, drop_later: bool = False) -> str:
    """Reference SQL (DuckDB) for :func:`recent_positive_reviews`;
    ``drop_later`` first removes reviews dated after ``as_of``."""
    from revlens.plans.checkins import months_ago_sql

    later = f" AND d <= DATE '{as_of}'" if drop_later else ""
    return f"""
WITH r AS (
  SELECT business_id, stars, try_cast(split_part(date, ' ', 1) AS DATE) AS d FROM reviews
  WHERE business_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL
    AND regexp_matches(split_part(date, ' ', 1), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')),
aged AS (SELECT business_id, stars, {months_ago_sql('d', f"DATE '{as_of}'")}::INT AS months_ago
         FROM r WHERE d IS NOT NULL{later})
SELECT business_id, stars, months_ago FROM aged WHERE stars > 3 AND months_ago < 13
"""


def trending_businesses_sql(as_of: str, drop_later: bool = False) -> str:
    """Reference SQL (DuckDB) for :func:`trending_businesses`."""
    from revlens.plans.checkins import recent_checkins_sql

    return f"""
WITH pos AS (
  SELECT business_id, count(*) AS positive_reviews
  FROM ({recent_positive_reviews_sql(as_of, drop_later)})
  GROUP BY business_id HAVING count(*) > 5),
busy AS ({recent_checkins_sql(as_of, drop_later)})
SELECT p.business_id, b.name, b.city, p.positive_reviews, c.checkins
FROM pos p JOIN busy c ON p.business_id = c.business_id
JOIN businesses b ON b.business_id = p.business_id
WHERE b.name IS NOT NULL AND b.city IS NOT NULL
ORDER BY p.positive_reviews DESC, c.checkins DESC
"""


def trending_backfill_sql(first_month: str = "2022-01", last_month: str = "2022-12") -> str:
    """Reference SQL (DuckDB) for :func:`trending_backfill`: the trending
    report at each month end over data dated up to that day."""
    parts = [f"SELECT DATE '{d}' AS as_of, * FROM ({trending_businesses_sql(d.isoformat(), True)})"
             for d in month_ends(first_month, last_month)]
    return "\nUNION ALL\n".join(parts)
