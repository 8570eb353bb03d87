"""What reviewers do later, and what visitors do around reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.dates import TIMESTAMP_PATTERN, as_date_literal, strict_timestamp
from revlens.plans.checkins import CHECKIN_EVENTS_SQL, checkin_events
from revlens.plans.params import resolve_as_of
from revlens.plans.reviews import distinct_reviews
from revlens.sources import tables

#: Length of the stretches that a business's time is cut into.
STRETCH_DAYS = 28


def reviewer_retention(reviews: DataFrame, as_of) -> DataFrame:
    """``cohort, months_after, users, active, share``: of the users whose first review fell into a month, how many reviewed
    in each month from then to ``as_of``."""
    last = as_date_literal(as_of)
    day = strict_timestamp(F.col("date")).cast("date")
    month = F.year("day") * 12 + F.month("day") - 1
    months = (reviews.where(F.col("user_id").isNotNull()).select("user_id", day.alias("day")).where(F.col("day") <= last)
              .select("user_id", month.alias("month")).distinct())
    firsts = months.groupBy("user_id").agg(F.min("month").alias("cohort"))
    active = (months.join(firsts, "user_id").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active")))
    until = F.year(last) * 12 + F.month(last) - 1
    grid = (active.where(F.col("months_after") == 0).select("cohort", F.col("active").alias("users"))
            .select("*", F.explode(F.sequence(F.lit(0), until - F.col("cohort"))).alias("months_after")))
    name = F.date_format(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)), "yyyy-MM")
    return (grid.join(active, ["cohort", "months_after"], "left").fillna(0, ["active"])
            .select(name.alias("cohort"), "months_after", "users", "active", (F.col("active") / F.col("users")).alias("share")))


def reviewer_retention_job(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return reviewer_retention(tables.reviews(spark, source), resolve_as_of(spark, as_of))


def reviewer_retention_sql(as_of: str) -> str:
    return f"""
WITH days AS (
  SELECT user_id, try_cast(date AS TIMESTAMP)::DATE AS day FROM reviews
  WHERE user_id IS NOT NULL AND regexp_matches(date, '{TIMESTAMP_PATTERN.replace(chr(92) + "z", "$")}')),
months AS (SELECT DISTINCT user_id, date_trunc('month', day)::DATE AS month FROM days WHERE day <= DATE '{as_of}'),
firsts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS users FROM firsts GROUP BY cohort),
active AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_after, count(*) AS active
  FROM months JOIN firsts USING (user_id) GROUP BY ALL),
grid AS (
  SELECT cohort, users, unnest(range(date_diff('month', cohort, DATE '{as_of}') + 1)) AS months_after FROM sizes)
SELECT strftime(cohort, '%Y-%m') AS cohort, months_after::INT AS months_after, users, coalesce(active, 0) AS active,
  coalesce(active, 0) / users AS share
FROM grid LEFT JOIN active USING (cohort, months_after)
"""


def visits_around_reviews(reviews: DataFrame, checkins: DataFrame, days: int = 28) -> DataFrame:
    """``stars, reviews, checkins_before, checkins_after``: check-ins at the reviewed business up to ``days`` before and after.

    The check-ins of a period are those up to its end less those up to its start.  So every review asks four times how
    many check-ins its business had by then, and reviews and check-ins never meet in pairs.  A business's time is
    cut into stretches that are counted by themselves, which divides the busiest business among many tasks.
    """
    at = F.unix_seconds(F.concat(F.col("date"), F.lit("+00:00")).try_cast("timestamp"))
    rated = (distinct_reviews(reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull()
                                            & strict_timestamp(F.col("date")).isNotNull()), "business_id", "stars", "date")
             .groupBy("business_id", "stars", at.alias("at")).agg(F.count(F.lit(1)).alias("n")))
    span = days * 86400

    def ask(shift: int, inclusive: bool, before: int, after: int):
        return F.struct((F.col("at") + shift).alias("at"), F.lit(2 if inclusive else 0).alias("turn"),
                        (before * F.col("n")).alias("before"), (after * F.col("n")).alias("after"))

    questions = rated.select("business_id", "stars", F.explode(F.array(
        ask(0, False, 1, 0), ask(-span, False, -1, 0), ask(span, True, 0, 1), ask(0, True, 0, -1))).alias("q")).select(
        "business_id", "stars", "q.*", F.lit(0).cast("long").alias("visits"))
    visits = (checkin_events(checkins).groupBy("business_id", F.unix_seconds(
        F.concat(F.col("checkin_at").cast("string"), F.lit("+00:00")).cast("timestamp")).alias("at"))
        .agg(F.count(F.lit(1)).alias("visits")))
    events = questions.unionByName(visits.withColumn("turn", F.lit(1)), allowMissingColumns=True).withColumn(
        "stretch", F.floor(F.col("at") / (STRETCH_DAYS * 86400)))
    earlier = Window.partitionBy("business_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = events.groupBy("business_id", "stretch").agg(F.sum("visits").alias("inside")).select(
        "business_id", "stretch", F.coalesce(F.sum("inside").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("business_id", "stretch").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    answers = (events.withColumn("inside", F.sum("visits").over(within)).where(F.col("stars").isNotNull())
               .join(starts, ["business_id", "stretch"]).withColumn("so_far", F.col("ahead") + F.col("inside")))
    near = answers.groupBy("stars").agg(F.sum(F.col("before") * F.col("so_far")).alias("checkins_before"),
                                        F.sum(F.col("after") * F.col("so_far")).alias("checkins_after"))
    return rated.groupBy("stars").agg(F.sum("n").alias("reviews")).join(near, "stars")


def visits_around_reviews_job(spark: SparkSession, source: str, days: int = 28) -> DataFrame:
    return visits_around_reviews(tables.reviews(spark, source), tables.checkins(spark, source), days)


VISITS_AROUND_REVIEWS_SQL = f"""
WITH visits AS (SELECT business_id, checkin_at FROM ({CHECKIN_EVENTS_SQL})),
rated AS (
  SELECT DISTINCT review_id, business_id, stars, try_cast(date AS TIMESTAMP) AS reviewed_at FROM reviews
  WHERE business_id IS NOT NULL AND stars IS NOT NULL
    AND regexp_matches(date, '{TIMESTAMP_PATTERN.replace(chr(92) + "z", "$")}') AND try_cast(date AS TIMESTAMP) IS NOT NULL)
SELECT stars, count(DISTINCT review_id) AS reviews,
  count(*) FILTER (WHERE checkin_at < reviewed_at AND checkin_at >= reviewed_at - INTERVAL 672 HOUR) AS checkins_before,
  count(*) FILTER (WHERE checkin_at > reviewed_at AND checkin_at <= reviewed_at + INTERVAL 672 HOUR) AS checkins_after
FROM rated LEFT JOIN visits USING (business_id) GROUP BY stars
"""
