"""Review analytics: per-business summaries, per-city shares and volumes,
duplicates, enrichment and sampling.

Rows that share a ``review_id`` are copies of one review; reports that count
reviews first keep one row per id.  Reports that end per city or per month
aggregate per business first and join the listing afterwards, so the one
business that draws a tenth of all reviews reaches the join as a single
row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.functions.cities import NORMALIZED_CITY_SQL, normalized_city
from revlens.functions.dates import leading_year, strict_timestamp
from revlens.plans.checkins import CHECKIN_EVENTS_SQL, checkin_events
from revlens.plans.words import is_positive
from revlens.sources import tables


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per ``review_id`` with the given columns.

    Rows that share a review id are identical copies, so a distinct over the
    id and the projected columns keeps exactly one row per review.  That is
    a hash aggregate whose map side already merges copies, and it shuffles
    only the columns a report reads.
    """
    return reviews.select("review_id", *[c for c in columns if c != "review_id"]).distinct()


def business_review_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewed business: reviews, rated reviews, mean and positive count
    of stars, first and last valid review time."""
    ts = strict_timestamp(F.col("date"))
    return (distinct_reviews(reviews.where(F.col("business_id").isNotNull()), "business_id", "stars", "date")
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count("stars").alias("rated"),
                 F.avg("stars").alias("mean_stars"),
                 F.count(F.when(is_positive(F.col("stars")), 1)).alias("positive"),
                 F.min(ts).alias("first_review_at"),
                 F.max(ts).alias("last_review_at")))


def rated_per_business(reviews: DataFrame) -> DataFrame:
    """Per business: number and sum of stars of its distinct rated reviews."""
    return (distinct_reviews(reviews.where(F.col("business_id").isNotNull()
                                           & F.col("stars").isNotNull()), "business_id", "stars")
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("star_sum")))


def business_star_drift(businesses: DataFrame, reviews: DataFrame, min_reviews: int = 10,
                        min_drift: float = 1.0) -> DataFrame:
    """Businesses whose listed stars differ from their review mean by at least
    ``min_drift``, among those with at least ``min_reviews`` rated reviews."""
    rated = rated_per_business(reviews).where(F.col("reviews") >= min_reviews)
    listed = businesses.where(F.col("stars").isNotNull()).select(
        "business_id", F.col("stars").alias("listed_stars"))
    mean = F.col("star_sum") / F.col("reviews")
    return (rated.join(listed, "business_id")
            .select("business_id", "listed_stars", "reviews", mean.alias("review_mean"),
                    (mean - F.col("listed_stars")).alias("drift"))
            .where(F.abs("drift") >= min_drift))


def user_review_reconciliation(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each users row with its stated review count and mean next to the
    count and mean the review table holds."""
    counted = (distinct_reviews(reviews.where(F.col("user_id").isNotNull()), "user_id", "stars")
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("counted_reviews"),
                    F.avg("stars").alias("counted_mean")))
    return (users.select("user_id", F.col("review_count").alias("stated_reviews"),
                         F.col("average_stars").alias("stated_mean"))
            .join(counted, "user_id", "left")
            .select("user_id", "stated_reviews",
                    F.coalesce("counted_reviews", F.lit(0)).alias("counted_reviews"),
                    "stated_mean", "counted_mean"))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their number of rows and
    whether all of those rows are equal in every column (nulls equal).

    Rows are compared by a digest of all their columns, so texts stay out of
    the shuffle.
    """
    digest = F.sha2(F.to_json(F.struct(*reviews.columns)), 256)
    return (reviews.select("review_id", digest.alias("digest")).groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("digest").alias("low"), F.max("digest").alias("high"))
            .where(F.col("copies") >= 2)
            .select("review_id", "copies", (F.col("low") == F.col("high")).alias("identical")))


def latest_review_per_pair(reviews: DataFrame) -> DataFrame:
    """One review per (user, business): the latest valid date wins, reviews
    without a valid date lose to any dated one, the larger id breaks ties.

    A ``max_by`` aggregate picks the winner and merges partial winners
    before the shuffle, so a pair with many reviews never gathers them in one
    task.  (Its struct buffer makes it a sort-based aggregate, which spills.)
    """
    ts = strict_timestamp(F.col("date"))
    order = F.struct(ts.isNotNull().alias("dated"), ts.alias("ts"), F.col("review_id"))
    kept = F.max_by(F.struct("review_id", "stars", "date"), order)
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .groupBy("user_id", "business_id").agg(kept.alias("k"))
            .select("user_id", "business_id", "k.review_id", "k.stars", "k.date"))


def monthly_review_volume(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews and mean stars per exact city value and calendar month."""
    ts = strict_timestamp(F.col("date"))
    per_business = (distinct_reviews(reviews.where(F.col("business_id").isNotNull()),
                                     "business_id", "stars", "date")
                    .select("business_id", "stars", ts.alias("ts"))
                    .where(F.col("ts").isNotNull())
                    .groupBy("business_id", F.date_format("ts", "yyyy-MM").alias("month"))
                    .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"),
                         F.sum("stars").alias("star_sum")))
    return (per_business.join(businesses.select("business_id", "city"), "business_id")
            .groupBy("city", "month")
            .agg(F.sum("n").alias("reviews"),
                 (F.sum("star_sum") / F.sum("rated")).alias("mean_stars")))


def city_rated_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct rated reviews per (normalised city, stars), for businesses
    with a non-blank city.  Reviews are counted per (business, stars) first,
    so the join carries at most one row per business and star value."""
    per_business = (distinct_reviews(reviews.where(F.col("stars").isNotNull()
                                                   & F.col("business_id").isNotNull()),
                                     "business_id", "stars")
                    .groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n")))
    cities = (businesses.select("business_id", normalized_city(F.col("city")).alias("city"))
              .where(F.col("city").isNotNull()))
    return (per_business.join(cities, "business_id")
            .groupBy("city", "stars").agg(F.sum("n").alias("n")))


def sentiment_share_by_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Share of positive reviews per normalised city."""
    counts = city_rated_counts(reviews, businesses)
    return (counts.groupBy("city")
            .agg(F.sum("n").alias("reviews"),
                 F.sum(F.when(is_positive(F.col("stars")), F.col("n")).otherwise(0)).alias("positive"))
            .withColumn("positive_share", F.col("positive") / F.col("reviews")))


def approx_star_quantiles_by_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Median and 90th percentile of review stars per normalised city.

    Stars take few distinct values, so each city reduces to a histogram of
    (stars, count); the quantiles are read off its cumulative counts.  The
    window sorts one city's distinct star values, never its reviews, and
    the result is exact: the smallest value whose cumulative count reaches
    the quantile's rank.
    """
    hist = city_rated_counts(reviews, businesses)
    w = Window.partitionBy("city").orderBy("stars")
    cum = hist.select("city", "stars", "n",
                      F.sum("n").over(w).alias("cum"),
                      F.sum("n").over(Window.partitionBy("city")).alias("total"))

    def quantile(q: float) -> F.Column:
        return F.min_by("stars", F.when(F.col("cum") >= F.ceil(F.col("total") * q), F.col("cum")))

    return (cum.groupBy("city")
            .agg(F.first("total").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")))


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog++, relative
    standard deviation ``rsd``); sketches merge map-side, so the hot
    business costs one sketch per task."""
    return (reviews.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("business_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("reviewers")))


DEFAULT_STAR_FRACTIONS = {1.0: 0.1, 2.0: 0.1, 3.0: 0.1, 4.0: 0.1, 5.0: 0.1}


def sample_reviews_by_stars(reviews: DataFrame, fractions: dict[float, float] | None = None,
                            seed: int = 42) -> DataFrame:
    """Stratified sample: each distinct review is kept independently with
    its star value's fraction.

    The draw is a hash of the seed and the review id, so the same seed and
    input give the same sample however the data is partitioned.
    """
    fractions = fractions or DEFAULT_STAR_FRACTIONS
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(1 << 53)) / float(1 << 53)
    frac = F.lit(0.0)
    for stars, f in sorted(fractions.items()):
        frac = F.when(F.col("stars") == stars, F.lit(float(f))).otherwise(frac)
    return (distinct_reviews(reviews.where(F.col("stars").isNotNull()), "stars")
            .where(draw < frac).select("review_id", "stars"))


def top_businesses_per_city(businesses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated businesses of each normalised city.

    The rank filter lets Spark cut each city to ``k`` rows inside every task
    before the shuffle (a partial window group limit), so a city holding a
    third of all businesses still sends only ``k`` rows per task.
    """
    city = F.lower(F.regexp_replace("city", r"^\s+|\s+$", ""))
    w = Window.partitionBy("city").orderBy(F.desc("stars"), F.desc("review_count"),
                                           F.asc("business_id"))
    return (businesses.where(F.col("city").isNotNull() & F.col("stars").isNotNull())
            .select(city.alias("city"), "business_id", "name", "stars", "review_count")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("city", "rank", "business_id", "name", "stars", "review_count"))


def city_business_stats(businesses: DataFrame) -> DataFrame:
    """Per normalised city (empty and null together as null): businesses,
    open businesses and mean listed stars."""
    return (businesses.groupBy(normalized_city(F.col("city")).alias("city"))
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.count(F.when(F.col("is_open") == 1, 1)).alias("open"),
                 F.avg("stars").alias("mean_stars")))


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Text length statistics (in characters) per stars value."""
    # The length is taken first, so texts stay out of the exchange that merges copies.
    measured = reviews.select("review_id", "stars", F.length("text").alias("n"))
    return (distinct_reviews(measured, "stars", "n").groupBy("stars")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("n").alias("with_text"),
                 F.avg("n").alias("mean_chars"), F.max("n").alias("max_chars")))


def review_enrichment(reviews: DataFrame, businesses: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct review with its business name and city and its author's
    sign-up year.

    These are row-level joins, so the hot business cannot be pre-aggregated;
    adaptive execution splits its oversized shuffle partition across tasks
    (and broadcasts the listing outright when its measured size allows).
    """
    listing = businesses.select("business_id", "name", "city")
    signups = users.select("user_id", leading_year(F.col("yelping_since")).alias("signup_year"))
    return (distinct_reviews(reviews, "business_id", "user_id", "stars", "date")
            .join(listing, "business_id", "left")
            .join(signups, "user_id", "left")
            .select("review_id", "business_id", "name", "city", "user_id", "signup_year",
                    "stars", "date"))


def write_enrichment(enriched: DataFrame, path: str, mode: str = "overwrite"):
    """Write enriched reviews as Parquet partitioned by review year (null
    when the date has no leading year); returns the written schema."""
    table = enriched.withColumn("review_year", leading_year(F.col("date")))
    table.hint("rebalance", "review_year").write.mode(mode).partitionBy("review_year").parquet(path)
    return table.schema


def business_activity_timeline(reviews: DataFrame, checkins: DataFrame) -> DataFrame:
    """Monthly reviews and check-ins per business side by side.  Both sides
    are counted per (business, month) and merged by one aggregate, not a
    join."""
    ts = strict_timestamp(F.col("date"))
    review_months = (distinct_reviews(reviews.where(F.col("business_id").isNotNull()),
                                      "business_id", "date")
                     .select("business_id", F.date_format(ts, "yyyy-MM").alias("month"))
                     .where(F.col("month").isNotNull())
                     .groupBy("business_id", "month")
                     .agg(F.count(F.lit(1)).alias("reviews"), F.lit(0).cast("bigint").alias("checkins")))
    checkin_months = (checkin_events(checkins)
                      .groupBy("business_id", F.date_format("checkin_at", "yyyy-MM").alias("month"))
                      .agg(F.lit(0).cast("bigint").alias("reviews"),
                           F.count(F.lit(1)).alias("checkins")))
    return (review_months.unionByName(checkin_months)
            .groupBy("business_id", "month")
            .agg(F.sum("reviews").alias("reviews"), F.sum("checkins").alias("checkins")))


def business_review_summary_job(spark: SparkSession, source: str) -> DataFrame:
    return business_review_summary(tables.reviews(spark, source))


def business_star_drift_job(spark: SparkSession, source: str, min_reviews: int = 10,
                            min_drift: float = 1.0) -> DataFrame:
    return business_star_drift(tables.businesses(spark, source), tables.reviews(spark, source),
                               min_reviews, min_drift)


def user_review_reconciliation_job(spark: SparkSession, source: str) -> DataFrame:
    return user_review_reconciliation(tables.users(spark, source), tables.reviews(spark, source))


def duplicate_reviews_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Report duplicated review ids and write a de-duplicated review table
    (one row per id) under ``sink`` (a fresh work folder when not given)."""
    from revlens.session import new_work_folder

    reviews = tables.reviews(spark, source)
    reviews.dropDuplicates(["review_id"]).write.mode("overwrite").parquet(
        sink or new_work_folder(spark, "reviews_distinct"))
    return duplicate_reviews(reviews)


def latest_review_per_pair_job(spark: SparkSession, source: str) -> DataFrame:
    return latest_review_per_pair(tables.reviews(spark, source))


def monthly_review_volume_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_review_volume(tables.reviews(spark, source), tables.businesses(spark, source))


def sentiment_share_by_city_job(spark: SparkSession, source: str) -> DataFrame:
    return sentiment_share_by_city(tables.reviews(spark, source), tables.businesses(spark, source))


def approx_star_quantiles_by_city_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_star_quantiles_by_city(tables.reviews(spark, source),
                                         tables.businesses(spark, source))


def approx_distinct_reviewers_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_distinct_reviewers(tables.reviews(spark, source))


def sample_reviews_by_stars_job(spark: SparkSession, source: str, seed: int = 42) -> DataFrame:
    return sample_reviews_by_stars(tables.reviews(spark, source), seed=seed)


def top_businesses_per_city_job(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    return top_businesses_per_city(tables.businesses(spark, source), k)


def city_business_stats_job(spark: SparkSession, source: str) -> DataFrame:
    return city_business_stats(tables.businesses(spark, source))


def review_length_by_stars_job(spark: SparkSession, source: str) -> DataFrame:
    return review_length_by_stars(tables.reviews(spark, source))


def review_enrichment_job(spark: SparkSession, source: str, sink: str | None = None) -> DataFrame:
    """Enrich the reviews, write them partitioned by review year under
    ``sink`` (a fresh work folder when not given) and return the table."""
    from revlens.session import new_work_folder

    path = sink or new_work_folder(spark, "review_enrichment")
    schema = write_enrichment(review_enrichment(tables.reviews(spark, source),
                                                tables.businesses(spark, source),
                                                tables.users(spark, source)), path)
    return spark.read.schema(schema).parquet(path).select(
        "review_id", "business_id", "name", "city", "user_id", "signup_year", "stars", "date")


def business_activity_timeline_job(spark: SparkSession, source: str) -> DataFrame:
    return business_activity_timeline(tables.reviews(spark, source), tables.checkins(spark, source))


# Reference SQL (DuckDB).  ``dr`` is one row per review id.
_DISTINCT_REVIEWS_SQL = "(SELECT DISTINCT ON (review_id) * FROM reviews)"
_VALID_TS_SQL = ("CASE WHEN regexp_matches(date, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') "
                 "AND CAST(substr(date, 12, 2) AS INT) < 24 THEN try_cast(date AS TIMESTAMP) END")

BUSINESS_REVIEW_SUMMARY_SQL = f"""
SELECT business_id, count(*) AS reviews, count(stars) AS rated, avg(stars) AS mean_stars,
  count(*) FILTER (WHERE stars > 3) AS positive,
  min({_VALID_TS_SQL}) AS first_review_at, max({_VALID_TS_SQL}) AS last_review_at
FROM {_DISTINCT_REVIEWS_SQL} dr WHERE business_id IS NOT NULL GROUP BY business_id
"""

BUSINESS_STAR_DRIFT_SQL = f"""
WITH r AS (SELECT business_id, count(*) AS reviews, avg(stars) AS review_mean
           FROM {_DISTINCT_REVIEWS_SQL} dr
           WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY business_id)
SELECT b.business_id, b.stars AS listed_stars, r.reviews, r.review_mean,
       r.review_mean - b.stars AS drift
FROM r JOIN businesses b ON b.business_id = r.business_id
WHERE b.stars IS NOT NULL AND r.reviews >= 10 AND abs(r.review_mean - b.stars) >= 1.0
"""

USER_REVIEW_RECONCILIATION_SQL = f"""
WITH r AS (SELECT user_id, count(*) AS n, avg(stars) AS m FROM {_DISTINCT_REVIEWS_SQL} dr
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.review_count AS stated_reviews, coalesce(r.n, 0) AS counted_reviews,
       u.average_stars AS stated_mean, r.m AS counted_mean
FROM users u LEFT JOIN r ON r.user_id = u.user_id
"""

DUPLICATE_REVIEWS_SQL = """
SELECT review_id, count(*) AS copies,
  count(DISTINCT (review_id, user_id, business_id, stars, useful, funny, cool, text, date)) = 1 AS identical
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""

LATEST_REVIEW_PER_PAIR_SQL = f"""
SELECT user_id, business_id, review_id, stars, date FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, business_id
    ORDER BY ({_VALID_TS_SQL}) DESC NULLS LAST, review_id DESC) AS r
  FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL) WHERE r = 1
"""

MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT b.city, strftime({_VALID_TS_SQL}, '%Y-%m') AS month, count(*) AS reviews,
       avg(dr.stars) AS mean_stars
FROM {_DISTINCT_REVIEWS_SQL} dr JOIN businesses b ON b.business_id = dr.business_id
WHERE ({_VALID_TS_SQL}) IS NOT NULL GROUP BY ALL
"""

_CITY_REVIEWS_SQL = f"""
SELECT {NORMALIZED_CITY_SQL.replace('city', 'b.city')} AS city, dr.stars
FROM {_DISTINCT_REVIEWS_SQL} dr JOIN businesses b ON b.business_id = dr.business_id
WHERE dr.stars IS NOT NULL AND {NORMALIZED_CITY_SQL.replace('city', 'b.city')} IS NOT NULL
"""

SENTIMENT_SHARE_BY_CITY_SQL = f"""
SELECT city, count(*) AS reviews, count(*) FILTER (WHERE stars > 3) AS positive,
       (count(*) FILTER (WHERE stars > 3)) / count(*) AS positive_share
FROM ({_CITY_REVIEWS_SQL}) GROUP BY city
"""

APPROX_STAR_QUANTILES_BY_CITY_SQL = f"""
WITH h AS (SELECT city, stars, count(*) AS n FROM ({_CITY_REVIEWS_SQL}) GROUP BY ALL),
c AS (SELECT city, stars, sum(n) OVER (PARTITION BY city ORDER BY stars) AS cum,
             sum(n) OVER (PARTITION BY city) AS total FROM h)
SELECT city, any_value(total)::BIGINT AS n,
  min(stars) FILTER (WHERE cum >= ceil(total * 0.5)) AS p50,
  min(stars) FILTER (WHERE cum >= ceil(total * 0.9)) AS p90
FROM c GROUP BY city
"""

APPROX_DISTINCT_REVIEWERS_SQL = """
SELECT business_id, count(DISTINCT user_id) AS reviewers FROM reviews
WHERE business_id IS NOT NULL AND user_id IS NOT NULL GROUP BY business_id
"""

TOP_BUSINESSES_PER_CITY_SQL = """
SELECT city, rank, business_id, name, stars, review_count FROM (
  SELECT lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')) AS city, business_id, name, stars, review_count,
    row_number() OVER (PARTITION BY lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g'))
                       ORDER BY stars DESC, review_count DESC NULLS LAST, business_id) AS rank
  FROM businesses WHERE city IS NOT NULL AND stars IS NOT NULL) WHERE rank <= 10
"""

CITY_BUSINESS_STATS_SQL = f"""
SELECT {NORMALIZED_CITY_SQL} AS city, count(*) AS businesses,
       count(*) FILTER (WHERE is_open = 1) AS open, avg(stars) AS mean_stars
FROM businesses GROUP BY 1
"""

REVIEW_LENGTH_BY_STARS_SQL = f"""
SELECT stars, count(*) AS reviews, count(text) AS with_text, avg(length(text)) AS mean_chars,
       max(length(text))::INT AS max_chars
FROM {_DISTINCT_REVIEWS_SQL} dr GROUP BY stars
"""

REVIEW_ENRICHMENT_SQL = f"""
SELECT dr.review_id, dr.business_id, b.name, b.city, dr.user_id,
  CASE WHEN regexp_matches(u.yelping_since, '^\\d{{4}}-') THEN CAST(substr(u.yelping_since, 1, 4) AS INT) END
    AS signup_year,
  dr.stars, dr.date
FROM {_DISTINCT_REVIEWS_SQL} dr LEFT JOIN businesses b ON b.business_id = dr.business_id
LEFT JOIN users u ON u.user_id = dr.user_id
"""

BUSINESS_ACTIVITY_TIMELINE_SQL = f"""
WITH r AS (SELECT business_id, strftime({_VALID_TS_SQL}, '%Y-%m') AS month, count(*) AS n
           FROM {_DISTINCT_REVIEWS_SQL} dr
           WHERE business_id IS NOT NULL AND ({_VALID_TS_SQL}) IS NOT NULL GROUP BY ALL),
c AS (SELECT business_id, strftime(checkin_at, '%Y-%m') AS month, count(*) AS n
      FROM ({{checkin_events}}) GROUP BY ALL)
SELECT coalesce(r.business_id, c.business_id) AS business_id, coalesce(r.month, c.month) AS month,
       coalesce(r.n, 0) AS reviews, coalesce(c.n, 0) AS checkins
FROM r FULL OUTER JOIN c ON r.business_id IS NOT DISTINCT FROM c.business_id AND r.month = c.month
""".replace("{checkin_events}", CHECKIN_EVENTS_SQL)


def review_votes_by_stars(reviews: DataFrame) -> DataFrame:
    """Per stars value (null is a group): distinct reviews and their useful,
    funny and cool votes, in total and per review."""
    votes = distinct_reviews(reviews, "stars", "useful", "funny", "cool")
    return (votes.groupBy("stars")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum("useful").alias("useful"), F.sum("funny").alias("funny"),
                 F.sum("cool").alias("cool"),
                 F.avg("useful").alias("mean_useful")))


def review_votes_by_stars_job(spark: SparkSession, source: str) -> DataFrame:
    return review_votes_by_stars(tables.reviews(spark, source))


REVIEW_VOTES_BY_STARS_SQL = f"""
SELECT stars, count(*) AS reviews, sum(useful) AS useful, sum(funny) AS funny, sum(cool) AS cool,
       avg(useful) AS mean_useful
FROM {_DISTINCT_REVIEWS_SQL} dr GROUP BY stars
"""


def category_monthly_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Distinct reviews and mean stars per listed category and calendar
    month.  Reviews are counted per (business, month) first; each business
    row then contributes those counts once to every distinct category it
    lists, so the hot business reaches the join as one row per month."""
    from revlens.functions.lists import nonblank_items

    ts = strict_timestamp(F.col("date"))
    per_business = (distinct_reviews(reviews.where(F.col("business_id").isNotNull()),
                                     "business_id", "stars", "date")
                    .select("business_id", "stars", F.date_format(ts, "yyyy-MM").alias("month"))
                    .where(F.col("month").isNotNull())
                    .groupBy("business_id", "month")
                    .agg(F.count(F.lit(1)).alias("n"), F.count("stars").alias("rated"),
                         F.sum("stars").alias("star_sum")))
    categories = (businesses.where(F.col("categories").isNotNull())
                  .select("business_id",
                          F.explode(F.array_distinct(nonblank_items(F.col("categories")))).alias("category")))
    return (per_business.join(categories, "business_id")
            .groupBy("category", "month")
            .agg(F.sum("n").alias("reviews"),
                 (F.sum("star_sum") / F.sum("rated")).alias("mean_stars")))


def category_monthly_reviews_job(spark: SparkSession, source: str) -> DataFrame:
    return category_monthly_reviews(tables.reviews(spark, source), tables.businesses(spark, source))


CATEGORY_MONTHLY_REVIEWS_SQL = f"""
WITH r AS (
  SELECT business_id, strftime({_VALID_TS_SQL}, '%Y-%m') AS month, stars
  FROM {_DISTINCT_REVIEWS_SQL} dr WHERE business_id IS NOT NULL AND ({_VALID_TS_SQL}) IS NOT NULL),
b AS (SELECT row_number() OVER () AS rid, business_id, categories FROM businesses WHERE categories IS NOT NULL),
c AS (SELECT DISTINCT rid, business_id, trim(x) AS category
      FROM b, unnest(string_split(categories, ',')) AS t(x))
SELECT c.category, r.month, count(*) AS reviews, avg(r.stars) AS mean_stars
FROM r JOIN c ON c.business_id = r.business_id WHERE c.category <> '' GROUP BY ALL
"""
