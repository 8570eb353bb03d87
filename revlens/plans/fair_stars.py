"""Business ratings corrected for strict and generous reviewers.

Every review's stars are taken as the overall mean plus an offset of its user plus one of its business,
and the offsets that fit best are pulled towards 0 by a fixed weight, so a business with few reviews
stays close to the mean.  The users' offsets follow from the businesses', which leaves one linear equation per
business.  These are solved by conjugate gradients; each step is two joins of the ratings with a column of
numbers, so neither users nor businesses are ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.rewritten import RewrittenTable
from revlens.plans.reviews import distinct_reviews
from revlens.sources import tables

WEIGHT = 5.0
#: Largest error of a rating, in stars.
ERROR = 1e-5
#: The error falls by a constant factor a step, so reaching this bound means something is wrong.
MAX_STEPS = 500


def fair_business_stars(reviews: DataFrame, weight: float = WEIGHT, error: float = ERROR) -> DataFrame:
    """``business_id, reviews, mean_stars, fair_stars`` for every business with rated reviews by known users.

    In each equation a business's own factor exceeds the sum of all others by ``weight`` at least.  So no
    offset is further from the exact solution than the largest residual divided by ``weight``, and
    the steps end when that is below ``error``, whatever the number of businesses.
    """
    spark = reviews.sparkSession
    rated = distinct_reviews(reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                                           & F.col("stars").isNotNull()), "user_id", "business_id", "stars")
    pair_table, rating_table = RewrittenTable(spark, "fair-stars-pairs"), RewrittenTable(spark, "fair-stars-ratings")
    pairs = pair_table.replace(
        rated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total")))
    sums = pairs.agg(F.sum("n"), F.sum("total")).first()
    mean = sums[1] / sums[0] if sums[0] else 0.0
    surplus = F.col("total") - mean * F.col("n")

    authors = pairs.groupBy("user_id").agg((F.sum("n") + weight).alias("user_n"), F.sum(surplus).alias("user_surplus"))
    # What a user's offset takes from the sum over the business's reviews.
    ratings = rating_table.replace(
        pairs.join(authors, "user_id").withColumn("share", F.col("n") / F.col("user_n")))
    pair_table.delete()
    state = ratings.groupBy("business_id").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        (F.sum("n") + weight - F.sum(F.col("n") * F.col("share"))).alias("own"),
        F.sum(surplus - F.col("share") * F.col("user_surplus")).alias("residual"))
    state = state.withColumn("offset", F.lit(0.0)).withColumn("direction", F.col("residual") / F.col("own"))

    def sizes(df: DataFrame) -> tuple[float, float]:
        row = df.agg(F.sum(F.col("residual") * F.col("residual") / F.col("own")), F.max(F.abs("residual"))).first()
        return row[0] or 0.0, row[1] or 0.0

    kept = RewrittenTable(spark, "fair-stars-offsets")
    state = kept.replace(state)
    size, largest = sizes(state)
    for _ in range(MAX_STEPS):
        if largest <= weight * error:
            break
        towards = (ratings.join(state.select("business_id", "direction"), "business_id")
                   .groupBy("user_id").agg(F.sum(F.col("n") * F.col("direction")).alias("user_direction")))
        taken = (ratings.select("user_id", "business_id", "share").join(towards, "user_id")
                 .groupBy("business_id").agg(F.sum(F.col("share") * F.col("user_direction")).alias("taken")))
        state = kept.replace(state.join(taken, "business_id").withColumn(
            "image", (F.col("n") + weight) * F.col("direction") - F.col("taken")).drop("taken"))
        step = size / state.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        state = (state.withColumn("offset", F.col("offset") + step * F.col("direction"))
                 .withColumn("residual", F.col("residual") - step * F.col("image")).drop("image"))
        before, (size, largest) = size, sizes(state)
        state = state.withColumn("direction", F.col("residual") / F.col("own") + size / before * F.col("direction"))
    else:
        raise RuntimeError("fair stars did not settle")
    rating_table.delete()
    return state.select("business_id", F.col("n").alias("reviews"), (F.col("total") / F.col("n")).alias("mean_stars"),
                        (mean + F.col("offset")).alias("fair_stars"))


def fair_business_stars_job(spark: SparkSession, source: str, weight: float = WEIGHT) -> DataFrame:
    return fair_business_stars(tables.reviews(spark, source), weight)
