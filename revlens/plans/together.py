"""Businesses that many of the same users like."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.marks import marks
from revlens.operators.rewritten import RewrittenTable
from revlens.plans.words import is_positive
from revlens.sources import tables

MIN_USERS = 10
#: Users marked by one bit each of a long.
MAX_MARKED = 60


def liked_pairs(likes: DataFrame, min_users: int) -> DataFrame:
    """``first, second, users`` for the pairs that ``min_users`` users like; ``first`` has fewer ``fans``.

    The users with the longest lists, fewer than ``min_users``, form no pairs: a pair that counts has another
    user too, and theirs are added to the pairs found.  A list of any length therefore costs no more than its rows.
    """
    longest = [r["user_id"] for r in likes.groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
               .limit(min(min_users - 1, MAX_MARKED)).collect()]
    others = likes.where(~F.col("user_id").isin(longest)) if longest else likes
    marked = likes.where(F.col("user_id").isin(longest)).groupBy("business_id").agg(marks("user_id", longest).alias("marks"))
    one, two = (others.select("user_id", F.struct("fans", "business_id").alias(name)) for name in ("a", "b"))
    pairs = (one.join(two, "user_id").where(F.col("a") < F.col("b"))
             .groupBy(F.col("a.business_id").alias("first"), F.col("b.business_id").alias("second"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_users - len(longest)))
    for name in ("first", "second"):
        pairs = pairs.join(marked.select(F.col("business_id").alias(name), F.col("marks").alias(f"{name}_marks")), name, "left")
    shared = F.bit_count(F.col("first_marks").bitwiseAND(F.col("second_marks")))
    return (pairs.select("first", "second", (F.col("n") + F.coalesce(shared, F.lit(0))).alias("users"))
            .where(F.col("users") >= min_users))


def businesses_liked_together(reviews: DataFrame, min_users: int = MIN_USERS) -> DataFrame:
    """``businesses, users, lift`` for every set of two or more businesses that ``min_users`` users like in full.

    ``lift`` compares ``users`` with the number to expect if likes were independent.  Sets grow by one business at a
    time, from the one with the fewest fans to the one with the most, and only by businesses that are
    liked together with the last one, so that few sets are tried in vain.
    """
    spark = reviews.sparkSession
    all_likes = RewrittenTable(spark, "likes").replace(
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & is_positive(F.col("stars")))
        .select("user_id", "business_id").distinct())
    n = all_likes.select("user_id").distinct().count()
    fans = all_likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= min_users)
    likes = RewrittenTable(spark, "frequent_likes").replace(all_likes.join(fans, "business_id"))
    pairs = RewrittenTable(spark, "liked_pairs").replace(liked_pairs(likes, min_users))

    liked = likes.select("user_id", F.col("business_id").alias("second"))
    fans_of_sets = RewrittenTable(spark, "fans_of_sets")
    sets = pairs.select(F.array("first", "second").alias("items"), "users")
    found = [sets]
    holders = fans_of_sets.replace(
        likes.select("user_id", F.col("business_id").alias("first")).join(pairs.select("first", "second"), "first")
        .join(liked, ["user_id", "second"], "left_semi").select("user_id", F.array("first", "second").alias("items")))
    while not sets.isEmpty():
        size = len(found) + 1
        same_start = F.concat(F.slice("items", 1, size - 1), F.array("second"))
        longer = (sets.select("items", F.get("items", F.lit(size - 1)).alias("first"))
                  .join(pairs.select("first", "second"), "first").withColumn("other", same_start)
                  .join(sets.select(F.col("items").alias("other")), "other", "left_semi").select("items", "second"))
        holders = fans_of_sets.replace(
            holders.join(longer, "items").join(liked, ["user_id", "second"], "left_semi")
            .select("user_id", F.concat("items", F.array("second")).alias("items")))
        sets = RewrittenTable(spark, "liked_sets").replace(
            holders.groupBy("items").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= min_users))
        found.append(sets)
    fans_of_sets.delete()
    shares = fans.select("business_id", (F.col("fans") / F.lit(float(n or 1))).alias("share"))
    return (reduce(DataFrame.unionByName, found).select(F.array_sort("items").alias("businesses"), "users")
            .withColumn("business_id", F.explode("businesses")).join(shares, "business_id")
            .groupBy("businesses", "users").agg(F.product("share").alias("expected"))
            .select("businesses", "users", (F.col("users") / (n * F.col("expected"))).alias("lift")))


def businesses_liked_together_job(spark: SparkSession, source: str, min_users: int = MIN_USERS) -> DataFrame:
    return businesses_liked_together(tables.reviews(spark, source), min_users)
