"""How closely knit users' circles of friends are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.users import _FRIEND_ITEMS_SQL, friend_edges
from revlens.sources import tables


def friend_triangles(users: DataFrame) -> DataFrame:
    """``user_id, friends, triangles, closeness`` for every user; friendship needs one of the two lists only.

    Every friendship is kept with the one of the two who has fewer friends.  That leaves nobody more than about
    the square root of twice all friendships, so a user with a huge list never has it paired with itself.  A
    triangle is found once: at the friendship whose two lists both hold the third user.
    """
    known = friend_edges(users).where("known")
    edges = known.select(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b")).distinct()
    friends = (edges.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("friends")))
    ranks = friends.select("user_id", F.struct("friends", "user_id").alias("rank"))
    ranked = (edges.join(ranks.toDF("a", "rank_a"), "a").join(ranks.toDF("b", "rank_b"), "b"))
    down = ranked.select(F.when(F.col("rank_a") < F.col("rank_b"), F.struct("a", "b")).otherwise(
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"))).alias("e")).select(
        F.col("e.a").alias("low"), F.col("e.b").alias("high"))
    lists = down.groupBy("low").agg(F.collect_list("high").alias("kept"))
    closing = (down.join(lists, "low").join(lists.toDF("high", "others"), "high")
               .select("low", "high", F.explode(F.array_intersect("kept", "others")).alias("third")))
    triangles = (closing.select(F.explode(F.array("low", "high", "third")).alias("user_id")).groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("triangles")))
    n = F.col("friends")
    return (users.select("user_id").join(friends, "user_id", "left").join(triangles, "user_id", "left")
            .fillna(0, ["friends", "triangles"])
            .withColumn("closeness", F.when(n > 1, F.col("triangles") / (n * (n - 1) / 2))))


def friend_triangles_job(spark: SparkSession, source: str) -> DataFrame:
    return friend_triangles(tables.users(spark, source))


FRIEND_TRIANGLES_SQL = "WITH " + _FRIEND_ITEMS_SQL + """,
known AS (SELECT * FROM edges WHERE friend_id IN (SELECT user_id FROM users)),
both_ways AS (SELECT user_id AS a, friend_id AS b FROM known UNION SELECT friend_id, user_id FROM known),
circles AS (SELECT a AS user_id, count(*) AS n FROM both_ways GROUP BY a),
found AS (
  SELECT x.a AS user_id, count(*) AS triangles
  FROM both_ways x JOIN both_ways y ON x.a = y.a AND x.b < y.b JOIN both_ways z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT user_id, coalesce(n, 0) AS friends, coalesce(triangles, 0) AS triangles,
  CASE WHEN n > 1 THEN coalesce(triangles, 0) / (n * (n - 1) / 2) END AS closeness
FROM users LEFT JOIN circles USING (user_id) LEFT JOIN found USING (user_id)
"""
