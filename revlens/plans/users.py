"""User reports: profiles, sign-up cohorts and friendship edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.dates import as_date_literal, leading_year
from revlens.functions.lists import friend_ids, packed_length
from revlens.operators.marks import marks
from revlens.operators.rewritten import RewrittenTable
from revlens.plans.params import resolve_as_of
from revlens.plans.words import is_positive
from revlens.sources import tables
from revlens.sources.reports import publish_report

#: Friends whose followers share ranked lists; there are at most 2 to this power lists.
SHARED_FRIENDS = 8


def user_details(users: DataFrame, as_of: dt.date | str,
                 empty_markers: tuple[str, ...] | None = None) -> DataFrame:
    """Per complete user row: stated review count and mean stars, tenure in
    calendar years as of ``as_of`` and friend-list length.

    Tenure is the year of ``as_of`` minus the leading year of the sign-up
    text; month and day are ignored.  The friend count follows the Java split
    rule, so an empty list and the ``None`` placeholder each count 1, unless
    they are listed in ``empty_markers`` (for example ``("", "None")``), which
    then count 0.
    """
    head = F.regexp_extract("yelping_since", r"^(\d+)-", 1)
    signup_year = F.when(head != "", head.try_cast("int"))
    tenure = (F.year(as_date_literal(as_of)) - signup_year).cast("int")
    friends = packed_length(F.col("friends"))
    if empty_markers:
        friends = F.when(F.trim("friends").isin(list(empty_markers)), F.lit(0)).otherwise(friends)
    complete = users.where(F.col("user_id").isNotNull() & F.col("review_count").isNotNull()
                           & F.col("average_stars").isNotNull()
                           & F.col("yelping_since").isNotNull() & F.col("friends").isNotNull())
    return (complete.select("user_id", "review_count", "average_stars",
                            tenure.alias("tenure_years"),
                            friends.cast("int").alias("friends"))
            .where(F.col("tenure_years").isNotNull()))


def user_tenure_cohorts(users: DataFrame) -> DataFrame:
    """Users per sign-up year with mean stated stars and mean friend count
    (real friends only: blank items and the ``None`` placeholder count 0)."""
    year = leading_year(F.col("yelping_since"))
    n_friends = F.when(F.col("friends").isNotNull(), F.size(friend_ids(F.col("friends"))))
    return (users.select(year.alias("signup_year"), "average_stars", n_friends.alias("n_friends"))
            .where(F.col("signup_year").isNotNull())
            .groupBy("signup_year")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("average_stars").alias("mean_average_stars"),
                 F.avg("n_friends").alias("mean_friends")))


def friend_edges(users: DataFrame) -> DataFrame:
    """Distinct directed friendship edges with two flags.

    ``reciprocated``: the friend's own row lists the user back; ``known``:
    the friend has a users row.  Both flags are joins on the edge table and
    the user keys, so nothing is collected; a popular friend only skews the
    ``known`` join, which adaptive execution splits.
    """
    edges = (users.where(F.col("friends").isNotNull())
             .select("user_id", F.explode(friend_ids(F.col("friends"))).alias("friend_id"))
             .where(F.col("user_id") != F.col("friend_id"))
             .distinct())
    back = edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"),
                        F.lit(True).alias("reciprocated"))
    keys = users.select(F.col("user_id").alias("friend_id")).distinct().withColumn("known", F.lit(True))
    return (edges.join(back, ["user_id", "friend_id"], "left")
            .join(keys, "friend_id", "left")
            .select("user_id", "friend_id",
                    F.coalesce("reciprocated", F.lit(False)).alias("reciprocated"),
                    F.coalesce("known", F.lit(False)).alias("known")))


def friends_favourites(users: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses that most of a user's friends like, among those
    the user hasn't reviewed; ties go to the smaller business id.

    A friend likes a business with a review above 3 stars of it.  Popular friends
    with long lists don't meet their followers business by business: users with the same such
    friends share one ranked list, of which each needs the first ``k`` and one more for every
    business the user has reviewed.
    """
    spark = users.sparkSession
    edges = RewrittenTable(spark, "friendships").replace(
        users.where(F.col("friends").isNotNull())
        .select("user_id", F.explode(friend_ids(F.col("friends"))).alias("friend_id"))
        .where(F.col("user_id") != F.col("friend_id")).distinct())
    pairs = RewrittenTable(spark, "reviewed_pairs").replace(
        reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
        .groupBy("user_id", "business_id").agg(F.max(F.coalesce(is_positive(F.col("stars")), F.lit(False))).alias("liked")))
    likes = pairs.where("liked").select(F.col("user_id").alias("friend_id"), "business_id")
    followers, lengths = (df.groupBy("friend_id").agg(F.count(F.lit(1)).alias(n)) for df, n in ((edges, "f"), (likes, "l")))
    stars = [r["friend_id"] for r in followers.join(lengths, "friend_id")
             .orderBy(F.desc(F.col("f") * F.col("l")), "friend_id").limit(SHARED_FRIENDS).collect()]
    is_star = F.col("friend_id").isin(stars) if stars else F.lit(False)

    of_user = edges.where(is_star).groupBy("user_id").agg(marks("friend_id", stars).alias("theirs"))
    of_business = likes.where(is_star).groupBy("business_id").agg(marks("friend_id", stars).alias("fans"))
    shared = F.bit_count(F.col("theirs").bitwiseAND(F.col("fans")))
    single = (edges.where(~is_star).join(likes.where(~is_star), "friend_id")
              .groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("n"))
              .join(of_user, "user_id", "left").join(of_business, "business_id", "left")
              .select("user_id", "business_id", (F.col("n") + F.coalesce(shared, F.lit(0))).alias("friends")))
    in_list = Window.partitionBy("theirs").orderBy(F.desc("friends"), F.asc("business_id"))
    lists = (of_user.select("theirs").distinct().crossJoin(of_business)
             .select("theirs", "business_id", shared.cast("long").alias("friends")).where(F.col("friends") > 0)
             .withColumn("place", F.row_number().over(in_list)))
    reviewed = pairs.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("reviewed"))
    listed = (of_user.join(reviewed, "user_id", "left")
              .select("user_id", "theirs", F.explode(F.sequence(F.lit(1), F.coalesce("reviewed", F.lit(0)) + k)).alias("place"))
              .join(lists, ["theirs", "place"]).select("user_id", "business_id", "friends"))

    # A business found both ways has its full number among the single friends' rows.
    counted = single.unionByName(listed).groupBy("user_id", "business_id").agg(F.max("friends").alias("friends"))
    best = Window.partitionBy("user_id").orderBy(F.desc("friends"), F.asc("business_id"))
    return (counted.join(pairs, ["user_id", "business_id"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", "rank", "business_id", "friends"))


def friends_favourites_job(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    return friends_favourites(tables.users(spark, source), tables.reviews(spark, source), k)


def user_details_job(spark: SparkSession, source: str, as_of=None, sink: str | None = None) -> DataFrame:
    """Write the user_details report and return its rows."""
    return publish_report(spark, user_details(tables.users(spark, source), resolve_as_of(spark, as_of)),
                          "user_details", sink)


def user_tenure_cohorts_job(spark: SparkSession, source: str) -> DataFrame:
    return user_tenure_cohorts(tables.users(spark, source))


def friend_edges_job(spark: SparkSession, source: str) -> DataFrame:
    return friend_edges(tables.users(spark, source))


def user_details_sql(as_of: str) -> str:
    """Reference SQL (DuckDB) for :func:`user_details`."""
    return f"""
SELECT user_id, review_count, average_stars,
  (year(DATE '{as_of}') - CAST(regexp_extract(yelping_since, '^(\\d+)-', 1) AS INT))::INT AS tenure_years,
  (CASE WHEN regexp_matches(friends, '^,+$') THEN 0
        ELSE len(string_split(regexp_replace(friends, ',+$', ''), ',')) END)::INT AS friends
FROM users
WHERE user_id IS NOT NULL AND review_count IS NOT NULL AND average_stars IS NOT NULL
  AND yelping_since IS NOT NULL AND friends IS NOT NULL
  AND regexp_matches(yelping_since, '^\\d+-')
"""


_FRIEND_ITEMS_SQL = """
items AS (
  SELECT user_id, trim(f) AS friend_id FROM users, unnest(string_split(friends, ',')) AS t(f)
  WHERE friends IS NOT NULL),
edges AS (
  SELECT DISTINCT user_id, friend_id FROM items
  WHERE friend_id <> '' AND friend_id <> 'None' AND friend_id <> user_id)
"""

FRIEND_EDGES_SQL = "WITH " + _FRIEND_ITEMS_SQL + """
SELECT e.user_id, e.friend_id,
  EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id) AS reciprocated,
  EXISTS (SELECT 1 FROM users u WHERE u.user_id = e.friend_id) AS known
FROM edges e
"""

FRIENDS_FAVOURITES_SQL = "WITH " + _FRIEND_ITEMS_SQL + """,
likes AS (SELECT DISTINCT user_id, business_id FROM reviews
          WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars > 3),
counted AS (
  SELECT e.user_id, l.business_id, count(*) AS friends
  FROM edges e JOIN likes l ON l.user_id = e.friend_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends DESC, business_id)::INT AS rank
  FROM counted c
  WHERE NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = c.user_id AND r.business_id = c.business_id))
SELECT user_id, rank, business_id, friends FROM ranked WHERE rank <= 10
"""

USER_TENURE_COHORTS_SQL = """
WITH u AS (
  SELECT CAST(substr(yelping_since, 1, 4) AS INT) AS signup_year, average_stars,
    CASE WHEN friends IS NULL THEN NULL ELSE
      len(list_filter(list_transform(string_split(friends, ','), lambda x: trim(x)),
                      lambda x: x <> '' AND x <> 'None')) END AS n_friends
  FROM users WHERE regexp_matches(yelping_since, '^\\d{4}-'))
SELECT signup_year, count(*) AS users, avg(average_stars) AS mean_average_stars,
       avg(n_friends) AS mean_friends
FROM u GROUP BY signup_year
"""


def friend_components(users: DataFrame) -> DataFrame:
    """Connected groups of users linked by friendship (either direction, to
    known users only), each labelled by its smallest user id."""
    from revlens.operators.components import connected_components

    edges = (friend_edges(users).where("known")
             .select(F.col("user_id").alias("u"), F.col("friend_id").alias("v")))
    vertices = users.select(F.col("user_id").alias("vertex")).where(F.col("vertex").isNotNull())
    return (connected_components(vertices, edges)
            .select(F.col("vertex").alias("user_id"), "component"))


def friend_components_job(spark: SparkSession, source: str) -> DataFrame:
    return friend_components(tables.users(spark, source))
