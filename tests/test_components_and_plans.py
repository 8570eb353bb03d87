"""Connected components against union-find, and the shape of report plans."""

import re

import pytest
from pyspark.sql import functions as F

from revlens.operators.components import connected_components
from revlens.plans import business, checkins, reviews, trending, users, words
from revlens.plans.params import DEFAULT_AS_OF
from revlens.plans.users import friends_favourites
from revlens.sources import tables


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_components_on_chain_star_and_isolated(spark):
    vertices = [f"v{i:03d}" for i in range(60)]
    chain = [(vertices[i], vertices[i + 1]) for i in range(0, 30)]
    star = [("v045", v) for v in vertices[31:45]]
    edges = chain + star + [("v050", "v051"), ("v051", "v050"), ("v052", "v052")]
    got = dict(map(tuple, connected_components(
        spark.createDataFrame([(v,) for v in vertices], "vertex string"),
        spark.createDataFrame(edges, "u string, v string")).collect()))
    assert got == union_find(vertices, edges)


def test_friend_components_match_union_find(spark, sf001):
    import pandas as pd

    got = dict(map(tuple, users.friend_components_job(spark, sf001).collect()))
    u = pd.read_parquet(f"{sf001}/users.parquet")
    ids = set(u.user_id.dropna())
    edges = [(a, f) for a, fr in zip(u.user_id, u.friends) if a and fr
             for f in (p.strip() for p in fr.split(",")) if f and f != "None" and f in ids and f != a]
    assert got == union_find(ids, edges)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def t(spark, folder, *names):
    return [tables.load_table(spark, folder, n) for n in names]


@pytest.mark.parametrize("build", [
    lambda s, d: business.business_by_city(*t(s, d, "businesses")),
    lambda s, d: checkins.business_checkins(*t(s, d, "businesses", "checkins")),
    lambda s, d: checkins.checkin_stats(*t(s, d, "checkins", "businesses")),
    lambda s, d: words.top_reviews(*t(s, d, "reviews")),
    lambda s, d: users.user_details(*t(s, d, "users"), DEFAULT_AS_OF),
    lambda s, d: trending.trending_businesses(*t(s, d, "reviews", "checkins", "businesses"), DEFAULT_AS_OF),
    lambda s, d: reviews.monthly_review_volume(*t(s, d, "reviews", "businesses")),
    lambda s, d: reviews.review_enrichment(*t(s, d, "reviews", "businesses", "users")),
    lambda s, d: users.friend_edges(*t(s, d, "users")),
])
def test_reports_run_in_the_jvm_without_products(spark, sf001, build):
    plan = plan_text(build(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf001):
    df = trending.recent_positive_reviews_job(spark, sf001, DEFAULT_AS_OF)
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(stars), GreaterThan(stars,3.0)" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "text" not in scan.split("ReadSchema")[1]


def test_top_k_per_city_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(reviews.top_businesses_per_city_job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_components_whatever_the_order_along_a_path(spark):
    import random

    graphs = [[("a", "d"), ("d", "c"), ("c", "e"), ("e", "b")]]
    for seed in range(3):
        rng = random.Random(seed)
        graphs.append([(f"v{rng.randrange(30):02d}", f"v{rng.randrange(30):02d}") for _ in range(25)])
    for edges in graphs:
        vertices = sorted({v for edge in edges for v in edge})
        got = dict(map(tuple, connected_components(
            spark.createDataFrame([(v,) for v in vertices], "vertex string"),
            spark.createDataFrame(edges, "u string, v string")).collect()))
        assert got == union_find(vertices, edges)


@pytest.mark.parametrize("report", [words.word_document_frequency, words.business_keywords])
def test_tokens_are_counted_before_they_are_exchanged(spark, sf001, report):
    plan = report(tables.reviews(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(review_id#\d+, .*token#", plan)


def test_checkin_lists_of_one_file_are_parsed_by_several_tasks(spark):
    rows = [(f"b{i}", "2021-03-04 05:06:07, 2021-03-05 05:06:07") for i in range(40)]
    one = spark.createDataFrame(rows, "business_id string, date string").coalesce(1)
    parsed = checkins.checkin_events(one).select("business_id", F.spark_partition_id().alias("task")).collect()
    assert len(parsed) == 80 and len({r["task"] for r in parsed}) > 1


def test_followers_of_a_popular_friend_share_its_list(spark):
    # Made-up friendships: everybody follows two users who like thousands of businesses.
    people, liked = 3000, 3000
    users = spark.range(people).selectExpr("concat('u', id) AS user_id", "concat('star1, star2, u', (id + 1) % 3000) AS friends")
    long = spark.range(2 * liked).selectExpr(f"concat('star', 1 + id div {liked}) AS user_id",
                                             f"concat('b', 10000 + id % {liked} + 2998 * (id div {liked})) AS business_id")
    own = spark.range(people).selectExpr("concat('u', id) AS user_id", "concat('b', 10000 + id) AS business_id")
    reviews = long.union(own).selectExpr("*", "5.0D AS stars")
    found = friends_favourites(users, reviews, 3)
    assert found.count() == 3 * people
    assert [tuple(r)[1:] for r in found.where("user_id = 'u7'").orderBy("rank").collect()] == [
        (1, "b10008", 2), (2, "b12998", 2), (3, "b12999", 2)]
    assert [tuple(r)[1:] for r in found.where("user_id = 'u2997'").orderBy("rank").collect()] == [
        (1, "b12998", 3), (2, "b12999", 2), (3, "b10000", 1)]
