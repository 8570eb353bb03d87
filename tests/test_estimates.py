"""Estimated counts and samples against exact figures over the same tables."""

from pyspark.sql import functions as F

from revlens.plans import reviews
from revlens.sources import tables


def test_estimated_reviewers_are_close(spark, sf001):
    rows = tables.reviews(spark, sf001)
    exact = dict(rows.where("business_id IS NOT NULL AND user_id IS NOT NULL").groupBy("business_id")
                 .agg(F.count_distinct("user_id")).collect())
    estimated = dict(map(tuple, reviews.approx_distinct_reviewers(rows).collect()))
    assert estimated.keys() == exact.keys()
    # Five standard deviations, and one reviewer for rounding.
    assert all(abs(estimated[b] - n) <= 1 + 0.05 * n for b, n in exact.items())


def test_samples_have_their_size_and_repeat(spark, sf001):
    rows = tables.reviews(spark, sf001)
    sizes = dict(rows.where("stars IS NOT NULL").groupBy("stars").agg(F.count_distinct("review_id")).collect())
    shares = {1.0: 0.5, 5.0: 0.2}
    sample = {tuple(r) for r in reviews.sample_reviews_by_stars(rows, shares).collect()}
    assert {stars for _, stars in sample} == set(shares)
    for stars, share in shares.items():
        spread = (sizes[stars] * share * (1 - share)) ** 0.5
        assert abs(sum(s == stars for _, s in sample) - share * sizes[stars]) <= 5 * spread
    assert sample == {tuple(r) for r in reviews.sample_reviews_by_stars(rows.repartition(7), shares).collect()}
    assert sample != {tuple(r) for r in reviews.sample_reviews_by_stars(rows, shares, seed=7).collect()}
