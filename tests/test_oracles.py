"""Each report against its reference SQL, run by DuckDB over the same
Parquet tables at scale factor 0.01."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import types as T

from revlens import schemas
from revlens.plans import (business, checkins, circles, daily_words, history, nearby, quality, reviewers, reviews,
                           snapshots, trending, users, words)
from revlens.sources import landing
from revlens.plans.params import DEFAULT_AS_OF

AS_OF = DEFAULT_AS_OF.isoformat()
TABLES = ("businesses", "users", "reviews", "checkins", "raw_lines")
PROFILE_COLUMNS = {t: [(f.name, isinstance(f.dataType, T.StringType)) for f in schemas.TABLES[t].fields]
                   for t in TABLES[:4]}

CASES = {
    "business_by_reviews": (business.business_by_reviews_job, business.BUSINESS_BY_REVIEWS_SQL),
    "business_by_city": (business.business_by_city_job, business.BUSINESS_BY_CITY_SQL),
    "business_by_is_open": (business.business_by_is_open_job, business.BUSINESS_BY_IS_OPEN_SQL),
    "business_checkins": (checkins.business_checkins_job, checkins.BUSINESS_CHECKINS_SQL),
    "checkin_stats": (checkins.checkin_stats_job, checkins.CHECKIN_STATS_SQL),
    "recent_checkins": (checkins.recent_checkins_job, checkins.recent_checkins_sql(AS_OF)),
    "checkin_events": (checkins.checkin_events_job, checkins.CHECKIN_EVENTS_SQL),
    "checkin_hour_profile": (checkins.checkin_hour_profile_job, checkins.CHECKIN_HOUR_PROFILE_SQL),
    "top_reviews": (words.top_reviews_job, words.top_reviews_sql()),
    "worst_reviews": (words.worst_reviews_job, words.worst_reviews_sql()),
    "word_sentiment_counts": (words.word_sentiment_counts_job, words.word_sentiment_counts_sql()),
    "word_document_frequency": (words.word_document_frequency_job, words.WORD_DOCUMENT_FREQUENCY_SQL),
    "approx_top_words": (words.approx_top_words_job, words.approx_top_words_sql()),
    "user_details": (users.user_details_job, users.user_details_sql(AS_OF)),
    "user_tenure_cohorts": (users.user_tenure_cohorts_job, users.USER_TENURE_COHORTS_SQL),
    "friend_edges": (users.friend_edges_job, users.FRIEND_EDGES_SQL),
    "friends_favourites": (users.friends_favourites_job, users.FRIENDS_FAVOURITES_SQL),
    "business_keywords": (words.business_keywords_job, words.BUSINESS_KEYWORDS_SQL),
    "recent_positive_reviews": (trending.recent_positive_reviews_job,
                                trending.recent_positive_reviews_sql(AS_OF)),
    "trending_businesses": (trending.trending_businesses_job, trending.trending_businesses_sql(AS_OF)),
    "business_review_summary": (reviews.business_review_summary_job, reviews.BUSINESS_REVIEW_SUMMARY_SQL),
    "business_star_drift": (reviews.business_star_drift_job, reviews.BUSINESS_STAR_DRIFT_SQL),
    "user_review_reconciliation": (reviews.user_review_reconciliation_job,
                                   reviews.USER_REVIEW_RECONCILIATION_SQL),
    "duplicate_reviews": (reviews.duplicate_reviews_job, reviews.DUPLICATE_REVIEWS_SQL),
    "latest_review_per_pair": (reviews.latest_review_per_pair_job, reviews.LATEST_REVIEW_PER_PAIR_SQL),
    "monthly_review_volume": (reviews.monthly_review_volume_job, reviews.MONTHLY_REVIEW_VOLUME_SQL),
    "sentiment_share_by_city": (reviews.sentiment_share_by_city_job, reviews.SENTIMENT_SHARE_BY_CITY_SQL),
    "approx_star_quantiles_by_city": (reviews.approx_star_quantiles_by_city_job,
                                      reviews.APPROX_STAR_QUANTILES_BY_CITY_SQL),
    "top_businesses_per_city": (reviews.top_businesses_per_city_job, reviews.TOP_BUSINESSES_PER_CITY_SQL),
    "city_business_stats": (reviews.city_business_stats_job, reviews.CITY_BUSINESS_STATS_SQL),
    "review_length_by_stars": (reviews.review_length_by_stars_job, reviews.REVIEW_LENGTH_BY_STARS_SQL),
    "review_enrichment": (reviews.review_enrichment_job, reviews.REVIEW_ENRICHMENT_SQL),
    "business_activity_timeline": (reviews.business_activity_timeline_job,
                                   reviews.BUSINESS_ACTIVITY_TIMELINE_SQL),
    "orphan_references": (quality.orphan_references_job, quality.ORPHAN_REFERENCES_SQL),
    "category_business_stats": (business.category_business_stats_job, business.CATEGORY_BUSINESS_STATS_SQL),
    "review_votes_by_stars": (reviews.review_votes_by_stars_job, reviews.REVIEW_VOTES_BY_STARS_SQL),
    "category_monthly_reviews": (reviews.category_monthly_reviews_job, reviews.CATEGORY_MONTHLY_REVIEWS_SQL),
    "checkin_weekday_profile": (checkins.checkin_weekday_profile_job, checkins.CHECKIN_WEEKDAY_PROFILE_SQL),
    "trending_backfill": (trending.trending_backfill_job, trending.trending_backfill_sql()),
    "land_raw_datasets": (landing.land_raw_datasets_job, landing.landing_counts_sql()),
    "merge_business_snapshots": (snapshots.merge_business_snapshots_job,
                                 snapshots.merge_snapshots_sql("business")),
    "merge_user_snapshots": (snapshots.merge_user_snapshots_job, snapshots.merge_snapshots_sql("user")),
    "merge_daily_word_counts": (daily_words.merge_daily_word_counts_job, words.top_reviews_sql()),
    "friend_triangles": (circles.friend_triangles_job, circles.FRIEND_TRIANGLES_SQL),
    "reviewer_retention": (reviewers.reviewer_retention_job, reviewers.reviewer_retention_sql(AS_OF)),
    "visits_around_reviews": (reviewers.visits_around_reviews_job, reviewers.VISITS_AROUND_REVIEWS_SQL),
    "nearby_competitors": (nearby.nearby_competitors_job, nearby.NEARBY_COMPETITORS_SQL),
    "business_listing_history": (history.business_listing_history_job, history.BUSINESS_LISTING_HISTORY_SQL),
    "reviews_with_listing_then": (history.reviews_with_listing_then_job, history.REVIEWS_WITH_LISTING_THEN_SQL),
    "table_quality_profile": (quality.table_quality_profile_job,
                              quality.table_quality_profile_sql(PROFILE_COLUMNS)),
}


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    return value


def as_bag(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    job, sql = CASES[name]
    got = as_bag(job(spark, sf001).collect())
    want = as_bag(duck_sf001.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module")
def odd_dir(data_root):
    """A small copy of the tables with extra nulls, repeated rows and keys,
    when the test data holds one."""
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables in the test data")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert as_bag(job(spark, odd_dir).collect()) == as_bag(duck(odd_dir).execute(sql).fetchall())
