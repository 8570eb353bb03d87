"""Reports on the hand-made fixture, checked row by row."""

import pytest

from revlens.plans import business, checkins, trending, users, words
from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def t(spark):
    return fx.frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_business_by_reviews_order(t):
    names = [r[0] for r in rows(business.business_by_reviews(t["businesses"]))]
    assert names[0] == "Delta Deli"
    assert names[1:3] == ["Alpha Cafe", "Bravo, Inc"]
    assert names[3:] == ["Fox Books", "Cedar Bar", "Echo Gym"]


def test_business_by_city(t):
    got = rows(business.business_by_city(t["businesses"]))
    assert got[0] == ("Austin", 3)
    assert sorted(got[1:], key=repr) == sorted([("Boston", 2), (None, 1)], key=repr)


def test_business_by_is_open(t):
    assert sorted(rows(business.business_by_is_open(t["businesses"]))) == [(0, 2), (1, 4)]


def test_business_checkins(t):
    got = rows(checkins.business_checkins(t["businesses"], t["checkins"]))
    assert got == [("Alpha Cafe", "Austin", 1, 120, 4.5, 32), ("Fox Books", "Boston", 1, 40, 4.0, 31),
                   ("Bravo, Inc", "Austin", 0, 80, 4.5, 30), ("Cedar Bar", "Boston", 1, 10, 3.0, 4)]


def test_checkin_stats(t):
    got = sorted(rows(checkins.checkin_stats(t["checkins"], t["businesses"])), key=repr)
    assert got == sorted([("b1", "Austin", 2021, 1, 15, 18), ("b2", "Austin", 2020, 3, 1, 12),
                          ("b3", "Boston", 2019, 7, 3, 9), ("b4", None, 2021, 2, 1, 8),
                          ("b6", "Boston", 2020, 12, 24, 10), (None, None, 2020, 6, 5, 7)], key=repr)


def test_top_reviews(t):
    got = dict(rows(words.top_reviews(t["word_reviews"])))
    assert got == {"great": 2, "": 1, "best": 1, "food": 1, "service": 1}


def test_worst_reviews(t):
    got = dict(rows(words.worst_reviews(t["word_reviews"])))
    assert got == {"42": 1, "_bar": 1, "caf": 1, "didn": 1, "food": 1, "like": 1}


def test_user_details(t):
    got = sorted(rows(users.user_details(t["users"], fx.AS_OF)))
    assert got == [("u1", 12, 3.91, 11, 2), ("u2", 1, 5.0, 0, 1), ("u3", 0, 1.0, 1, 1)]


def test_recent_positive_reviews_thresholds(t):
    got = rows(trending.recent_positive_reviews(t["reviews"], fx.AS_OF))
    b1_ages = sorted(m for b, s, m in got if b == "b1")
    assert b1_ages == [0, 0, 0, 0, 0, 12]


def test_recent_checkins(t):
    got = sorted(rows(checkins.recent_checkins(t["checkins"], fx.AS_OF)))
    assert got == [("b1", 31), ("b4", 40), ("b6", 31)]


def test_trending_businesses(t):
    got = rows(trending.trending_businesses(t["reviews"], t["checkins"], t["businesses"], fx.AS_OF))
    assert got == [("b1", "Alpha Cafe", "Austin", 6, 31)]


def test_trending_backfill_matches_cut_data(t):
    got = rows(trending.trending_backfill(t["reviews"], t["checkins"], t["businesses"],
                                          "2021-01", "2021-02"))
    assert sorted((str(a), b, n, c) for a, b, _, _, n, c in got) == [
        ("2021-02-28", "b1", 6, 31)]
