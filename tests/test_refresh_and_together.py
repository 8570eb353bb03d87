"""Refreshing tables and reports from deliveries, promoting models, and sets of liked businesses."""

import os
from collections import Counter
from itertools import combinations

import pytest

from revlens.ml import promotion
from revlens.plans import refresh
from revlens.plans.together import businesses_liked_together
from revlens.sources import reports, storage, tables, versioned
from revlens import schemas

REPORTS = {"business_by_reviews", "business_by_city", "business_by_is_open", "business_checkins", "checkin_stats",
           "top_reviews", "worst_reviews", "user_details", "trending_businesses"}


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_refresh_applies_deliveries_once(spark, sf001, scratch):
    first = {r["report"]: r for r in refresh.refresh_reports_from_deliveries_job(spark, sf001, scratch).collect()}
    assert first.keys() == REPORTS
    updated = versioned.version_path(scratch, 0)
    assert versioned.versions(spark, scratch, refresh.COMPLETE) == [0]
    for name, row in first.items():  # what the counts say holds for the written reports
        old, new = (bag(reports.scan_csv(spark, f"{folder}/{name}")) for folder in (f"{scratch}/first_reports", f"{updated}/reports"))
        assert (row["rows"], row["added"], row["removed"]) == (new.total(), (new - old).total(), (old - new).total()), name
    assert any(r["added"] for r in first.values())

    raw = tables.raw_lines(spark, sf001)
    delivered = refresh.landing.typed_rows(refresh.landing.parse_lines(raw), "review").select("review_id").distinct()
    before, after = tables.reviews(spark, sf001), tables.reviews(spark, updated)
    assert bag(after.join(delivered, "review_id", "left_anti")) == bag(before.join(delivered, "review_id", "left_anti"))
    assert after.join(delivered, "review_id", "left_semi").count() == delivered.count()

    again = refresh.refresh_reports_from_deliveries_job(spark, sf001, scratch).collect()
    assert all(r["added"] == r["removed"] == 0 for r in again)
    for name in ("businesses", "users", "reviews", "checkins"):
        assert bag(tables.load_table(spark, updated, name)) == bag(
            tables.load_table(spark, versioned.version_path(scratch, 1), name)), name


def test_changed_rows_count_copies(spark):
    old = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    new = spark.createDataFrame([(1, None), (3, "y"), (3, "y"), (2, "x")], "a int, b string")
    assert refresh.changed_rows(old, new) == (2, 1)
    assert refresh.changed_rows(old.limit(0), new.limit(0)) == (0, 0)


def test_only_a_better_model_is_promoted(spark, scratch):
    # Made-up reviews: until 2021 the words mean the opposite of what they mean later.
    rows = []
    for i in range(120):
        year, good = 2020 + i % 3, i % 2 == 0
        word = "lovely" if good == (year > 2020) else "horrid"
        rows.append((f"r{i}", f"{word} place number{i % 7}", 5.0 if good else 1.0, f"{year}-03-01 10:00:00"))
    reviews = spark.createDataFrame([*rows, rows[0], ("bad date", "x", 1.0, "2020-02-30 10:00:00")],
                                    "review_id string, text string, stars double, date string")
    won = promotion.promote_review_classifier(reviews, scratch, "2021-01-01", "2022-01-01").first()
    assert (won["current_rows"], won["challenger_rows"], won["test_rows"]) == (40, 80, 40)
    assert won["promoted"] == (won["challenger_auc"] > won["current_auc"])
    count = len(versioned.versions(spark, scratch, promotion.CURRENT))
    assert count == 1 + won["promoted"]
    # The same challenger can't beat itself, nor can a model whose save was cut short be current.
    kept = promotion.promote_review_classifier(reviews, scratch, "2021-01-01", "2022-01-01").first()
    if won["promoted"]:
        assert not kept["promoted"] and kept["current_auc"] == kept["challenger_auc"]
    os.makedirs(versioned.version_path(scratch, 99) + "/model")
    assert promotion.current_model(spark, scratch) is not None
    one_sided = promotion.promote_review_classifier(reviews.where("stars = 5 or date < '2022'"), scratch,
                                                    "2021-01-01", "2022-01-01").first()
    assert one_sided["current_auc"] is None and one_sided["promoted"] is False


def test_liked_together_matches_counting_all_sets(spark):
    likes = {f"u{i}": [b for j, b in enumerate("abcdefg") if (i * 7 + j * j) % (j + 2) < 2] for i in range(60)}
    rows = [(u, b, 5.0) for u, bs in likes.items() for b in bs] + [("u1", "z", 3.0), (None, "a", 5.0), ("u2", None, 5.0)]
    reviews = spark.createDataFrame(rows + rows[:30], "user_id string, business_id string, stars double")
    counts = Counter(s for bs in likes.values() for n in range(1, 8) for s in combinations(sorted(bs), n))
    fans = sum(bool(bs) for bs in likes.values())
    wanted = {}
    for group, users in counts.items():
        if len(group) > 1 and users >= 10:
            expected = fans
            for business in group:
                expected *= counts[business,] / fans
            wanted[group] = (users, pytest.approx(users / expected))
    assert wanted
    assert {tuple(r["businesses"]): (r["users"], r["lift"]) for r in businesses_liked_together(reviews).collect()} == wanted
    assert businesses_liked_together(reviews.limit(0)).count() == 0


def test_liked_together_with_very_long_lists(spark):
    # Made-up likes: two users like thousands of businesses, each of which has eight fans of its own.
    n = 5000
    own = spark.range(8 * n).selectExpr("concat('u', id) AS user_id", f"concat('b', id % {n}) AS business_id")
    long = spark.range(2 * n).selectExpr(f"concat('all', id div {n}) AS user_id", f"concat('b', id % {n}) AS business_id")
    both = spark.range(16).selectExpr("concat('v', id div 2) AS user_id", "concat('b', id % 2) AS business_id")
    reviews = own.union(long).union(both).selectExpr("*", "5.0D AS stars")
    assert [(r["businesses"], r["users"]) for r in businesses_liked_together(reviews).collect()] == [(["b0", "b1"], 10)]


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet", "orc"])
def test_tables_of_any_format_read_back_unchanged(spark, scratch, fmt):
    rows = [("u1", None, "a, \"b\"\nc", "", 1, None, 3.5), ("ü2", 5, " x ", None, None, None, None)]
    users = spark.createDataFrame(rows, schemas.USER)
    location = f"{scratch}/users"
    if fmt == "csv":
        reports.write_csv(users, location)
    else:
        storage.copy_table(users, location, fmt)
    options = reports.READ_OPTIONS if fmt == "csv" else None
    read = storage.scan_table(spark, location, fmt, schemas.USER, options)
    assert sorted(map(tuple, read.collect())) == sorted(rows)
    assert storage.scan_table(spark, location, fmt, schemas.USER, options, limit=1).count() == 1
