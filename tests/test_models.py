"""Models on a planted signal; ids, texts and ratings are made up for the tests."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revlens import schemas
from revlens.ml import best_scores, classifier, recommender
from revlens.operators.indexing import frequency_index


@pytest.fixture(scope="module")
def reviews(spark):
    rows = []
    for i in range(400):
        good = i % 3 != 0
        text = ("lovely tasty wonderful staff" if good else "awful bland rude staff") + f" visit{i % 7}"
        user, biz = f"u{i % 40}", f"b{i % 25}"
        stars = 5.0 if good else 1.0
        rows.append((f"r{i}", user, biz, stars, 0, 0, 0, text, "2021-01-01 00:00:00"))
    return spark.createDataFrame(rows, schemas.REVIEW)


def test_classifier_learns_and_reloads(spark, reviews, scratch):
    path = f"{scratch}/review_classifier_model"
    trained = classifier.train_and_save(reviews, path)
    assert trained.rows_used == 400
    assert trained.train_auc > 0.95
    a = classifier.score(trained.model, reviews).orderBy("review_id").collect()
    b = classifier.score(PipelineModel.load(path), reviews).orderBy("review_id").collect()
    assert a == b
    agree = sum((r["prediction"] == 1.0) == (int(r["review_id"][1:]) % 3 != 0) for r in a)
    assert agree / len(a) > 0.95


def test_frequency_index_is_dense_and_ranked(spark):
    df = spark.createDataFrame([("u2",), ("u1",), ("u3",), ("u3",)], "user_id string").repartition(3)
    got = sorted((r["user_index"], r["user_id"]) for r in frequency_index(df, "user_id", "user_index").collect())
    assert got == [(0, "u3"), (1, "u1"), (2, "u2")]


def test_recommender_predicts_and_reloads(spark, reviews, scratch):
    path = f"{scratch}/review_recommender_model"
    trained = recommender.train_and_save(reviews, path)
    assert (trained.rows_used, trained.users, trained.businesses) == (400, 40, 25)
    stats = reviews.agg(F.stddev_pop("stars")).first()[0]
    assert trained.train_rmse < stats
    loaded = recommender.Recommender.load(spark, path)
    pairs = reviews.select("user_id", "business_id").distinct()
    a = sorted(map(tuple, trained.model.predict(pairs).select("user_id", "business_id", "prediction").collect()))
    b = sorted(map(tuple, loaded.predict(pairs).select("user_id", "business_id", "prediction").collect()))
    assert a == b and all(p >= 0 for _, _, p in a)
    unknown = spark.createDataFrame([("nobody", "b1")], "user_id string, business_id string")
    assert loaded.predict(unknown).count() == 0
    recs = loaded.recommend(3).collect()
    assert len(recs) == 40 * 3
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["score"]))
    for ranked in by_user.values():
        scores = [s for _, s in sorted(ranked)]
        assert scores == sorted(scores, reverse=True)


def test_quality_bars_on_the_tables(spark, sf001):
    from revlens.sources import tables

    reviews = tables.reviews(spark, sf001)
    scored = classifier.score_reviews_job(spark, sf001)
    truth = (reviews.dropDuplicates(["review_id"]).where(F.col("stars").isNotNull())
             .select("review_id", (F.col("stars") > 3).alias("positive")))
    agree = (scored.join(truth, "review_id")
             .agg(F.avg(((F.col("prediction") == 1.0) == F.col("positive")).cast("double"))).first()[0])
    assert agree >= 0.8
    assert classifier.train_review_classifier_job(spark, sf001).first()["train_auc"] >= 0.85
    assert classifier.evaluate_review_classifier_job(spark, sf001).first()["test_auc"] >= 0.85
    rated = reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                          & F.col("stars").isNotNull())
    std = rated.agg(F.stddev_pop("stars")).first()[0]
    assert recommender.train_review_recommender_job(spark, sf001).first()["train_rmse"] < std
    held_out = recommender.evaluate_review_recommender_job(spark, sf001).first()
    assert held_out["test_rows"] > 0 and held_out["test_rmse"] < held_out["baseline_rmse"]


def test_training_cap_is_an_option(spark, reviews):
    rows = classifier.training_rows(reviews, max_rows=50)
    assert rows.count() == 50
    assert classifier.training_rows(reviews).count() == 400


def test_equal_scores_rank_the_smaller_business_first(spark):
    names = ["ba", "bb", "bc", *[f"x{i:02d}" for i in range(20)]]
    rows = [(f"u{i}", b, 5.0) for i in range(4) for b in names]
    model = recommender.fit(spark.createDataFrame(rows, "user_id string, business_id string, stars float"))
    one = model.als.itemFactors.first()["features"]
    factors = {tuple(r["features"]) for r in model.als.itemFactors.collect()}
    assert len(factors) == 1 and one, "all businesses are rated alike"
    assert {r["business_id"] for r in model.recommend(1).collect()} == {"ba"}


def test_recommendations_are_scored_in_groups_of_bounded_size(spark, reviews, monkeypatch):
    for name, size in (("USERS_PER_GROUP", 16), ("ITEMS_PER_GROUP", 10), ("USER_BLOCK", 5), ("ITEM_BLOCK", 4)):
        monkeypatch.setattr(best_scores, name, size)
    model = recommender.fit(recommender.rating_rows(reviews))
    pairs = model.users.select("user_id").crossJoin(model.businesses.select("business_id"))
    expected = {}
    for r in model.predict(pairs).collect():
        expected.setdefault(r["user_id"], []).append((-r["prediction"], r["business_id"]))
    recs = model.recommend(4)
    got = {}
    for r in recs.orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((-r["score"], r["business_id"]))
    assert set(got) == set(expected)
    for user, best in expected.items():
        wanted = sorted(best)[:4]
        assert [b for _, b in got[user]] == [b for _, b in wanted]
        assert [s for s, _ in got[user]] == pytest.approx([s for s, _ in wanted], rel=1e-6)


def test_blocks_grow_with_the_ratings():
    assert recommender.rating_blocks(1000) == 10
    assert recommender.rating_blocks(50 * recommender.RATINGS_PER_BLOCK) == 50
    assert recommender.rating_blocks(10**12) == recommender.rating_blocks(10**13) == recommender.MAX_BLOCKS
