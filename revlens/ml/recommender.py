"""Business recommender: explicit-feedback matrix factorisation of stars.

Users and businesses get dense integer indexes by descending frequency
(distributed index tables, see :mod:`revlens.operators.indexing`); ALS then
factorises the stars with rank 10, regularisation 0.2, non-negative factors,
8 iterations and a fixed seed.  Pairs with an unknown user or business get
no prediction.  A saved model is the ALS model plus both index tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.ml.best_scores import best_items
from revlens.ml.split import in_test_set
from revlens.operators.indexing import frequency_index
from revlens.session import new_work_folder
from revlens.sources import tables

RANK = 10
REG_PARAM = 0.2
MAX_ITER = 8
SEED = 42
#: Ratings that one block of users or businesses should hold.
RATINGS_PER_BLOCK = 1_000_000
#: Every task keeps a buffer for each block of the other side, so their number is bounded.
MAX_BLOCKS = 500


@dataclass
class Recommender:
    """A fitted factorisation with the id indexes it was trained with."""
    als: ALSModel
    users: DataFrame        # user_id, user_index
    businesses: DataFrame   # business_id, business_index

    def save(self, path: str) -> None:
        self.als.write().overwrite().save(f"{path}/als")
        self.users.write.mode("overwrite").parquet(f"{path}/users")
        self.businesses.write.mode("overwrite").parquet(f"{path}/businesses")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Recommender":
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                   spark.read.parquet(f"{path}/businesses"))

    def index(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_index`` and ``business_index``; unknown ids drop out."""
        return pairs.join(self.users, "user_id").join(self.businesses, "business_id")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (with ``user_id, business_id``) plus ``prediction``, for
        pairs whose user and business are both known."""
        return self.als.transform(self.index(pairs)).where(~F.isnan("prediction"))

    def recommend(self, k: int = 10) -> DataFrame:
        """Top ``k`` businesses per known user: ``user_id, rank, business_id,
        score``; equal scores rank the smaller business id first."""
        users = self.users.join(self.als.userFactors, F.col("user_index") == F.col("id"))
        businesses = self.businesses.join(self.als.itemFactors, F.col("business_index") == F.col("id"))
        return best_items(users.select(F.col("user_id").alias("name"), F.col("user_index").alias("index"), "features"),
                          businesses.select(F.col("business_id").alias("name"), F.col("business_index").alias("index"),
                                            "features"), k).toDF("user_id", "rank", "business_id", "score")


def rating_rows(reviews: DataFrame) -> DataFrame:
    """Ratings with both ids and stars, repeats kept."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                          & F.col("stars").isNotNull())
            .select("user_id", "business_id", F.col("stars").cast("float").alias("stars")))


def rating_blocks(ratings: int) -> int:
    """Blocks that users and businesses are divided into, so that a task
    holds about :data:`RATINGS_PER_BLOCK` ratings, until there are
    :data:`MAX_BLOCKS`; beyond that blocks grow with the ratings."""
    return min(MAX_BLOCKS, max(10, -(-ratings // RATINGS_PER_BLOCK)))


def als_estimator(rank: int = RANK, reg_param: float = REG_PARAM, max_iter: int = MAX_ITER,
                  seed: int = SEED, blocks: int = 10) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg_param, nonnegative=True,
               coldStartStrategy="drop", userCol="user_index", itemCol="business_index",
               ratingCol="stars", seed=seed, numUserBlocks=blocks, numItemBlocks=blocks)


def index_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(indexed ratings, user index, business index)`` for ``ratings``."""
    users = frequency_index(ratings, "user_id", "user_index").select("user_id", "user_index")
    businesses = (frequency_index(ratings, "business_id", "business_index")
                  .select("business_id", "business_index"))
    return ratings.join(users, "user_id").join(businesses, "business_id"), users, businesses


def fit(ratings: DataFrame, **params) -> Recommender:
    """Index the ids of ``ratings`` and fit the factorisation."""
    indexed, users, businesses = index_ratings(ratings)
    indexed = indexed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        als = als_estimator(**params, blocks=rating_blocks(indexed.count())).fit(indexed)
    finally:
        indexed.unpersist()
    return Recommender(als, users, businesses)


def rmse(predictions: DataFrame) -> float:
    return RegressionEvaluator(metricName="rmse", labelCol="stars",
                               predictionCol="prediction").evaluate(predictions)


@dataclass
class TrainedRecommender:
    model: Recommender
    rows_used: int
    users: int
    businesses: int
    train_rmse: float


def train(reviews: DataFrame, **params) -> TrainedRecommender:
    """Fit on all usable ratings and measure the fit on them.  The indexed
    ratings are persisted once and serve the fit, the counts and the error,
    so the ratings are joined to the id indexes only once."""
    indexed, users, businesses = index_ratings(rating_rows(reviews))
    indexed = indexed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        als = als_estimator(**params, blocks=rating_blocks(indexed.count())).fit(indexed)
        stats = indexed.agg(F.count(F.lit(1)).alias("n"),
                            F.countDistinct("user_index").alias("u"),
                            F.countDistinct("business_index").alias("b")).first()
        err = rmse(als.transform(indexed).where(~F.isnan("prediction")))
    finally:
        indexed.unpersist()
    model = Recommender(als, users, businesses)
    return TrainedRecommender(model, int(stats["n"]), int(stats["u"]), int(stats["b"]), err)


def train_and_save(reviews: DataFrame, path: str) -> TrainedRecommender:
    """Train and save at ``path``, replacing an earlier model."""
    trained = train(reviews)
    trained.model.save(path)
    return trained


def evaluate(reviews: DataFrame, **params) -> DataFrame:
    """Hold-out quality: distinct rated reviews split by a stable hash of
    their id (20% test); RMSE of test reviews whose user and business are
    known, next to always predicting the training mean."""
    rated = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                           & F.col("stars").isNotNull())
             .select("review_id", "user_id", "business_id", "stars").distinct()
             .select("user_id", "business_id", F.col("stars").cast("float").alias("stars"),
                     in_test_set(F.col("review_id")).alias("is_test"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train_rows = rated.where(~F.col("is_test")).drop("is_test")
        model = fit(train_rows, **params)
        mean = train_rows.agg(F.avg("stars")).first()[0]
        predicted = model.predict(rated.where("is_test").drop("is_test"))
        row = predicted.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("stars"), 2))).alias("test_rmse"),
            F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("stars"), 2))).alias("baseline_rmse")).first()
    finally:
        rated.unpersist()
    return reviews.sparkSession.createDataFrame(
        [(row["test_rows"], row["test_rmse"], row["baseline_rmse"])],
        "test_rows bigint, test_rmse double, baseline_rmse double")


def load_or_train(reviews: DataFrame, model_path: str | None) -> Recommender:
    """The model saved at ``model_path``, or without one a new model of ``reviews``."""
    spark = reviews.sparkSession
    if model_path is None:
        model_path = f"{new_work_folder(spark, 'model')}/review_recommender_model"
        train_and_save(reviews, model_path)
    return Recommender.load(spark, model_path)


def train_review_recommender_job(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Train and save the recommender; one row of training figures."""
    path = model_path or f"{new_work_folder(spark, 'model')}/review_recommender_model"
    t = train_and_save(tables.reviews(spark, source), path)
    return spark.createDataFrame([(t.rows_used, t.users, t.businesses, t.train_rmse)],
                                 "rows_used bigint, users bigint, businesses bigint, train_rmse double")


def predict_ratings_job(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Predicted stars for every distinct reviewed (user, business) pair."""
    reviews = tables.reviews(spark, source)
    pairs = (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .select("user_id", "business_id").distinct())
    return (load_or_train(reviews, model_path).predict(pairs)
            .select("user_id", "business_id", F.col("prediction").cast("double").alias("prediction")))


def recommend_businesses_job(spark: SparkSession, source: str, k: int = 10,
                             model_path: str | None = None) -> DataFrame:
    return load_or_train(tables.reviews(spark, source), model_path).recommend(k)


def evaluate_review_recommender_job(spark: SparkSession, source: str) -> DataFrame:
    return evaluate(tables.reviews(spark, source))
