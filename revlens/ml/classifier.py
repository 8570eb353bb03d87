"""Review sentiment classifier: predicts ``stars > 3`` from review text.

Features: lower-cased tokens between runs of non-alphanumeric characters
(underscores split too), kept when at least 4 characters long; token counts
hashed into 5,000 buckets and weighted by inverse document frequency with a
minimum document frequency of 5.  Model: unregularised binary logistic
regression with at most 80 iterations.  Stop words are not removed by
default, matching the features the model was designed with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDF, Binarizer, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.ml.split import in_test_set
from revlens.session import new_work_folder
from revlens.sources import tables

NUM_FEATURES = 5000
MIN_DOC_FREQ = 5
MAX_ITER = 80
MIN_TOKEN_LENGTH = 4
POSITIVE_ABOVE = 3.0


def sentiment_pipeline(num_features: int = NUM_FEATURES, min_doc_freq: int = MIN_DOC_FREQ,
                       max_iter: int = MAX_ITER, remove_stop_words: bool = False) -> Pipeline:
    """The unfitted pipeline: text and stars in, ``label``, ``features``,
    ``probability`` and ``prediction`` out."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[\W_]+",
                       minTokenLength=MIN_TOKEN_LENGTH, toLowercase=True),
        Binarizer(threshold=POSITIVE_ABOVE, inputCol="stars", outputCol="label"),
    ]
    token_col = "tokens"
    if remove_stop_words:
        stages.append(StopWordsRemover(inputCol="tokens", outputCol="kept_tokens"))
        token_col = "kept_tokens"
    stages += [
        HashingTF(inputCol=token_col, outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0),
    ]
    return Pipeline(stages=stages)


def training_rows(reviews: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Reviews with text and stars, repeats kept; ``max_rows`` caps them
    (off by default) and the capped rows are spread over the cluster again."""
    rows = (reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull())
            .select("text", F.col("stars").cast("double").alias("stars")))
    if max_rows is not None:
        rows = rows.limit(max_rows).repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


@dataclass
class TrainedClassifier:
    model: PipelineModel
    rows_used: int
    positive_share: float
    train_auc: float


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label",
                                         metricName="areaUnderROC").evaluate(scored)


def fit_with_features(rows: DataFrame, **params) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline and return it with the persisted ``label, features``
    table of ``rows``.

    The feature stages are fitted first (one pass over the texts for the
    document frequencies), the feature vectors are persisted, and the
    regression iterates over those vectors; texts are not tokenised again
    for every pass.  The caller unpersists the features.
    """
    stages = sentiment_pipeline(**params).getStages()
    features_model = Pipeline(stages=stages[:-1]).fit(rows)
    featured = (features_model.transform(rows).select("label", "features")
                .persist(StorageLevel.MEMORY_AND_DISK))
    regression = stages[-1].fit(featured)
    return PipelineModel(stages=[*features_model.stages, regression]), featured


def train(reviews: DataFrame, max_rows: int | None = None, **params) -> TrainedClassifier:
    """Fit the pipeline on all usable reviews and measure it on them."""
    model, featured = fit_with_features(training_rows(reviews, max_rows), **params)
    try:
        stats = featured.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("share")).first()
        auc = area_under_roc(model.stages[-1].transform(featured))
    finally:
        featured.unpersist()
    return TrainedClassifier(model, int(stats["n"]), float(stats["share"] or 0.0), auc)


def train_and_save(reviews: DataFrame, path: str, max_rows: int | None = None) -> TrainedClassifier:
    """Train and save the model at ``path``, replacing an earlier one."""
    trained = train(reviews, max_rows)
    trained.model.write().overwrite().save(path)
    return trained


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """One row per distinct review with text: ``prediction`` (1.0 when the
    probability of a positive review exceeds 0.5) and that probability."""
    texts = (reviews.where(F.col("text").isNotNull()).select("review_id", "text").distinct()
             .withColumn("stars", F.lit(0.0)))
    p = vector_to_array(F.col("probability"))[1]
    return (model.transform(texts)
            .select("review_id", F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"),
                    p.alias("probability")))


def evaluate(reviews: DataFrame, **params) -> DataFrame:
    """Hold-out quality: distinct reviews split by a stable hash of their id
    (20% test); train on the rest, area under ROC on the test set."""
    rows = (reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull())
            .select("review_id", "text", "stars").distinct()
            .select("text", F.col("stars").cast("double").alias("stars"),
                    in_test_set(F.col("review_id")).alias("is_test"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train_rows = rows.where(~F.col("is_test"))
        test_rows = rows.where("is_test")
        model, featured = fit_with_features(train_rows, **params)
        featured.unpersist()
        auc = area_under_roc(model.transform(test_rows))
        counts = rows.agg(F.count(F.when(~F.col("is_test"), 1)).alias("train_rows"),
                          F.count(F.when(F.col("is_test"), 1)).alias("test_rows")).first()
    finally:
        rows.unpersist()
    spark = reviews.sparkSession
    return spark.createDataFrame([(counts["train_rows"], counts["test_rows"], auc)],
                                 "train_rows bigint, test_rows bigint, test_auc double")


def train_review_classifier_job(spark: SparkSession, source: str, model_path: str | None = None,
                                max_rows: int | None = None) -> DataFrame:
    """Train and save the classifier; one row of training figures."""
    path = model_path or f"{new_work_folder(spark, 'model')}/review_classifier_model"
    t = train_and_save(tables.reviews(spark, source), path, max_rows)
    return spark.createDataFrame([(t.rows_used, t.positive_share, t.train_auc)],
                                 "rows_used bigint, positive_share double, train_auc double")


def score_reviews_job(spark: SparkSession, source: str, model_path: str | None = None) -> DataFrame:
    """Score every review text with a saved classifier (trained and saved
    first when no model path is given)."""
    reviews = tables.reviews(spark, source)
    if model_path is None:
        model_path = f"{new_work_folder(spark, 'model')}/review_classifier_model"
        train_and_save(reviews, model_path)
    return score(load(model_path), reviews)


def evaluate_review_classifier_job(spark: SparkSession, source: str) -> DataFrame:
    return evaluate(tables.reviews(spark, source))
