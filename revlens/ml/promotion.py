"""Replacing the sentiment model by one trained on newer reviews, if that one is better.

Models are kept as versions; the current one is the newest whose marker was written, so a run that
stops half-way leaves the current model as it was.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import as_date_literal, strict_timestamp
from revlens.ml import classifier
from revlens.session import new_work_folder
from revlens.sources import tables, versioned

CURRENT = "_CURRENT"
SCHEMA = ("current_rows bigint, challenger_rows bigint, test_rows bigint, current_auc double, challenger_auc double, "
          "promoted boolean")


def current_model(spark: SparkSession, root: str) -> PipelineModel | None:
    """The model in use below ``root``, if there is one."""
    found = versioned.versions(spark, root, CURRENT)
    return classifier.load(f"{versioned.version_path(root, found[-1])}/model") if found else None


def make_current(model: PipelineModel, spark: SparkSession, root: str) -> None:
    """Save ``model`` as the next version and only then declare it current."""
    found = versioned.versions(spark, root, CURRENT)
    folder = versioned.version_path(root, found[-1] + 1 if found else 0)
    model.write().overwrite().save(f"{folder}/model")
    versioned.mark(spark, folder, CURRENT)


def promote_review_classifier(reviews: DataFrame, root: str, current_until: str = "2022-01-01",
                              challenger_until: str = "2022-07-01", test_until: str = "2022-12-31") -> DataFrame:
    """Train a challenger on the reviews before ``challenger_until`` and compare it with the current model on those from
    then to ``test_until``; the better one is current afterwards, the current one if they are equal.

    Without a model below ``root``, one trained on the reviews before ``current_until`` is current.
    """
    spark = reviews.sparkSession
    day = strict_timestamp(F.col("date")).cast("date")
    rows = (reviews.where(F.col("text").isNotNull() & F.col("stars").isNotNull() & day.isNotNull())
            .select("review_id", "text", "stars", day.alias("day")).distinct().persist(StorageLevel.MEMORY_AND_DISK))
    try:
        first, second, last = map(as_date_literal, (current_until, challenger_until, test_until))
        tested = F.col("day").between(second, last)
        counts = rows.agg(F.count_if(F.col("day") < first), F.count_if(F.col("day") < second), F.count_if(tested),
                          F.count_if(tested & (F.col("stars") > classifier.POSITIVE_ABOVE))).first()

        def trained(until) -> PipelineModel:
            model, featured = classifier.fit_with_features(rows.where(F.col("day") < until).select("text", "stars"))
            featured.unpersist()
            return model

        current = current_model(spark, root)
        if current is None:
            current = trained(first)
            make_current(current, spark, root)
        challenger = trained(second)
        areas = [None, None]
        if 0 < counts[3] < counts[2]:
            areas = [classifier.area_under_roc(model.transform(rows.where(tested).select("text", "stars")))
                     for model in (current, challenger)]
        promoted = areas[0] is not None and areas[1] > areas[0]
        if promoted:
            make_current(challenger, spark, root)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(*counts[:3], *areas, promoted)], SCHEMA)


def promote_review_classifier_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    return promote_review_classifier(tables.reviews(spark, source), root or new_work_folder(spark, "classifiers"))
