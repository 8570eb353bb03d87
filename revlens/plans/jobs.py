"""Report jobs: each writes its reports under a sink root and returns one
row per report with its data row count.

Each report is persisted while it is written and counted from that copy,
so no report is computed twice.  A failed write
raises, so a job never reports success for a report it did not write.  The
default mode refuses existing output; ``mode="overwrite"`` replaces it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revlens.plans import business, checkins, trending, users, words
from revlens.plans.params import resolve_as_of
from revlens.session import new_work_folder
from revlens.sources import tables
from revlens.sources.reports import write_report

COUNT_SCHEMA = "report string, rows bigint"


def write_reports(reports: dict[str, DataFrame], sink: str,
                  mode: str = "errorifexists") -> list[tuple[str, int]]:
    """Write each report and return ``(name, data rows)`` pairs."""
    out = []
    for name, df in reports.items():
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_report(kept, sink, name, mode)
            out.append((name, kept.count()))
        finally:
            kept.unpersist()
    return out


def business_reports(businesses: DataFrame) -> dict[str, DataFrame]:
    return {"business_by_reviews": business.business_by_reviews(businesses),
            "business_by_city": business.business_by_city(businesses),
            "business_by_is_open": business.business_by_is_open(businesses)}


def checkin_reports(businesses: DataFrame, checkin_rows: DataFrame) -> dict[str, DataFrame]:
    return {"business_checkins": checkins.business_checkins(businesses, checkin_rows),
            "checkin_stats": checkins.checkin_stats(checkin_rows, businesses)}


def write_word_reports(reviews: DataFrame, sink: str, mode: str) -> list[tuple[str, int]]:
    """Both word reports from one pass over the review texts: the counts per
    (sentiment, word) are persisted and each report is cut from them."""
    counts = words.sentiment_word_counts(reviews).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_reports(words.split_word_reports(counts), sink, mode)
    finally:
        counts.unpersist()


def run_business_reports(spark: SparkSession, source: str, sink: str | None = None,
                         mode: str = "errorifexists") -> DataFrame:
    """Business job: the three business reports."""
    sink = sink or new_work_folder(spark, "reports")
    counts = write_reports(business_reports(tables.businesses(spark, source)), sink, mode)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def run_checkin_reports(spark: SparkSession, source: str, sink: str | None = None,
                        mode: str = "errorifexists") -> DataFrame:
    """Check-in job: business check-ins and check-in statistics."""
    sink = sink or new_work_folder(spark, "reports")
    counts = write_reports(checkin_reports(tables.businesses(spark, source),
                                           tables.checkins(spark, source)), sink, mode)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def run_review_word_reports(spark: SparkSession, source: str, sink: str | None = None,
                            mode: str = "errorifexists") -> DataFrame:
    """Review job: positive and negative word counts."""
    sink = sink or new_work_folder(spark, "reports")
    counts = write_word_reports(tables.reviews(spark, source), sink, mode)
    return spark.createDataFrame(counts, COUNT_SCHEMA)


def run_report_jobs(spark: SparkSession, source: str, sink: str, as_of=None,
                    mode: str = "errorifexists") -> list[tuple[str, int]]:
    """All nine reports of the business, check-in, review-word, user and
    trending jobs; returns ``(report, rows)`` pairs."""
    day = resolve_as_of(spark, as_of)
    b = tables.businesses(spark, source)
    c = tables.checkins(spark, source)
    r = tables.reviews(spark, source)
    u = tables.users(spark, source)
    reports = {**business_reports(b), **checkin_reports(b, c)}
    counts = write_reports(reports, sink, mode)
    counts += write_word_reports(r, sink, mode)
    counts += write_reports({"user_details": users.user_details(u, day),
                             "trending_businesses": trending.trending_businesses(r, c, b, day)},
                            sink, mode)
    return counts


def run_all_jobs(spark: SparkSession, source: str, sink: str | None = None, as_of=None,
                 mode: str = "errorifexists") -> DataFrame:
    """Every report job and both model trainings for one source, sink and
    report date.  Returns one row per output: report data rows, or for a
    model the number of rows it was trained on."""
    from revlens.ml import classifier, recommender

    sink = sink or new_work_folder(spark, "all_jobs")
    counts = run_report_jobs(spark, source, sink, as_of, mode)
    r = tables.reviews(spark, source)
    cls = classifier.train_and_save(r, f"{sink}/model/review_classifier_model")
    rec = recommender.train_and_save(r, f"{sink}/model/review_recommender_model")
    counts += [("review_classifier_model", cls.rows_used), ("review_recommender_model", rec.rows_used)]
    return spark.createDataFrame(counts, "name string, rows bigint")


def load_reports_back_job(spark: SparkSession, source: str, sink: str | None = None,
                          as_of=None) -> DataFrame:
    """Write the reports of ``source`` under ``sink`` (a fresh work folder when
    not given) and read the six readable ones back with their typed readers."""
    from revlens.plans.readers import load_reports_back

    sink = sink or new_work_folder(spark, "reports")
    run_report_jobs(spark, source, sink, as_of, mode="overwrite")
    return load_reports_back(spark, sink)


def _write_and_read(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    from revlens.plans.readers import read_report

    sink = new_work_folder(spark, "reports")
    write_report(report, sink, name)
    return read_report(spark, sink, name)


def read_business_by_city_job(spark: SparkSession, source: str) -> DataFrame:
    """Write business_by_city and read it back typed."""
    return _write_and_read(spark, "business_by_city",
                           business.business_by_city(tables.businesses(spark, source)))


def read_business_by_is_open_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_and_read(spark, "business_by_is_open",
                           business.business_by_is_open(tables.businesses(spark, source)))


def read_trending_businesses_job(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return _write_and_read(spark, "trending_businesses", trending.trending_businesses(
        tables.reviews(spark, source), tables.checkins(spark, source), tables.businesses(spark, source),
        resolve_as_of(spark, as_of)))


def read_checkin_stats_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_and_read(spark, "checkin_stats", checkins.checkin_stats(
        tables.checkins(spark, source), tables.businesses(spark, source)))


def read_user_details_job(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    return _write_and_read(spark, "user_details", users.user_details(
        tables.users(spark, source), resolve_as_of(spark, as_of)))


def read_business_checkins_job(spark: SparkSession, source: str) -> DataFrame:
    return _write_and_read(spark, "business_checkins", checkins.business_checkins(
        tables.businesses(spark, source), tables.checkins(spark, source)))
