"""Report jobs over the hand-made fixture written as a source folder."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import jobs, readers
from revlens.sources import reports
from tests import fixture_tables as fx


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return fx.write_source(spark, str(tmp_path_factory.mktemp("source")))


def read_rows(spark, root, name):
    return [tuple(r) for r in reports.scan_csv_in_order(spark, os.path.join(root, name)).collect()]


def test_business_job_counts_and_order(spark, source, scratch):
    counts = dict(map(tuple, jobs.run_business_reports(spark, source, scratch).collect()))
    assert counts == {"business_by_reviews": 6, "business_by_city": 3, "business_by_is_open": 2}
    names = [r[0] for r in read_rows(spark, scratch, "business_by_reviews")]
    assert names[0] == "Delta Deli" and names[-1] == "Echo Gym"
    with pytest.raises(Exception):
        jobs.run_business_reports(spark, source, scratch)
    again = dict(map(tuple, jobs.run_business_reports(spark, source, scratch, mode="overwrite").collect()))
    assert again == counts


def test_word_job_writes_both_reports_in_order(spark, source, scratch):
    counts = dict(map(tuple, jobs.run_review_word_reports(spark, source, scratch).collect()))
    top = read_rows(spark, scratch, "top_reviews")
    worst = read_rows(spark, scratch, "worst_reviews")
    assert counts == {"top_reviews": len(top), "worst_reviews": len(worst)}
    top_counts = [int(c) for _, c in top]
    assert top_counts == sorted(top_counts, reverse=True)
    assert ("great", "2") in top and ("didn", "1") in worst


def test_all_report_jobs_and_read_back(spark, source, scratch):
    counts = dict(jobs.run_report_jobs(spark, source, scratch, as_of=fx.AS_OF))
    assert counts["trending_businesses"] == 1 and counts["user_details"] == 3
    assert counts["business_checkins"] == 4 and counts["checkin_stats"] == 6
    back = {r[0]: (r[1], r[2]) for r in readers.load_reports_back(spark, scratch).collect()}
    assert back["business_by_city"] == (3, 0)
    assert back["trending_businesses"] == (1, 0)
    assert back["checkin_stats"] == (6, 0)
    assert back["user_details"] == (3, 0)
    assert back["business_checkins"] == (4, 0)
    trending = readers.read_trending_businesses(spark, scratch).collect()
    assert [tuple(r) for r in trending] == [("Alpha Cafe", "Austin", 6, 31)]
    stats = readers.read_checkin_stats(spark, scratch).where(F.col("year") == 2019).collect()
    assert [tuple(r) for r in stats] == [(2019, 7, 3, 9)]


def test_report_job_returns_written_rows_in_order(spark, source, scratch):
    from revlens.plans import business

    rows = business.business_by_reviews_job(spark, source, scratch).collect()
    assert [r["name"] for r in rows] == ["Delta Deli", "Alpha Cafe", "Bravo, Inc", "Fox Books",
                                         "Cedar Bar", "Echo Gym"]
    assert rows[0]["stars"] == 5.0 and rows[0]["review_count"] == 3


def test_empty_partitioned_outputs_read_back_empty(spark, source, scratch):
    from revlens.plans import trending

    got = trending.trending_backfill_job(spark, source, "2015-01", "2015-02", os.path.join(scratch, "b"))
    assert got.count() == 0
    assert got.columns == ["as_of", "business_id", "name", "city", "positive_reviews", "checkins"]
    full = trending.trending_backfill_job(spark, source, "2021-01", "2021-02", os.path.join(scratch, "c"))
    assert [(str(r[0]), r[1]) for r in full.collect()] == [("2021-02-28", "b1")]
