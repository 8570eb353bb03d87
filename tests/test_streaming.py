"""Streaming jobs over files the tests deliver in several arrivals, with a
stop and restart in between; results must equal the batch reports."""

import os
import time

import pytest
from pyspark.sql import functions as F

from revlens import schemas
from revlens.plans import words
from revlens.streaming import jobs
from revlens.streaming.runner import SHUFFLE_PARTITIONS, state_partitions
from tests import fixture_tables as fx


def deliver(df, folder, parts):
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).write.mode("append").parquet(folder)


def test_word_counts_survive_restart(spark, scratch):
    reviews = fx.frames(spark)["word_reviews"].unionByName(fx.frames(spark)["reviews"])
    half_a = reviews.where(F.pmod(F.xxhash64("review_id"), F.lit(2)) == 0)
    half_b = reviews.where(F.pmod(F.xxhash64("review_id"), F.lit(2)) == 1)
    folder, root = f"{scratch}/in", f"{scratch}/out"
    deliver(half_a, folder, 2)
    jobs.stream_review_word_counts(spark, folder, root, max_files_per_trigger=1)
    deliver(half_b, folder, 2)
    got = jobs.stream_review_word_counts(spark, folder, root, max_files_per_trigger=1)
    want = ([("positive", w, n) for w, n in words.top_reviews(reviews).collect()]
            + [("negative", w, n) for w, n in words.worst_reviews(reviews).collect()])
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_review_counts_ignore_redelivered_ids(spark, scratch):
    reviews = fx.frames(spark)["reviews"]
    folder, root = f"{scratch}/in", f"{scratch}/out"
    reviews.write.mode("append").parquet(folder)
    jobs.stream_business_review_counts(spark, folder, root)
    reviews.limit(5).write.mode("append").parquet(folder)
    got = {r[0]: (r[1], r[2]) for r in jobs.stream_business_review_counts(spark, folder, root).collect()}
    assert got == {"b1": (8, 7), "b2": (6, 6), "b4": (6, 6), "b6": (5, 5)}


def test_state_has_fewer_partitions_than_large_shuffles(spark, scratch):
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    fx.frames(spark)["reviews"].write.parquet(f"{scratch}/in")
    spark.conf.set(SHUFFLE_PARTITIONS, "100")
    try:
        few = state_partitions(spark)
        jobs.stream_business_review_counts(spark, f"{scratch}/in", f"{scratch}/out")
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "100"
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    stores = [name for name in os.listdir(f"{scratch}/out/checkpoint/state/0") if name.isdigit()]
    assert len(stores) == few < 100


def test_daily_checkins(spark, scratch):
    checkins = fx.frames(spark)["checkins"]
    folder, root = f"{scratch}/in", f"{scratch}/out"
    deliver(checkins, folder, 3)
    got = {(r[0], str(r[1])): r[2] for r in
           jobs.stream_daily_checkins(spark, folder, root, max_files_per_trigger=1).collect()}
    assert got[("b1", "2021-01-15")] == 31 and got[("b4", "2021-02-01")] == 40
    assert sum(got.values()) == 32 + 30 + 4 + 40 + 31 + 1


def test_late_rows_are_dropped_and_counted(spark, scratch):
    rows = [(f"r{i}", "u", "b1", 5.0, 0, 0, 0, "ok", d) for i, d in enumerate(
        ["2021-01-01 10:05:00", "2021-01-01 15:00:00", "2021-01-01 10:30:00"])]
    folder, root = f"{scratch}/in", f"{scratch}/out"
    for row in rows:
        spark.createDataFrame([row], schemas.REVIEW).write.mode("append").parquet(folder)
        # Files are picked up in modification-time order; keep the arrivals apart.
        time.sleep(1.1)
    windows = jobs.stream_late_review_windows(spark, folder, root, lateness="1 hour",
                                              max_files_per_trigger=1)
    assert [tuple(r)[1:] for r in jobs.uncounted_reviews(spark, root).collect()] == [("late", 1)]
    assert windows.where(F.hour("window_start") == 10).agg(F.sum("reviews")).first()[0] == 1


def test_every_late_row_is_reported_and_future_dates_make_none_late(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    arrivals = [["2021-01-01 10:05:00", "2031-01-01 00:00:00"], ["2021-01-01 15:00:00"],
                ["2021-01-01 10:10:00", "2021-01-01 10:20:00", "2021-01-01 10:30:00", "2021-01-01 14:30:00"],
                ["2021-01-02 00:00:00"]]
    for dates in arrivals:
        rows = [(d, "u", "b1", 5.0, 0, 0, 0, "ok", d) for d in dates]
        spark.createDataFrame(rows, schemas.REVIEW).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    windows = jobs.stream_late_review_windows(spark, folder, root, "1 hour", "2022-01-01", 1)
    counts = {(r["reason"], r["reviews"]) for r in jobs.uncounted_reviews(spark, root).collect()}
    assert counts == {("future", 1), ("late", 3)}
    assert {(r[1].hour, r[3]) for r in windows.withColumn(
        "window_start", F.col("window_start").cast("timestamp_ntz")).collect()} == {(10, 1), (14, 1), (15, 1)}


def test_stream_landing_counts_each_line_once(spark, scratch):
    from tests.test_io import raw_frame

    raw = raw_frame(spark)
    folder, root = f"{scratch}/in", f"{scratch}/out"
    deliver(raw, folder, 2)
    jobs.stream_land_raw_lines(spark, folder, root, max_files_per_trigger=1)
    raw.write.mode("append").parquet(folder)
    counts = {r[0]: tuple(r[1:]) for r in jobs.stream_land_raw_lines(spark, folder, root).collect()}
    assert counts == {"business": (6, 2, 4), "user": (2, 1, 1), "review": (1, 1, 0), "checkin": (1, 0, 1)}


def test_changelog_compaction_and_replay(spark, scratch):
    from revlens.streaming.runner import changelog_sink, latest_rows

    sink = changelog_sink(scratch, ["k"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 7)], [("a", 9)]]
    for i, rows in enumerate(batches):
        sink(spark.createDataFrame(rows, "k string, n bigint"), i)
    sink(spark.createDataFrame(batches[3], "k string, n bigint"), 3)
    got = dict(map(tuple, latest_rows(spark, scratch, ["k"]).collect()))
    assert got == {"a": 9, "b": 7, "c": 5}


def test_trending_windows(spark, scratch):
    f = fx.frames(spark)
    reviews_in, checkins_in, root = f"{scratch}/r", f"{scratch}/c", f"{scratch}/out"
    f["reviews"].write.parquet(reviews_in)
    f["checkins"].write.parquet(checkins_in)
    # No 365-day window holds both 2020-02-01 and 2021-02-01, so b1 has at
    # most 5 positive reviews in one window; b4 has no city.
    got = jobs.stream_trending_businesses(spark, reviews_in, checkins_in, f["businesses"], root,
                                          min_reviews=4, min_checkins=30)
    rows = got.collect()
    assert {r["business_id"] for r in rows} == {"b1", "b6"}
    assert all(r["positive_reviews"] > 4 and r["checkins"] > 30 for r in rows)


def test_long_running_query_picks_up_new_files(spark, scratch):
    from revlens.streaming.runner import latest_rows

    checkins = fx.frames(spark)["checkins"]
    folder, root = f"{scratch}/in", f"{scratch}/out"
    checkins.where("business_id = 'b3'").write.mode("append").parquet(folder)
    query = jobs.start_daily_checkins(spark, folder, root, processing_time="1 second")
    try:
        query.processAllAvailable()
        checkins.where("business_id = 'b9'").write.mode("append").parquet(folder)
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r[0], str(r[1])): r[2] for r in latest_rows(spark, f"{root}/counts", ["business_id", "day"]).collect()}
    assert got[("b9", "2020-06-05")] == 1 and got[("b3", "2019-05-01")] == 1


def test_landing_an_empty_folder(spark, scratch):
    import os

    folder = f"{scratch}/in"
    os.makedirs(folder)
    counts = jobs.stream_land_raw_lines(spark, folder, f"{scratch}/out")
    assert counts.count() == 0


def test_trending_windows_miss_no_old_events(spark, sf001, scratch):
    from revlens.sources import tables

    reviews, checkins = tables.reviews(spark, sf001), tables.checkins(spark, sf001)
    reviews.repartition(4).write.parquet(f"{scratch}/r")
    checkins.repartition(4).write.parquet(f"{scratch}/c")
    got = jobs.stream_trending_businesses(spark, f"{scratch}/r", f"{scratch}/c", tables.businesses(spark, sf001),
                                          f"{scratch}/out", max_files_per_trigger=1)
    whole = jobs.trending_window_counts(jobs.daily_trend_events(reviews, checkins)).where(
        (F.col("positive_reviews") > 5) & (F.col("checkins") > 30))
    named = tables.businesses(spark, sf001).where(F.col("name").isNotNull() & F.col("city").isNotNull())
    columns = ["business_id", "window_start", "positive_reviews", "checkins"]
    expected = whole.join(named.select("business_id"), "business_id").select(columns)
    assert sorted(map(tuple, got.select(columns).collect())) == sorted(map(tuple, expected.collect()))
