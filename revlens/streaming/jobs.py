"""Streaming jobs: word counts, per-business review counts, daily
check-ins, late-data accounting, trending windows and raw-line landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import schemas
from revlens.functions.dates import strict_timestamp
from revlens.plans.checkins import checkin_events
from revlens.plans.words import is_positive, review_word_rows
from revlens.sources import landing
from revlens.streaming.runner import changelog_sink, file_stream, latest_rows, run, use_disk_state


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when no
    micro-batch has written it yet."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def review_word_counts(reviews: DataFrame) -> DataFrame:
    """Running counts per sentiment and word (the word rules of the batch
    word reports); state is one count per (sentiment, word)."""
    sentiment = F.when(is_positive(F.col("stars")), "positive").otherwise("negative")
    return (review_word_rows(reviews).groupBy(sentiment.alias("sentiment"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def stream_review_word_counts(spark: SparkSession, folder: str, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<root>/counts`` current with the reviews arriving in ``folder``."""
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.REVIEW, max_files_per_trigger)
    keys = ["sentiment", "word"]
    run(review_word_counts(stream), f"{root}/checkpoint", changelog_sink(f"{root}/counts", keys))
    return latest_rows(spark, f"{root}/counts", keys)


def business_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and positive reviews per business; a review id seen
    in any earlier batch is ignored (the set of seen ids is streaming state)."""
    return (reviews.dropDuplicates(["review_id"])
            .where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(F.when(is_positive(F.col("stars")), 1)).alias("positive")))


def stream_business_review_counts(spark: SparkSession, folder: str, root: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.REVIEW, max_files_per_trigger)
    keys = ["business_id"]
    run(business_review_counts(stream), f"{root}/checkpoint", changelog_sink(f"{root}/counts", keys))
    return latest_rows(spark, f"{root}/counts", keys)


def daily_checkins(checkins: DataFrame) -> DataFrame:
    """Check-ins per business and calendar day, whatever their age."""
    return (checkin_events(checkins)
            .groupBy("business_id", F.to_date("checkin_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("checkins")))


def stream_daily_checkins(spark: SparkSession, folder: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.CHECKIN, max_files_per_trigger)
    keys = ["business_id", "day"]
    run(daily_checkins(stream), f"{root}/checkpoint", changelog_sink(f"{root}/counts", keys))
    return latest_rows(spark, f"{root}/counts", keys)


def hourly_reviews(reviews: DataFrame, latest: int | None, lateness: str, not_after: Column) -> DataFrame:
    """Reviews per business and event-time hour, with the ``reason`` why some
    don't count: ``future`` if dated after ``not_after``, ``late`` if their
    hour had ended ``lateness`` before ``latest`` (microseconds), the newest
    event time of earlier batches.  ``newest`` is the group's own."""
    ts = strict_timestamp(F.col("date")).cast("timestamp")
    hours = (reviews.where(F.col("business_id").isNotNull())
             .select("business_id", ts.alias("ts")).where(F.col("ts").isNotNull())
             .select("business_id", "ts", F.window("ts", "1 hour").alias("w")))
    bound = F.timestamp_micros(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {lateness}")
    reason = F.when(F.col("ts") > not_after, "future").when(F.col("w.end") <= bound, "late")
    return (hours.groupBy("business_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.max(F.unix_micros("ts")).alias("newest")))


HOURS_SCHEMA = ("business_id string, window_start timestamp, window_end timestamp, reason string, "
                "reviews bigint, newest bigint")


def stream_late_review_windows(spark: SparkSession, folder: str, root: str, lateness: str = "2 hours",
                               not_after: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly review counts per business, without late rows.

    Each batch adds its counts to ``<root>/hours`` in a folder of its own,
    which a replay replaces; late and future-dated rows are counted there with
    their reason (:func:`uncounted_reviews`).  Rows dated after ``not_after``
    (the current time when not given) don't make others late.  Returns the
    windows that no further row can change.
    """
    limit = F.lit(not_after).cast("timestamp") if not_after else F.current_timestamp()

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _read_or_empty(session, f"{root}/latest/batch={batch_id - 1}", "latest bigint").first()
        latest = before["latest"] if before else None
        path = f"{root}/hours/batch={batch_id}"
        hourly_reviews(batch, latest, lateness, limit).write.mode("overwrite").parquet(path)
        written = session.read.schema(HOURS_SCHEMA).parquet(path)
        (written.where(~F.col("reason").eqNullSafe("future"))
         .agg(F.greatest(F.max("newest"), F.lit(latest).cast("bigint")).alias("latest"))
         .write.mode("overwrite").parquet(f"{root}/latest/batch={batch_id}"))

    run(file_stream(spark, folder, schemas.REVIEW, max_files_per_trigger), f"{root}/checkpoint", sink,
        output_mode="append")
    latest = _read_or_empty(spark, f"{root}/latest", "latest bigint").agg(F.max("latest")).first()[0]
    bound = F.timestamp_micros(F.lit(latest).cast("bigint")) - F.expr(f"INTERVAL {lateness}")
    return (_read_or_empty(spark, f"{root}/hours", HOURS_SCHEMA)
            .where(F.col("reason").isNull() & (F.col("window_end") <= bound))
            .groupBy("business_id", "window_start", "window_end").agg(F.sum("reviews").alias("reviews")))


def uncounted_reviews(spark: SparkSession, root: str) -> DataFrame:
    """``batch, reason, reviews``: rows that the hourly windows at ``root`` left out."""
    return (_read_or_empty(spark, f"{root}/hours", f"{HOURS_SCHEMA}, batch int").where(F.col("reason").isNotNull())
            .groupBy("batch", "reason").agg(F.sum("reviews").alias("reviews")))


def daily_trend_events(reviews: DataFrame, checkins: DataFrame) -> DataFrame:
    """Positive reviews and check-ins per business and day, whatever their age.

    A packed check-in row brings years of history at once, so no event is too
    late to count.
    """
    review_events = (reviews.where(is_positive(F.col("stars")) & F.col("business_id").isNotNull())
                     .select("business_id", strict_timestamp(F.col("date")).cast("timestamp").alias("ts"),
                             F.lit(1).alias("is_review")))
    checkin_rows = (checkin_events(checkins)
                    .select("business_id", F.col("checkin_at").cast("timestamp").alias("ts"),
                            F.lit(0).alias("is_review")))
    events = review_events.unionByName(checkin_rows).where(F.col("ts").isNotNull())
    return (events.groupBy("business_id", F.window("ts", "1 day").getField("start").alias("day"))
            .agg(F.sum("is_review").alias("positive_reviews"),
                 F.count(F.when(F.col("is_review") == 0, 1)).alias("checkins")))


def trending_window_counts(days: DataFrame, window: str = "365 days", slide: str = "30 days") -> DataFrame:
    """Daily counts added up over sliding windows of whole days."""
    return (days.groupBy("business_id", F.window("day", window, slide).alias("w"))
            .agg(F.sum("positive_reviews").alias("positive_reviews"), F.sum("checkins").alias("checkins"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "business_id", "positive_reviews", "checkins"))


def stream_trending_businesses(spark: SparkSession, review_folder: str, checkin_folder: str,
                               businesses: DataFrame, root: str, min_reviews: int = 5,
                               min_checkins: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the daily counts in ``<root>/days`` current and return the windows
    where a named business passes both thresholds."""
    use_disk_state(spark)
    counts = daily_trend_events(file_stream(spark, review_folder, schemas.REVIEW, max_files_per_trigger),
                                file_stream(spark, checkin_folder, schemas.CHECKIN, max_files_per_trigger))
    keys = ["business_id", "day"]
    run(counts, f"{root}/checkpoint", changelog_sink(f"{root}/days", keys))
    listing = (businesses.select("business_id", "name", "city")
               .where(F.col("name").isNotNull() & F.col("city").isNotNull()))
    return (trending_window_counts(latest_rows(spark, f"{root}/days", keys))
            .where((F.col("positive_reviews") > min_reviews) & (F.col("checkins") > min_checkins))
            .join(listing, "business_id")
            .select("window_start", "window_end", "business_id", "name", "city",
                    "positive_reviews", "checkins"))


def stream_land_raw_lines(spark: SparkSession, folder: str, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Land raw lines as they arrive: each line once (the set of seen
    (file, line) keys is streaming state), valid lines appended to one typed
    table per dataset and invalid ones to a quarantine table, each batch in
    its own folder that a replay replaces.  Returns counts per dataset."""
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.RAW_LINE, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The stream has dropped copies already.
        parsed = landing.with_values(batch).persist()
        try:
            for dataset, (table, _, _) in schemas.DATASETS.items():
                (landing.typed_rows(parsed, dataset).write.mode("overwrite")
                 .parquet(f"{root}/{table}/batch={batch_id}"))
            landing.quarantine_rows(parsed).write.mode("overwrite").parquet(
                f"{root}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    run(stream.dropDuplicates(["file", "line_no"]), f"{root}/checkpoint", sink, output_mode="append")
    return landed_counts(spark, root)


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines, landed and quarantined per dataset from the landed tables."""
    parts = [_read_or_empty(spark, f"{root}/{table}", "file string").agg(
        F.lit(dataset).alias("dataset"), F.count(F.lit(1)).alias("landed"))
        for dataset, (table, _, _) in schemas.DATASETS.items()]
    landed = parts[0]
    for p in parts[1:]:
        landed = landed.unionByName(p)
    quarantined = (_read_or_empty(spark, f"{root}/quarantine", "dataset string").groupBy("dataset")
                   .agg(F.count(F.lit(1)).alias("quarantined")))
    # Like batch landing, a dataset without any delivered line has no row.
    return (landed.join(quarantined, "dataset", "full")
            .select("dataset",
                    (F.coalesce("landed", F.lit(0)) + F.coalesce("quarantined", F.lit(0))).alias("lines"),
                    F.coalesce("landed", F.lit(0)).alias("landed"),
                    F.coalesce("quarantined", F.lit(0)).alias("quarantined"))
            .where(F.col("lines") > 0))


def start_review_word_counts(spark: SparkSession, folder: str, root: str,
                             processing_time: str = "1 minute"):
    """Start :func:`stream_review_word_counts` as a long-running query that
    picks up new files every ``processing_time``; returns the query handle.
    Read the current counts with :func:`revlens.streaming.runner.latest_rows`."""
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.REVIEW)
    return run(review_word_counts(stream), f"{root}/checkpoint",
               changelog_sink(f"{root}/counts", ["sentiment", "word"]),
               until_caught_up=False, processing_time=processing_time)


def start_business_review_counts(spark: SparkSession, folder: str, root: str,
                                 processing_time: str = "1 minute"):
    """Long-running form of :func:`stream_business_review_counts`."""
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.REVIEW)
    return run(business_review_counts(stream), f"{root}/checkpoint",
               changelog_sink(f"{root}/counts", ["business_id"]),
               until_caught_up=False, processing_time=processing_time)


def start_daily_checkins(spark: SparkSession, folder: str, root: str,
                         processing_time: str = "1 minute"):
    """Long-running form of :func:`stream_daily_checkins`."""
    use_disk_state(spark)
    stream = file_stream(spark, folder, schemas.CHECKIN)
    return run(daily_checkins(stream), f"{root}/checkpoint",
               changelog_sink(f"{root}/counts", ["business_id", "day"]),
               until_caught_up=False, processing_time=processing_time)
