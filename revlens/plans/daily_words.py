"""Positive-review word counts kept current by merging daily batches.

Reviews are grouped into daily batches by the date part of ``date`` (rows
without a date form one more batch).  The store holds the word counts and
the keys of the batches already applied, written together as one version
(applied keys first, counts last, so a version is complete once its counts
are).  Applying batches skips keys already applied, adds the new counts to
the stored ones with one aggregate, and writes the next version; any number
of daily batches can be applied in one step, in any order, and a rerun of a
batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.words import sentiment_words
from revlens.sources import tables, versioned

NO_DATE_BATCH = "no-date"
_MARKER = "counts/_SUCCESS"


def batch_key(date: F.Column) -> F.Column:
    """Daily batch of a review: the text before the first space of its date."""
    return F.coalesce(F.substring_index(date, " ", 1), F.lit(NO_DATE_BATCH))


def with_batch_key(reviews: DataFrame, delivery: str | None = None) -> DataFrame:
    """``reviews`` with their ``batch``: the day, and the delivery where one is
    named, so reviews that arrive later for a day already applied still count."""
    day = batch_key(F.col("date"))
    return reviews.withColumn("batch", day if delivery is None else F.concat(F.lit(f"{delivery}/"), day))


def _current(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int] | None:
    found = versioned.versions(spark, root, _MARKER)
    if not found:
        return None
    path = versioned.version_path(root, found[-1])
    return spark.read.parquet(f"{path}/counts"), spark.read.parquet(f"{path}/applied"), found[-1]


def apply_batches(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """Merge the reviews of ``batches`` (with a ``batch`` column) into the
    store at ``root`` and return the stored counts."""
    current = _current(spark, root)
    if current is None:
        counts = spark.createDataFrame([], "word string, count bigint")
        applied = spark.createDataFrame([], "batch string")
        version = 0
    else:
        counts, applied, version = current
        version += 1
    # Words are counted per batch before applied batches are left out, so no text is shuffled.
    fresh_keys = batches.select("batch").distinct().join(applied, "batch", "left_anti")
    new_counts = (sentiment_words(batches, True, "batch").groupBy("batch", "word").agg(F.count(F.lit(1)).alias("count"))
                  .join(applied, "batch", "left_anti").select("word", "count"))
    merged = counts.unionByName(new_counts).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    path = versioned.version_path(root, version)
    applied.unionByName(fresh_keys).distinct().write.mode("overwrite").parquet(f"{path}/applied")
    merged.write.mode("overwrite").parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/counts")


def merge_daily_word_counts_job(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Build the store from the daily batches of ``source``'s reviews: start
    from the earliest batch, then merge the other days.  Returns the stored counts."""
    from revlens.session import new_work_folder

    root = root or new_work_folder(spark, "daily_word_counts")
    reviews = with_batch_key(tables.reviews(spark, source))
    first = reviews.agg(F.min("batch")).first()[0]
    apply_batches(spark, root, reviews.where(F.col("batch") == first))
    return apply_batches(spark, root, reviews)
