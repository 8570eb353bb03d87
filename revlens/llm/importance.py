"""Drawing the documents that look most like a target collection.

Texts are bags of hashed one- and two-word features.  A bucket that is commoner in the target than in
the corpus gains, and a document weighs as much as its features gain on average.  Noise with Gumbel's
distribution on top of the weights makes "the highest scores" a random draw without replacement, in
which heavier documents are likelier.  The highest are found without sorting the corpus: random pivot
keys split the candidates, exact counts tell between which of them the last winner lies, and only
the winners are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.corpus import read_table, running_totals, stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Part of the others that is drawn.
PERCENT = 25
SEED = 7
#: Pivot keys of one round, on average.
PIVOTS = 32

#: ASCII letters and digits and all other characters beyond ASCII, in UTF-8.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+").findall


def _buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each feature."""
    words = _WORDS((text or "").encode().lower())
    single = list(map(crc32, words))
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return len(words), np.array([*single, *pairs], dtype=np.int64) % BUCKETS


def count_features(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Tasks count for themselves first, so
    at most one row for each bucket and task is exchanged, and one for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(_buckets(text.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus."""
    n, m = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * n / ((s + 1) * m)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each text's features, rounded down."""
    table = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column(1)):
                n_words, buckets = _buckets(text.as_py())
                weight = int(table.value[buckets].sum()) // len(buckets) if n_words else 0
                rows[:, i] = n_words, len(buckets), weight
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    schema = T.StructType([docs.schema["doc_id"],
                           *[T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]])
    return docs.select("doc_id", "text").mapInArrow(weigh, schema)


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel variable that depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _literal(key: Row, kind: T.StructType) -> Column:
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(key, kind)])


def kth_key(rows: DataFrame, key: str, k: int) -> Row:
    """The ``k``-th smallest value (from 1) of the struct column ``key``; needs at least ``k`` rows.

    Every round draws random keys of the rows still in question and counts exactly how many lie
    before, at and after each.  That leaves the rows between two of them, about 1 in
    :data:`PIVOTS`, or the answer.  No more than the pivots and their counts reach the driver.
    """
    kind = rows.schema[key].dataType
    inside, size, round_ = rows.select(key), rows.count(), 0
    while True:
        round_ += 1
        drawn = inside if size <= PIVOTS else inside.sample(PIVOTS / size, seed=round_)
        keys = [row[0] for row in drawn.distinct().orderBy(key).collect()]
        if not keys:
            continue
        pivots = [_literal(pivot, kind) for pivot in keys]
        # 2 i for keys between pivots i - 1 and i, 2 i + 1 for the pivot itself.
        place = sum((F.when(F.col(key) > pivot, 2).when(F.col(key) == pivot, 1).otherwise(0) for pivot in pivots), F.lit(0))
        counts = dict(inside.groupBy(place.alias("place")).count().collect())
        for found in sorted(counts):
            if k <= counts[found]:
                break
            k -= counts[found]
        at, is_pivot = divmod(found, 2)
        if is_pivot:
            return keys[at]
        if at:
            inside = inside.where(F.col(key) > pivots[at - 1])
        if at < len(pivots):
            inside = inside.where(F.col(key) < pivots[at])
        size = counts[found]


def rank_lowest(rows: DataFrame, order: Sequence[Column], eligible: Column, percent: int) -> DataFrame:
    """``rows`` with ``rank``: 1, 2, 3 ... for the lowest ``percent`` of the eligible ones by ``order``,
    null for all others.  Only rows that are equal in ``order`` can change places."""
    keyed = stored(rows.withColumn("_key", F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]))
                   .withColumn("_eligible", F.coalesce(eligible, F.lit(False))), "rank-keys")
    k = keyed.where("_eligible").count() * percent // 100
    if not k:
        return keyed.select(*rows.columns, F.lit(None).cast("long").alias("rank"))
    last = _literal(kth_key(keyed.where("_eligible"), "_key", k), keyed.schema["_key"].dataType)
    winner = F.col("_eligible") & (F.col("_key") <= last)
    winners = running_totals(keyed.where(winner).withColumn("_one", F.lit(1).cast("long")), [F.col("_key")], ["_one"],
                             name="rank-winners")
    rank = F.col("before__one") + 1
    # Several rows can equal the last winner; those beyond the draw lose.
    return winners.select(*rows.columns, F.when(rank <= k, rank).alias("rank")).unionAll(
        keyed.where(~winner).select(*rows.columns, F.lit(None).cast("long").alias("rank")))


def score_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``; ``rank`` is null unless drawn.

    ``target`` needs a column ``text``.  Texts count whole; a null text is an empty one: it has no
    features, weighs 0 and is never drawn.  Equal scores go to the smaller id.  Repeated rows have
    one score but ranks of their own.  Empty tables give no rows, and an empty target is a uniform one.  Other
    columns are ignored.
    """
    gains = bucket_gains(count_features(docs), count_features(target))
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    ranked = rank_lowest(scored, [-F.col("score"), F.col("doc_id").isNull(), F.col("doc_id")],
                         F.col("n_words") >= LEAST_WORDS, percent)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def score_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts."""
    return score_documents(read_table(spark, source, "documents"), read_table(spark, source, "benchmark"))
