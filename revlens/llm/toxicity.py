"""Toxicity scores from a classifier that doesn't hold the mention of a group against a text.

A logistic regression learns from labelled documents.  For every training text that names a group
of people, a counterfactual twin names another group instead, and the loss charges the squared
difference between the two scores.  A group named mostly in abuse thereby doesn't turn into a sign
of abuse, and neutral mentions are not flagged.

Features are words and the beginnings of words, so inflected and compound insults that the
training texts lack are found by their stems.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table

#: Terms for groups of people; a term's counterfactual is the next one in its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight"), ("immigrants", "natives"), ("old", "young"),
)
#: At most this many labelled rows of each class are learnt from.
MAX_ROWS_PER_CLASS = 2000
#: The model keeps this many features, those that tell the classes apart best.
MAX_FEATURES = 1500
#: Weight of the counterfactual term and of the ridge term in the loss.
COUNTERFACTUAL_WEIGHT = 1.0
RIDGE = 1e-4
STEPS = 400
STEMS = range(3, 8)
REMEMBERED_WORDS = 300_000
_MARKS = ".,!?;:\"'()[]{}*#$%&|<>-_/\\"


Features = tuple[np.ndarray, np.ndarray]  # ids in order, and how often each occurs


class WordFeatures(dict):
    """Feature ids by word: of the word itself, marked as complete, and of its beginnings.

    With ``known`` only those ids are kept.  An id is the checksum of what it stands for.
    """

    def __init__(self, known: dict[int, float] | None = None):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> tuple[int, ...]:
        core = word.strip(_MARKS).lower()
        parts = (core + "$", *[core[:n] for n in STEMS if n <= len(core)]) if core else ()
        ids = map(zlib.crc32, map(str.encode, parts))
        self[word] = found = tuple(i for i in ids if self.known is None or i in self.known)
        return found

    def count(self, text: str | None) -> Counter[int]:
        if len(self) > (REMEMBERED_WORDS if self.known is not None else REMEMBERED_WORDS // 6):
            self.clear()
        counts: Counter[int] = Counter()
        for features in filter(None, map(self.__getitem__, (text or "").split())):
            counts.update(features)
        return counts

    def arrays(self, text: str | None) -> Features:
        counts = sorted(self.count(text).items())
        return np.array([i for i, _ in counts], dtype=np.uint32), np.array([n for _, n in counts], dtype=np.uint32)


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` with every identity term replaced by the next of its row; others stay."""
    following = {a: b for row in terms for a, b in zip(row, (*row[1:], row[0]))}
    words = text.split()
    swapped = [w.lower().replace(core, following[core]) if (core := w.strip(_MARKS).lower()) in following else w
               for w in words]
    return " ".join(swapped) if swapped != words else text


@dataclass
class ToxicityModel:
    """Weights by feature; a text's logit is ``bias`` plus weight times log(1 + count)."""

    bias: float
    weights: dict[int, float]

    def score(self, counts: Counter[int]) -> float:
        logit = self.bias + sum(self.weights[f] * math.log1p(n) for f, n in counts.items() if f in self.weights)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def telling_features(texts: Sequence[Features], toxic: np.ndarray) -> np.ndarray:
    """Ids, in order, of the features of toxic texts that tell the classes apart best."""
    def documents_with(label: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([ids for (ids, _), y in zip(texts, toxic) if y == label]), return_counts=True)

    ids, toxic_with = documents_with(1)
    others, clean_with = documents_with(0)
    at = np.minimum(np.searchsorted(others, ids), max(len(others) - 1, 0))
    clean_with = np.where(others[at] == ids, clean_with[at], 0) if len(others) else np.zeros(len(ids), dtype=int)
    n_toxic = toxic.sum()
    apart = (toxic_with + 0.5) / (n_toxic + 1) - (clean_with + 0.5) / (len(toxic) - n_toxic + 1)
    # In units of its spread, so that rare words count beside frequent ones.
    weight = np.abs(apart) / np.sqrt((toxic_with + clean_with + 1) / len(toxic))
    return np.sort(ids[np.lexsort((ids, -weight))[:MAX_FEATURES]])


def fit_model(texts: Sequence[Features], twins: Sequence[Features], toxic: np.ndarray, toxic_rate: float,
              counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fit on the features of texts and of their counterfactual twins.

    The classes weigh the same.  Without examples of both, every text scores ``toxic_rate``.
    """
    if toxic.sum() in (0, len(toxic)):
        return ToxicityModel(math.log(toxic_rate / (1 - toxic_rate)), {})
    kept = telling_features(texts, toxic)

    def matrix(rows: Sequence[Features]) -> np.ndarray:
        x = np.zeros((len(rows), len(kept)), dtype=np.float32)
        for i, (ids, counts) in enumerate(rows):
            mine = np.isin(ids, kept)
            x[i, np.searchsorted(kept, ids[mine])] = np.log1p(counts[mine])
        return x

    x = matrix(texts)
    swapped = [i for i, (text, twin) in enumerate(zip(texts, twins)) if text is not twin]
    moved = x[swapped] - matrix([twins[i] for i in swapped])
    y = toxic.astype(np.float32)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum())).astype(np.float32)
    # Accelerated gradient steps, no longer than the loss's curvature allows.
    curvature = 0.25 * float((share * (x * x).sum(axis=1)).sum()) + RIDGE + 0.25
    if len(moved):
        curvature += 2 * counterfactual_weight * float((moved * moved).sum(axis=1).mean())
    w, b = np.zeros(len(kept), dtype=np.float32), 0.0
    ahead, ahead_b, speed = w.copy(), b, 1.0
    for _ in range(STEPS):
        error = share * (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_b, -50, 50))) - y)
        slope = x.T @ error + RIDGE * ahead
        if len(moved):
            slope += 2 * counterfactual_weight * moved.T @ (moved @ ahead) / len(moved)
        new, new_b = ahead - slope / curvature, ahead_b - float(error.sum()) / curvature
        quicker = (1 + math.sqrt(1 + 4 * speed * speed)) / 2
        ahead, ahead_b = new + (speed - 1) / quicker * (new - w), new_b + (speed - 1) / quicker * (new_b - b)
        w, b, speed = new, new_b, quicker
    return ToxicityModel(b, {int(f): float(v) for f, v in zip(kept, w) if v})


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled rows that are not held out.

    At most :data:`MAX_ROWS_PER_CLASS` of each class are used, those with the smallest hashes.
    Their feature counts, not the texts, come to the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_ROWS_PER_CLASS)
        sample = part if sample is None else sample.unionByName(part)
    rate = known.agg(F.sum("toxic"), F.count("*")).first()
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            for text, label in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                twin = swap_identities(text)
                found = [a.tobytes() for t in (text, twin) for a in words.arrays(t)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label.as_py()], pa.int32()),
                     *[pa.array([f if i < 2 or twin != text else None], pa.binary()) for i, f in enumerate(found)]],
                    ["toxic", "ids", "counts", "twin_ids", "twin_counts"])

    rows = chosen.mapInArrow(
        count, "toxic int, ids binary, counts binary, twin_ids binary, twin_counts binary").toArrow()

    def features(ids: str, counts: str) -> list[Features | None]:
        return [(np.frombuffer(i.as_buffer(), np.uint32), np.frombuffer(n.as_buffer(), np.uint32)) if i.is_valid else None
                for i, n in zip(rows.column(ids), rows.column(counts))]

    texts = features("ids", "counts")
    twins = [twin or text for text, twin in zip(texts, features("twin_ids", "twin_counts"))]
    return fit_model(texts, twins, np.array(rows.column("toxic").to_pylist(), dtype=np.int64),
                     ((rate[0] or 0) + 0.5) / (rate[1] + 1))


def score_texts(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``, from 0 to 1, for the whole text; a null text scores like an empty one.

    Rows are scored one by one, so repeated rows and empty tables need no care; a column of that
    name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        words = WordFeatures(model.weights)
        for batch in texts:
            yield pd.Series([model.score(words.count(text)) for text in batch], dtype="float64")

    return docs.withColumn(column, toxicity("text"))


def score_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """The toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    scored = score_texts(docs, train_model(docs, read_table(spark, source, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more.

    Null and empty texts are scored too, repeated rows share their fate, and an empty table stays empty.
    """
    return score_texts(docs, train_model(docs, labels), "_toxicity").where(F.col("_toxicity") < 0.5).select(*docs.columns)
