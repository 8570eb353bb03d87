"""Similarity join of documents on word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
0.8.  Texts with the same set are merged first, so copies cost one row.  Documents that agree in a
band of MinHash values are compared value by value; a pair is dropped as soon as the posterior
probability of reaching the threshold falls below a tolerance (Satuluri and Parthasarathy,
"Bayesian locality sensitive hashing", 2012), and the pairs that remain are verified on the whole
shingle sets.  Pairs never leave the task that finds them: each document keeps a count of its links
and one edge towards its group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table, stored
from revlens.operators.components import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS_PER_BAND = 24, 5
#: A pair is dropped once it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
#: MinHash values compared between two looks at the posterior.
VALUES_PER_LOOK = 20
#: Documents compared by one step; larger buckets are compared block against block.
BLOCK = 1024
#: Bits of the filter that says which documents' shingles are needed.
FILTER_BITS = 2**26
#: Words whose hashes a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

_random = np.random.default_rng(20240607)
_FLIPS = _random.integers(0, 2**32, BANDS * ROWS_PER_BAND, dtype=np.uint32)[:, None]
_FACTORS = _random.integers(0, 2**31, BANDS * ROWS_PER_BAND, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_PLACES = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes by word, made when first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word runs, lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").lower().split()
    if len(hashes) > REMEMBERED_WORDS:
        hashes.clear()
    hashed = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashed
    last = len(words) - width + 1
    runs = np.zeros(last, dtype=np.uint64)
    for i in range(width):
        runs = _scrambled(runs + hashed[i:i + last] * _PLACES[i])
    return np.unique(runs)


def set_key(found: np.ndarray) -> bytes | None:
    """What equal shingle sets share; an empty one has none."""
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def minhash(found: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    low = (found & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    values = np.full(len(_FLIPS), 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(values, ((low[at:at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=values)
    return values


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE,
                  values: int = BANDS * ROWS_PER_BAND) -> np.ndarray:
    """For every number of compared values, the matches a pair needs to stay.

    With a uniform prior, the posterior probability of a similarity of at least ``threshold`` after
    m matches in n values is that of at most m successes in n + 1 draws at ``threshold``.
    """
    needed = [0]
    for n in range(1, values + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return np.array(needed)


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, set_key, bands, values`` of every row; the last three are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, bands, values = [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), hashes)
                if not len(found):
                    keys.append(None), bands.append(None), values.append(None)
                    continue
                signed = minhash(found)
                rows = signed.reshape(BANDS, ROWS_PER_BAND).astype(np.uint64)
                key = np.zeros(BANDS, dtype=np.uint64)
                for i in range(ROWS_PER_BAND):
                    key = _scrambled(key + rows[:, i] * _PLACES[i] + np.uint64(1))
                keys.append(set_key(found))
                bands.append(key.view(np.int64))
                values.append(signed.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(values, pa.binary())], ["doc_id", "set_key", "bands", "values"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, set_key binary, bands array<bigint>, values binary")


def runs_of(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of rows sorted by ``keys`` into one frame for each combination of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        changes = np.flatnonzero((batch[keys].values[1:] != batch[keys].values[:-1]).any(axis=1)) + 1
        parts = [batch.iloc[a:b] for a, b in zip([0, *changes], [*changes, len(batch)])]
        if held and (held[-1][keys].values[-1] != parts[0][keys].values[0]).any():
            yield pd.concat(held)
            held = []
        for part in parts[:-1]:
            yield pd.concat([*held, part]) if held else part
            held = []
        held.append(parts[-1])
    if held:
        yield pd.concat(held)


def common_shingles(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, as products of 0/1 matrices a few columns at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], column[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    sizes = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        block = np.zeros((len(sets), width), dtype=np.float32)
        block[owner[a:b], column[a:b] - first] = 1
        sizes += block @ block.T
    return sizes


def _linked(bucket: pd.DataFrame, needed: np.ndarray) -> np.ndarray:
    """Which documents of a bucket are linked, leaving out pairs that share an earlier band."""
    band, left, right = (int(bucket[c].iat[0]) for c in ("band", "left", "right"))
    keys = np.stack(bucket["bands"].to_list())
    values = np.stack([np.frombuffer(v, dtype="<u2") for v in bucket["values"]])
    if left == right:
        open_ = np.triu(np.ones((len(bucket),) * 2, dtype=bool), 1)
    else:
        block = bucket["block"].to_numpy()
        open_ = (block == left)[:, None] & (block == right)
    for earlier in range(band):
        open_ &= keys[:, earlier, None] != keys[None, :, earlier]
    first, second = np.nonzero(open_)
    matches = np.zeros(len(first), dtype=np.int32)
    for at in range(0, values.shape[1], VALUES_PER_LOOK):
        for i in range(at, at + VALUES_PER_LOOK):
            matches += values[first, i] == values[second, i]
        alive = matches >= needed[at + VALUES_PER_LOOK]
        first, second, matches = first[alive], second[alive], matches[alive]
        if not len(first):
            break
    linked = np.zeros_like(open_)
    if len(first):
        members = np.unique(np.concatenate([first, second]))
        sets = [np.frombuffer(s, dtype=np.uint64) for s in bucket["shingles"].iloc[members]]
        common = common_shingles(sets)
        size = np.array([len(s) for s in sets])
        a, b = np.searchsorted(members, first), np.searchsorted(members, second)
        alike = common[a, b] >= THRESHOLD * (size[a] + size[b] - common[a, b]) - 1e-6
        linked[first[alike], second[alike]] = True
    return linked | linked.T


def _compare() -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    needed = least_matches()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in runs_of(batches, ["band", "key", "left", "right"]):
            linked = _linked(bucket, needed)
            mine = np.flatnonzero(linked.any(axis=1))
            if not len(mine):
                continue
            ids, copies = bucket["id"].to_numpy(), bucket["copies"].to_numpy()
            # The neighbour with the smallest id, or the document itself: edges enough to join the group.
            low = np.minimum(np.where(linked, ids[None, :], ids.max()).min(axis=1), ids)[mine]
            while (low != (lower := np.minimum(low, np.where(linked[np.ix_(mine, mine)], low[None, :], low.max())
                                               .min(axis=1)))).any():
                low = lower
            yield pd.DataFrame({"id": ids[mine], "links": (linked * copies).sum(axis=1)[mine], "towards": low})

    return compare


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_key, shingles`` of the documents in ``ids``, and of a few others.

    The texts stay where they are read: what the tasks receive is a bitmap of the ids' hashes, whose
    size is fixed.  The more ids there are, the more others pass; joining the result to the ids is
    left to the caller.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1

    at = ids.select(place("id").alias("at"))
    bitmap = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in at.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect():
        part = np.frombuffer(row["bits"], dtype=np.uint8)
        bitmap[(row["part"] - 1) * len(part):row["part"] * len(part)] = part
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            where = batch.column(0).to_numpy() - 1
            wanted = np.flatnonzero(shared.value[where >> 3] >> (where & 7).astype(np.uint8) & 1)
            if len(wanted):
                kept = batch.take(pa.array(wanted))
                sets = [shingles(t.as_py(), hashes) for t in kept.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(set_key, sets), pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["set_key", "shingles"])

    return docs.where(F.col("doc_id").isNotNull()).select(place("doc_id").alias("at"), "text") \
        .mapInArrow(shingle, "set_key binary, shingles binary").dropDuplicates(["set_key"])


def _classified(docs: DataFrame) -> DataFrame:
    """``doc_id, set_key, component, class_id, n_links`` for every row of ``docs``; without words only the first.

    Shingle sets, not documents, are linked: one ``doc_id`` may have several texts.
    """
    signed = stored(signatures(docs), "ngram-signatures")
    sets = stored(signed.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("values").alias("values")).withColumn("id", F.xxhash64("set_key")), "ngram-sets")

    members = sets.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = members.groupBy("band", "key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("who")).where(F.col("size") > 1)
    # Bands that gather the same documents are looked at once, under the first of them.
    distinct = buckets.groupBy("size", "who").agg(F.min(F.struct("band", "key")).alias("first")) \
        .select("first.band", "first.key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    candidates = stored(members.join(distinct, ["band", "key"]), "ngram-candidates")

    wanted = sets.join(candidates.select("id"), "id", "left_semi").select(F.col("first_id").alias("id"))
    known = stored(shingle_sets(docs, wanted).join(sets.drop("first_id"), "set_key").drop("set_key"), "ngram-shingles")

    # A bucket of several blocks is compared block against block, each combination by itself.
    block = F.pmod(F.xxhash64(F.lit("block"), "id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    spread = candidates.withColumn("block", block).withColumn("other", other).select(
        "id", "band", "key", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    order = ["band", "key", "left", "right"]
    links = stored(spread.join(known, "id").repartition(*order).sortWithinPartitions(*order)
                   .mapInPandas(_compare(), "id bigint, links bigint, towards bigint"), "ngram-links")

    groups = connected_components(links.select(F.col("id").alias("vertex")),
                                  links.select(F.col("id").alias("u"), F.col("towards").alias("v")))
    linked = stored(links.groupBy("id").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("vertex", "id"), "id").join(sets.select("id", "first_id"), "id"), "ngram-linked")
    named = linked.drop("first_id").join(linked.groupBy("component").agg(F.min("first_id").alias("class_id")), "component")
    classes = sets.select("set_key", "id", "first_id", "copies").join(named, "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component"), F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "set_key").join(classes, "set_key", "left")


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` for every row of ``docs``.

    ``n_links`` counts the other documents linked to it, copies included.  ``class_id`` is the
    smallest doc_id that links lead to, its own without any.  Null, empty and blank texts are linked
    with nothing.  A repeated row counts as a document; an empty table gives no rows; other columns
    are ignored.
    """
    return _classified(docs).select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of similar ones, one with the smallest id.

    Rows without words or without an id stay.
    """
    rows = stored(_classified(docs).select("doc_id", "set_key", "component", "class_id"), "ngram-classes")
    extra = stored(rows.where(F.col("doc_id") != F.col("class_id")).select("doc_id"), "ngram-extra")
    repeated = stored(rows.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where(F.col("count") > 1)
                      .select("doc_id"), "ngram-repeated")
    if repeated.isEmpty():
        return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)

    # An id with several rows doesn't say which of them stays; their texts do.
    @F.pandas_udf("binary")
    def key(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([set_key(shingles(t, hashes)) for t in texts], dtype=object)

    first = rows.where(F.col("doc_id") == F.col("class_id")).join(repeated, "doc_id", "left_semi") \
        .groupBy("component").agg(F.min("doc_id").alias("doc_id"), F.min("set_key").alias("set_key"))
    several = docs.join(repeated, "doc_id", "left_semi").withColumn("set_key", key(F.coalesce("text", F.lit(""))))
    kept = several.where(F.col("set_key").isNotNull()).dropDuplicates(["doc_id", "set_key"]) \
        .join(first, ["doc_id", "set_key"], "left_semi").unionByName(several.where(F.col("set_key").isNull()))
    return docs.join(extra.unionByName(repeated), "doc_id", "left_anti").select(*docs.columns) \
        .unionByName(kept.select(*docs.columns))


def similar_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """The class of similar documents and the number of links of every document."""
    return similar_documents(read_table(spark, source, "documents"))
