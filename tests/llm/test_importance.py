"""Weights, scores and draws against brute force on small, made-up documents."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from revlens.llm import importance

SCHEMA = "doc_id long, text string, rank string, weight string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(f.encode()) % importance.BUCKETS for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def expected(docs, target):
    corpus = Counter(f for _, text in docs for f in features(text))
    wanted = Counter(f for text in target for f in features(text))
    n, m = (sum(c.values()) + importance.BUCKETS for c in (corpus, wanted))
    rows = []
    for doc_id, text in docs:
        found = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((corpus[b] + 1) * m))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((r for r in rows if r[1] >= 2 * importance.LEAST_WORDS - 1), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * 25 // 100], 1):
        row[4] = rank
    return rows


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_scores_and_ranks_match_brute_force(spark):
    rng = random.Random(2)
    words = ["The", "the", "café", "ÉTÉ", "a1", "x-y", "über", "\x80", "end."]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, " .,- "), (None, "null id " * 20), (303, "long text " * 20_000), docs[5], docs[5]]
    target = ["the café " * 30, None, "über uns"]
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    assert by_text(importance.score_documents(df, wanted).collect()) == by_text(expected(docs, target))
    assert importance.score_documents(df.limit(0), wanted).count() == 0
    alike = importance.score_documents(df, wanted.limit(0)).collect()
    assert by_text(alike) == by_text(expected(docs, []))


def test_kth_key_among_many_ties(spark):
    values = [0] * 700 + list(range(300)) + [5] * 200
    rows = spark.createDataFrame([(v, None if v % 3 else v) for v in values], "a int, b int").select(
        F.struct("a", "b").alias("key"))
    ordered = sorted(values)
    for k in (1, 700, 701, 702, 705, 800, 950, 1200):
        assert importance.kth_key(rows, "key", k)["a"] == ordered[k - 1]


def test_equal_rows_beyond_the_draw_lose(spark):
    rows = spark.createDataFrame([(1,)] * 90 + [(0,)] * 10, "v int")
    ranks = importance.rank_lowest(rows, [F.col("v")], F.lit(True), 30).collect()
    assert sorted(r["rank"] for r in ranks if r["rank"]) == list(range(1, 31))
    assert all(r["rank"] for r in ranks if r["v"] == 0)
