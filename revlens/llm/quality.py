"""Quality rules as a cascade that does the most telling work first.

A document is kept if it passes every rule, so the order of the rules changes the cost but never the
verdict.  Each rule's cost and the share of documents it rejects are measured on a small sample;
rules then run in order of rejections per second, and a rejected document skips the rest.
"""

from __future__ import annotations

import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revlens.llm.corpus import read_table

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: Documents that the order of the rules is measured on.
SAMPLE_ROWS = 500


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that occur twice or more."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ ids[2:]
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = np.zeros(len(words), dtype=bool)
    again = np.flatnonzero(times[which] > 1)
    for i in range(3):
        twice[again + i] = True
    return int(twice.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    return len(lines) - len(set(lines))


def _shouts(text: str, words: list[bytes]) -> bool:
    return sum(w.isupper() for w in words) > 0.5 * len(words)


def _symbols(text: str, words: list[bytes]) -> bool:
    return sum(map(text.count, SYMBOLS)) > 0.1 * len(words)


def _numbers(text: str, words: list[bytes]) -> bool:
    return sum(w[:1].isdigit() for w in words) > 0.5 * len(words)


def _fragments(text: str, words: list[bytes]) -> bool:
    return sum(len(w) == 1 for w in words) > 0.5 * len(words)


def _odd_lengths(text: str, words: list[bytes]) -> bool:
    return not 2 <= sum(map(len, text.split())) / len(words) <= 12


def _lines(text: str) -> list[str]:
    return [line for line in map(str.strip, text.split("\n")) if line]


def _list_items(text: str, words: list[bytes]) -> bool:
    lines = _lines(text)
    return sum(line[0] in "-*•‣" for line in lines) > 0.9 * len(lines)


def _cut_off(text: str, words: list[bytes]) -> bool:
    lines = _lines(text)
    return sum(line.endswith(("...", "…")) for line in lines) > 0.5 * len(lines)


def _one_word(text: str, words: list[bytes]) -> bool:
    return max(Counter(words).values()) > 0.3 * len(words)


def _nothing_new(text: str, words: list[bytes]) -> bool:
    whole = text.encode()
    return len(zlib.compress(whole, 1)) < 0.15 * len(whole)


#: A rule rejects a text, given with its words (at least one), by returning true.  The first take hardly any
#: time, the last looks at every character several times.
RULES: dict[str, Callable[[str, list[bytes]], bool]] = {
    "odd word lengths": _odd_lengths, "mostly list items": _list_items, "mostly cut-off lines": _cut_off,
    "many symbols": _symbols, "mostly upper case": _shouts, "mostly numbers": _numbers, "mostly single letters": _fragments,
    "one word over and over": _one_word, "hardly anything new": _nothing_new}


def order_rules(docs: DataFrame) -> list[str]:
    """Names of the rules, the one with the most rejections per second first."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t and t.encode().split()]
            words = [t.encode().split() for t in texts]
            for name, rule in RULES.items():
                began = time.perf_counter()
                rejected = sum(map(rule, texts, words))
                yield pa.RecordBatch.from_pylist(
                    [{"name": name, "rejected": rejected, "seconds": time.perf_counter() - began}])

    seen = docs.select("text").limit(SAMPLE_ROWS).mapInArrow(measure, "name string, rejected long, seconds double")
    total = {name: [0.0, 1e-9] for name in RULES}
    for row in seen.collect():
        total[row["name"]][0] += row["rejected"]
        total[row["name"]][1] += row["seconds"]
    return sorted(RULES, key=lambda name: (-total[name][0] / total[name][1], total[name][1]))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures of every row's text and whether it is ``kept``.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``.  Too
    few words or too many repeated ones fail a document at once; the others go through the cascade.
    A null text has no words and fails.  Rows are independent, so repeated rows and empty tables
    need no care; other columns are ignored.
    """
    rules = [RULES[name] for name in order_rules(docs)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                words = text.encode().split()
                repeats = repeated_words(words)
                failed = len(words) < LEAST_WORDS or 100 * repeats > 50 * len(words)
                rows.append((len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
                             repeated_lines(text), repeats, failed,
                             not failed and not any(rule(text, words) for rule in rules)))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 *[pa.array(c, pa.bool_()) for c in columns[5:]]],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, kept boolean")


def judge_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_documents(read_table(spark, source, "documents"))
