"""Licence notices and whole licences in documents, found by their rarest words and confirmed by position.

Each notice or licence text is indexed by word and position.  The words of notices that a document contains are
ranked by how rare they are in the whole corpus; the rarest are looked up, and every place where they
occur proposes where a notice would start.  Proposals on which enough words fall into place and whose
key phrases stand there in full give a label.  In a whole licence, names of holders may be longer or
shorter than in the template, so its words may be a little off their places.
"""

from __future__ import annotations

import pkgutil
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table

#: Phrases that give a label wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Label, notice, and the phrase in it that must be there word for word.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "released under cc0 1 0 universal", "cc0 1 0"),
)
#: Whole licences, in ``license_texts``: label, and the phrases that must be there word for word.
LICENSES = {
    "apache-2.0": ("apache license version 2 0", "unless required by applicable law"),
    "bsd-2-clause": ("redistribution and use in source and binary forms", "redistributions in binary form must reproduce"),
    "bsd-3-clause": ("used to endorse or promote products", "redistributions in binary form must reproduce"),
    "isc": ("for any purpose with or without fee is hereby granted", "disclaims all warranties"),
    "mit": ("permission is hereby granted free of charge", "shall be included in all copies or substantial portions"),
    "unlicense": ("free and unencumbered software", "dedicate any and all copyright interest"),
    "zlib": ("the origin of this software must not be misrepresented", "altered source versions must be plainly marked"),
}
#: Words of a template for each word that others may be off their places; short notices must fit exactly.
WORDS_PER_SHIFT = 20
#: How many of a document's rarest notice words are looked up for each notice it may hold.
RARE_WORDS = 2
#: Share of a notice's words that must be in place; more than any key phrase has, so that naming a licence isn't enough.
IN_PLACE = 2 / 3

#: ASCII letters in lower case, digits and all bytes of other characters stay; the rest parts words.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


Template = tuple[str, list[bytes], list[tuple[int, list[bytes]]]]


def _place(words: list[bytes], phrase: list[bytes], first: int, last: int) -> int | None:
    """Where ``phrase`` starts in ``words``, from ``first`` to ``last``."""
    return next((i for i in range(max(first, 0), last + 1) if words[i:i + len(phrase)] == phrase), None)


def templates() -> list[Template]:
    """Label, words, and place and words of the key phrases of every notice and licence.

    The first key phrase is where the search starts.
    """
    texts = [(label, notice, (key,)) for label, notice, key in NOTICES]
    texts += [(label, pkgutil.get_data(__package__, f"license_texts/{label}.txt").decode(), keys) for label, keys in LICENSES.items()]
    return [(label, (words := words_of(text)), [(_place(words, key, 0, len(words)), key) for key in map(words_of, keys)])
            for label, text, keys in texts]


def in_place(words: list[bytes], start: int, template: list[bytes], keys: list[tuple[int, list[bytes]]]) -> float:
    """Share of the words of ``template`` that stand in ``words`` where they should if it began at ``start``.

    0 if a key phrase is missing.
    """
    shift = len(template) // WORDS_PER_SHIFT
    if any(_place(words, key, start + at - shift, start + at + shift) is None for at, key in keys):
        return 0.0
    return sum(w in words[max(start + i - shift, 0):max(start + i + shift + 1, 0)] for i, w in enumerate(template)) / len(template)


class NoticeIndex:
    """Postings of the notices by word, and the rarity of their words in a corpus."""

    def __init__(self, documents_with: dict[bytes, int]):
        self.phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
        self.notices = templates()
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, notice, _) in enumerate(self.notices):
            for at, word in enumerate(notice):
                self.postings[word].append((n, at))
        self.documents_with = documents_with
        self.vocabulary = frozenset(self.postings) | {w for p, _ in self.phrases for w in p}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], set[str], float]:
        """Places of the phrases, their labels, the notices' labels, and the score."""
        present = self.vocabulary.intersection(words)
        likely = {n for n, (_, _, keys) in enumerate(self.notices) if all(present.issuperset(key) for _, key in keys)}
        phrases = [(p, label) for p, label in self.phrases if present.issuperset(p)]
        if not likely and not phrases:
            return [], set(), set(), 0.0
        rank = {w: i for i, w in enumerate(sorted(present, key=lambda w: (self.documents_with.get(w, 0), w)))}
        rare = {n: set(sorted(set(self.notices[n][2][0][1]), key=rank.__getitem__)[:RARE_WORDS]) for n in likely}
        sought = set().union(*rare.values(), [min(p, key=rank.__getitem__) for p, _ in phrases])
        starts: set[tuple[int, int]] = set()
        places, base = [], set()
        for at, word in enumerate(words):
            if word not in sought:
                continue
            starts.update((n, at - i) for n, i in self.postings.get(word, ()) if n in likely and word in rare[n])
            for phrase, label in phrases:
                if word == min(phrase, key=rank.__getitem__):
                    first = at - phrase.index(word)
                    if first >= 0 and words[first:first + len(phrase)] == phrase:
                        places.append((first, first + len(phrase)))
                        base.add(label)
        labels, score = set(), float(bool(places))
        for n, start in starts:
            label, notice, keys = self.notices[n]
            share = in_place(words, start, notice, keys)
            if share >= IN_PLACE:
                labels.add(label)
                score = max(score, share)
        return places, base, labels, score


def document_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs; counted in the tasks, summed by Spark."""
    vocabulary = NoticeIndex({}).vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices in every row's text.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.  A null text has no
    words.  Rows are independent, so repeated rows and empty tables need no care; other columns are
    ignored.
    """
    frequencies = document_frequencies(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(frequencies)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                places, base, labels, score = index.scan(words)
                starts = [start for start, _ in places]
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | labels)), score))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def scan_licenses_job(spark: SparkSession, source: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, source, "documents"))
