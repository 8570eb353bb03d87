"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and is written and read again in between.
A run that is given a folder keeps its stages there, and one that was stopped goes on after
the last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.llm import corpus, mixing, ngram_join, packing, pii, toxicity
from revlens.session import new_work_folder
from revlens.sources import versioned


def remove_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return toxicity.drop_toxic(docs, corpus.read_table(spark, source, "labels"))


def remove_similar(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return ngram_join.drop_similar(docs)


def redact(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """All documents, with personal data replaced by placeholders."""
    return pii.redact_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The sources' documents in their target shares; small sources repeat."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The pieces of all documents and their places in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_similar", remove_similar),
    ("redact", redact),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """All stages over the table ``documents`` below ``source``.

    Each stage's table is the one at ``<root>/<stage>`` (see :mod:`revlens.sources.versioned`); without ``root`` that is a
    new folder.  The packed pieces lead to their texts in the table of ``mix`` by ``doc_id`` and ``text_key``.
    """
    root = root or new_work_folder(spark, "corpus")
    docs = corpus.read_table(spark, source, "documents")
    for name, stage in STAGES:
        table = f"{root}/{name}"
        if not versioned.versions(spark, table):
            versioned.write_next(stage(spark, docs, source), table)
        docs = versioned.read_current(spark, table)
    return docs
