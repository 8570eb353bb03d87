"""Piece ids against the sentencepiece library, on made-up texts."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from revlens.llm import pieces


@pytest.fixture(scope="module")
def model_file():
    try:
        return pieces.default_model()
    except KeyError:
        pytest.skip("TOKENIZER_DIR names no tokenizer")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text), np.int32).tolist()


@pytest.fixture(scope="module")
def encoder(model_file):
    with open(model_file, "rb") as file:
        return pieces.PieceEncoder(file.read())


def test_random_texts_match_the_library(encoder, library):
    rng = random.Random(5)
    parts = ["a", "e", "in", "the", "ing", " ", "  ", " " * 15, " " * 31, "\n", "\t", "\0", "é", "日本", "😀", "▁", "12", "==", "**",
             "<s>", "</s>", "<0x0A>", "​", "S", *rng.sample(sorted(encoder.ids), 500)]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert ids(encoder, text) == library.encode(text, add_eos=True), repr(text)


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 100_000, "日本語" * 30_000, "ab\n" * 30_000])
def test_long_runs_match_the_library(encoder, library, text):
    assert ids(encoder, text) == library.encode(text, add_eos=True)


def test_documents_round_trip(spark, model_file, library):
    texts = [None, "", " ", "Two words", "Two words", "  leading\n\nlines ", "naïve 😀 日本", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, [7]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    encoded = pieces.encode_documents(docs, model_file)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {
        i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    decoded = pieces.decode_documents(encoded.unionByName(spark.createDataFrame([(99, None)], encoded.schema)), model_file)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == {**{i: t or "" for i, t in enumerate(texts)}, 99: ""}
    assert pieces.decode_documents(pieces.encode_documents(docs.limit(0), model_file), model_file).count() == 0
