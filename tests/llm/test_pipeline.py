"""All stages of the corpus pipeline on made-up documents."""

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import packing, pii, toxicity
from revlens.sources import versioned

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, shard int"


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        return packing.WordIds(file.read())


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Calm and abusive texts, a copy and a near copy, personal data (all made up), and odd rows."""
    rng = random.Random(3)
    calm = "garden river market letter window summer music travel kitchen paper story cloud bridge school".split()
    rude = "idiot stupid worthless disgusting".split()
    texts = [" ".join(rng.choices(calm, k=rng.randrange(30, 90))) for _ in range(80)]
    toxic = [" ".join(rng.choices(calm + rude * 6, k=60)) for _ in range(40)]
    near = texts[0].split()
    extra = [texts[0], " ".join([*near[:-1], "changed"]), "write to ann@example.org " + " ".join(rng.choices(calm, k=40)), None, "", "word " * 5000]
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", len(t or ""), "kept", 5)
            for i, t in enumerate(texts + toxic + extra)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(80 <= i < 120)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_documents_pass_all_stages(spark, source, scratch, tokenizer):
    packed = corpus_pipeline.run(spark, source, scratch)
    stages = {name: versioned.read_current(spark, f"{scratch}/{name}") for name, _ in corpus_pipeline.STAGES}
    columns = spark.read.parquet(f"{source}/documents.parquet").columns
    for name in ("remove_toxic", "remove_similar", "redact", "mix"):
        assert stages[name].columns == columns, name
        assert stages[name].where("toxicity <> 'kept' or shard <> 5").isEmpty()
    kept = {r["doc_id"] for r in stages["remove_toxic"].collect()}
    assert len(kept & set(range(80))) >= 78 and len(kept & set(range(80, 120))) <= 2
    distinct = {r["doc_id"] for r in stages["remove_similar"].collect()}
    assert distinct <= kept and len(distinct & {0, 120, 121}) == 1
    assert "[EMAIL]" in stages["redact"].where("doc_id = 122").first()["text"]

    # Every piece leads to a text of the mix, and holds exactly its ids.
    texts = {(r["doc_id"], r["text_key"]): r["text"] or "" for r in stages["mix"].select(
        "doc_id", packing.text_key(F.col("text")), "text").collect()}
    for r in packed.collect():
        ids = tokenizer.whole(texts[r["doc_id"], r["text_key"]]) + bytes(4)
        part = ids[4 * r["start"]:4 * (r["start"] + r["length"])]
        assert len(part) == 4 * r["length"] and zlib.crc32(part) == r["ids_crc32"]
    assert packed.agg(F.sum("length")).first()[0] == sum(
        len(tokenizer.whole(r["text"] or "")) // 4 + 1 for r in stages["mix"].collect())


def test_a_stopped_run_goes_on_after_its_last_stage(spark, source, scratch, monkeypatch):
    calls = []

    def stage(name, failures=0):
        def run(spark, docs, source):
            calls.append(name)
            if calls.count(name) <= failures:
                raise RuntimeError("stopped")
            return docs.where("doc_id > 0")
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", failures=1), stage("third")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, source, scratch)
    assert corpus_pipeline.run(spark, source, scratch).count() == spark.read.parquet(f"{source}/documents.parquet").count() - 1
    assert calls == ["first", "second", "second", "third"]


def test_characters_between_letters_get_the_tokenizers_ids(tokenizer):
    for code in [*range(0xD800), *range(0xE000, 0x32000)]:
        text = f"x{chr(code)}y"
        assert tokenizer.encode(text) == tokenizer.whole(text), hex(code)


@pytest.mark.parametrize("text", ["7" * 300_000, "(" * 300_000, "( " * 200_000, "1.1.1" * 50_000 + "x", "a" * 300_000 + "@"])
def test_long_runs_take_time_in_proportion(text):
    known = pii.pattern_spans("call +44 20 7946 0000 " + text)
    pii.further_spans("call +44 20 7946 0000 " + text, known)


def test_a_column_of_that_name_survives(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    assert toxicity.drop_toxic(docs.limit(0), spark.read.parquet(f"{source}/labels.parquet")).columns == docs.columns
