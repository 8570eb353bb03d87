"""Corpus operators against brute force on small, made-up documents."""

import gc
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (licenses, mixing, ngram_join, packing, pii, quality, sharding, toxicity, url_filter,
                         vector_dedup)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, size string"


def prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, near copies, nulls, an empty, a blank and a very long one, and a repeated row."""
    rng = np.random.default_rng(7)
    texts = [prose(rng, int(rng.integers(1, 300))) for _ in range(60)]
    texts += [texts[0]] * 20
    long = prose(rng, 200).split()
    texts += [" ".join([*long[:i * 20], "changed", *long[i * 20 + 1:]]) for i in range(1, 9)]
    texts += [None, "", " \n\t ", prose(rng, 9000), "two words"]
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", len(t or ""), 1, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer")
    return packing.default_tokenizer()


def test_hilbert_neighbours_differ_in_one_step(spark):
    grid = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(F.lit(7)).cast("int").alias(c)
                                     for i, c in enumerate("xyz")])
    path = [tuple(r)[1:] for r in sorted(grid.select(
        sharding.hilbert_index([F.col(c) for c in "xyz"], 3), "x", "y", "z").collect())]
    assert len(set(path)) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_balanced_and_numbered(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    slots, sizes = defaultdict(list), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    assert sharding.shard_documents(empty).count() == 0
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    homes = defaultdict(set)
    for r in rows:
        homes[text[r["doc_id"]]].add(r["shard"])
    assert all(len(shards) == 1 for shards in homes.values())


def test_only_a_group_larger_than_a_shard_is_divided(spark):
    copies = [(i, "frequent text") for i in range(3000)] + [(3000 + i, "often") for i in range(900)]
    others = [(5000 + i, f"text {i % 700}") for i in range(2000)]
    docs = spark.createDataFrame([(*r, "en", None, 0, 0, "") for r in copies + others], SCHEMA).repartition(5)
    rows = sharding.shard_documents(docs, 6).collect()
    assert len(rows) == len(copies) + len(others) == len({r["doc_id"] for r in rows})
    sizes, homes, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["text_crc32"]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert [len(shards) > 1 for shards in homes.values()].count(True) == 1


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_sizes(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    assert len(rows) == docs.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert abs(sum(target.values()) - sum(r["size"] for r in rows)) < 1e-6
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert all(words[s] == taken[s] for s in target)
    assert mixing.mix_sizes(empty).count() == mixing.mix_documents(empty).count() == 0


def test_similar_documents_match_all_pairs(docs, empty):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    links, low = Counter(), {i: i for i, _ in sets}
    pairs = [(i, j) for i, (_, a) in enumerate(sets) for j, (_, b) in enumerate(sets)
             if i != j and a and len(a & b) >= 0.8 * len(a | b)]
    for _ in sets:
        for i, j in pairs:
            low[sets[i][0]] = min(low[sets[i][0]], low[sets[j][0]])
    for i, _ in pairs:
        links[i] += 1
    expected = sorted((d, low[d], links[i]) for i, (d, _) in enumerate(sets))
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == expected
    kept = {r["doc_id"] for r in ngram_join.drop_similar(docs).collect()}
    assert kept == {d for d, c, _ in expected if d == c}
    assert ngram_join.similar_documents(empty).count() == 0


def test_one_id_with_several_texts(spark):
    rng = np.random.default_rng(11)
    a, b = prose(rng, 100), prose(rng, 100)
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " more"), (4, b + " other"), (5, "alone"), (5, "alone"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == [
        (1, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 2), (4, 1, 2), (5, 5, 1), (5, 5, 1), (6, 6, 0), (6, 6, 0)]
    kept = Counter(map(tuple, ngram_join.drop_similar(docs).collect()))
    assert kept == {(1, a): 1, (1, b): 1, (5, "alone"): 1, (6, None): 2}


def test_large_buckets_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.similar_documents(docs).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == whole


def test_packing_returns_every_token_once(docs, empty, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    lengths = Counter()
    for r in docs.collect():
        lengths[r["doc_id"]] += len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1
    rows = packing.pack_documents(docs, tokenizer_file, 256).collect()
    sequences, found = defaultdict(list), Counter()
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        found[r["doc_id"]] += r["length"]
    assert found == lengths
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    rooms: list[int] = []  # first fit, longest first
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(256 - length)
        else:
            rooms[at] -= length
    assert len(sequences) <= len(rooms)
    assert packing.pack_documents(empty, tokenizer_file).count() == 0


def test_workers_forget_the_words_of_finished_tasks(spark, docs, tokenizer_file):
    def remembered(batches):
        words = sum(len(found) for found in gc.get_objects() if type(found) is packing.WordIds)
        for batch in batches:
            yield batch.assign(id=words)

    packing.tokenize_pieces(docs, tokenizer_file).collect()
    # More tasks than cores, so that the workers of the tasks above run some of them.
    tasks = spark.range(0, 64, numPartitions=2 * spark.sparkContext.defaultParallelism)
    assert {r["id"] for r in tasks.mapInPandas(remembered, "id long").collect()} == {0}


def test_token_ids_equal_the_tokenizers(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    for text in ("", "It's CAFÉ №5, ½ of it!!", "ΣΑΣ", "İstanbul", "x\x1cy", "<|endoftext|> end", "ab_c d 中文", "é"):
        assert words.encode(text) == words.whole(text), text


def test_patterns_and_further_mentions():
    # Made-up addresses and numbers.
    text = ("Write to jane.roe7@example.org or call +1 (555) 010-9988 now. Some words between, and many more of them. "
            "Ask for jane.roe7 or dial 555-010-9988. Server 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111.")
    base = pii.pattern_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in base] == [
        ("email", "jane.roe7@example.org"), ("phone", "+1 (555) 010-9988"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111")]
    more = [(pii.KINDS[k], text[a:b]) for a, k, b in pii.further_spans(text, base)]
    assert more == [("email", "jane.roe7"), ("phone", "555-010-9988")]
    assert "555" not in pii.redacted(text) and "jane" not in pii.redacted(text)
    assert pii.further_spans("call 555-010-9988 twice: 555-010-9988", []) == []


def test_every_repeat_of_a_number_gets_its_kind():
    # Made-up numbers and addresses.
    text = "call +1 (555) 010-9988 or write to jane.roe7@example.org" + "".join(
        f"; {'and so on ' * (5 * (i % 2))}dial 555-010-9988 or ask jane.roe7" for i in range(200))
    more = pii.further_spans(text, pii.pattern_spans(text))
    assert Counter((pii.KINDS[k], text[a:b]) for a, k, b in more) == {
        ("phone", "555-010-9988"): 200, ("email", "jane.roe7"): 200}


def test_personal_data_rows(docs, empty):
    assert pii.find_personal_data(docs).where("spans != ''").count() == 0
    assert pii.redact_personal_data(docs).exceptAll(docs).count() == 0
    assert pii.find_personal_data(empty).count() == 0


def test_identity_terms_dont_count_against_a_text():
    # Made-up training texts in which one group is named mostly in abuse.
    words = toxicity.WordFeatures()
    abuse = [f"those muslims are vile filth number{i}" for i in range(30)]
    clean = [f"the weather is fine today number{i}" for i in range(30)] + ["christians met for lunch"] * 5
    texts = [words.arrays(t) for t in abuse + clean]
    twins = [words.arrays(s) if (s := toxicity.swap_identities(t)) != t else x for t, x in zip(abuse + clean, texts)]
    labels = np.array([1] * len(abuse) + [0] * len(clean))
    scores = {weight: toxicity.fit_model(texts, twins, labels, 0.5, weight).score(words.count("muslims met for lunch"))
              for weight in (0.0, 20.0)}
    fitted = toxicity.fit_model(texts, twins, labels, 0.5, 20.0)
    assert scores[20.0] < scores[0.0]
    assert fitted.score(words.count("vile filth")) > 0.5 > fitted.score(words.count("fine weather"))


def test_toxicity_without_labels_and_rows(spark, docs, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train_model(docs, labels)
    assert toxicity.score_texts(docs, model).where("toxicity BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.score_texts(empty, model).count() == 0


def test_toxicity_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = toxicity.score_documents_job(spark, sf001).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.95


def test_url_rules_match_by_hand(spark):
    urls = ["https://www.Example.com/en/1?x", "http://a.example.com/en/", "http://example.com", "http://b.com/x#y", None,
            "no scheme", "ftp://x.net/es/a", "ftp://x.net/de/", "http:///p", "http://notexample.com/en/", "http://com/en"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate([*urls, urls[0]])], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in
           url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).collect()}
    assert got[0] == got[11] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2] == ("example.com", "", None, "allow")
    assert got[3][1:] == ("/x", "com/", "allow") and got[4] == got[5] == ("", "", None, "allow")
    assert got[6][2:] == ("net/es/", "block") and got[7][2] is None and got[8][:2] == ("", "/p")
    assert got[9][2] == "com/" and got[10][2] == "com/"


def test_quality_measures(spark, docs, empty):
    text = "a b c\na b c\n\n x y # z a b c"
    words = text.encode().split()
    assert quality.repeated_words(words) == 9 and quality.repeated_lines(text) == 1
    judged = quality.judge_documents(docs).collect()
    assert len(judged) == docs.count()
    assert all(r["kept"] == (r["n_words"] >= 50) for r in judged)
    shouting = spark.createDataFrame([(1, " ".join(f"WORD{i}" for i in range(60)))], "doc_id long, text string")
    assert not quality.judge_documents(shouting).first()["kept"]
    assert quality.judge_documents(empty).count() == 0


def test_license_notices(spark, docs, empty):
    texts = ["Licensed under CC BY-NC 4.0. All rights reserved.", "Released under the MIT License.", "the license of the mit",
             "GNU General Public License, version 3", None]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    got = {r["doc_id"]: (r["n_base"], r["base_labels"], r["labels"]) for r in rows}
    assert got == {0: (2, "cc-by,reserved", "cc-by,cc-by-nc,reserved"), 1: (0, "", "mit"), 2: (0, "", ""),
                   3: (1, "gpl", "gpl,gpl-3.0"), 4: (0, "", "")}
    assert licenses.scan_licenses(docs).where("labels != ''").count() == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_naming_a_license_is_no_notice():
    def labels(text):
        return licenses.NoticeIndex({}).scan(licenses.words_of(text))[2]

    assert all(len(key.split()) / len(notice.split()) < licenses.IN_PLACE for _, notice, key in licenses.NOTICES)
    assert all(labels(notice) >= {label} for label, notice, _ in licenses.NOTICES)
    assert labels("Subject to the terms of the Mozilla Public License, version 1.1") == set()
    assert labels("Subject to the terms of the Mozilla Public License, version 2.0") == {"mpl-2.0"}
    assert labels("We compared the MIT license with others") == set()


def test_whole_licenses_are_found_whoever_holds_them():
    index = licenses.NoticeIndex({})
    for label, words, keys in index.notices[len(licenses.NOTICES):]:
        # Made-up holders, before the text and, with a longer name, inside it.
        text = b" ".join([b"copyright 2031 some maker", *words, b"and then the code"])
        for changed in (text, text.replace(b"the copyright holder nor", b"some maker of many things nor")):
            found = index.scan(licenses.words_of(changed.decode()))
            assert label in found[2] and found[3] > 0.9, label
        excerpt = words[:len(words) // 2]
        assert licenses.in_place(excerpt, 0, words, keys) < licenses.IN_PLACE
    assert "bsd-3-clause" not in index.scan(dict((n[0], n[1]) for n in index.notices)["bsd-2-clause"])[2]


def test_quality_rules_judge_by_themselves(spark):
    # Made-up texts that only one rule rejects, and one that none does.
    varied = [f"{a}{b}" for a in ("stone", "river", "cloud", "meadow", "lamp") for b in ("ly", "ish", "er", "like", "ful", "less", "wards",
              "side", "bound", "born", "wise", "most", "some", "fold", "hood", "ship")]
    texts = {"odd word lengths": " ".join(w * 3 for w in varied), "mostly list items": "\n".join("- " + w + " stands" for w in varied),
             "mostly cut-off lines": "\n".join(w + " and..." for w in varied), "many symbols": "# ".join(varied),
             "one word over and over": " so ".join(varied), None: " ".join(varied)}
    for name, text in texts.items():
        rejecting = [rule for rule, rejects in quality.RULES.items() if rejects(text, text.encode().split())]
        assert name in rejecting if name else not rejecting
    same = "the same few words again " * 400
    assert quality.RULES["hardly anything new"](same, same.encode().split())
    shouts = spark.createDataFrame([(i, texts["odd word lengths"]) for i in range(50)] + [(99, None), (98, " ")], "doc_id long, text string")
    assert sorted(quality.order_rules(shouts)) == sorted(quality.RULES)
    assert quality.order_rules(shouts)[0] == "odd word lengths"


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 16))
    points = np.concatenate([points, points[:1] + 0.05 * rng.normal(size=(80, 16)), points[5:9] * 2])
    labels = [i % 2 if i < 300 else 0 for i in range(len(points))]
    rows = [(i, [float(c) for c in p], lab) for i, (p, lab) in enumerate(zip(points, labels))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [None] * 16, 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = (unit @ unit.T >= vector_dedup.THRESHOLD) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    found = vector_dedup.similar_vectors(vectors).persist()
    got = {r["vec_id"]: r for r in found.collect()}
    assert len(got) == len(rows) + len(odd) and all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _, _ in odd)
    links = near.sum(axis=1)
    assert all(got[i]["n_links"] <= links[i] for i in range(len(points)))
    assert sum(got[i]["n_links"] for i in range(len(points))) >= 0.95 * links.sum()
    assert vector_dedup.audit_recall(vectors, found) >= 0.9
    assert vector_dedup.similar_vectors(vectors.limit(0)).count() == 0


def test_links_between_many_clusters_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CLUSTER_SIZE", 40)  # about a hundred centres
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2000, 64))
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    aside = rng.normal(size=unit.shape)
    aside -= (aside * unit).sum(axis=1)[:, None] * unit
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    unit = np.concatenate([unit, 0.935 * unit + np.sqrt(1 - 0.935**2) * aside])
    vectors = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(unit)],
                                    "vec_id long, embedding array<double>, label int")
    links = (unit @ unit.T >= vector_dedup.THRESHOLD).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in vector_dedup.similar_vectors(vectors).collect()}
    assert all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.98 * links.sum(), sum(got.values()) / links.sum()


def test_large_groups_of_near_copies_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "GRAPH_SIZE", 100)
    monkeypatch.setattr(vector_dedup, "QUERY_BLOCK", 100, raising=False)
    runs_of = vector_dedup.runs_of

    def bounded(batches, keys):
        for rows in runs_of(batches, keys):
            assert len(rows) <= 300, f"one task holds {len(rows)} rows of a group"
            yield rows

    monkeypatch.setattr(vector_dedup, "runs_of", bounded)
    rng = np.random.default_rng(9)
    points = rng.normal(size=16) + 0.02 * rng.normal(size=(600, 16))
    vectors = spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)],
                                    "vec_id long, embedding array<double>, label int")
    got = vector_dedup.similar_vectors(vectors).collect()
    assert len(got) == 600 and {(r["n_links"], r["component_id"]) for r in got} == {(599, 0)}
