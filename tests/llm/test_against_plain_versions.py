"""Operators on texts against plain versions of the same rules, over texts made up at random."""

import hashlib
import random
import re
from collections import Counter

import pytest

from revlens.llm import licenses, pii, quality, url_filter

#: Made-up pieces: words, phrases, line breaks, and personal data that no one has, some of it malformed.
PIECES = ["a", "The", "été", "#tag", "x&y", "<b>", "CC BY", "cc-by", "general public license", "General  Public\nLicense", "general public",
          "all rights reserved", "\n", "\n\n", "\t", "\x0b", "\x1f", "\u00a0", "the same line\n", "one two three", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "4111111111111111", "+44 (20) 7946-0018", "+1 2", "+123456789012345678", "10.0.0.255", "10.0.0.256",
          "1.2.3.4.5", "007.1.1.1", "bo.b@example.com", "@", "a@b", "x@y.z.", "é@ex-ample.co.uk", "٣٤", "12345678901234567890", ".", "...", "😀"]
SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(PIECES) + draw.choice(["", " ", " ", " "]) for _ in range(draw.choice([0, 3, 12, 80, 300])))
            for _ in range(300)]
    return [None, "", " \n", *made, made[5], "word " * 50_000, "7" * 200_000]


@pytest.fixture(scope="module")
def rows(spark, texts):
    clashing = [(i, t, "x", 1.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(clashing, "doc_id long, text string, labels string, kept double").repartition(3)


def test_quality_measures_match(rows, texts):
    for r in quality.judge_documents(rows).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {i + j for i in range(len(words) - 2) if places[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r["kept"])


def test_license_phrases_match(rows, texts):
    for r in licenses.scan_licenses(rows).collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        assert {x for _, x in places} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def plain_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return [f"{pii.KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def test_personal_data_matches(rows, texts):
    for r in pii.find_personal_data(rows).collect():
        text = texts[r["doc_id"]] or ""
        spans = plain_spans(text) if len(text) < 200_000 else []  # the plain patterns take very long on digits alone
        kinds = Counter(s.split(":")[0] for s in spans)
        assert [r[f"n_{kind}"] for kind in pii.KINDS] == [kinds[kind] for kind in pii.KINDS]
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert not spans or set(spans) <= set(r["spans"].split(","))


def test_url_rules_match(spark):
    draw = random.Random(4)
    hosts = ["com", "example.com", "WWW.example.com", "a.www.example.com", "notexample.com", "x.net", "net", "", "example.com.", "b.org"]
    urls = [draw.choice(["http://", "https://", "", "x://y://"]) + draw.choice(hosts) + draw.choice(
        ["", "/", "/en/", "/en", "/es/a/", "/fr/?q=/en/", "?/en/", "#/en/", "/EN/"]) for _ in range(500)] + [None, "", "://", "http://com/" + "a" * 99_999]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [(rule.rstrip("/").partition("/")[0], rule[rule.index("/"):], rule, verdict) for rule, verdict in (
        ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))]
    for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, url_filter.RULES)).collect():
        _, found, rest = (urls[r["page_id"]] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0] if found else ""
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(rule), rule, verdict) for name, start, rule, verdict in rules
                if (host == name or host.endswith("." + name)) and path.startswith(start)]
        wanted = max(fits, default=(0, None, None))
        assert (r["host"], r["path"], r["rule"]) == (host, path, wanted[1]), urls[r["page_id"]]
        assert wanted[2] in (None, r["verdict"])
