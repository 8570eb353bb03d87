"""Personal data in documents: patterns, and a skip-chain model that finds further mentions.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.  People also repeat
them in other shapes: a phone number without its country code, a card number with a typing error
in one place, the name part of an address alone.  A skip-chain conditional random field labels such
mentions: mentions with the same characters are tied together however far apart they are, close
neighbours are tied weakly, and loopy belief propagation carries labels along these ties until they
agree across the document.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table, with_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, index of the kind, end

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NUMBER = re.compile(r"[0-9().\x20-]{7,}")
_NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}")

#: Log-potentials: of a pattern's own label, of any label for a mention without one, of two tied
#: mentions agreeing on a label, and of two close neighbours doing so.
PATTERN, UNPROVEN, AGREE, NEIGHBOUR = 8.0, -3.0, 5.0, 0.2
#: Characters between close neighbours.
NEAR = 40
ROUNDS = 20


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Where something like the name part of an address stands."""
    return (m.span() for m in _NAME.finditer(text))


def _numbers(text: str) -> Iterator[tuple[int, int]]:
    """Where at least seven characters of a number stand, from a digit or bracket to a digit."""
    for m in _NUMBER.finditer(text):
        start, end = m.end() - len(m[0].lstrip(").- ")), m.start() + len(m[0].rstrip("(). -"))
        if end - start >= 7:
            yield start, end


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return total % 10 == 0


def _emails(text: str) -> Iterator[re.Match]:
    """Like ``_EMAIL.finditer``, but looks only around the at signs."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if found := _EMAIL.match(text, start):
            yield found
            end = found.end()
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; matches that fail their check are dropped."""
    spans = [(m.start(), 0, m.end()) for m in _emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(spans)


def _keys(text: str, kind: int) -> list[str]:
    """What identifies a mention: the name part of an address, or a number's last digits.

    A card number goes by both its halves, so a slip in one of them doesn't hide it.
    """
    if kind == 0:
        return [text.split("@")[0].lower().strip(".")]
    digits = re.sub("[^0-9]", "", text)
    if kind == 1:
        return [digits]
    return [digits[:8], "…" + digits[8:]] if len(digits) >= 14 else [digits[-9:]]


def further_spans(text: str, known: list[Span]) -> list[Span]:
    """Mentions that the model labels, besides the ``known`` ones."""
    if not known:
        return []
    nodes: list[Span] = list(known)
    tied: dict[str, list[int]] = defaultdict(list)
    for i, (start, kind, end) in enumerate(known):
        for key in _keys(text[start:end], kind):
            tied[key].append(i)
    taken = np.zeros(len(text) + 1, dtype=bool)
    for start, _, end in known:
        taken[start:end] = True
    for places, kind in ((_names, 0), (_numbers, 2)) if any(k for _, k, _ in known) else ((_names, 0),):
        if kind == 0 and not any(k == 0 for _, k, _ in known):
            continue
        for start, end in places(text):
            # Only what shares its characters with another mention can take over a label.
            keys = [k for k in _keys(text[start:end], kind) if len(k) > 5 and k in tied]
            if keys and not taken[start:end].any():
                for key in keys:
                    tied[key].append(len(nodes))
                nodes.append((start, -1, end))
    if len(nodes) == len(known):
        return []

    # Ties run from a pattern match to every mention with the same characters, and between close neighbours.
    edges = {(ids[0], b): AGREE for ids in tied.values() for b in ids[1:] if b != ids[0]}
    order = sorted(range(len(nodes)), key=lambda i: nodes[i])
    for a, b in zip(order, order[1:]):
        if nodes[b][0] - nodes[a][2] <= NEAR:
            edges.setdefault((min(a, b), max(a, b)), NEIGHBOUR)
    # Labels are the kinds and, last, none.
    own = np.full((len(nodes), len(KINDS) + 1), UNPROVEN)
    own[:, -1] = 0
    for i, (_, kind, _) in enumerate(known):
        own[i, kind] = PATTERN
    ends = np.array([(a, b) for a, b in edges] + [(b, a) for a, b in edges])
    gain = np.exp(np.array([*edges.values()] * 2))[:, None]
    back = np.roll(np.arange(len(ends)), len(edges))
    messages = np.zeros((len(ends), len(KINDS) + 1))
    for _ in range(ROUNDS):
        belief = own.copy()
        np.add.at(belief, ends[:, 1], messages)
        sent = belief[ends[:, 0]] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        # Agreeing on a kind is worth ``gain``; agreeing on none is worth nothing.
        new = sent.sum(axis=1, keepdims=True) + sent * (gain - 1) * (np.arange(len(KINDS) + 1) < len(KINDS))
        new = np.log(new / new.sum(axis=1, keepdims=True))
        new[ends[:, 1] < len(known)] = 0  # a pattern match keeps its kind, however many mentions it has
        if np.abs(new - messages).max() < 1e-4:
            break
        messages = 0.5 * messages + 0.5 * new
    belief = own.copy()
    np.add.at(belief, ends[:, 1], messages)
    label = belief.argmax(axis=1)
    return sorted((nodes[i][0], int(label[i]), nodes[i][2]) for i in range(len(known), len(nodes))
                  if label[i] < len(KINDS))


def described(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs``.

    Counts and checksum are of the pattern matches; ``spans`` holds all, as kind:start:end in
    characters.  A null text is an empty one.  Rows are independent, so repeated rows and empty
    tables need no care; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = pattern_spans(text)
                kinds = [kind for _, kind, _ in base]
                rows.append([*[kinds.count(k) for k in range(len(KINDS))],
                             hashlib.sha256(described(base).encode()).hexdigest(),
                             described(sorted(base + further_spans(text, base)))])
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in columns[:4]],
                 *[pa.array(c, pa.string()) for c in columns[4:]]],
                ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redacted(text: str) -> str:
    """``text`` with every mention replaced by its kind in brackets; overlapping ones become one."""
    base = pattern_spans(text)
    parts, at = [], 0
    for start, kind, end in sorted(base + further_spans(text, base)):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced by placeholders; null texts stay null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return with_text(docs, redact("text")).select(*docs.columns)


def find_personal_data_job(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, source, "documents"))
