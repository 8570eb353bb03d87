"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how to pack, so the plan is made from at most
``capacity`` counts, whatever the size of the corpus.  A configuration is a multiset of lengths
that fits one sequence.  The linear program that covers the histogram with the fewest
configurations is solved by multiplicative weights: lengths that lag behind gain price, and a
knapsack dynamic program finds the most valuable configurations at the current prices.  The
fractional plan is rounded to whole sequences, and the few pieces left over go into the remaining
gaps, best fit first.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.corpus import read_table, stored

CAPACITY = 2048
#: Id appended to every document.
END_OF_DOCUMENT = 0
#: Rounds of multiplicative weights, and how strongly a length that lags gains price.
ROUNDS = 40
PRICE_RATE = 0.5
#: Words whose ids a task remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 700_000

#: Tries to save a sequence after rounding.
REPAIRS = 40

Config = tuple[tuple[int, int], ...]  # (length, how many of it), longest first


# ---------------------------------------------------------------- tokens

#: The tokenizer's own pieces of lower-cased text, in terms of Python's character classes.
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Names of special tokens begin so, and Python takes these separators for white space.
_SPECIAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")


def _is_usual(char: str) -> bool:
    """Whether Python treats the character as the tokenizer does.  It may not for numbers that aren't digits, for
    characters newer than Python's tables, and for a capital sigma, whose lower case depends on its place."""
    other_number = char.isalnum() and not char.isalpha() and not char.isdecimal()
    return char != "Σ" and not other_number and unicodedata.category(char) != "Cn"


def _byte_characters() -> dict[int, int]:
    """The byte-level alphabet: printable bytes stand for themselves, the others for 256 and up."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids, packed as little-endian unsigned 32-bit numbers, by lower-cased word.

    The tokenizer never joins characters across white space, so a text's ids are its words' ids
    one after the other, and each distinct word needs merging once.  Texts with unusual
    characters go through the tokenizer as a whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = _byte_characters()
        self.usual: set[str] = set()

    def __missing__(self, word: str) -> bytes:
        tokens = []
        for piece in (word,) if word.isalpha() else _PIECE.findall(word):
            if not (piece.isascii() and piece.isprintable()):
                piece = piece.encode().decode("latin-1").translate(self.alphabet)
            tokens += self.merge(piece)
        ids = self[word] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return ids

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def all_usual(self, text: str) -> bool:
        for char in set(text) - self.usual:
            if not _is_usual(char):
                return False
            self.usual.add(char)
        return True

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in _SPECIAL) or not (text.isascii() or self.all_usual(text)):
            return self.whole(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        return b"".join(map(self.__getitem__, text.lower().split()))


def text_key(text: Column) -> Column:
    """Tells apart the texts of one id, of which there are two where a mix took only a part of the last one."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key")


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, text_key, piece, start, length, ids_crc32``: every document's ids, cut every ``capacity``.

    The tokenizer's definition travels to the tasks, so executors need no copy of the file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", END_OF_DOCUMENT)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew by each task: Python workers outlive it, and later stages need the memory of its words.
        words = WordIds(tokenizer_json.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                ids = words.encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field(0).type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[3:]]],
                ["doc_id", "text_key", "piece", "start", "length", "ids_crc32"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("text_key", T.LongType()),
                           T.StructField("piece", T.IntegerType()),
                           *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]])
    return docs.select("doc_id", text_key(F.col("text")), "text").mapInArrow(cut, schema)


# ---------------------------------------------------------------- the packing plan

def _best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Knapsack: for every capacity the length to put in next, or 0; following it fills best."""
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        if n := fits[room]:
            gains = value[room - lengths[:n]] + prices[:n]
            value[room], choice[room] = gains[best := gains.argmax()], lengths[best]
    return choice


def solve_configurations(counts: dict[int, int], capacity: int, rounds: int = ROUNDS) -> dict[Config, float]:
    """A fractional cover of ``counts`` (pieces by length) by configurations.

    Prices start at the lengths themselves, the optimum where sequences can be filled.  In round t
    every length whose cover is below t / ``rounds`` leads configurations for what it lacks, the
    longest first; prices then fall with what is covered.
    """
    lengths = np.array(sorted(counts))
    needed = np.array([counts[n] for n in lengths], dtype=float)
    at = {int(n): i for i, n in enumerate(lengths)}
    covered = np.zeros(len(lengths))
    plan: dict[Config, float] = defaultdict(float)
    for t in range(1, rounds + 1):
        prices = lengths * np.exp(-PRICE_RATE * (covered / needed - (t - 1) / rounds))
        choice = _best_fillings(lengths, prices, capacity)
        for i in range(len(lengths) - 1, -1, -1):
            lacking = needed[i] * t / rounds - covered[i]
            if lacking <= 1e-9:
                continue
            items, room = Counter({int(lengths[i]): 1}), capacity - int(lengths[i])
            while room and choice[room]:
                items[int(choice[room])] += 1
                room -= int(choice[room])
            # No length is used beyond what all rounds together need of it.
            amount = min(lacking / items[int(lengths[i])],
                         *(max(needed[at[n]] - covered[at[n]], lacking) / k for n, k in items.items()))
            plan[tuple(sorted(items.items(), reverse=True))] += amount
            for n, k in items.items():
                covered[at[n]] += k * amount
    return plan


def _fill_gaps(left: dict[int, int], capacity: int) -> Counter[Config]:
    """Best fit, longest first, over groups of equal sequences."""
    open_: dict[int, Counter[Config]] = defaultdict(Counter)  # by free room
    rooms: list[int] = []
    for length in sorted(left, reverse=True):
        waiting = left[length]
        while waiting:
            where = bisect_left(rooms, length)
            if where == len(rooms):
                # Open only as many sequences as these pieces need when packed together.
                each = capacity // length
                made = [(waiting // each, each), (1 if waiting % each else 0, waiting % each)]
                for n, k in made:
                    if n:
                        _open(open_, rooms, capacity - k * length, ((length, k),), n)
                break
            room = rooms[where]
            config, n = next(iter(open_[room].items()))
            k = min(room // length, waiting)
            used = min(n, waiting // k)
            open_[room][config] -= used
            if not open_[room][config]:
                del open_[room][config]
            if not open_[room]:
                del open_[room]
                rooms.pop(where)
            _open(open_, rooms, room - k * length, (*config, (length, k)), used)
            waiting -= k * used
    return sum(open_.values(), Counter())


def _open(open_: dict[int, Counter[Config]], rooms: list[int], room: int, config: Config, n: int) -> None:
    if room not in open_:
        insort(rooms, room)
    open_[room][config] += n


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Config]:
    """How many sequences of each configuration hold exactly the pieces in ``counts``."""
    left = {n: k for n, k in counts.items() if k}
    plan: Counter[Config] = Counter()
    while left:
        before = sum(left.values())
        solved = solve_configurations(left, capacity)
        # Whole sequences, the longest pieces first; only full ones, and never more than there are pieces for.
        for config, amount in sorted(solved.items(), reverse=True):
            if sum(n * k for n, k in config) < capacity:
                continue
            copies = min(int(np.ceil(amount)), *(left.get(n, 0) // k for n, k in config))
            if copies > 0:
                plan[config] += copies
                for n, k in config:
                    left[n] -= k * copies
        left = {n: k for n, k in left.items() if k}
        if sum(left.values()) > 0.9 * before:
            break
    return _tightened(plan + _fill_gaps(left, capacity), capacity)


def _tightened(plan: Counter[Config], capacity: int) -> Counter[Config]:
    """Rounding can leave gaps that no piece fits: open sequences are packed anew with some full ones,
    more of them each time, until the fewest possible are left or :data:`REPAIRS` tries are over."""
    rng = np.random.default_rng(0)
    room = sum(copies * (capacity - sum(n * k for n, k in config)) for config, copies in plan.items())
    for attempt in range(REPAIRS):
        if room < capacity:
            break
        chosen = Counter({config: copies for config, copies in plan.items() if sum(n * k for n, k in config) < capacity})
        full = [config for config in plan if config not in chosen]
        for i in rng.permutation(len(full))[:4 << attempt % 8]:
            chosen[full[i]] += 1
        pieces: Counter[int] = Counter()
        for config, copies in chosen.items():
            for n, k in config:
                pieces[n] += k * copies
        again = _fill_gaps(pieces, capacity)
        if again.total() <= chosen.total():
            room -= capacity * (chosen.total() - again.total())
            plan = plan - chosen + again
    return plan


# ---------------------------------------------------------------- placing the pieces

def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, text_key, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of ``docs``.

    ``doc_id`` and :func:`text_key` lead to the piece's text.  A document's ids end with :data:`END_OF_DOCUMENT`; only documents longer than ``capacity`` are
    cut.  A null text is an empty one and takes one id.  Repeated rows are packed each on its own;
    an empty table gives no rows; other columns are ignored.
    """
    pieces = stored(tokenize_pieces(docs, tokenizer_file, capacity), "pack-pieces")
    # Rank the pieces of each length: by bucket, then within the bucket, so no length is one group.
    spread = max(1, pieces.rdd.getNumPartitions()) * 8
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread)))
    sizes = bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "text_key", "piece")
    ranked = bucketed.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "bucket"]) \
        .withColumn("rank", F.col("rank") + F.col("first"))

    # At most one count for each length up to the capacity comes to the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    placed: Counter[int] = Counter()
    sequences = 0
    for config, copies in plan.items():
        offset = 0
        for length, k in config:  # pieces placed[length] and on: k to each sequence
            runs[length].append((placed[length], k, sequences, offset))
            placed[length] += k * copies
            offset += k * length
        sequences += copies
    table = docs.sparkSession.sparkContext.broadcast({n: np.array(r, dtype=np.int64).T for n, r in runs.items()})

    columns = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for n in np.unique(length):
                mine = length == n
                first, each, start, begin = table.value[int(n)]
                run = np.searchsorted(first, rank[mine], side="right") - 1
                beyond = rank[mine] - first[run]
                sequence[mine] = start[run] + beyond // each[run]
                offset[mine] = begin[run] + beyond % each[run] * n
            kept = [batch.column(batch.schema.get_field_index(c)) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)],
                                             [*columns, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)


def default_tokenizer() -> str:
    """The tokenizer file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, source, "documents"), default_tokenizer())
