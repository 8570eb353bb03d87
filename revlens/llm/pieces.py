"""Encoding texts to SentencePiece ids and back, for models that merge pairs (BPE).

Such a model joins neighbouring symbols, the best-scored pair first and the leftmost of equal ones,
until no pair is a piece.  A sequence of pieces is the one this ends in exactly when every two
neighbours, merged by themselves, stay as they are.  So a word is read off from left to right: take
the longest piece that follows and fits its neighbour, else a shorter one, else step back and never
come to this position again.  Each prefix has one encoding only, hence one bit for each position
is all there is to remember.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from revlens.llm.corpus import read_table

#: What the library writes for a blank.
BLANK = "▁"
#: Words and pairs of pieces that a task remembers before it starts afresh, and the longest such word.
REMEMBERED = 100_000
REMEMBERED_LENGTH = 64
#: Score of a pair that is no piece.
NEVER = -np.inf


class PieceEncoder(dict):
    """Ids, packed as 32-bit numbers, by word; a word is a stretch that no piece reaches beyond."""

    def __init__(self, model: bytes):
        super().__init__()
        self.processor = p = SentencePieceProcessor(model_proto=model)
        kinds = (p.is_byte, p.is_control, p.is_unknown)
        self.ids = {p.id_to_piece(i): i for i in range(p.get_piece_size()) if not any(kind(i) for kind in kinds)}
        self.packed = {piece: array("i", [i]).tobytes() for piece, i in self.ids.items()}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.older: dict[str, bytes] = {}
        self.fits: dict[tuple[str, str], bool] = {}
        self.merges: dict[str, tuple[list[float], list[str], list[str]]] = {}
        # Only pieces that their own merging ends in can be part of an encoding.  Single characters always can.
        self.pieces = ahocorasick.Automaton()
        for piece in self.ids:
            self.merges[piece] = merges = self.merging(piece)
            if merges[1][-1] == piece and len(piece) > 1:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.words = self._word_pattern().findall

    def _word_pattern(self) -> re.Pattern:
        longer = [piece for piece in self.ids if len(piece) > 1]
        if any(BLANK in piece.lstrip(BLANK) for piece in longer):
            return re.compile("(?s).+")
        marks = {c for c in "".join(longer) if c != BLANK and not c.isalpha()}
        letters = set("".join(longer)) - marks - {BLANK}
        if any(not (letters.isdisjoint(piece) or marks.isdisjoint(piece)) for piece in longer):
            letters, marks = letters | marks, set()
        runs = [f"{BLANK}*[{re.escape(''.join(sorted(group)))}]+" for group in (letters, marks) if group]
        return re.compile("|".join(["(?s)" + runs[0], *runs[1:], f"{BLANK}+", "."]))

    def merging(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """How ``text`` merges by itself: each merge's score, and the first and the last symbol ahead of it."""
        symbols = list(text)
        scores, firsts, lasts = [], [], []
        while True:
            firsts.append(symbols[0])
            lasts.append(symbols[-1])
            found = [self.scores.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
            scores.append(max(found, default=NEVER))
            if scores[-1] == NEVER:
                return scores, firsts, lasts
            at = found.index(scores[-1])
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]

    def compatible(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are when their characters are merged anew.

        Each merges as it does by itself until a pair across their border comes first.
        """
        pair = left, right
        if pair not in self.fits:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            left_scores, _, lasts = self.merges.get(left) or self.merging(left)
            right_scores, firsts, _ = self.merges.get(right) or self.merging(right)
            i = j = 0
            while True:
                across = self.scores.get(lasts[i] + firsts[j], NEVER)
                best = max(left_scores[i], across, right_scores[j])
                if best == NEVER or across == best > left_scores[i]:
                    break
                if left_scores[i] == best:
                    i += 1
                else:
                    j += 1
            self.fits[pair] = best == NEVER
        return self.fits[pair]

    def split(self, word: str) -> list[str]:
        """The pieces of ``word``; a character that is no piece stands for itself."""
        matches = [[char] for char in word]
        for end, piece in self.pieces.iter(word):
            matches[end + 1 - len(piece)].append(piece)  # ends only grow, so the longest comes last
        failed = bytearray(len(word) + 1)
        fits, taken, last, at = self.fits, [], None, 0
        while at < len(word):
            options = matches[at]
            while options:
                piece = options.pop()
                end = at + len(piece)
                if failed[end]:
                    continue
                if last is not None:
                    known = fits.get((last, piece))
                    if not (self.compatible(last, piece) if known is None else known):
                        continue
                taken.append(piece)
                last, at = piece, end
                break
            else:
                failed[at] = 1
                at -= len(taken.pop())
                last = taken[-1] if taken else None
        return taken

    def __missing__(self, word: str) -> bytes:
        if (packed := self.older.get(word)) is not None:
            self[word] = packed
            return packed
        packed = b"".join([self.packed.get(piece) or array("i", [self.bytes[b] for b in piece.encode()]).tobytes()
                           for piece in self.split(word)])
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the id that ends it."""
        if len(self) > REMEMBERED:
            # Words that are met again move over from the older ones; the others are forgotten next time.
            self.older = dict(self)
            self.clear()
        end = np.int32(self.processor.eos_id()).tobytes()
        return b"".join([*map(self.__getitem__, self.words(self.processor.normalize(text))), end])


_loaded: dict[int, PieceEncoder] = {}


def _encoder(model: Broadcast) -> PieceEncoder:
    """One encoder for each Python worker and model."""
    key = hash(model.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceEncoder(model.value)
    return _loaded[key]


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    """The model travels to the tasks, so executors need no copy of the file."""
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text, the end id last.

    A null text is an empty one and has the end id only.  Repeated rows are encoded each on its own;
    an empty table gives no rows; other columns are ignored.  A text is encoded word by word, so the
    longest ones need no more than room for themselves and their ids.
    """
    model = _broadcast_model(docs, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            packed = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for in their place.

    Null or no ids give an empty text; other columns stay.
    """
    model = _broadcast_model(encoded, model_file)
    kept = [c for c in encoded.columns if c not in ("ids", "text")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            # A null list covers no values, so its text is empty.
            lists = batch.column(len(kept))
            ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            texts = [processor.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, "text"])

    schema = T.StructType([*[encoded.schema[c] for c in kept], T.StructField("text", T.StringType())])
    return encoded.select(*kept, "ids").mapInArrow(decode, schema)


def default_model() -> str:
    """The model file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents_job(spark: SparkSession, source: str) -> DataFrame:
    """Every document encoded and decoded again: the number of its ids, and hashes of ids and text."""
    encoded = encode_documents(read_table(spark, source, "documents"), default_model())
    listed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode_documents(listed, default_model()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
