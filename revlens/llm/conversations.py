"""Repairing conversations whose turns are damaged or out of order.

A sound conversation has an optional system turn, then user and assistant in turn, ending with the
assistant.  Turns can be kept, given another role, deleted or inserted, each at a cost.  The cheapest
edits are found by iterative-deepening A*: a depth-first search under a bound on the total cost, which
rises until a repair exists.  A table remembers for each place how much is known not to suffice from
there.  Long conversations are searched in stretches from their end, so that a search never goes
further than to the stretch already solved, and the work grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT, REROLE, DELETE = 3, 3, 4
#: What a truncated turn costs if it stays.
TRUNCATED = 3

WHITE = " \t\n\x0b\x0c\r"
#: What was said so far: nothing, a system turn only, or last a user's or the assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND = NOTHING, ASSISTANT
#: The role that has to follow.
NEXT_ROLE = ["user", "user", "assistant", "user"]
NEXT = [USER, USER, ASSISTANT, USER]
#: Where a kept turn leads, by role initial.
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL_PAIRS = {"su", "ua", "au"}
#: A turn's letter in the search: its role initial, a capital if it is truncated, or this one if it must go.
GONE = "-"
STRETCH = 32


def _moves(turn: str, said: int) -> list[tuple[str, int, int, int]]:
    """Edits at a turn ("" at the end) in ASCII order: initial, cost, turns passed, what was said then."""
    insert = ("I", INSERT, 0, NEXT[said])
    if not turn:
        return [insert]
    moves = [("D", DELETE, 1, said), insert]
    if turn != GONE:
        extra = TRUNCATED if turn.isupper() else 0
        kept = KEPT.get(turn.lower(), {}).get(said)
        if kept is not None:
            moves.append(("K", extra, 1, kept))
        moves.append(("R", REROLE + extra, 1, NEXT[said]))
    return moves


MOVES = {(turn, said): _moves(turn, said) for turn in ["", GONE, *"suaxSUAX"] for said in range(4)}


class _Search:
    """Cheapest repairs of one conversation, given as a string of turn letters."""

    def __init__(self, turns: str):
        self.turns = turns
        #: What is known to be needed from a turn on, after what was said before it.
        self.needed: dict[tuple[int, int], int] = {}
        #: The same for turns not reached yet: what their faults cost in any case.
        self.least = [0] * (len(turns) + 1)

    def descend(self, at: int, said: int, bound: int, goal: int) -> str | None:
        """The first edits in ASCII order that lead to the turn ``goal`` for no more than ``bound``."""
        least, needed = self.least, self.needed
        path = [(at, said, bound, iter(self.moves(at, said)))]
        edits: list[str] = []
        while path:
            at, said, left, moves = path[-1]
            if at == goal and (goal < len(self.turns) or said in SOUND):
                return "".join(edits)
            for edit, cost, passed, then in moves:
                place = at + passed, then
                if cost + needed.get(place, least[at + passed]) <= left:
                    path.append((*place, left - cost, iter(self.moves(*place))))
                    edits.append(edit)
                    break
            else:  # a dead end: the cheapest way on is dearer than what was left
                needed[at, said] = min(cost + needed.get((at + passed, then), least[at + passed])
                                       for _, cost, passed, then in self.moves(at, said))
                path.pop()
                if edits:
                    edits.pop()
        return None

    def moves(self, at: int, said: int) -> list[tuple[str, int, int, int]]:
        return MOVES[self.turns[at:at + 1], said]

    def deepen(self, at: int, said: int, goal: int) -> int:
        """Raises the bound to the first one that suffices."""
        while self.descend(at, said, bound := self.needed.get((at, said), self.least[at]), goal) is None:
            pass
        self.needed[at, said] = bound
        return bound

    def solve(self) -> tuple[int, str]:
        end = len(self.turns)
        goal = end
        while goal:
            start = max(0, goal - STRETCH)
            if goal < end:
                self.least[goal] = min(self.needed[goal, said] for said in range(4))
            for at in range(goal - 1, start - 1, -1):
                turn = self.turns[at]
                self.least[at] = self.least[at + 1] + (DELETE if turn == GONE else TRUNCATED if turn.isupper() else 0)
            for said in range(4):
                self.deepen(start, said, goal)
            goal = start
        cost = self.needed.get((0, NOTHING), 0)
        return cost, self.descend(0, NOTHING, cost, end)


@lru_cache(maxsize=50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the first in ASCII order if there are several."""
    return _Search(turns).solve()


class _Faults:
    """One conversation's turns as they pass by: a letter and a fingerprint of each are kept."""

    def __init__(self) -> None:
        self.letters: list[str] = []
        self.seen: set[bytes] = set()
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first = self.last = None
        self.places = 0
        self.initial: str | None = None

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.places += turn != self.last
            self.last = turn
        initial = (role or "")[:1]
        self.counts["illegal"] += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        said = (text or "").rstrip(WHITE)
        mark = hashlib.blake2b(f"{role}\0{text}".encode(), digest_size=16).digest()
        letter = initial if initial in KEPT else "x"
        if not said:
            self.counts["blank"] += 1
            letter = GONE
        elif mark in self.seen:
            self.counts["duplicate"] += 1
            letter = GONE
        elif said[-1] not in ".!?":
            self.counts["truncated"] += 1
            letter = letter.upper()
        self.seen.add(mark)
        self.letters.append(letter)

    def result(self) -> dict[str, int | str]:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.places
        turns = "".join(self.letters)
        # Long conversations are rarely alike, so remembering them would only take room.
        cost, audit = cheapest_edits(turns) if len(turns) <= STRETCH else _Search(turns).solve()
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": audit}


PLAN_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def _in_order(turns: DataFrame) -> DataFrame:
    """Whole conversations in each partition, turn by turn; a task reads them one turn at a time."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *[c for c in turns.columns if c != "conv_id"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for every conversation.

    ``turns`` has ``conv_id, turn, role, text``, ordered by ``turn``, nulls first, then role and text.  ``gaps``
    counts turn numbers left out, ``illegal`` neighbours whose roles can't follow each other.  Each
    turn has one fault at most: ``blank`` without text, ``duplicate`` if role and text came before,
    ``truncated`` without a closing mark.  Blank and duplicate turns have to go.  ``audit`` lists
    the cheapest edits in order: D(elete), I(nsert), K(eep), R(ole changed).

    A null text is blank, a null role fits nowhere and rows without a conversation form one.  Repeated rows
    are duplicates.  An empty table gives no rows; other columns are ignored.  A task holds a few
    numbers for each turn of the conversation it works on, never its texts.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, faults = None, None
        done: list[dict] = []
        for batch in batches:
            for conv_id, turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if faults is None or conv_id != current:
                    if faults is not None:
                        done.append({"conv_id": current, **faults.result()})
                    current, faults = conv_id, _Faults()
                faults.add(turn, role, text)
            yield pa.RecordBatch.from_pylist(done, arrow_schema(batch.schema.field(0).type))
            done = []
        if faults is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current, **faults.result()}], arrow_schema(batch.schema.field(0).type))

    def arrow_schema(id_type: pa.DataType) -> pa.Schema:
        return pa.schema([("conv_id", id_type), *[(c, pa.int64()) for c in PLAN_COLUMNS], ("audit", pa.string())])

    schema = T.StructType([turns.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in PLAN_COLUMNS],
                           T.StructField("audit", T.StringType())])
    return _in_order(turns.select("conv_id", "turn", "role", "text")).mapInArrow(plan, schema)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the conversations after the edits that ``plans`` lists.

    ``turns`` is what :func:`plan_repairs` made ``plans`` from.  Positions count from 0; inserted
    turns have an empty text.  A conversation's edits reach the task ahead of its turns, which
    pass through one by one.
    """
    columns = ["conv_id", "turn", "role", "text"]
    edits = plans.select("conv_id", F.lit(0).alias("_part"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                         F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = edits.unionAll(turns.select("conv_id", F.lit(1).alias("_part"), *columns[1:]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, position, said = "", 0, 0, NOTHING
        for batch in batches:
            out: list[tuple] = []

            def inserted(conv_id) -> None:
                nonlocal at, position, said
                while audit[at:at + 1] == "I":
                    out.append((conv_id, position, NEXT_ROLE[said], ""))
                    at, position, said = at + 1, position + 1, NEXT[said]

            for conv_id, part, _, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if part == 0:
                    audit, at, position, said = text, 0, 0, NOTHING
                else:
                    edit = audit[at]
                    at += 1
                    if edit == "R":
                        role = NEXT_ROLE[said]
                    if edit != "D":
                        out.append((conv_id, position, role, text))
                        position, said = position + 1, KEPT[role[0]][said]
                inserted(conv_id)
            ids, positions, roles, texts = zip(*out) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(positions, pa.int64()), pa.array(roles, pa.string()),
                 pa.array(texts, pa.string())], ["conv_id", "position", "role", "text"])

    schema = T.StructType([turns.schema["conv_id"], T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return _in_order(both).mapInArrow(repair, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, in the order of ``position``.

    Texts are fed to the hash as they pass, so no conversation is held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv_id, _, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if running is None or conv_id != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv_id, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update(f"{role}:{text}".encode())
            yield rows(done, batch.schema.field(0).type)
        if running is not None:
            yield rows([(current, running.hexdigest())], batch.schema.field(0).type)

    def rows(done: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*done) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(digests, pa.string())], ["conv_id", "sha256"])

    schema = T.StructType([turns.schema["conv_id"], T.StructField("sha256", T.StringType())])
    return _in_order(turns.select("conv_id", "position", "role", "text")).mapInArrow(digest, schema)
