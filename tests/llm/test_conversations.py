"""Conversation repairs against a search of all cheapest edits; all turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from revlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, audit string"


def cheapest(turns):
    """(cost, audit, repaired turns) by best-first search; turns are (role, text, fault)."""
    def state(initials):
        return initials[-1:] if len(initials) != 1 else "first " + initials

    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, out = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        if (at, state(initials)) in done:
            continue
        done.add((at, state(initials)))
        steps = [(3, "I", at, (role, "")) for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((4, "D", at + 1, None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append((extra, "K", at + 1, (role, text)))
                steps += [(3 + extra, "R", at + 1, (new, text)) for new in ("user", "assistant")]
        for more, edit, then, turn in steps:
            grown = initials + ((turn[0] or "-")[:1] if turn else "")
            if not turn or any(re.fullmatch("(s?(ua)+)?", grown + rest) for rest in ("", "a", "ua")):
                heapq.heappush(waiting, (cost + more, audit + edit, then, grown, (*out, turn) if turn else out))


def judged(rows):
    """Counts, cheapest edits and hash of one conversation."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, turns = set(), []
    for _, role, text in rows:
        marks = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "" if marks[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [r[0] for r in rows if r[0] is not None]
    cost, audit, out = cheapest(turns)
    pairs = [(a[0] or "")[:1] + (b[0] or "")[:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *[sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")],
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "cut off", "Yes. \n", "", " \t", None, "Ünïcode…", "word " * 3000 + "."]
    made = []
    for conv_id in [*range(150), None]:
        for turn in range(rng.randrange(1, 9)):
            role = ["user", "assistant"][turn % 2] if rng.random() < 0.7 else rng.choice(roles)
            text = f"Turn {turn}." if rng.random() < 0.5 else rng.choice(texts)
            number = None if rng.random() < 0.05 else turn + (rng.random() < 0.1)
            made += [(conv_id, number, role, text)] * (2 if rng.random() < 0.05 else 1)
    made += [(999, i, rng.choice(["user", "assistant"]), f"Turn {i}" + rng.choice(".!?,")) for i in range(700)]
    return made


def test_repairs_match_an_exhaustive_search(spark, rows):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(6)
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(row)
    plans = conversations.plan_repairs(turns)
    repaired = conversations.repair_turns(turns, plans)
    hashes = {r["conv_id"]: r["sha256"] for r in conversations.conversation_digests(repaired).collect()}
    found = {r["conv_id"]: (*r[1:], hashes.get(r["conv_id"])) for r in plans.collect()}
    assert found == {conv_id: judged(group) for conv_id, group in grouped.items()}
    for conv_id in (0, 999):
        kept = sorted((r["position"], r["role"][0]) for r in repaired.where(repaired.conv_id == conv_id).collect())
        assert [p for p, _ in kept] == list(range(len(kept)))
        assert re.fullmatch("(s?(ua)+)?", "".join(initial for _, initial in kept))


def test_no_turns_give_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    plans = conversations.plan_repairs(turns)
    assert plans.count() == 0
    assert conversations.conversation_digests(conversations.repair_turns(turns, plans)).count() == 0


def test_long_conversations_take_time_in_proportion():
    cost, audit = conversations.cheapest_edits("uu" * 20_000)
    assert cost == 3 * 20_000 and audit.count("K") + audit.count("R") == 40_000
