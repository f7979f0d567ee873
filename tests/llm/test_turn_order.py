"""Conversation repair against a plain search (all turns are made up)."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from sieve.llm import turn_order
from sieve.llm.turn_order import audit_conversations, mend_conversations, repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, audit string"


def cheapest(turns: str) -> tuple[int, str]:
    """The least cost, and of equal edits the first as text, by trying all."""
    heap, best, found = [(0, "", 0, "")], {}, None
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if found and cost > found[0]:
            break
        if i == len(turns) and last in ("", "a"):
            found = min(found or (cost, edits), (cost, edits))
        if cost > best.setdefault((i, last), cost) or len(edits) > 3 * len(turns) + 4:
            continue
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", i, role))
        if i < len(turns):
            turn, extra = turns[i].lower(), 3 if turns[i].isupper() else 0
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            if turn == role or turn == "s" and not last:
                heapq.heappush(heap, (cost + extra, edits + "K", i + 1, turn))
            if turn not in (role, "x"):
                heapq.heappush(heap, (cost + extra + 3, edits + "R", i + 1, role))
    return found


@pytest.mark.parametrize("block", [1, 3, 8])
def test_edits_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(turn_order, "BLOCK", block)
    turn_order._align.cache_clear()
    rng = random.Random(block)
    for _ in range(400):
        turns = "".join(rng.choices("uauauasoxUASO", k=rng.randint(0, 8)))
        assert repair(turns) == cheapest(turns), turns


def test_known_repairs():
    assert repair("") == (0, "")
    assert repair("suaua") == (0, "KKKKK")
    assert repair("u") == (3, "KI")
    assert repair("s") == (4, "D")
    assert repair("x" * 3) == (12, "DDD")
    cost, edits = repair("ua" * 5000 + "a")
    assert (cost, len(edits)) == (3, 10_002)


ROWS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 5, "assistant", "Hm."), (2, 8, "user", "no end"), (2, 8, "user", "no end"), (2, None, None, None),
        (3, 1, "user", " \t\n"), (4, 0, "user", "So? "), (4, 1, "tool", "x!"), (None, 1, "user", "lost."),
        (5, 1, "user", "One."), (5, 2, "user", "Two."), (5, 3, "user", "One.")]


def test_conversations(spark):
    turns = spark.createDataFrame([(*r, None, None) for r in ROWS], SCHEMA)
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id bigint")
    digest = lambda *t: hashlib.sha256("\n".join(t).encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns, every).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Why?", "assistant:Because.")),
        2: (2, 1, 1, 1, 2, 4 + 3 + 4 + 4, "DIKDD", digest("user:", "assistant:Hm.")),
        3: (0, 1, 0, 0, 0, 4, "D", digest()),
        4: (0, 0, 0, 0, 1, 3, "KR", digest("user:So? ", "assistant:x!")),
        5: (0, 0, 1, 0, 2, 4 + 3, "KRD", digest("user:One.", "assistant:Two.")),
        6: (0, 0, 0, 0, 0, 0, "", digest())}
    mended = mend_conversations(turns, audit_conversations(turns)).where("conv_id = 5").collect()
    assert [tuple(r) for r in mended] == [(5, 1, "user", "One."), (5, 2, "assistant", "Two.")]


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
