"""The tree of common beginnings against a plain one (all turns are made up)."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sieve.llm import prefix_tree as module
from sieve.llm.prefix_tree import Slots, prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, shard string"


def plain_tree(rows, extra=()):
    """Nodes by the sequence of turns that leads to them."""
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")
    convs = {c: [] for c in extra}
    for r in sorted(rows, key=order):
        if r[0] is not None:
            convs.setdefault(r[0], []).append((r[2] or "", r[3] or ""))
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, held in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = sorted(c for c in held if len(convs[c]) == len(node))
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode().split()) for n in below if n)
        out.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children),
                    len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


def random_rows(seed, n):
    rng = random.Random(seed)
    texts = ["yes", "no  no", "", None, "a b c d", "é\x0bü"]
    return [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts), "x", None)
            for c in range(n) for t in range(rng.randint(0, 5)) if rng.random() < 0.9]


@pytest.mark.parametrize("shard_turns", [1 << 16, 40])
def test_equals_a_plain_tree(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(module, "SHARD_TURNS", shard_turns)
    rows = random_rows(5, 150)
    rows += [(400 + i, t, "user", "same opening", None, None) for i in range(60) for t in range(1 + i % 3)]
    rows += [(900, None, "b", "null first", None, None), (900, -5, None, None, None, None), (None, 1, "a", "b", None, None)]
    rows += [(901, 1, "user", "twice", None, None)] * 2 + [(902, t, "user", f"long {t}", None, None) for t in range(300)]
    extra = [r[0] for r in rows if r[0] is not None] + [-7, 2000, 2000]
    got = prefix_tree(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in extra], "conv_id bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == plain_tree(rows, extra)


def test_without_conversations(spark):
    rows = random_rows(6, 20)
    assert sorted(map(tuple, prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()), key=repr) == plain_tree(rows)
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_every_key_has_its_own_slot():
    rng = np.random.default_rng(2)
    high, low = rng.integers(-2**62, 2**62, (2, 50_000))
    low[:25_000] = low[25_000:]
    slots = Slots(high, low)
    assert sorted(slots.find(high, low)) == list(range(50_000))
    with pytest.raises(KeyError):
        slots.find(high[:5] + 1, low[:5])
