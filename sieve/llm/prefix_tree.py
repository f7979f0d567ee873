"""The tree of common beginnings of conversations.

Every turn gets a digest of all turns up to it, so equal beginnings have equal
digests wherever they lie.  Conversations are dealt to shards of a bounded
number of turns.  A shard numbers its distinct digests by a minimal perfect
hash and keeps what it knows of each in flat arrays; sums over subtrees run
through the places of the parents, from the deepest turn up.

Beginnings that several shards share are added up by digest.  Each counts in
one shard alone, that of the smallest conversation that has it, and all that
comes before it is known there too.  So the sums over the shards are those of
the whole tree, although no task ever holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.words import mix
from sieve.session import checkpoint_root

# Turns of a shard, about; a longer conversation stays whole.
SHARD_TURNS = 1 << 16

_TURN = np.dtype([("conv_id", "i8"), ("depth", "i8"), ("high", "i8"), ("low", "i8"), ("parent_high", "i8"),
                  ("parent_low", "i8"), ("words", "i8"), ("ends", "i8")])
_TURN_SCHEMA = ", ".join(f"{name} bigint" for name in _TURN.names)
_NODE_SCHEMA = ("high bigint, low bigint, parent_high bigint, parent_low bigint, depth bigint, words bigint, "
                "n bigint, ends bigint, first bigint")
_SUM_SCHEMA = ("high bigint, low bigint, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
               "n_children bigint, n_leaves bigint, saved_tokens bigint")


class Slots:
    """A minimal perfect hash: every one of n distinct keys has its own place
    from 0 to n - 1.

    Keys that are alone in their cell of a table get a place; the others go on to
    the next, smaller table.  The keys are kept by place, so that a key that
    isn't there is found out.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.high, self.low = np.empty(len(high), "i8"), np.empty(len(low), "i8")
        self.tables: list[np.ndarray] = []
        placed = 0
        while len(high):
            cell = self._cells(high, low, len(self.tables), 2 * len(high))
            alone = np.bincount(cell, minlength=2 * len(high)) == 1
            table = np.where(alone, placed + np.cumsum(alone) - 1, -1)
            at = table[cell]
            done = at >= 0
            self.high[at[done]], self.low[at[done]] = high[done], low[done]
            placed += int(alone.sum())
            high, low = high[~done], low[~done]
            self.tables.append(table)

    @staticmethod
    def _cells(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        key = mix(high.view("u8") + np.uint64(level)) ^ low.view("u8")
        return (mix(key) % np.uint64(size)).astype("i8")

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each key; KeyError if one has none."""
        at = np.full(len(high), -1)
        for level, table in enumerate(self.tables):
            left = np.flatnonzero(at < 0)
            at[left] = table[self._cells(high[left], low[left], level, len(table))]
        if len(at) and ((at < 0) | (self.high[at] != high) | (self.low[at] != low)).any():
            raise KeyError("a digest that was never placed")
        return at


def _distinct(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return high[new], low[new]


def _digest_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every conversation's root and turns in order, each with its digest and that
    of the turn before; ``ends`` is 1 for the last one."""
    rows: list[list[int]] = []
    conv, depth, state = None, 0, bytes(16)

    def batch(rows):
        columns = np.array(rows, "i8").reshape(-1, len(_TURN.names)).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=list(_TURN.names))

    for given in batches:
        for key, is_turn, role, text in zip(*(c.to_pylist() for c in given.columns)):
            if key != conv:
                if rows:
                    rows[-1][-1] = 1
                conv, depth, state = key, 0, bytes(16)
                rows.append([key, 0, 0, 0, 0, 0, 0, 0])
            if is_turn:
                role, text = role.encode(), text.encode()
                before = np.frombuffer(state, "i8").tolist()
                state = blake2b(state + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                depth += 1
                rows.append([key, depth, *np.frombuffer(state, "i8").tolist(), *before, len(text.split()), 0])
        if len(rows) > 1:
            yield batch(rows[:-1])
            del rows[:-1]
    if rows:
        rows[-1][-1] = 1
        yield batch(rows)


def _count_nodes(turns: pd.DataFrame) -> pd.DataFrame:
    """The distinct beginnings of a shard: how many conversations have and end
    with each, and the smallest of them."""
    t = {c: turns[c].to_numpy() for c in turns.columns}
    slots = Slots(*_distinct(t["high"], t["low"]))
    at, size = slots.find(t["high"], t["low"]), len(slots.high)
    node = {"high": slots.high, "low": slots.low}
    for name in ("parent_high", "parent_low", "depth", "words"):
        node[name] = np.zeros(size, "i8")
        node[name][at] = t[name]
    node["n"] = np.bincount(at, minlength=size)
    node["ends"] = np.bincount(at[t["ends"] == 1], minlength=size)
    node["first"] = np.full(size, np.iinfo("i8").max)
    np.minimum.at(node["first"], at, t["conv_id"])
    return pd.DataFrame(node)


def _sum_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """What a shard adds to the sums of each of its beginnings and all before it."""
    t = {c: nodes[c].to_numpy() for c in nodes.columns}
    slots = Slots(t["high"], t["low"])
    order = np.empty(len(nodes), "i8")
    order[slots.find(t["high"], t["low"])] = np.arange(len(nodes))
    t = {c: v[order] for c, v in t.items()}
    parent = slots.find(t["parent_high"], t["parent_low"])
    counts_here = t["first"] == t["conv_id"]
    below = t["depth"] > 0
    children = np.bincount(parent[counts_here & below], minlength=len(nodes))
    leaves = (counts_here & (t["all_ends"] == t["n_convs"])).astype("i8")
    saved = np.where(counts_here, (t["n_convs"] - 1) * t["words"], 0)
    by_depth = np.argsort(-t["depth"], kind="stable")
    cuts = np.flatnonzero(np.diff(t["depth"][by_depth], prepend=-1, append=-1))
    for a, b in pairwise(cuts[:-1].tolist()):  # the last stretch is the root
        nodes_here = by_depth[a:b]
        np.add.at(leaves, parent[nodes_here], leaves[nodes_here])
        np.add.at(saved, parent[nodes_here], saved[nodes_here])
    return pd.DataFrame({
        "high": slots.high, "low": slots.low, "depth": t["depth"], "conv_id": t["conv_id"],
        "parent_conv_id": t["conv_id"][parent],
        "n_convs": t["n_convs"], "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum of the conversations that end at each node, which come in order."""
    node, digest = None, None
    for batch in batches:
        found = []
        for high, low, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (high, low) == node:
                digest.update(b",%d" % conv)
            else:
                if node:
                    found.append((*node, digest.hexdigest()))
                node, digest = (high, low), sha256(b"%d" % conv)
        yield _ends_batch(found)
    if node:
        yield _ends_batch([(*node, digest.hexdigest())])


def _ends_batch(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"high": a, "low": b, "ends_sha256": d} for a, b, d in rows],
        pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())]))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``conversations`` names (``conv_id``) those that may have no turn.  Turns are
    read in order of ``turn``, NULL first, then role and text; repeated rows are
    turns of their own.  A NULL role or text counts as an empty one; rows without
    ``conv_id`` belong to no conversation.  Without conversations, no row.

    Returns ``conv_id`` (the smallest conversation that has it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (beginnings
    below that nothing follows, itself included), ``saved_tokens`` (words that a
    cache of common beginnings reads only once, over all below) and
    ``ends_sha256`` (a checksum of the conversations that end with it).
    """
    checkpoint_root(turns.sparkSession)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.lit(True).alias("is_turn"), text("role").alias("role"),
                        text("text").alias("text"), "turn")
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(False).alias("is_turn")),
                                allowMissingColumns=True)
    digests = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(
        "conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "text").drop("turn").mapInArrow(
        _digest_turns, _TURN_SCHEMA).checkpoint()

    shards = -(-digests.count() // SHARD_TURNS) or 1
    shard = lambda c: F.pmod(F.xxhash64(c), F.lit(shards)).alias("shard")
    nodes = digests.groupBy(shard("conv_id")).applyInPandas(_count_nodes, _NODE_SCHEMA)
    same = Window.partitionBy("high", "low")
    known = nodes.select("*", F.sum("n").over(same).alias("n_convs"), F.sum("ends").over(same).alias("all_ends"),
                         F.min("first").over(same).alias("conv_id"))
    sums = known.groupBy(shard("first")).applyInPandas(_sum_subtrees, _SUM_SCHEMA)
    whole = sums.groupBy("high", "low").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = digests.where("ends = 1").select("high", "low", "conv_id").repartition(
        "high", "low").sortWithinPartitions("high", "low", "conv_id").mapInArrow(
        _hash_ends, "high bigint, low bigint, ends_sha256 string")
    return whole.join(ends, ["high", "low"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs",
        "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
