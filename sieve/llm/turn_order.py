"""Repair of conversations whose turns are lost, repeated or out of order.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  Its roles are thus known for every length, and the turns
are aligned to each length that can still be the cheapest: by edit distance
(Wagner and Fischer), within the band that the best one so far leaves
(Ukkonen).  Each alignment is traced back to its list of edits, and equally
cheap lists are compared as text.

Long conversations are aligned in blocks of turns.  A block is aligned to every
stretch of roles that can follow the role before it, and the cheapest chain of
blocks is the repair of the whole.  A worker remembers the blocks it has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Turns aligned together, and blocks that a worker remembers.
BLOCK = 8
MEMO_BLOCKS = 1 << 16

# The role that stands after each one; nothing stands before the first.
NEXT = {"": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}
INF = float("inf")

_AUDIT_FIELDS = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
_AUDIT_SCHEMA = ", ".join(f"{f} {'string' if f == 'audit' else 'bigint'}" for f in _AUDIT_FIELDS)
_AUDIT_ARROW = pa.schema([(f, pa.string() if f == "audit" else pa.int64()) for f in _AUDIT_FIELDS])


def _trace(turns: str, roles: str, limit: float, at_end: bool) -> tuple[float, str]:
    """The cheapest edits that give the turns these roles, at most ``limit``, and
    of equal ones the first as text.  ``at_end`` allows inserts after the last turn.

    A turn is its role's initial, in upper case if truncated, or ``x`` if it has
    to go."""
    n, m = len(turns), len(roles)
    least = lambda more: more * INSERT if more > 0 else -more * DELETE
    # By how many roles can be ahead of the turns without exceeding the limit.
    band = [d for d in range(-n, m + 1) if least(d) + least(m - n - d) <= limit]
    if not band:
        return INF, ""
    keep = [[INF if t == "x" or r == "s" != t.lower() else
             (0 if t.lower() == r else RENAME) + (TRUNCATED if t.isupper() else 0) for r in roles] for t in turns]
    insert = [INF if r == "s" else INSERT for r in roles] + [INF]
    cost = [[INF] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        here, below = cost[i], cost[i + 1]
        inserts = insert if i < n or at_end else [INF] * (m + 1)
        for j in range(min(m, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if i == n and j == m:
                here[j] = 0
                continue
            here[j] = min(below[j] + DELETE, here[j + 1] + inserts[j],
                          below[j + 1] + keep[i][j] if i < n and j < m else INF)
    total = cost[0][0]
    if total > limit or total == INF:
        return INF, ""
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == left:
            edits.append("D")
            i += 1
        elif j < m and (i < n or at_end) and cost[i][j + 1] + insert[j] == left:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return total, "".join(edits)


@lru_cache(MEMO_BLOCKS)
def _align(turns: str, before: str, at_end: bool) -> dict[str, tuple[float, str]]:
    """The cheapest edits of a block that follows the role ``before``, for every
    role that the next block can follow."""
    dead = turns.count("x")
    alive = len(turns) - dead
    best: dict[str, tuple[float, str]] = {}
    # Every length that can be the cheapest, from the likeliest one.  More than
    # twice the turns would have to be inserted beyond these.
    for length in sorted(range(3 * len(turns) + 4), key=lambda k: abs(k - alive)):
        more = length - alive
        least = dead * DELETE + (more * INSERT if more > 0 else -more * DELETE)
        for first in ("", "s") if length and not before else ("",):
            roles = first
            while len(roles) < length:
                roles += NEXT[roles[-1:] or before]
            end = roles[-1:] or before
            known = best.get(end, (INF, ""))
            if least <= known[0]:
                found = _trace(turns, roles, known[0], at_end)
                if found[0] < INF:
                    best[end] = min(found, known)
    return best


def repair(turns: str) -> tuple[int, str]:
    """The cost and the edits (K keep, R rename, D delete, I insert) that make a
    conversation sound."""
    if not turns:
        return 0, ""
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    # For every role before a block: cost to the end, the block's edits, the role after it.
    after: dict[str, tuple] = {"": (0, "", ""), "a": (0, "", "")}
    chain = []
    for k in range(len(blocks) - 1, -1, -1):
        here = {}
        for before in NEXT if k else ("",):
            ways = [(cost + after[end][0], edits, end)
                    for end, (cost, edits) in _align(blocks[k], before, k == len(blocks) - 1).items() if end in after]
            if ways:
                here[before] = min(ways)
        chain.append(here)
        after = here
    role, out = "", []
    for here in reversed(chain):
        _, edits, role = here[role]
        out.append(edits)
    return int(after[""][0]), "".join(out)


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, place`` (from 1), ``turn, role, text`` and whether the turn is
    ``blank``, ``repeated`` or ``truncated``."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), text("role"), text("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    return rows.where("conv_id IS NOT NULL").repartition("conv_id").withColumn(
        "place", F.row_number().over(order)).select(
        "*", (last == "").alias("blank"), (F.row_number().over(same) > 1).alias("repeated"),
        (~last.isin(".", "!", "?")).alias("truncated"))


def _audit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; a turn takes one character of memory."""
    conv, turns, faults, illegal, initial, span, distinct = None, [], [0, 0, 0], 0, None, None, 0

    def row():
        cost, edits = repair("".join(turns))
        gaps = span[1] - span[0] + 1 - distinct if span else 0
        return dict(zip(_AUDIT_FIELDS, (conv, gaps, *faults, illegal, cost, edits)))

    for batch in batches:
        found = []
        for key, turn, role, *fault in zip(*(c.to_pylist() for c in batch.columns)):
            if key != conv:
                if conv is not None:
                    found.append(row())
                conv, turns, faults, illegal, initial, span, distinct = key, [], [0, 0, 0], 0, None, None, 0
            if initial is not None and initial + role not in ("su", "ua", "au"):
                illegal += 1
            initial = role
            if turn is not None and (span is None or turn != span[1]):
                span, distinct = (span[0] if span else turn, turn), distinct + 1
            first = fault.index(True) if True in fault else None
            if first is not None:
                faults[first] += 1
            sign = role if role in ("s", "u", "a") else "o"
            turns.append("x" if first in (0, 1) else sign.upper() if first == 2 else sign)
        yield pa.RecordBatch.from_pylist(found, _AUDIT_ARROW)
    if conv is not None:
        yield pa.RecordBatch.from_pylist([row()], _AUDIT_ARROW)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """The faults of each conversation and the cheapest edits that mend them.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns
    are read in order of ``turn``, NULL first, then role and text.  A NULL role or
    text counts as an empty one; rows without ``conv_id`` belong to no conversation.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate`` and ``truncated`` turns (each counts once, by
    its first fault), ``illegal`` (neighbours whose roles don't follow each other),
    ``cost`` and ``audit``: a letter for every edit, K keep, R give the role that
    belongs there, D delete, I insert an empty turn.
    """
    return _in_order(turns).sortWithinPartitions("conv_id", "place").select(
        "conv_id", "turn", F.left("role", F.lit(1)), "blank", "repeated", "truncated").mapInArrow(_audit, _AUDIT_SCHEMA)


def _mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with their edits applied; each begins with a row that holds
    its audit."""
    conv, audit, at, last, place = None, "", 0, "", 0
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        out = []

        def put(role, text):
            nonlocal place, last
            place, last = place + 1, role[0]
            out.append((conv, place, role, text))

        def inserts():
            nonlocal at
            while audit[at:at + 1] == "I":
                put(ROLES[NEXT[last]], "")
                at += 1

        for key, _, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conv, audit, at, last, place = key, edits, 0, "", 0
                inserts()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else ROLES[NEXT[last]], text)
            inserts()
        columns = zip(*out) if out else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def mend_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns ``conv_id, place`` (from 1), ``role, text``, by the edits
    that :func:`audit_conversations` found for the same turns.  A conversation's
    turns lie in one partition, in order."""
    given = _in_order(turns).select("conv_id", "place", "role", "text")
    return given.unionByName(audits.select("conv_id", F.lit(0).alias("place"), "audit"), allowMissingColumns=True) \
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _mend, "conv_id bigint, place bigint, role string, text string")


def _hash_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, digest = None, None
    batch_of = lambda rows: pa.RecordBatch.from_pylist(
        [{"conv_id": c, "repaired_sha256": d} for c, d in rows],
        pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))
    for batch in batches:
        found = []
        for key, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if key != conv:
                if digest:
                    found.append((conv, digest.hexdigest()))
                conv, digest = key, sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield batch_of(found)
    if digest:
        yield batch_of([(conv, digest.hexdigest())])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The audit of every conversation with a checksum of its repaired turns
    (``role:text``, joined by line breaks).

    ``conversations`` names (``conv_id``) those that may have lost every turn: they
    have no faults, no edits, and the checksum of an empty text."""
    checkpoint_root(turns.sparkSession)
    audits = audit_conversations(turns).checkpoint()
    mended = mend_conversations(turns, audits).mapInArrow(_hash_turns, "conv_id bigint, repaired_sha256 string")
    found = audits.join(mended, "conv_id", "left")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id IS NOT NULL").distinct()
        found = every.join(found, "conv_id", "left")
    return found.fillna(0).fillna("", ["audit"]).withColumn("repaired_sha256", F.coalesce(
        "repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
