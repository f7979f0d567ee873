"""Packing token pieces into sequences of bounded length."""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sieve.session import scratch_path

# Pieces packed together in one task.  Sequences never mix two shards, which
# costs at most one underfull sequence for each of them.
SHARD_PIECES = 30_000

# Moves and exchanges that a shard's search tries at most.
SEARCH_STEPS = 2000


class Bins:
    """Bins of one capacity, with the sizes that lie in each."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []  # per bin: (size, piece), ascending
        self.fill: list[int] = []
        self.by_room: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set if a bin has r tokens of room

    def _moved(self, b: int, fill: int) -> None:
        old, new = self.capacity - self.fill[b], self.capacity - fill
        self.by_room[old].discard(b)
        if not self.by_room[old]:
            self.rooms &= ~(1 << old)
        self.fill[b] = fill
        if fill:
            self.by_room[new].add(b)
            self.rooms |= 1 << new

    def put(self, b: int, item: tuple[int, int]) -> None:
        insort(self.items[b], item)
        self._moved(b, self.fill[b] + item[0])

    def take(self, b: int, item: tuple[int, int]) -> None:
        self.items[b].remove(item)
        self._moved(b, self.fill[b] - item[0])

    def open(self, item: tuple[int, int]) -> None:
        self.items.append([])
        self.fill.append(0)
        self.put(len(self.items) - 1, item)

    def tightest(self, size: int, but: int = -1) -> int | None:
        """The bin with the least room that still takes ``size``."""
        room = self.rooms >> size
        while room:
            low = (room & -room).bit_length() - 1
            found = next((b for b in self.by_room[size + low] if b != but), None)
            if found is not None:
                return found
            room &= room - 1
        return None

    def underfull(self) -> list[int]:
        """Bins with room, the emptiest first."""
        return [b for room in reversed(self.by_room[1:]) for b in sorted(room)]

    def one_for_each_room(self) -> list[int]:
        """A bin for every amount of room that occurs, the fullest first."""
        return [min(room) for room in self.by_room[1:] if room]


def _exchange(bins: Bins, source: int, others: list[int]) -> bool:
    """Bring one piece of ``source`` into a fuller bin in exchange for one or
    two smaller ones, so that the sum of squared fills grows."""
    for item in reversed(bins.items[source]):
        for b in others:
            room = bins.capacity - bins.fill[b]
            if b == source or not room or bins.fill[b] < bins.fill[source]:
                continue
            least = item[0] - room  # what has to come back at least
            inside = bins.items[b]
            at = bisect_right(inside, (least, -1))
            back = []
            if at < len(inside) and inside[at][0] < item[0]:
                back = [inside[at]]
            low, high = 0, len(inside) - 1
            while low < high and not (back and back[0][0] == least):  # two for one
                two = inside[low][0] + inside[high][0]
                if two < least:
                    low += 1
                else:
                    if two < item[0] and (not back or two < sum(x[0] for x in back)):
                        back = [inside[low], inside[high]]
                    high -= 1
            if back:
                for x in back:
                    bins.take(b, x)
                bins.take(source, item)
                bins.put(b, item)
                for x in back:
                    bins.put(source, x)
                return True
    return False


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of every size.

    Starts from best fit in order of decreasing size.  Then the emptiest bin
    gives its pieces away: a move into the tightest bin with room, or else an
    exchange of one piece for one or two smaller ones of a fuller bin.  Every
    step raises the sum of squared fills.  The search ends when no packing could
    have fewer bins, when nothing can move, or after SEARCH_STEPS steps; bins
    that hold the same sizes as one that is stuck aren't tried again.
    """
    bins = Bins(capacity)
    order = np.argsort(-sizes, kind="stable").tolist()
    values = sizes.tolist()
    for i in order:
        b = bins.tightest(values[i])
        bins.put(b, (values[i], i)) if b is not None else bins.open((values[i], i))
    # No two of the larger pieces share a bin.
    fewest = max(-(-int(sizes.sum()) // capacity), int((2 * sizes > capacity).sum()))
    used = sum(f > 0 for f in bins.fill)
    stuck: set[tuple[int, ...]] = set()
    held = lambda b: tuple(size for size, _ in bins.items[b])
    for _ in range(SEARCH_STEPS):
        source = next((b for b in bins.underfull() if held(b) not in stuck), None)
        if used <= fewest or source is None:
            break
        changed = False
        for item in list(reversed(bins.items[source])):
            b = bins.tightest(item[0], source)
            if b is not None and bins.fill[b] + item[0] > bins.fill[source]:
                bins.take(source, item)
                bins.put(b, item)
                changed = True
        if not bins.fill[source]:
            used -= 1
            stuck.clear()
        elif not changed and not _exchange(bins, source, bins.one_for_each_room()):
            stuck.add(held(source))
    where, offset = np.zeros(len(sizes), "int64"), np.zeros(len(sizes), "int64")
    for b, items in enumerate(bins.items):
        at = 0
        for size, i in reversed(items):
            where[i], offset[i] = b, at
            at += size
    return where, offset


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length",
                shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence a piece
    lies in, and how many tokens stand before it there.

    Lengths are 1 to ``capacity``.  All other columns are carried along, so a
    caller keeps the ids (to write sequences) or drops them first (to plan
    only).  Rows are dealt to shards by a hash of all columns and a row number,
    so no key gathers in one task and each task holds a bounded number of
    rows; repeated rows are packed one by one, and an empty table gives none.
    The pieces are written to the session's shared folder first, as their
    number decides the shards.
    """
    clash = {"sequence_id", "offset", "shard"} & {c.lower() for c in pieces.columns}
    if clash:
        raise ValueError(f"columns {sorted(clash)} are written by the packing; rename them first")
    spark, path = pieces.sparkSession, scratch_path(pieces.sparkSession, "pieces")
    pieces.withColumn("shard", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema(pieces.withColumn("shard", F.lit(0).cast("long")).schema).parquet(path)
    shards = -(-rows.count() // shard_pieces) or 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(shards)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        where, offset = pack_sizes(group[length].to_numpy("int64"), capacity)
        return group.drop(columns="shard").assign(
            sequence_id=(group["shard"].to_numpy("int64") << 32) + where, offset=offset)

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()),
                         StructField("offset", LongType())])
    return rows.groupBy("shard").applyInPandas(pack, schema)
