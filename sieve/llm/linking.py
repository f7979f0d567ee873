"""Exact comparison within groups of rows that may be alike."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.words import remember

# Rows compared with as many others in one step.
BLOCK_ROWS = 1000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the given ones, one a node at most:
    each node but the smallest of its component with that smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    others = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[others]], nodes[others]


def _smallest_linked(linked: np.ndarray) -> np.ndarray:
    """Per row of a symmetric matrix, the first row of its component."""
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(1, initial=len(label))
        new = np.minimum(label, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(rows: pd.DataFrame, alike: Callable) -> pd.DataFrame:
    """Counts and spanning links of one pair of blocks (or one block)."""
    left = rows[rows["own"] == rows["low"]]
    right = rows[rows["own"] != rows["low"]]
    if rows["low"].iat[0] == rows["high"].iat[0]:
        found = alike(left["payload"].tolist(), left["payload"].tolist())
        np.fill_diagonal(found, False)
        whole, both = found, left
    else:
        found = alike(left["payload"].tolist(), right["payload"].tolist())
        n, both = len(left), pd.concat([left, right])
        whole = np.zeros((len(both), len(both)), bool)
        whole[:n, n:], whole[n:, :n] = found, found.T
    ids = both["row"].to_numpy()
    return pd.DataFrame({"row": ids, "links": whole @ both["copies"].to_numpy("int64"),
                         "first": ids[_smallest_linked(whole)]})


def deal_blocks(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``members`` (with ``grp`` and ``row``) dealt to tasks so that every two rows of
    a group meet in one.

    A group of more than ``block_rows`` is cut into blocks, and each pair of blocks
    (``low`` and ``high``; a row's own is ``own``) is a ``task`` of bounded size.
    Small groups share tasks."""
    members = members.checkpoint()
    sizes = members.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("parts"))
    shared = members.count() // block_rows + 1
    dealt = members.join(sizes, "grp").withColumn(
        "own", F.pmod(F.xxhash64("row"), "parts")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return dealt.withColumn("low", F.least("own", "other")).withColumn(
        "high", F.greatest("own", "other")).withColumn("task", F.when(
            F.col("parts") == 1, F.pmod(F.xxhash64("grp"), F.lit(shared))).otherwise(
            F.xxhash64("grp", "low", "high")))


def link_within_groups(members: DataFrame, alike: Callable[[list, list], np.ndarray],
                       block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare every two rows of each group once.

    ``members`` has ``grp``, ``row`` (unique), ``copies`` and ``payload``.
    ``alike`` takes two lists of payloads and returns which pairs are linked.
    Returns rows of ``row``, ``links`` (copies that its partners stand for, to
    be added up over a row's results) and ``first`` (a row it is connected
    with, possibly itself).

    A task (:func:`deal_blocks`) returns one result a row, never the pairs.
    """
    dealt = deal_blocks(members, block_rows)

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        remember()
        return pd.concat([_compare(rows, alike) for _, rows in
                          task.groupby(["grp", "low", "high"], sort=False)])

    return dealt.select("task", "grp", "row", "copies", "payload", "own", "low", "high").groupBy(
        "task").applyInPandas(compare, "row bigint, links bigint, first bigint")
