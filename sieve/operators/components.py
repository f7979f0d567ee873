"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is
    named by its smallest node.

    ``a`` and ``b`` hold nodes of one orderable type; rows with a NULL end are
    ignored and a self loop only declares its node.  Works by alternating star
    contractions: every node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour it knows, until each component is one star.
    The number of steps grows with the logarithm of the longest path, and each
    step exchanges one row per edge; no node's neighbours are ever gathered in
    one place, so a hub is only a frequent join key.  Each step is
    checkpointed to the session's shared folder.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    ends = ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    current = ends.distinct().checkpoint()
    loops = current.where(F.col("hi") == F.col("lo")).select("hi")
    stars = current.where(F.col("hi") != F.col("lo"))
    before = None
    while True:
        stars = _to_smallest_known(stars).checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")),
                          F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    centres = stars.select(F.col("lo").alias("node")).union(loops)
    return members.union(
        centres.distinct().join(members.select("node"), "node", "left_anti")
        .select("node", F.col("node").alias("component")))


def _to_smallest_known(stars: DataFrame) -> DataFrame:
    """One step: larger neighbours move to a node's smallest neighbour, then
    the smaller neighbours of each node do."""
    both = stars.select(F.col("hi").alias("n"), F.col("lo").alias("m")).union(
        stars.select(F.col("lo").alias("n"), F.col("hi").alias("m")))
    least = both.groupBy("n").agg(F.min("m").alias("least"))
    up = both.where(F.col("m") > F.col("n")).join(least, "n").select(
        F.col("m").alias("hi"), F.least("n", "least").alias("lo")).distinct()
    least = up.groupBy("hi").agg(F.min("lo").alias("least"))
    down = up.join(least, "hi").where(F.col("lo") != F.col("least")).select(
        F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return down.union(least.select("hi", F.col("least").alias("lo"))).distinct()
