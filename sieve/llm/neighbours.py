"""Near-duplicate vectors by descent on a neighbour graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm.linking import link_within_groups
from sieve.operators.components import connected_components
from sieve.session import scratch_path

# Vectors compared with each other when the graph starts, and neighbours that a
# vector keeps from then on (more while all of them are links).
LEAF_ROWS = 500
NEIGHBOURS = 10

# Vectors whose true links are counted to measure the recall.
AUDITED = 256

# A link may look this much weaker in single precision.
_SLACK = 1e-4


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _stack(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "float32").reshape(len(column), -1)


def cosine_linker(threshold: float):
    """Which pairs of vectors (double precision, any length) have a cosine of
    at least ``threshold``."""
    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        a, b = (_unit(np.frombuffer(b"".join(x), "float64").reshape(len(x), -1))
                for x in (left, right))
        return a @ b.T >= threshold

    return alike


def _best(rows: pd.DataFrame, marks: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` nearest others of each row."""
    near = marks @ marks.T
    np.fill_diagonal(near, -2)
    most = min(most, len(rows) - 1)
    if most < 1:
        return pd.DataFrame({"a": [], "b": [], "near": []})
    other = np.argpartition(-near, most - 1, axis=1)[:, :most]
    ids = rows["row"].to_numpy()
    return pd.DataFrame({"a": np.repeat(ids, most), "b": ids[other].ravel(),
                         "near": np.take_along_axis(near, other, 1).ravel()})


def _nearest(edges: DataFrame, most: int, threshold: float, grown: int) -> DataFrame:
    """Each vector's nearest neighbours: ``most`` of them, and up to ``grown``
    while they are links."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("near"), "b"))
    return edges.groupBy("a", "b").agg(F.max("near").alias("near")).withColumn(
        "place", place).where((F.col("place") <= most) | (
            (F.col("near") >= threshold) & (F.col("place") <= grown))).drop("place")


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.95, recall: float = 0.99,
                           neighbours: int = NEIGHBOURS, key: str = "vec_id",
                           vector: str = "embedding", seed: int = 0) -> DataFrame:
    """Which vectors have a cosine of at least ``threshold``.

    Returns per row of ``table``: the key, ``n_links`` (other vectors it is
    linked with), ``component_id`` (the smallest key that links reach, its own
    included) and ``kept`` (whether that is its own key).

    Vectors that are NULL, empty, zero, or hold NULL or non-finite components
    link with nothing, nor do vectors of different lengths.  Equal vectors are
    one vector with copies, all linked.  Repeated rows count one by one.

    The neighbour graph starts from random leaves: vectors on the same sides
    of random planes, at most a few hundred at a time.  Then each vector
    introduces its neighbours to each other and everyone keeps the nearest;
    lists that hold links only may grow.  Leaves by other planes and another
    descent follow until a turn connects hardly anything new, counted against
    the number of groups, so that pairs weigh as much as large groups.  A fixed
    number of vectors is also compared with all others to measure which share of
    each one's links lies within connected vectors; that has to reach
    ``recall`` too.  At last all pairs of connected vectors are compared in double
    precision, so counts don't depend on the lists' length.
    """
    spark, path = table.sparkSession, scratch_path(table.sparkSession, "vectors")
    key_type = table.schema[key].dataType.simpleString()

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1).to_pylist():
                x = np.array([np.nan if v is None else v for v in value or ()], "float64")
                ok = len(x) and np.isfinite(x).all() and x.any()
                found.append((x / np.abs(x).max()) if ok else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([None if x is None else x.tobytes() for x in found],
                                           pa.binary())], names=["name", "payload"])

    table.select(F.col(key).alias("name"), vector).mapInArrow(
        clean, f"name {key_type}, payload binary").withColumn(
        "row", F.xxhash64("payload")).write.parquet(path)
    every = spark.read.parquet(path)
    kinds = every.where("payload IS NOT NULL").groupBy("row").agg(
        F.count(F.lit(1)).alias("copies"), F.min("name").alias("least"),
        F.first("payload").alias("payload")).checkpoint()

    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([
                    _unit(np.frombuffer(x, "float64")).astype("float32").tobytes()
                    for x in batch.column(1).to_pylist()], pa.binary())], names=["row", "mark"])

    units = kinds.select("row", "payload").mapInArrow(marks, "row bigint, mark binary") \
        .withColumn("size", F.length("mark")).checkpoint()
    rows = units.count()
    planes = max(0, int(np.ceil(np.log2(max(rows, 1) / LEAF_ROWS))) + 1)
    edges, groups, turn, before = None, None, 0, 0
    while True:
        started = _leaves(units, planes, 4, seed + turn, neighbours)
        edges = started if edges is None else edges.union(started)
        for grown in (2 * neighbours, 4 * neighbours):
            graph = _nearest(edges, neighbours, threshold, grown).checkpoint()
            edges = graph.union(_introduce(graph, units, neighbours))
        edges = _nearest(edges, neighbours, threshold, 4 * neighbours).checkpoint()
        links = edges.where(F.col("near") >= threshold - _SLACK).select("a", "b")
        if groups is not None:  # what was connected stays so
            links = links.union(groups.select("node", "component"))
        groups = connected_components(links).checkpoint()
        turn += 1
        nodes, parts = groups.agg(F.count(F.lit(1)), F.count_distinct("component")).first()
        new, before = nodes - parts - before, nodes - parts
        if _settled(turn, new, parts, recall) and _recall(units, groups, threshold, seed) >= recall:
            break

    members = kinds.join(groups, F.col("row") == F.col("node")).select(
        F.col("component").alias("grp"), "row", "copies", "payload")
    found = link_within_groups(members, cosine_linker(threshold)).checkpoint()
    classes = connected_components(found.select(F.col("row").alias("a"), F.col("first").alias("b")))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    result = kinds.select("row", "copies", "least").join(counted, "row", "left").join(
        classes, F.col("row") == F.col("node"), "left").select(
        "row", "least", F.coalesce("component", "row").alias("class"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    names = result.groupBy("class").agg(F.min("least").alias("component_id"))
    result = result.join(names, "class").select("row", "n_links", "component_id")
    own = every.select("name", F.when(F.col("payload").isNotNull(), F.col("row")).alias("row"))
    return own.join(result, "row", "left").select(
        F.col("name").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "name").alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))


def _settled(turn: int, new: int, groups: int, recall: float) -> bool:
    """Whether a turn that connected ``new`` vectors or groups found so little
    that another would hardly find more.  The first has nothing to compare with."""
    return turn > 1 and new <= (1 - recall) * groups


def _leaves(units: DataFrame, planes: int, trees: int, seed: int, most: int) -> DataFrame:
    """First neighbours: the nearest within leaves of vectors on the same sides
    of random planes.  Crowded leaves are dealt into several at random."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for mark in batch.column(1).to_pylist():
                x = np.frombuffer(mark, "float32")
                sides = _planes(len(x), planes, trees, seed) @ x > 0
                codes.append((sides.reshape(trees, planes) << np.arange(planes)).sum(1)
                             + (np.arange(trees) << 40))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "leaves"])

    placed = units.mapInArrow(place, "row bigint, mark binary, size int, leaves array<bigint>") \
        .select("row", "mark", "size", F.explode("leaves").alias("leaf")).checkpoint()
    crowd = placed.groupBy("leaf", "size").agg(
        F.ceil(F.count(F.lit(1)) / (4 * LEAF_ROWS)).alias("parts"))
    dealt = placed.join(crowd, ["leaf", "size"]).withColumn(
        "part", F.pmod(F.xxhash64("row", F.lit(seed)), "parts"))
    return dealt.groupBy("leaf", "size", "part").applyInPandas(
        lambda x: _best(x, _stack(x["mark"]), most), "a bigint, b bigint, near double")


_PLANES: dict[tuple, np.ndarray] = {}


def _planes(size: int, planes: int, trees: int, seed: int) -> np.ndarray:
    at = (size, planes, trees, seed)
    if at not in _PLANES:
        _PLANES[at] = np.random.default_rng([seed, size]).standard_normal(
            (planes * trees, size)).astype("float32")
    return _PLANES[at]


def _introduce(graph: DataFrame, units: DataFrame, most: int) -> DataFrame:
    """Neighbours of neighbours: everyone a vector knows, or is known by, meets
    there, and each of them takes the nearest along.  Vectors that very many
    know introduce them in several parties."""
    both = graph.select(F.col("a").alias("host"), F.col("b").alias("row")).union(
        graph.select(F.col("b").alias("host"), F.col("a").alias("row"))).distinct()
    size = both.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / LEAF_ROWS).alias("parties"))
    guests = both.join(size, "host").withColumn("party", F.pmod(F.xxhash64("row"), "parties")) \
        .join(units, "row").select("host", "party", "row", "mark", F.pmod(
            F.xxhash64("host", "party"), F.lit(4096)).alias("hall"))

    def meet(hall: pd.DataFrame) -> pd.DataFrame:
        hall = hall.sort_values(["host", "party"], kind="stable")
        marks = _stack(hall["mark"])
        ids = hall["row"].to_numpy()
        begin = np.flatnonzero(np.concatenate(([True], (
            np.diff(hall["host"]) != 0) | (np.diff(hall["party"]) != 0))))
        out = []
        for low, high in zip(begin, np.append(begin[1:], len(hall))):
            if high - low > 1:
                near = marks[low:high] @ marks[low:high].T
                np.fill_diagonal(near, -2)
                k = min(most, high - low - 1)
                other = np.argpartition(-near, k - 1, axis=1)[:, :k]
                out.append(np.stack([np.repeat(np.arange(low, high), k), low + other.ravel()], 1))
        if not out:
            return pd.DataFrame({"a": [], "b": [], "near": []})
        a, b = np.unique(np.concatenate(out), axis=0).T
        return pd.DataFrame({"a": ids[a], "b": ids[b],
                             "near": np.einsum("ij,ij->i", marks[a], marks[b])})

    return guests.groupBy("hall").applyInPandas(meet, "a bigint, b bigint, near double")


def _recall(units: DataFrame, groups: DataFrame, threshold: float, seed: int) -> float:
    """The share of a vector's true links that lies within connected vectors, on
    average over those with links among a fixed number compared with all."""
    asked = units.orderBy(F.xxhash64("row", F.lit(seed))).limit(AUDITED).select(
        "row", "mark").toPandas()

    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby("size"):
                mine = asked[asked["mark"].map(len) == size]
                if len(mine):
                    a, b = np.nonzero(_stack(mine["mark"]) @ _stack(part["mark"]).T >= threshold + _SLACK)
                    a, b = mine["row"].to_numpy()[a], part["row"].to_numpy()[b]
                    yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})

    true = units.mapInPandas(links, "a bigint, b bigint")
    found = true.join(groups.select(F.col("node").alias("a"), F.col("component").alias("x")), "a",
                      "left").join(groups.select(F.col("node").alias("b"),
                                                 F.col("component").alias("y")), "b", "left")
    own = found.groupBy("a").agg(
        F.avg(F.coalesce(F.col("x") == F.col("y"), F.lit(False)).cast("int")).alias("share"))
    share = own.agg(F.avg("share")).first()[0]
    return 1.0 if share is None else share
