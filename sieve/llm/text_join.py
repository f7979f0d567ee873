"""Similarity join of texts on the Jaccard index of their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.linking import link_within_groups, stars
from sieve.llm.words import WORDS, in_steps, mix, shingles
from sieve.operators.components import connected_components
from sieve.session import scratch_path

# Independent runs.  A pair at the threshold shares a path of the first depth
# in about four runs of ten, so 20 runs miss one such pair in ten thousand.
RUNS = 20
FIRST_DEPTH = 4

# Buckets with more texts than this are split by more sampled shingles.
BUCKET_ROWS = 1000
DEEPER = (3, 3)

# Bytes of the sketch that tells which texts of a bucket are worth comparing.
SKETCH = 128

_STEP = np.uint64(0xA0761D6478BD642F)
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)


def descend(tokens: np.ndarray, paths: np.ndarray, levels: int) -> np.ndarray:
    """Extend every path by sampled tokens of a set.

    At each level a path picks the token that comes first in an order of its
    own, and one path in four the second too: 1.25 tokens on average, the
    inverse of a similarity of 0.8.  Similar sets make the same choices and
    stay together; the number of paths shared by others falls at every level.
    """
    for _ in range(levels):
        out = []
        step = max(1, (1 << 21) // len(tokens))
        for at in range(0, len(paths), step):
            part = paths[at:at + step]
            order = (tokens[None, :] ^ part[:, None]) * _STEP
            first = order.argmin(1)
            out.append(mix(part + tokens[first]))
            two = np.flatnonzero(part % np.uint64(4) == 0)
            if len(two) and len(tokens) > 1:
                order[two, first[two]] = _MOST
                out.append(mix(part[two] + tokens[order[two].argmin(1)]))
        paths = np.concatenate(out)
    return paths


def sketch(tokens: np.ndarray) -> bytes:
    """One byte of the smallest token in each of 128 ranges; 0 for none."""
    out = np.zeros(SKETCH, "uint8")
    where, first = np.unique(tokens >> np.uint64(57), return_index=True)  # tokens are sorted
    out[where.astype("int64")] = tokens[first] % np.uint64(255) + np.uint64(1)
    return out.tobytes()


def jaccard_linker(threshold: float):
    """Which pairs of token sets (sorted 64-bit numbers) reach ``threshold``,
    from exact counts of common tokens."""
    share = Fraction(str(threshold))

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(x, "uint64") for x in [*left, *right]]
        sizes = np.array([len(x) for x in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        often = times > 1  # others are in no intersection
        kept = often[token]
        owner, token = owner[kept], (np.cumsum(often) - 1)[token[kept]]
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        common = np.zeros((len(left), len(right)), "float64")
        for low in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(token, [low, low + 4096])
            has = np.zeros((len(sets), 4096), "float32")
            has[owner[a:b], token[a:b] - low] = 1
            common += has[:len(left)] @ has[len(left):].T
        either = sizes[:len(left), None] + sizes[None, len(left):] - common
        return share.denominator * common >= share.numerator * either

    return alike


def _likeness(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The estimated Jaccard index of sketches, row by row."""
    used = ((one | many) != 0).sum(-1)
    return ((one == many) & (one != 0)).sum(-1) / np.maximum(used, 1)


def _near(batches: Iterable[pa.RecordBatch], least: float,
          around: float) -> Iterator[pa.RecordBatch]:
    """Links within buckets: from a leader to every text whose sketch is like
    its own.  Texts very like a leader need not lead, as whatever is like them
    is also near the same leader."""
    for batch in batches:
        held = batch.column(0)
        ends = held.offsets.to_numpy().astype("int64") - held.offsets[0].as_py()
        held = held.flatten()
        rows = held.field("row").to_numpy()
        marks = np.frombuffer(b"".join(held.field("sketch").to_pylist()), "uint8")
        marks = marks.reshape(len(rows), SKETCH)
        leader = np.repeat(ends[:-1], np.diff(ends))
        near = _likeness(marks[leader], marks)
        found = near >= least
        a, b = [rows[leader[found]]], [rows[found]]
        for bucket in np.unique(leader[near < around]):  # texts unlike the first
            begin, end = bucket, ends[np.searchsorted(ends, bucket, "right")]
            left = begin + np.flatnonzero(near[begin:end] < around)
            while len(left) > 1:
                own = _likeness(marks[left[0]], marks[begin:end])
                linked = rows[begin:end][own >= least]
                a.append(np.full(len(linked), rows[left[0]]))
                b.append(linked)
                left = left[1:][own[left[1:] - begin] < around]
        a, b = stars(np.concatenate(a), np.concatenate(b))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def join_similar_texts(docs: DataFrame, threshold: float = 0.8, length: int = 5,
                       runs: int = RUNS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Which documents have a Jaccard index of at least ``threshold`` on their
    distinct runs of ``length`` words (white space separated, as written).

    Returns per row of ``docs``: the key, ``text_key`` (a hash of key and
    text), ``n_links`` (other documents it is linked with, copies counted),
    ``class_id`` (the smallest key that a chain of links reaches, its own
    included) and ``kept`` (true for one document of each class, the one that
    names it).

    Texts of fewer words than ``length`` are one shingle, so they link with
    equal ones only.  NULL and empty texts link with nothing and are their own
    class.  Rows equal in key and text are one document.  Rows with a NULL key
    take part; their class has a NULL name only if all its keys are NULL.

    How it works: documents with the same shingles are one set.  In every run
    a set follows paths of sampled shingles (see :func:`descend`); sets that
    share a path are a bucket.  Buckets with many sets are split by further
    shingles.  Within buckets, sketches tell which sets may be alike; these
    form groups, and within groups every pair is compared exactly.  The runs
    decide how many links can be missed, the exact comparison that none is
    wrong.  What is still together in a large bucket after all splits is nearly
    the same text, and forms one group without a look at sketches.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "shingles")
    seeds = mix(np.arange(1, runs + 1, dtype="uint64"))
    keyed = docs.select(F.col(key).alias("name"), F.col(text).cast("string").alias("text"),
                        F.xxhash64(F.col(key), F.col(text)).alias("row"))
    name_type = keyed.schema["name"].dataType.simpleString()

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, WORDS):
            sums, sizes, marks, paths = [], [], [], []
            for value in batch.column(1).to_pylist():
                tokens = np.unique(shingles(WORDS.of(value), length))
                sizes.append(len(tokens))
                sums.append(int(mix(tokens).sum(dtype="uint64")) >> 1)
                marks.append(sketch(tokens))
                paths.append(descend(tokens, seeds, FIRST_DEPTH).view("int64")
                             if len(tokens) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()),
                 pa.array(sums, pa.int64()), pa.array(marks, pa.binary()),
                 pa.array(paths, pa.list_(pa.int64()))],
                names=["name", "row", "size", "content", "sketch", "paths"])

    keyed.mapInArrow(features, f"name {name_type}, row bigint, size bigint, content bigint, "
                     "sketch binary, paths array<bigint>").write.parquet(path)
    seen = spark.read.parquet(path)
    sets = seen.where("size > 0").groupBy("size", "content").agg(
        F.min("row").alias("first"),
        F.min(F.struct(F.col("name").isNull(), "name", "row")).alias("least"),
        F.count_distinct("row").alias("copies")).checkpoint()

    paths = seen.join(sets.select(F.col("first").alias("row")).distinct(), "row").select(
        "row", F.explode("paths").alias("path")).distinct()
    links, depth = None, 0
    while True:
        counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        shared = paths.join(counts, "path").checkpoint()
        last = depth == len(DEEPER)
        small = shared.where(F.col("n") <= BUCKET_ROWS).join(
            seen.select("row", "sketch").dropDuplicates(["row"]), "row").groupBy("path").agg(
            F.collect_list(F.struct("row", "sketch")).alias("held")).select("held").mapInArrow(
            lambda batches: _near(batches, threshold - 0.2, threshold - 0.05),
            "a bigint, b bigint").distinct().checkpoint()
        links = small if links is None else links.union(small)
        large = shared.where(F.col("n") > BUCKET_ROWS)
        if large.isEmpty():
            break
        if last:
            links = links.union(large.join(large.groupBy("path").agg(F.min("row").alias("a")),
                                           "path").select("a", F.col("row").alias("b")))
            break
        levels = DEEPER[depth]
        depth += 1

        def deeper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_steps(batches, WORDS):
                rows, paths = [], []
                for row, value, own in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    tokens = np.unique(shingles(WORDS.of(value), length))
                    found = descend(tokens, np.array(own, "int64").view("uint64"), levels)
                    rows.append(np.full(len(found), row))
                    paths.append(found.view("int64"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(rows)), pa.array(np.concatenate(paths))],
                    names=["row", "path"])

        again = large.groupBy("row").agg(F.collect_list("path").alias("paths"))
        paths = keyed.dropDuplicates(["row"]).join(again, "row").select(
            "row", "text", "paths").mapInArrow(deeper, "row bigint, path bigint").distinct()

    groups = connected_components(links)

    def payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, WORDS):
            sets = [np.unique(shingles(WORDS.of(x), length)).tobytes()
                    for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(3)] + [pa.array(sets, pa.binary())],
                names=["grp", "row", "copies", "payload"])

    members = keyed.join(
        groups.join(sets, F.col("node") == F.col("first")).select(
            F.col("component").alias("grp"), F.col("node").alias("row"), "copies"), "row").select(
        "grp", "row", "copies", "text").dropDuplicates(["row"]).mapInArrow(
        payloads, "grp bigint, row bigint, copies bigint, payload binary")
    found = link_within_groups(members, jaccard_linker(threshold)).checkpoint()
    classes = connected_components(found.select(F.col("row").alias("a"), F.col("first").alias("b")))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    result = sets.join(classes, F.col("first") == F.col("node"), "left").join(
        counted, F.col("first") == F.col("row"), "left").select(
        "size", "content", "least", "copies", F.coalesce("component", "first").alias("class"),
        F.coalesce("links", F.lit(0)).alias("links"))
    heads = result.groupBy("class").agg(F.min("least").alias("head"))
    result = result.join(heads, "class").select("size", "content", "head", (
        F.col("links") + F.col("copies") - 1).alias("n_links"))
    return seen.select("name", "row", "size", "content").join(
        result, ["size", "content"], "left").select(
        F.col("name").alias(key), F.col("row").alias("text_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("size") > 0, F.col("head.name")).otherwise(F.col("name")).alias("class_id"),
        ((F.col("size") == 0) | (F.col("head.row") == F.col("row"))).alias("kept"))


def drop_similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       **options) -> DataFrame:
    """The rows of ``docs``, with one document of each class of
    :func:`join_similar_texts`; rows equal in key and text are one document."""
    kept = join_similar_texts(docs, key=key, text=text, **options).where("kept").select(
        F.col("text_key").alias("__row")).distinct()
    rows = docs.withColumn("__row", F.xxhash64(F.col(key), F.col(text)))
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
