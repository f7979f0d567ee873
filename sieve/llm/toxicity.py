"""A linear text classifier with few weights, trained online."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sieve.llm.words import WordHashes, in_steps, mix, remember

# Labelled texts of each class that training reads at most.
SAMPLE_ROWS = 6_000

# Features are hashed to numbers of this many bits.
FEATURE_BITS = 24

_SIDES = b".,;:!?\"'()[]{}*#$%&-_"


class _Words(WordHashes):
    """Words without case and surrounding punctuation."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = super().__missing__(word.strip(_SIDES) or word)
        return value


class _Stems(WordHashes):
    """The first letters of words, which inflected forms share."""

    def __missing__(self, word: bytes) -> int:
        letters = (word.strip(_SIDES) or word).decode("utf-8", "replace")[:4]
        value = self[word] = super().__missing__(b"\0" + letters.encode("utf-8", "replace"))
        return value


_WORDS, _STEMS = _Words(), _Stems()


def features(text: str | None) -> np.ndarray:
    """The distinct features of a text: its words, word stems, pairs of
    neighbours, and pairs that skip one or two words."""
    words, stems = _WORDS.of(text, True), _STEMS.of(text, True)
    found = [words, stems]
    for gap in (1, 2, 3):
        if len(words) > gap:
            found.append(words[:-gap] * np.uint64(2 * gap + 1) + mix(words[gap:]))
    return np.unique(mix(np.concatenate(found)) >> np.uint64(64 - FEATURE_BITS)).astype("int32")


@dataclass
class LinearModel:
    """The features with a weight, their weights, and the score without any."""

    index: np.ndarray
    weight: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, "float32")
        table[self.index] = self.weight
        return table


def ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float,
         l1: float, l2: float) -> tuple[np.ndarray, np.ndarray]:
    """Features and their weights by FTRL-proximal: every feature has a learning
    rate of its own, which falls with the gradients it has seen, and stays at
    zero until they add up to more than ``l1``."""
    z, n = np.zeros(1 << FEATURE_BITS, "float32"), np.zeros(1 << FEATURE_BITS, "float32")
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = np.log(share / (1 - share))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    for _ in range(epochs):
        for seen, label in zip(examples, labels):
            own_z, own_n = z[seen], n[seen]
            w = weights(own_z, own_n)
            g = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -30, 30))) - label
            z[seen] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / alpha * w
            n[seen] = own_n + g * g
    index = np.flatnonzero((z > l1) | (z < -l1))
    return index, weights(z[index], n[index])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
          text: str = "text", sample_rows: int = SAMPLE_ROWS, epochs: int = 6,
          alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> LinearModel:
    """Learn ``label`` (0 or 1) from the texts of labelled documents.

    Reads at most ``sample_rows`` texts of each class, chosen by a hash of the
    key; that many fit one task, which trains over them in turn.  Only the few
    weights that aren't zero come back.  Rows without key, label or text are
    ignored; without any example, or with one class only, the model is the
    (smoothed) share of the classes.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where(
        F.col("key").isNotNull() & F.col("label").isin(0, 1))
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    sample = None
    for value in (0, 1):
        own = marked.where(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(sample_rows)
        sample = own if sample is None else sample.union(own)
    # The sample is bounded, so the texts are read where they lie.
    examples = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(sample), "key").where(F.col("text").isNotNull())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, _WORDS, _STEMS):
            found = [features(x) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.string()), batch.column(2),
                 pa.array([x.tobytes() for x in found], pa.binary())],
                names=["key", "label", "features"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        remember()
        rows = rows.sort_values("order", kind="stable")
        index, weight = ftrl([np.frombuffer(x, "int32") for x in rows["features"]],
                             rows["label"].to_numpy(), epochs, alpha, beta, l1, l2)
        return pd.DataFrame({"index": index, "weight": weight})

    found = examples.mapInArrow(read, "key string, label int, features binary").withColumn(
        "order", F.xxhash64("key")).withColumn("task", F.lit(0)).groupBy("task").applyInPandas(
        learn, "index int, weight double").toPandas()
    share = (counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 1.5)
    return LinearModel(found["index"].to_numpy("int64"), found["weight"].to_numpy("float32"),
                       float(np.log(share)))


def score(docs: DataFrame, model: LinearModel, text: str = "text",
          column: str = "score") -> DataFrame:
    """``docs`` with ``column``: the probability of label 1, from the whole
    text alone.  NULL and empty texts get the share of label 1."""
    if column.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"column {column!r} is written by the score; rename it first")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    where = docs.columns.index(text)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, bias = shared.value.table(), shared.value.bias
        for batch in in_steps(batches, _WORDS, _STEMS):
            sums = np.array([table[features(x)].sum(dtype="float64") if x else 0.0
                             for x in batch.column(where).to_pylist()], "float64") + bias
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(sums, -700, 700))))],
                names=[*batch.schema.names, column])

    schema = StructType([*(StructField(f.name, f.dataType) for f in docs.schema.fields),
                         StructField(column, DoubleType())])
    return docs.mapInArrow(judge, schema)
