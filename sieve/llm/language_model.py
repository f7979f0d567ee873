"""Log-likelihood of whole texts under a word-level language model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sieve.llm import recurrent
from sieve.llm.words import MEMO_WORDS, WORDS, NumberedWords, in_steps
from sieve.session import scratch_path

# Words the network has a number for (the end of a text is one), and words whose
# counts every task holds; the counts of all others are joined.
NETWORK_WORDS = 4096
COMMON_WORDS = 1 << 18

# Words that one task trains on before the weights are averaged (in whole texts,
# so about as many), and how often the first shard is read before the others
# follow.
SHARD_WORDS = 1_000_000
FIRST_PASSES = 4

# Every word, seen or not, counts as seen this much more often.
PRIOR = 0.1

# The end of a text, as a word.
END = np.uint64(0x9E3779B97F4A7C15)

# Words whose texts are scored together.  While the longest texts end, few others are
# left to go on with, so this is many times their length.
_BATCH_WORDS = 2_000_000


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z as a-z, and of its end."""
    return np.append(WORDS.of(text, fold_case=True), END)


@dataclass
class LanguageModel:
    """The network, the common words with their counts, sums over all words,
    and the path of the table that holds every word's count."""

    weights: recurrent.Weights
    words: np.ndarray  # sorted hashes of the common words
    counts: np.ndarray  # how often each was seen
    number: np.ndarray  # its number in the network, or the one for all others
    n_tokens: int
    n_words: int
    rest_tokens: int  # seen words that the network has no number for
    rest_words: int
    path: str

    def common(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word stands among the common ones, and whether it does."""
        at = np.minimum(np.searchsorted(self.words, seen), len(self.words) - 1)
        return at, self.words[at] == seen

    @property
    def outside(self) -> int:
        """The number that stands for all words without one."""
        return len(self.weights["words"]) - 2

    def numbers(self, seen: np.ndarray) -> np.ndarray:
        at, known = self.common(seen)
        return np.where(known, self.number[at], self.outside).astype("int32")


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """``(word, n)`` over all texts, counted in each task before the exchange."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, n = NumberedWords(END), np.zeros(0, "int64")
        added = lambda: pa.RecordBatch.from_arrays(
            [pa.array(words.view("int64")), pa.array(n)], names=["word", "n"])
        for batch in in_steps(batches, met):
            more = np.bincount(met.of(batch.column(0).to_pylist())[0], minlength=len(met))
            more[:len(n)] += n
            n, words = more, met.after(0)
            if len(met) > MEMO_WORDS:
                yield added()
                met.clear()
                n = n[:0]
        if len(n):
            yield added()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word bigint, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text", network_words: int = NETWORK_WORDS,
          common_words: int = COMMON_WORDS, seed: int = 0) -> LanguageModel:
    """Learn from all rows of ``docs``; a NULL text is an empty one.

    All words of all texts are counted.  The network starts from these counts,
    learns from one shard of texts in a few passes, and then from all shards at
    once, whose weights are averaged; it reads every text from start to end.
    Only sums, the most common words and the averaged weights come to the driver.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "words")
    count_words(docs, text).write.parquet(path)
    counted = spark.read.schema("word bigint, n bigint").parquet(path)
    n_tokens, n_words = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # The words that are common are those of the highest counts that together fit.
    fits = counted.groupBy("n").count().select("n", F.sum("count").over(
        Window.orderBy(F.desc("n"))).alias("words")).where(F.col("words") <= common_words)
    least = fits.agg(F.min("n")).first()[0]
    top = counted.where((F.col("n") >= least) if least else F.lit(False)).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    words, counts = top["word"].to_numpy("int64").view("uint64"), top["n"].to_numpy("int64")
    if not len(words):  # one word that no text has, so that look-ups need no other way
        words, counts = np.zeros(1, "uint64"), np.zeros(1, "int64")
    own = np.zeros(network_words)
    own[:len(counts)] = counts[:network_words]
    rest = n_tokens - int(own.sum())
    order = np.argsort(words)
    model = LanguageModel(
        recurrent.start_weights(own, rest, seed), words[order], counts[order],
        np.minimum(order, network_words).astype("int32"), n_tokens, n_words, rest,
        max(0, n_words - network_words), path)
    shared = spark.sparkContext.broadcast(model)

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met, number = NumberedWords(END), np.zeros(0, "int32")
        for batch in in_steps(batches, met):
            seen, ends = met.of(batch.column(1).to_pylist())
            number = np.append(number, shared.value.numbers(met.after(len(number))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [x.tobytes() for x in np.split(number[seen], ends[:-1])], pa.binary())],
                names=["shard", "run"])
            if len(met) > MEMO_WORDS:
                met.clear()
                number = number[:0]

    # The other columns part copies of one text, which would crowd a shard.
    shards = max(1, round(n_tokens / SHARD_WORDS))
    parts = [F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]
    dealt = docs.select(F.pmod(F.xxhash64(*parts, F.lit(seed)), F.lit(shards)).alias("shard"),
                        F.col(text).cast("string"))
    read = lambda rows: rows.mapInArrow(numbered, "shard bigint, run binary")
    model.weights = _average(read(dealt.where("shard = 0")), model.weights, 1, FIRST_PASSES)
    model.weights = _average(read(dealt), model.weights, shards, 1)
    return model


def _average(dealt: DataFrame, start: recurrent.Weights, shards: int,
             passes: int) -> recurrent.Weights:
    """The mean of the weights that the shards arrive at, added up in groups
    first, so that the driver gets about the square root of their number.
    Without texts, the weights stay."""
    shared = dealt.sparkSession.sparkContext.broadcast(start)
    groups = int(np.ceil(np.sqrt(shards)))

    def flat(w: recurrent.Weights) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in w.values()]).astype("float64")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        texts = [np.frombuffer(x, "int32") for x in sorted(rows["run"])]
        n = sum(map(len, texts))
        return pd.DataFrame({"part": [int(rows["shard"].iat[0]) % groups], "n": [n],
                             "sum": [(flat(recurrent.fit(shared.value, texts, passes))
                                      * n).tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "float64") for x in rows["sum"])
        return pd.DataFrame({"n": [rows["n"].sum()], "sum": [total.tobytes()]})

    found = dealt.groupBy("shard").applyInPandas(fit, "part int, n bigint, sum binary").groupBy(
        "part").applyInPandas(add, "n bigint, sum binary").collect()
    if not found:
        return start
    mean = sum(np.frombuffer(r["sum"], "float64") for r in found) / sum(r["n"] for r in found)
    out, at = {}, 0
    for name, x in start.items():
        out[name] = mean[at:at + x.size].reshape(x.shape).astype("float32")
        at += x.size
    return out


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The other columns of ``docs``, and for each whole text ``n_tokens`` (words
    and the end), ``n_known`` (seen in training), ``base_score`` (log10
    probability by word counts alone) and ``score`` (by the network).

    A word without a number in the network gets the probability of the last
    class times its share of that class's counts; an unseen word counts as one
    more word there.  So the probabilities of all words and the unseen one add
    up to 1 in both scores.  A NULL text is an empty one.

    Counts of common words are at hand in every task; those of others are
    joined by the hash of the word and added up for each text.
    """
    clash = {"n_tokens", "n_known", "base_score", "score", "line", "rare"} & {
        c.lower() for c in docs.columns}
    if clash:
        raise ValueError(f"columns {sorted(clash)} are written by the score; rename them first")
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "scored")
    shared = spark.sparkContext.broadcast(model)
    kept = [F.col(f"`{c}`") for c in docs.columns if c != text]
    plain = docs.select(*kept, F.col(f"`{text}`").cast("string").alias("__text"))
    base = float(np.log10(model.n_tokens + PRIOR * (model.n_words + 1)))
    rest = float(np.log10(model.rest_tokens + PRIOR * (model.rest_words + 1)))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, met = shared.value, NumberedWords(END)
        # Of every word met: its number, its count's logarithm (0 if it isn't common),
        # the same for words outside the network only, and whether it is common.
        number, logs, outside, common = none = [np.zeros(0, x) for x in ("int32", "f8", "f8", "?")]
        held, texts, size = [], [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            scores = recurrent.score(m.weights, texts)
            for batch in held:
                column = pa.array(scores[:batch.num_rows] + batch.column("score").to_numpy())
                scores = scores[batch.num_rows:]
                yield batch.set_column(batch.num_columns - 2, "score", column)

        for batch in in_steps(batches, met):
            seen, ends = met.of(batch.column(batch.num_columns - 1).to_pylist())
            fresh = met.after(len(number))
            at, is_common = m.common(fresh)
            count = np.where(is_common, np.log10(m.counts[at] + PRIOR), 0)
            own = np.where(is_common, m.number[at], m.outside).astype("int32")
            number, logs, common = np.append(number, own), np.append(logs, count), np.append(common, is_common)
            outside = np.append(outside, np.where(own == m.outside, count - rest, 0))
            starts = np.append(0, ends[:-1])
            total = lambda x: np.add.reduceat(x, starts)
            length, known = np.diff(ends, prepend=0), total(common[seen].astype("int64"))
            rare = met.after(0)[seen[~common[seen]]].view("int64")
            held.append(pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(length), pa.array(known),
                 pa.array(total(logs[seen]) - length * base), pa.array(total(outside[seen])),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(length - known)).astype("int32"), rare)],
                names=[*batch.schema.names[:-1], "n_tokens", "n_known", "base_score", "score", "rare"]))
            texts += np.split(number[seen], ends[:-1])
            size += len(seen)
            if size > _BATCH_WORDS:
                yield from scored()
                held, texts, size = [], [], 0
            if len(met) > MEMO_WORDS:
                met.clear()
                number, logs, outside, common = none
        if held:
            yield from scored()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema.fields[:-1])
    plain.mapInArrow(judge, (fields + ", " if fields else "") + (
        "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")) \
        .withColumn("line", F.monotonically_increasing_id()).write.parquet(path)
    scored = spark.read.parquet(path)
    counted = spark.read.schema("word bigint, n bigint").parquet(model.path)
    count = F.coalesce("n", F.lit(0))
    added = scored.select("line", F.explode("rare").alias("word")).join(counted, "word", "left") \
        .groupBy("line").agg(F.sum((count > 0).cast("bigint")).alias("more"),
                             F.sum(F.log10(count + PRIOR)).alias("logs"))
    zero = F.coalesce("logs", F.lit(0.0))
    return scored.join(added, "line", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base_score") + zero).alias("base_score"), (F.col("score") + zero).alias("score"))
