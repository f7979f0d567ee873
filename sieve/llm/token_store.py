"""Tokenised corpora on disk, compressed by grammar.

A store is a Parquet folder of blocks.  A block holds whole documents, in the
order of their keys, as one string of symbols: token ids, and rules that each
stand for two other symbols.  The rules are learnt per block as in Re-Pair, by
replacing frequent pairs again and again.  A block also keeps how many symbols
each document takes and how many tokens each rule expands to, so one document
is decoded without touching the others.

Columns of a block: ``part`` and ``block`` (its place in the order of keys),
``start`` (ids before it in its part), ``n_tokens``, ``keys``,
``doc_symbols`` (symbols per document), ``rules`` (two symbols each),
``rule_tokens`` (ids each rule expands to), ``first_rule`` (the symbol of the
first rule) and ``symbols``.  Numbers are little-endian unsigned 32-bit
integers, ``symbols`` and ``rules`` of 16 bits where ``wide`` is false.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.llm.tokens import ID, encoder

# A block is closed once it has this many ids; longer documents stay whole.
BLOCK_TOKENS = 1 << 20

# A pair is replaced if it occurs this often, and a pass takes this many pairs.
MIN_COUNT = 8
PAIRS_A_PASS = 8192
MAX_RULES = 16_000

_HASH = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 18


def _frequent_pairs(codes: np.ndarray, most: int) -> np.ndarray:
    """The most frequent pair codes, at most one for each slot of the table
    that the replacement looks them up in."""
    codes = np.sort(codes)
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    counts = np.diff(np.append(first, len(codes)))
    often = np.flatnonzero(counts >= MIN_COUNT)
    often = often[np.argsort(-counts[often], kind="stable")[:most]]
    found = codes[first[often]]
    _, kept = np.unique((found * _HASH) >> np.uint64(64 - _TABLE_BITS), return_index=True)
    return found[np.sort(kept)]


def compress(ids: np.ndarray, doc_tokens: np.ndarray) -> dict:
    """Symbols, rules and lengths for the ids of consecutive documents.

    Every pass counts all neighbouring pairs within documents, names the most
    frequent ones, and replaces them from left to right; it ends when no pair
    is frequent or a pass no longer pays.
    """
    symbols = ids.astype("uint64")
    last = np.zeros(len(ids), bool)
    last[np.cumsum(doc_tokens) - 1] = True
    first_rule = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    n_rules = 0
    while n_rules < MAX_RULES and len(symbols) > 1:
        codes = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        pairs = _frequent_pairs(codes[~last[:-1]], min(PAIRS_A_PASS, MAX_RULES - n_rules))
        if not len(pairs):
            break
        table = np.full(1 << _TABLE_BITS, -1, "int32")
        table[(pairs * _HASH) >> np.uint64(64 - _TABLE_BITS)] = np.arange(len(pairs), dtype="int32")
        rule = table[(codes * _HASH) >> np.uint64(64 - _TABLE_BITS)]
        hit = (rule >= 0) & ~last[:-1]
        hit[hit] = pairs[rule[hit]] == codes[hit]
        at = np.flatnonzero(hit)
        # Of overlapping pairs, every second one from the left is replaced.
        run = np.flatnonzero(np.concatenate(([True], np.diff(at) > 1)))
        place = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[place % 2 == 0]
        symbols[at] = first_rule + n_rules + rule[at].astype("uint64")
        last[at] = last[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        before = len(symbols)
        symbols, last = symbols[left], last[left]
        rules.append(np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1))
        n_rules += len(pairs)
        if before - len(symbols) < before // 100:
            break
    pairs = np.concatenate(rules) if rules else np.zeros((0, 2), "uint64")
    wide = first_rule + n_rules > 1 << 16
    kind = ID if wide else np.dtype("<u2")
    ends = np.flatnonzero(last) + 1
    return {"doc_symbols": np.diff(ends, prepend=0).astype(ID).tobytes(),
            "rules": pairs.astype(kind).tobytes(),
            "rule_tokens": expansions(pairs.astype("int64"), first_rule)[1].astype(ID).tobytes(),
            "first_rule": first_rule, "wide": wide, "symbols": symbols.astype(kind).tobytes()}


def expansions(rules: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, lengths)``: what the rules expand to, one after the other."""
    flat, lengths = rules.reshape(-1), np.full(len(rules), 2, "int64")
    while (nested := flat >= first_rule).any():
        size = np.where(nested, 2, 1)
        owner = np.repeat(np.arange(len(rules)), lengths)
        lengths = np.bincount(owner, size, len(rules)).astype("int64")
        out = np.repeat(flat, size)
        at = np.cumsum(size)[nested]
        out[at - 2], out[at - 1] = rules[flat[nested] - first_rule].T
        flat = out
    return flat, lengths


def decode(block: dict, docs: Iterable[int] | None = None) -> Iterator[np.ndarray]:
    """The ids of the documents at the places ``docs`` of a block (default:
    all, in order)."""
    kind = ID if block["wide"] else np.dtype("<u2")
    first_rule = block["first_rule"]
    rules = np.frombuffer(block["rules"], kind).astype("int64").reshape(-1, 2)
    flat, _ = expansions(rules, first_rule)
    lengths = np.frombuffer(block["rule_tokens"], ID).astype("int64")
    begins = np.cumsum(lengths) - lengths
    symbols = np.frombuffer(block["symbols"], kind)
    ends = np.cumsum(np.frombuffer(block["doc_symbols"], ID).astype("int64"))
    for d in range(len(ends)) if docs is None else docs:
        own = symbols[ends[d - 1] if d else 0:ends[d]].astype("int64")
        ruled = own >= first_rule
        which = own[ruled] - first_rule
        size = np.ones(len(own), "int64")
        size[ruled] = lengths[which]
        out = np.repeat(own, size)
        inside = np.repeat(ruled, size)
        step = np.arange(inside.sum()) - np.repeat(
            np.cumsum(lengths[which]) - lengths[which], lengths[which])
        out[inside] = flat[np.repeat(begins[which], lengths[which]) + step]
        yield out.astype(ID)


def write_token_store(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      key: str = "doc_id", text: str = "text",
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in
    the order of ``key`` (NULL first; equal keys in the order of their texts).

    A NULL text counts as empty.  Texts are dealt to tasks by ranges of the
    key, so a task holds one block at a time however large the corpus is.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(vocabulary), TaskContext.get().partitionId()
        number = start = held = 0
        keys, texts = [], []

        def close() -> pa.RecordBatch:
            nonlocal number, start, held, keys, texts
            sizes = np.array([len(x) for x in texts], "int64") // ID.itemsize
            ids = np.frombuffer(b"".join(texts), ID)
            row = {"part": part, "block": number, "start": start, "n_tokens": len(ids),
                   "keys": keys, **compress(ids, sizes)}
            number, start = number + 1, start + len(ids)
            held, keys, texts = 0, [], []
            return pa.RecordBatch.from_pylist([row], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()),
                ("n_tokens", pa.int64()), ("keys", pa.list_(batch.schema.field(0).type)),
                ("doc_symbols", pa.binary()), ("rules", pa.binary()),
                ("rule_tokens", pa.binary()), ("first_rule", pa.int64()),
                ("wide", pa.bool_()), ("symbols", pa.binary())])
            for name, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1), end_id)):
                keys.append(name)
                texts.append(ids)
                held += len(ids) // ID.itemsize
                if held >= block_tokens:
                    yield close()
        if keys:
            yield close()

    columns = (f"part int, block int, start bigint, n_tokens bigint, keys array<{key_type}>, "
               "doc_symbols binary, rules binary, rule_tokens binary, first_rule bigint, "
               "wide boolean, symbols binary")
    docs.select(key, F.col(text).cast("string").alias("text")).repartitionByRange(key) \
        .sortWithinPartitions(key, "text").mapInArrow(blocks, columns).write.parquet(path)


def read_token_store(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document of a store: its key, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (binary, with the end id).

    Where a part starts follows from the sums of the parts before it; there
    are as many parts as tasks that wrote the store.
    """
    store = spark.read.parquet(path)
    sums = store.groupBy("part").agg(F.sum("n_tokens").alias("held"))
    parts = sums.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held"))
                        .alias("base"))
    key_type = store.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = {c: batch.column(c)[i].as_py() for c in batch.schema.names if c != "keys"}
                ids = [x.tobytes() for x in decode(block)]
                sizes = np.array([len(x) for x in ids], "int64") // ID.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values,
                     pa.array(block["base"] + block["start"] + np.cumsum(sizes) - sizes),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    names=[key, "start", "n_tokens", "ids"])

    # One row for each task that wrote the store, so the broadcast stays small.
    return store.join(F.broadcast(parts), "part").mapInArrow(
        documents, f"`{key}` {key_type}, start bigint, n_tokens bigint, ids binary")
