"""Passages that several documents share, found and cut out."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sieve.llm.linking import BLOCK_ROWS, deal_blocks
from sieve.llm.words import WORDS, in_steps, mix, remember, shingles
from sieve.operators.components import connected_components
from sieve.session import scratch_path

# Words of a paragraph, and how many starts in a row hold one at least.  Every
# shared run of more than 50 words therefore holds a paragraph that starts alike in all
# its copies, and nothing shorter than a paragraph counts as a passage.
PARAGRAPH = 32
SPACING = 20

_STEP = np.uint64(0xA0761D6478BD642F)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tune_bands(similarity: float, paragraphs: int, recall: float) -> tuple[int, int]:
    """``(bands, rows)``: the fewest bands, and the most hashes in each, with
    which a copied passage of so many paragraphs, each as similar to its
    original as given, is met at least once with probability ``recall``."""
    bands = 1
    while True:
        for rows in range(8, 0, -1):
            if 1 - (1 - similarity ** rows) ** (bands * paragraphs) >= recall:
                return bands, rows
        bands += 1


def paragraph_starts(words: np.ndarray, length: int, spacing: int) -> np.ndarray:
    """Starts of the paragraphs of a text: of every ``spacing`` places in a row
    the one whose two words have the smallest hash, so equal passages start
    their paragraphs at equal words wherever they stand."""
    places = len(words) - length + 1
    if places < 1:
        return np.zeros(0, "int64")
    order = mix(words[:places] * _STEP + words[1:places + 1])
    windows = np.lib.stride_tricks.sliding_window_view(order, min(spacing, places))
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def _paragraphs(words: np.ndarray, length: int, run: int, spacing: int, seeds: np.ndarray):
    """Starts, set hashes and bands of a text's paragraphs.

    A band tells which run has the smallest hash and with which two words the
    paragraph starts, so overlapping paragraphs of one text, which hold the same
    runs after other starts, don't collide, and copies do whether words between
    were changed, added or left out."""
    starts = paragraph_starts(words, length, spacing)
    every = shingles(words, run)
    runs = every[starts[:, None] + np.arange(length - run + 1)]
    held = np.sort(runs, axis=1)
    first = np.ones(held.shape, bool)
    first[:, 1:] = held[:, 1:] != held[:, :-1]
    content = (mix(held) * first).sum(1, dtype="uint64")
    heads = mix(words[starts] * _STEP + words[starts + 1])
    bands = np.zeros((len(starts), len(seeds)), "uint64")
    for k, band in enumerate(seeds):
        for j, seed in enumerate(band):
            bands[:, k] += mix(((runs ^ seed) * _STEP).min(1) + heads) * np.uint64(2 * j + 1)
    return starts, content, bands


def edit_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words have to be changed, added or left out to turn each row of
    ``x`` into that of ``y``."""
    places = np.arange(y.shape[1] + 1, dtype="int16")
    row = np.tile(places, (len(x), 1))
    for i in range(x.shape[1]):
        new = row + np.int16(1)
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (x[:, i:i + 1] != y))
        row = np.minimum.accumulate(new - places, axis=1) + places
    return row[:, -1]


def common_core(x: np.ndarray, y: np.ndarray, most: int, run: int = 3) -> tuple[np.ndarray, ...]:
    """Where the text that each row of ``x`` has in common with that of ``y``
    begins and ends: ``(begin_x, end_x, begin_y, end_y)``.

    That is from the first to the last ``run`` words that stand in both, at
    places no more than ``most`` words apart.  Both are 0 if there are none.
    """
    n = x.shape[1]
    places = n - run + 1
    in_x, in_y = np.zeros((len(x), places), bool), np.zeros((len(x), places), bool)
    for shift in range(-most, most + 1):
        low, high = max(0, -shift), min(n, n - shift)
        same = x[:, low:high] == y[:, low + shift:high + shift]
        if same.shape[1] < run:
            continue
        same = np.lib.stride_tricks.sliding_window_view(same, run, axis=1).all(2)
        in_x[:, low:low + same.shape[1]] |= same
        in_y[:, low + shift:low + shift + same.shape[1]] |= same
    ends = []
    for found in (in_x, in_y):
        ends += [found.argmax(1), np.where(found.any(1), n - found[:, ::-1].argmax(1), 0)]
    return tuple(ends)


def _joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label``, which names each row's component by one of its rows, after the
    rows ``a`` were linked with ``b``."""
    while True:
        x, y = label[a], label[b]
        if (x == y).all():
            return label
        to = np.arange(len(label))
        np.minimum.at(to, np.maximum(x, y), np.minimum(x, y))
        label = to[label]


def spanning_links(group: np.ndarray, side: np.ndarray, words: np.ndarray,
                   most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a group which links connect.

    Rows are linked if their ``words`` differ by ``most`` edits at most.  ``group`` is
    in order; rows of one ``side`` (-1: none) aren't compared.  Every other pair of a
    group is compared, unless links connect it already or one row has more than
    ``most`` words that the other lacks."""
    marks = np.zeros((len(words), 4), "uint64")
    places = mix(words.astype("uint64")) & np.uint64(255)
    for k in range(4):
        here = places >> np.uint64(6) == k
        marks[:, k] = np.bitwise_or.reduce(
            np.where(here, np.uint64(1) << (places & np.uint64(63)), np.uint64(0)), axis=1)
    label, found = np.arange(len(words)), []
    a, ends = np.arange(len(words)), np.searchsorted(group, group, "right")
    for apart in range(1, len(words)):
        a = a[a + apart < ends[a]]
        if not len(a):
            break
        x = a[(label[a] != label[a + apart]) & ((side[a] != side[a + apart]) | (side[a] < 0))]
        x = x[np.bitwise_count(marks[x] & ~marks[x + apart]).sum(1) <= most]
        x = x[np.bitwise_count(marks[x + apart] & ~marks[x]).sum(1) <= most]
        x = x[edit_distances(words[x], words[x + apart]) <= most] if len(x) else x
        if len(x):
            found.append((x, x + apart))
            label = _joined(label, x, x + apart)
    if not found:
        return np.zeros(0, "int64"), np.zeros(0, "int64")
    return tuple(np.concatenate(ends) for ends in zip(*found))


def _merge(parts: list[dict]) -> list[dict]:
    """Parts of a text in order of their starts, overlapping ones as one, with the
    smallest ``first_doc`` of them (NULL before all)."""
    out: list[dict] = []
    for x in parts:
        if x["start"] >= x["end"]:
            continue
        if out and x["start"] <= out[-1]["end"]:
            last = out[-1]
            last["end"] = max(last["end"], x["end"])
            last["first_doc"] = min(last["first_doc"], x["first_doc"], key=lambda d: (d is not None, d))
        else:
            out.append(dict(x))
    return out


def _keyed(docs: DataFrame, key: str, text: str) -> tuple[Column, DataFrame]:
    row = F.xxhash64(F.col(key), F.col(text))
    return row, docs.select(F.col(key).alias("name"), F.col(text).cast("string").alias("text"),
                            row.alias("row"))


def shared_passages(docs: DataFrame, similarity: float = 0.8, run: int = 5,
                    length: int = PARAGRAPH, spacing: int = SPACING, recall: float = 0.97,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages that stand in more than one document.

    Returns per document and passage: the key, ``text_key`` (a hash of key and
    text), ``start`` and ``n_words`` (where it stands, in white-space separated
    words), ``passage_id``, ``first_doc`` (the smallest key that holds it) and
    ``removed`` (true but in that document).

    Each text is covered by overlapping paragraphs (:func:`paragraph_starts`).
    Different paragraphs whose MinHash bands (over runs of ``run`` words) collide
    are compared, and linked if their word edit distance leaves at least a share of
    ``similarity`` of their words; connected paragraphs are one passage.  The
    bands are tuned so that one paragraph with an edited word in its middle is met
    with probability ``recall``; most passages of over 50 words hold more of them.

    A paragraph may reach beyond a passage's end into a document's own text.  So
    of a paragraph that was linked only the part counts that it has in common
    with those it was linked with (:func:`common_core`), and overlapping parts of a
    document are merged.  Verbatim copies of more than 50 words are always found;
    up to ``spacing`` words at either end of a passage may stay outside.  Texts
    shorter than a paragraph, empty and NULL texts hold none.  Repeated rows are
    one document; a passage repeated within one document only is left.

    Equal paragraphs are compared once.  All different ones of a band are, in blocks
    of bounded size, but for pairs that links connect already
    (:func:`spanning_links`), so many near copies cost little more than one
    comparison each.
    """
    spark = docs.sparkSession
    runs = length - run + 1
    bands, rows = tune_bands(max(1, runs - run) / (runs + run), 1, recall)
    seeds = mix(np.arange(1, bands * rows + 1, dtype="uint64")).reshape(bands, rows)
    most = int((1 - similarity) * length + 1e-9)
    _, keyed = _keyed(docs, key, text)
    name_type = keyed.schema["name"].dataType.simpleString()
    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    band_names = [f"band{k}" for k in range(bands)]

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        rows.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def cover(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, WORDS):
            found = [_paragraphs(WORDS.of(x), length, run, spacing, seeds)
                     for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([s for s, _, _ in found], longs),
                 pa.array([c.view("int64") for _, c, _ in found], longs),
                 *[pa.array([mix(b[:, k]).astype("uint32").view("int32") for _, _, b in found], ints)
                   for k in range(bands)]],
                names=["name", "row", "start", "content", *band_names])

    covered = stored(keyed.mapInArrow(cover, f"name {name_type}, row bigint, start array<bigint>, "
                     "content array<bigint>, " + ", ".join(f"{b} array<int>" for b in band_names)),
                     "paragraphs")
    places = covered.select("name", "row", F.inline(F.arrays_zip("start", "content")))

    def colliding(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bands and their paragraphs, each once a batch."""
        remember()
        for batch in batches:
            content, first = np.unique(batch.column(0).flatten().to_numpy(), return_index=True)
            for k in range(bands):
                band = batch.column(k + 1).flatten().to_numpy()[first].astype("int64") * bands + k
                yield pa.RecordBatch.from_arrays([pa.array(band), pa.array(content)], names=["band", "content"])

    band = Window.partitionBy("band")
    crowded = stored(covered.select("content", *band_names).mapInArrow(
        colliding, "band bigint, content bigint").withColumn("low", F.min("content").over(band)).withColumn(
        "high", F.max("content").over(band)).where("low != high").select("band", "content").distinct(), "colliding")
    asked = crowded.select("content", F.lit(True).alias("asked")).distinct()
    kinds = stored(places.groupBy("content").agg(
        F.min(F.struct("name", "row", "start")).alias("at"), F.min("row").alias("low"),
        F.max("row").alias("high")).join(asked, "content", "left").where("low != high OR asked"), "kinds")
    wanted = kinds.where("asked").groupBy(F.col("at.row").alias("row")).agg(
        F.collect_list(F.struct("at.start", "content")).alias("places"))

    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches, WORDS):
            names, found = [], []
            for value, held in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                every = WORDS.of(value).astype("uint32").view("int32")
                for place in held:
                    names.append(place["content"])
                    found.append(every[place["start"]:place["start"] + length])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), pa.array(found, pa.list_(pa.int32()))],
                names=["content", "held"])

    def alike(task: pd.DataFrame) -> pd.DataFrame:
        remember()
        task = task.sort_values(["grp", "low", "high", "row"])
        words = np.stack(task["held"].to_numpy())
        side = task["own"].where(task["low"] != task["high"], -1).to_numpy()
        a, b = spanning_links(task.groupby(["grp", "low", "high"]).ngroup().to_numpy(), side, words, most)
        row = task["row"].to_numpy()
        return pd.DataFrame(dict(zip(("a", "b", "begin_a", "end_a", "begin_b", "end_b"),
                                     (row[a], row[b], *common_core(words[a], words[b], most)))))

    texts = stored(keyed.select("row", "text").join(wanted, "row").dropDuplicates(["row"]).select(
        "text", "places").mapInArrow(contents, "content bigint, held array<int>"), "compared")
    dealt = deal_blocks(crowded.select(F.col("band").alias("grp"), F.col("content").alias("row")), BLOCK_ROWS)
    linked = stored(dealt.select("task", "grp", "row", "own", "low", "high").join(
        texts.withColumnRenamed("content", "row"), "row").groupBy("task").applyInPandas(
        alike, "a bigint, b bigint, begin_a bigint, end_a bigint, begin_b bigint, end_b bigint"), "linked")

    cores = linked.select(F.inline(F.array(*(F.struct(
        F.col(x).alias("content"), F.col(f"begin_{x}").alias("begin"), F.col(f"end_{x}").alias("end"))
        for x in "ab")))).groupBy("content").agg(F.max("begin").alias("begin"), F.min("end").alias("end"))
    passages = connected_components(linked.select("a", "b")).select(
        F.col("node").alias("content"), "component")
    kinds = kinds.join(passages.join(cores, "content"), "content", "left").select(
        "content", "at", "low", "high", F.coalesce("component", "content").alias("passage"),
        F.coalesce("begin", F.lit(0)).alias("begin"), F.coalesce("end", F.lit(length)).alias("end"))
    homes = kinds.groupBy("passage").agg(F.min(F.struct("at.name", "at.row")).alias("home"),
                                         F.min("low").alias("low"), F.max("high").alias("high")) \
        .where("low != high").select("passage", "home")
    shared = kinds.select("content", "passage", "begin", "end").join(homes, "passage")
    by_doc = places.join(shared, "content").groupBy("row").agg(
        F.first("name").alias("name"), F.sort_array(F.collect_set(F.struct(
            (F.col("start") + F.col("begin")).alias("start"), (F.col("start") + F.col("end")).alias("end"),
            "passage", F.col("home.name").alias("first_doc"),
            (F.col("home.row") != F.col("row")).alias("removed")))).alias("held"))

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            out = []
            for row, name, held in zip(*(batch.column(i).to_pylist() for i in range(3))):
                removed, kept = (_merge([x for x in held if x["removed"] == r]) for r in (True, False))
                starts = [x["start"] for x in removed]
                for x in kept:  # what overlaps a removed part isn't listed as the copy that stays
                    at = bisect_left(starts, x["end"]) - 1
                    if at < 0 or removed[at]["end"] <= x["start"]:
                        removed.append(x)
                out += [{"name": name, "row": row, "start": x["start"], "n_words": x["end"] - x["start"],
                         "passage_id": x["passage"], "first_doc": x["first_doc"],
                         "removed": x["removed"]} for x in removed]
            yield pa.RecordBatch.from_pylist(out, pa.schema([
                ("name", batch.schema.field(1).type), ("row", pa.int64()), ("start", pa.int64()),
                ("n_words", pa.int64()), ("passage_id", pa.int64()),
                ("first_doc", batch.schema.field(1).type), ("removed", pa.bool_())]))

    return by_doc.select("row", "name", "held").mapInArrow(
        merged, f"name {name_type}, row bigint, start bigint, n_words bigint, passage_id bigint, "
        f"first_doc {name_type}, removed boolean").withColumnsRenamed(
        {"name": key, "row": "text_key"})


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` (start and number of words) and
    the white space after them."""
    raw = text.encode("utf-8", "surrogatepass")
    begins = [m.start() for m in _WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for start, n in sorted(spans):
        kept.append(raw[at:max(at, begins[start])])
        at = max(at, begins[min(start + n, len(begins) - 1)])
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def cut_shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        **options) -> DataFrame:
    """``docs`` without repeated passages: each stays in the document with the
    smallest key and is cut from the others.  Columns, row count and all other
    text stay as they are."""
    row, _ = _keyed(docs, key, text)
    spans = shared_passages(docs, key=key, text=text, **options).where("removed").groupBy(
        F.col("text_key").alias("row")).agg(F.collect_list(F.struct("start", "n_words")).alias("spans"))
    # The documents' columns travel in a struct, so they may have any names.
    cut = docs.select(F.struct("*").alias("doc"), row.alias("row")).join(spans, "row", "left").select(
        "doc", "spans")
    docs_columns, where = docs.columns, docs.columns.index(text)
    schema = StructType([StructField(f.name, f.dataType, True) for f in docs.schema.fields])

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            columns = batch.column(0).flatten()
            texts = [x if not spans else without_spans(x, [(s["start"], s["n_words"]) for s in spans])
                     for x, spans in zip(columns[where].to_pylist(), batch.column(1).to_pylist())]
            columns[where] = pa.array(texts, columns[where].type)
            yield pa.RecordBatch.from_arrays(columns, names=docs_columns)

    return cut.mapInArrow(rewrite, schema)
