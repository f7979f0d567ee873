"""Byte-pair encoding by dynamic programming, and decoding.

Byte-pair encoding merges the neighbours with the smallest rank again and
again.  Every prefix of a word then ends in one certain token, whatever
follows, and two tokens can stand side by side if no merge would ever have
joined parts of both.  So one pass over a word is enough: an automaton names
the tokens that end at each place, the one that fits the last token before it
is stored there, and the stored tokens are followed back from the end.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType
from tokenizers import Tokenizer

from sieve.llm.tokens import BYTE_SYMBOLS, ID
from sieve.llm.words import remember

# How byte-level vocabularies split a text: contractions, letters, digits and
# other signs with a space before them, and white space.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Blocks that hold no characters added to Unicode of late: elsewhere, libraries
# may differ on what is a letter, and the vocabulary's own splitter is asked.
UNSETTLED = re.compile("[^\0-՗ -⁯←-⏿ぁ-ゖ゠-ヿ"
                          "一-鿯가-힣！-～]")

# No piece of a split crosses a space that follows a character other than white
# space, so the parts between such spaces are encoded by themselves.
AFTER_SPACE = re.compile(r"\s ")
PARTS = re.compile(r"(?<!\s) ")

# Parts and words that a worker remembers before it starts afresh (about 200 MB),
# and the size of its table of pairs of tokens.
MEMO_WORDS = 800_000
PAIR_BITS = 20
HASH = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text, or of ids, converted together.  Finding the tokens of new words
# takes up to a hundred times as much memory.
STEP_BYTES = 1_000_000

NEVER = 1 << 62

_ENCODERS: dict[str, "PairEncoder"] = {}


class PairEncoder:
    """Encodes with a vocabulary file.

    The file must hold a byte-level BPE model without options that change how
    it merges; anything else raises ValueError.
    """

    def __init__(self, path: str):
        # The ids of words, and of parts of texts with the space before them.
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self._check(spec)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.marks = regex.compile("|".join(map(regex.escape, longest_first))) if self.special else None
        self.merges: dict[tuple[int, int], int] = {}
        # The tokens at each end of a token while it is built, each with the rank
        # of the merge that ends it.
        self.firsts = {i: [(i, NEVER)] for i in ids.values()}
        self.lasts = {i: [(i, NEVER)] for i in ids.values()}
        made = set()
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            if whole not in made:
                made.add(whole)
                self.firsts[whole] += [(a, rank), *self.firsts[a][1:]]
                self.lasts[whole] += [(b, rank), *self.lasts[b][1:]]
            self.merges[a, b] = rank
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, i in ids.items():
            parts = self.firsts[i][1:2] + self.lasts[i][1:2]
            if not parts and len(text) == 1 or parts and self._reachable(parts):
                self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        # What stands before the first token of a word, where every token fits.
        self.nothing = max(ids.values()) + 1
        self.lasts[self.nothing] = []
        self.sizes = np.zeros(self.nothing, "int64")
        self.sizes[list(ids.values())] = list(map(len, ids))
        self.pairs = np.full(1 << PAIR_BITS, -1, "int64")

    @staticmethod
    def _check(spec: dict) -> None:
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        options = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix",
                                          "end_of_word_suffix", "fuse_unk", "ignore_merges")]
        marks = [t.get(k) for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")]
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True)
                or split.get("add_prefix_space") or spec["normalizer"] or any(options) or any(marks)):
            raise ValueError("not a plain byte-level BPE vocabulary")

    def _joins(self, a: int, b: int) -> Iterator[int]:
        """Ranks of the merges that would join a part of ``a`` with one of ``b``
        while both parts exist.  Of equal merges, the left one comes first."""
        for x, x_ends in self.lasts[a]:
            for y, y_ends in self.firsts[b]:
                rank = self.merges.get((x, y))
                if rank is not None and rank < x_ends and rank <= y_ends:
                    yield rank

    def _fits(self, a: int, b: int) -> bool:
        return next(self._joins(a, b), None) is None

    def _reachable(self, parts: list[tuple[int, int]]) -> bool:
        """Whether the two parts of a token stay apart until the merge that
        makes it, so that its own text is encoded as this token."""
        (a, rank), (b, _) = parts
        return min(self._joins(a, b)) == rank

    def _fitting(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Which tokens fit those before them.  Verdicts on pairs are kept in the
        last bit of a table's entries, where later pairs may replace them."""
        pair = (before * (self.nothing + 1) + token) << 1
        slot = (pair.view("uint64") * HASH >> np.uint64(64 - PAIR_BITS)).view("int64")
        known = self.pairs[slot]
        new = known >> 1 != pair >> 1
        if new.any():
            asked, place = np.unique(pair[new], return_inverse=True)
            said = np.fromiter((self._fits(*divmod(p >> 1, self.nothing + 1)) for p in asked.tolist()),
                               "int64", len(asked))[place]
            known[new] = pair[new] | said
            self.pairs[slot[new]] = known[new]
        return (known & 1).astype(bool)

    def _learn(self, words: list[str]) -> None:
        """Find the ids of new words: the last token of each of their prefixes, for
        all words at once from the shortest prefix to the longest."""
        symbols = [w.encode().decode("latin-1").translate(BYTE_SYMBOLS) for w in words]
        ends = np.cumsum([len(s) + 1 for s in symbols]) - 1
        begins = np.concatenate(([0], ends[:-1] + 1))
        # No token holds the line break between words.
        found = np.fromiter(chain.from_iterable(self.automaton.iter("\n".join(symbols))), "int64")
        upto, token = found[::2] + 1, found[1::2]
        before = upto - self.sizes[token]
        length = upto - begins[np.searchsorted(begins, upto, "right") - 1]
        # A word's end and the next one's start are different places.
        last = np.full(ends[-1] + 1, -1)
        start = np.zeros(ends[-1] + 1, "int64")
        order = np.argsort(length, kind="stable")
        upto, token, before = upto[order], token[order], before[order]
        last[begins] = self.nothing
        cuts = np.flatnonzero(np.diff(length[order], prepend=0, append=1 << 40))
        for a, b in pairwise(cuts):
            fits = np.flatnonzero(self._fitting(last[before[a:b]], token[a:b])) + a
            last[upto[fits]], start[upto[fits]] = token[fits], before[fits]
        held = np.zeros(len(last), bool)
        at = ends
        while len(at):
            held[at] = True
            at = start[at]
            at = at[last[at] != self.nothing]
        places = np.flatnonzero(held)
        ids = last[places].astype(ID).tobytes()
        cuts = [0, *(np.searchsorted(places, ends, "right") * ID.itemsize).tolist()]
        self.words.update(zip(words, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def _split(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens."""
        heads, tails = [], []
        for text in texts:
            head, *tail = PARTS.split(text) if AFTER_SPACE.search(text) else text.split(" ")
            heads.append(self._split(head))
            tails.append(tail)
        if len(self.words) + len(self.parts) > MEMO_WORDS:
            self.words.clear()
            self.parts.clear()
        parts = {p: self._split(" " + p) for p in set().union(*tails).difference(self.parts)}
        words = set(chain.from_iterable(heads)).union(*parts.values()).difference(self.words)
        if words:
            self._learn(list(words))
        ids = self.words.__getitem__
        self.parts.update((p, ids(found[0]) if len(found) == 1 else b"".join(map(ids, found)))
                          for p, found in parts.items())
        return [b"".join(map(ids, head)) + b"".join(map(self.parts.__getitem__, tail))
                for head, tail in zip(heads, tails)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (NULL: none); the strings of special tokens in it
        are those tokens."""
        texts = [t or "" for t in texts]
        marks = self.marks
        cuts = [[0, *(at for m in marks.finditer(t) for at in m.span()), len(t)] if marks else [0, len(t)]
                for t in texts]
        plain = iter(self._encode_plain([t[a:b] for t, c in zip(texts, cuts) for a, b in zip(c[::2], c[1::2])]))
        return [next(plain) + b"".join([pack("<I", self.special[t[a:b]]) + next(plain)
                                        for a, b in zip(c[1:-1:2], c[2::2])]) for t, c in zip(texts, cuts)]


class PairDecoder:
    """Decodes with a vocabulary file of a byte-level model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = {chr(s): b for b, s in BYTE_SYMBOLS.items()}
        tokens = [*spec["model"]["vocab"].items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]
        self.pieces = {i: bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode()
                       for t, i in tokens}

    def decode(self, texts: list[bytes | None]) -> list[str]:
        """The text of each row's ids; ids outside the vocabulary have none, and
        bytes that are not UTF-8 read as U+FFFD."""
        pieces = self.pieces
        return [b"".join([pieces.get(i, b"") for i in np.frombuffer(ids or b"", ID).tolist()]).decode(
            "utf-8", "replace") for ids in texts]


def pair_encoder(path: str) -> PairEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the worker; the
    words it remembers are those of one task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PairEncoder(path)
    remember(_ENCODERS[path].words, _ENCODERS[path].parts)
    return _ENCODERS[path]


def _with_column(df: DataFrame, source: str, source_type: DataType, name: str, new_type: DataType,
                 convert) -> DataFrame:
    """``df`` with one more column, made from ``source`` on the workers.  Only a
    source of another type travels to them as a column of its own."""
    for taken in {name, "_value"}.intersection(df.columns):
        raise ValueError(f"the column {taken!r} exists already")
    kind, width = to_arrow_type(new_type), len(df.columns)
    places = [i for i, f in enumerate(df.schema) if (f.name, f.dataType) == (source, source_type)]
    place = places[0] if len(places) == 1 else width
    sent = df if place < width else df.select("*", F.col(source).cast(source_type).alias("_value"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = convert()
        for batch in batches:
            given = batch.column(place)
            sizes = pc.fill_null(pc.binary_length(given), 0).to_numpy()
            step = np.cumsum(sizes, dtype="int64") // STEP_BYTES
            for a, b in pairwise(np.flatnonzero(np.diff(step, prepend=-1, append=1 << 40)).tolist()):
                values = pa.array(made(given.slice(a, b - a).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(a, b - a).columns[:width], values],
                    names=[*batch.schema.names[:width], name])
        # While the worker waits for its next task, or decodes, others need the memory.
        remember()

    schema = StructType([*df.schema.fields, StructField(name, new_type)])
    return sent.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Each row with the token ids of its whole text as ``ids`` (little-endian
    unsigned 32-bit integers).  A NULL text is encoded as an empty one, which has
    no ids; repeated rows stay.  Raises ValueError if there is a column ``ids`` or
    ``_value``."""
    return _with_column(docs, text, StringType(), "ids", BinaryType(), lambda: pair_encoder(vocabulary).encode)


def decode_texts(tokens: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Each row with the text of its ids as a new column ``name``; NULL ids give
    an empty text.  Raises ValueError if there is a column ``name`` or ``_value``."""
    return _with_column(tokens, ids, BinaryType(), name, StringType(), lambda: PairDecoder(vocabulary).decode)
