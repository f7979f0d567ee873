"""Token ids of whole texts, from a ``tokenizers`` vocabulary file.

Ids travel as binary columns of little-endian unsigned 32-bit integers, which
take a fifth of the time of arrays to move between Python and the JVM.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sieve.llm.words import remember

ID = np.dtype("<u4")

# A worker remembers the ids of this many new words, and of as many before them
# (about 200 MB in all).
MEMO_WORDS = 500_000

# Bytes of text encoded together.
STEP_BYTES = 4_000_000

# How byte-level vocabularies write bytes: printable Latin-1 characters stand for
# themselves, all others for the characters from 256 on, in order.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SYMBOLS = {b: b for b in _PRINTED} | {
    b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTED)}

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one named
    by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _strings(values: pa.Array) -> list[str]:
    """The strings of an array, several times faster than by ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


class WordEncoder(dict):
    """Ids of runs of lower-case letters and of other parts of words, computed
    once each.

    For vocabularies of lower-case words that never join letters with other
    characters or across white space, the ids of a text are those of its
    words one after the other, and those of a word are the ids of its letters
    and of the punctuation after them.  So only new runs of letters are
    tokenised.
    """

    def __init__(self, path: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.by_letters = all(self._letters(w) == self._whole(w) for w in ("word", "größe", "été"))

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, ID).tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of lower-case letters, straight from the merge rules."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        ids = [t.id for t in self.tokenizer.model.tokenize(word)]
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, part: str) -> bytes:
        ids = self.older.get(part)
        if ids is None:
            plain = self.by_letters and part.isalpha() and part == part.lower()
            ids = self._letters(part) if plain and is_normalized("NFC", part) else self._whole(part)
        if len(part) <= 64:
            self[part] = ids
        return ids

    def _ids_of_words(self, words: pa.Array) -> list[bytes]:
        """The ids of distinct words, each looked up as letters and a tail."""
        letters = pc.utf8_rtrim(words, ".,;:!?#*$%&()-")
        lower = pc.utf8_lower(letters)
        # Capital sigma has two lower forms, and the dotted capital I a long one.
        plain = pc.and_not(pc.and_(pc.utf8_is_alpha(letters), pc.utf8_is_alpha(lower)),
                           pc.match_substring_regex(words, "[\u03a3\u0130]"))
        heads = pc.if_else(plain, lower, words).dictionary_encode()
        ids = [self[w] for w in _strings(heads.dictionary)]
        found = [ids[i] for i in heads.indices.to_numpy().tolist()]
        tailed = pa.array(np.flatnonzero(pc.and_(plain, pc.not_equal(letters, words)).to_numpy(
            zero_copy_only=False)))
        sizes = pc.utf8_length(letters).take(tailed).to_numpy().tolist()
        for i, size, word in zip(tailed.to_numpy().tolist(), sizes, _strings(words.take(tailed))):
            found[i] += self[word[size:]]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        """The ids of each text, with ``end_id`` after them.

        Arrow splits the texts and finds their distinct words, a few thousand
        texts at a time; only those are looked up one by one.
        """
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype="int64")
        first = 0
        while first < len(texts):
            reach = (ends[first - 1] if first else 0) + STEP_BYTES
            last = max(first + 1, int(np.searchsorted(ends, reach)))
            yield from self._encode(texts.slice(first, last - first), end_id)
            first = last

    def _encode(self, texts: pa.Array, end_id: int) -> Iterator[bytes]:
        if len(self) > MEMO_WORDS:
            self.older.clear()
            self.older.update(self)
            self.clear()
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        found = self._ids_of_words(words.dictionary)
        sizes = np.fromiter(map(len, found), "int64", len(found)) // ID.itemsize
        begins = np.cumsum(sizes) - sizes
        word = words.indices.to_numpy()
        held = sizes[word]
        upto = np.concatenate(([0], np.cumsum(held)))
        ids = np.frombuffer(b"".join(found), ID)[
            np.repeat(begins[word] - upto[:-1], held) + np.arange(upto[-1])]
        ends = upto[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]
        whole = np.insert(ids, ends, end_id).astype(ID, copy=False).tobytes()
        cuts = [0, *((ends + np.arange(1, len(ends) + 1)) * ID.itemsize).tolist()]
        return (whole[a:b] for a, b in zip(cuts, cuts[1:]))


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the worker."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    found = _ENCODERS[path]
    remember(found, found.older)
    return found


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` ids.

    A document's ids are followed by ``end_id``; only longer documents are
    cut, and only their last piece may be shorter.  Returns per piece: the key
    column, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length`` and ``ids`` (binary).  A NULL or empty text is the end id alone;
    repeated rows stay, each with pieces of its own.
    """
    key_type = docs.schema[key].dataType.simpleString()
    step = capacity * ID.itemsize

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        for batch in batches:
            rows, piece, ids = [], [], []
            for row, whole in enumerate(words.encode(batch.column(1), end_id)):
                for k, at in enumerate(range(0, len(whole), step)):
                    rows.append(row)
                    piece.append(k)
                    ids.append(whole[at:at + step])
            n = np.array(piece, "int64")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(n.astype("int32")),
                 pa.array(n * capacity),
                 pa.array(np.array([len(x) for x in ids], "int64") // ID.itemsize),
                 pa.array(ids, pa.binary())],
                names=[key, "piece", "start", "length", "ids"])
        # While the worker waits for its next task, others need the memory.
        remember()

    return docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        cut, f"`{key}` {key_type}, piece int, start bigint, length bigint, ids binary")
