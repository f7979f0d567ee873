"""Words and word shingles of texts as 64-bit numbers."""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Words a worker remembers the hash of before it starts afresh (about 40 MB).
MEMO_WORDS = 200_000

# Texts that a worker holds results of at once.
STEP_ROWS = 1000

_MEMOS: list[dict] = []


def remember(*memos: dict) -> None:
    """Start a task that uses these memos: the worker forgets all others, which
    it may have filled for tasks of other jobs."""
    for memo in _MEMOS:
        if not any(memo is m for m in memos):
            memo.clear()
    _MEMOS[:] = memos
    pa.default_memory_pool().release_unused()


def in_steps(batches: Iterable[pa.RecordBatch], *memos: dict) -> Iterator[pa.RecordBatch]:
    """The rows of a task that uses these memos, ``STEP_ROWS`` at a time.  After the
    last the worker forgets them too, so while it waits for its next task its memory
    is free for others."""
    remember(*memos)
    for batch in batches:
        for at in range(0, batch.num_rows, STEP_ROWS):
            yield batch.slice(at, STEP_ROWS)
    remember()


_PRIME = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class WordHashes(dict):
    """The hash of every word, computed once each.  White space is the six
    ASCII characters; a word is anything else, byte for byte."""

    def __missing__(self, word: bytes) -> int:
        value = xxh64_intdigest(word)
        if len(word) <= 64:
            self[word] = value
        return value

    def of(self, text: str | None, fold_case: bool = False) -> np.ndarray:
        """Hashes of the words of ``text`` in order; with ``fold_case``, A-Z
        count as a-z.  NULL has no words."""
        if len(self) > MEMO_WORDS:
            self.clear()
        raw = (text or "").encode("utf-8", "surrogatepass")
        return self.hashes((raw.lower() if fold_case else raw).split())

    def hashes(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), "uint64", len(words))


WORDS = WordHashes()


class NumberedWords(dict):
    """Numbers for words, A-Z as a-z, in the order a task meets them, so that what is
    known of a word has to be looked up once only.  ``end`` is the hash of a text's end."""

    def __init__(self, end: int):
        super().__init__()
        self.end, self.hashes = int(end), array("Q")

    def __missing__(self, word: bytes | int) -> int:
        if isinstance(word, int):
            value = word
        else:
            value = xxh64_intdigest(word) if word else self.end
            if len(word) > 64:  # only its hash is kept
                return self[value]
        self.hashes.append(value)
        self[word] = len(self.hashes) - 1
        return len(self.hashes) - 1

    def clear(self) -> None:
        super().clear()
        self.hashes = array("Q")

    def after(self, n: int) -> np.ndarray:
        """The hashes of all words but the first ``n``."""
        return np.array(self.hashes[n:], "uint64")

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of all texts, each with its end, and where texts end."""
        out = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").lower().split()
            words.append(b"")
            out.append(np.fromiter(map(self.__getitem__, words), "int32", len(words)))
        return np.concatenate([np.zeros(0, "int32"), *out]), np.cumsum([len(x) for x in out], dtype="int64")


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed scrambling of 64-bit numbers."""
    x = (x ^ (x >> _SHIFT)) * _ODD
    x = (x ^ (x >> _SHIFT)) * _ODD
    return x ^ (x >> _SHIFT)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    out = np.zeros(n, "uint64")
    for k in range(length):
        out = out * _PRIME + words[k:k + n]
    return mix(out + np.uint64(length))
