"""Byte-pair encoding against the tokenizer library, and decoding."""

from __future__ import annotations

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sieve.llm import byte_pairs
from sieve.llm.byte_pairs import PairDecoder, PairEncoder, decode_texts, encode_texts
from sieve.llm.queries import encode_documents
from sieve.llm.tokens import ID, tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")
ODD = ["it's  we'LL \n\n\tend. ", " ", "  a \n b\r\n", "<|endoftext|>", "a<|endoftext|><|endoftext|> b",
       "日本語。 テスト 🎉🎉", "1234 x² ½Ⅻ", "é\x85 nbsp 　x", "՘\U0001e5d0 new", "a" * 4000,
       "\x00\x1c \x1f", "’“quoted”’"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_equal_the_library(library):
    rng = random.Random(7)
    texts = ["".join(rng.choices("aaabtheinor  're\n\t.,!0é日🎉", k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ODD
    got = PairEncoder(PATH).encode(texts)
    assert [np.frombuffer(x, ID).tolist() for x in got] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    assert PairDecoder(PATH).decode(got) == texts


def test_every_token_is_its_own_encoding_or_unreachable(library):
    """Tokens that no text gives are never emitted."""
    vocabulary = library.get_vocab()
    pieces = PairDecoder(PATH).pieces
    texts = [pieces[i].decode("utf-8", "replace") for i in vocabulary.values()]
    assert [np.frombuffer(x, ID).tolist() for x in PairEncoder(PATH).encode(texts)] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_broken_and_unknown_ids_decode_like_the_library(library):
    rng = random.Random(3)
    rows = [[rng.randrange(50_257) for _ in range(20)] for _ in range(500)]
    got = PairDecoder(PATH).decode([np.array([*r, 4_000_000_000], ID).tobytes() for r in rows] + [None])
    assert got == [library.decode(r, skip_special_tokens=False) for r in rows] + [""]


def test_rows_stay_and_other_columns_too(make_docs, odd_rows, library):
    rows = [*odd_rows, *((100 + i, t) for i, t in enumerate(ODD))]
    docs = make_docs(rows).withColumnRenamed("lang", "_value")
    with pytest.raises(ValueError, match="_value"):
        encode_texts(docs, PATH)
    docs = docs.withColumnRenamed("_value", "odd name")
    got = decode_texts(encode_texts(docs, PATH), PATH).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
    want = [(i, t, library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in rows]
    assert sorted([(r["doc_id"], r["text"], np.frombuffer(r["ids"], ID).tolist(), r["decoded"])
                   for r in got], key=key) == sorted(want, key=key)
    assert got[0]["source"] == "web"


def test_a_clashing_column_is_an_error(make_docs):
    with pytest.raises(ValueError, match="ids"):
        encode_texts(make_docs([]).withColumnRenamed("lang", "ids"), PATH)
    assert encode_texts(make_docs([]), PATH).count() == 0


def test_workers_forget_words_after_a_task(spark, make_docs):
    """Else every waiting worker holds as much memory as those at work."""
    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(
                len(e.words) + len(e.parts) for e in byte_pairs._ENCODERS.values())]})

    docs = make_docs([(i, f"word{i} and others") for i in range(100)]).repartition(8)
    assert decode_texts(encode_texts(docs, PATH), PATH).where("decoded = text").count() == 100
    assert {r["n"] for r in spark.range(0, 32, 1, 32).mapInArrow(held, "n bigint").collect()} == {0}


def test_other_models_are_refused(scratch_dir):
    with open(tokenizer_path(), encoding="utf-8") as f:
        spec = json.load(f)
    with open(f"{scratch_dir}/words.json", "w", encoding="utf-8") as f:
        json.dump(spec, f)
    with pytest.raises(ValueError, match="byte-level"):
        PairEncoder(f"{scratch_dir}/words.json")


def test_documents(spark, make_docs, odd_rows, scratch_dir, library):
    make_docs(odd_rows).write.parquet(f"{scratch_dir}/documents.parquet")
    digest = lambda b: hashlib.sha256(b).hexdigest()
    want = []
    for key, text in odd_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((key, len(ids), digest(np.array(ids, ID).tobytes()), digest((text or "").encode())))
    got = [tuple(r) for r in encode_documents(spark, scratch_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
