"""Token ids, the token store and packing against direct encoding."""

from __future__ import annotations

import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sieve.llm import tokens
from sieve.llm.packing import pack_pieces, pack_sizes
from sieve.llm.token_store import compress, decode, read_token_store, write_token_store
from sieve.llm.tokens import ID, token_pieces, tokenizer_path

ODD_WORDS = ("İstanbul ΑΣ ΣΑΣ. don't it's I'LL end.' ... a.b,c!? 1234 x2 nbsp\x1cfs\x85nel ﬁ Å K Ω "
             "éte. 각 日本語。テスト <|endoftext|> Größe, ÉTÉ!! word### (so) \x00 \n\n tail ")


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_pieces_hold_the_ids_of_whole_texts(make_docs, odd_rows, direct):
    rows = [*odd_rows, (9, ODD_WORDS)]
    pieces = token_pieces(make_docs(rows), tokenizer_path(), 100, 0).collect()
    got = {}
    for p in sorted(pieces, key=lambda p: p["piece"]):
        ids = np.frombuffer(p["ids"], ID).tolist()
        assert p["length"] == len(ids) <= 100 and p["start"] == 100 * p["piece"]
        got.setdefault(p["doc_id"], []).extend(ids)
    want = {}
    for key, text in rows:
        want.setdefault(key, []).extend(direct(text, 0))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    assert got[9] == want[9] and got[6] == want[6]


def test_workers_forget_words_after_cutting_pieces(spark, make_docs):
    """Else every waiting worker holds as much memory as those at work."""
    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(
                len(e) + len(e.older) for e in tokens._ENCODERS.values())]})

    docs = make_docs([(i, f"word{i} and others") for i in range(100)]).repartition(8)
    assert token_pieces(docs, tokenizer_path(), 2048, 0).where("length > 2").count() == 100
    assert {r["n"] for r in spark.range(0, 32, 1, 32).mapInArrow(held, "n bigint").collect()} == {0}


def test_store_round_trip(spark, make_docs, odd_rows, direct, scratch_dir):
    rows = [*odd_rows, (-3, ODD_WORDS)]
    write_token_store(make_docs(rows), f"{scratch_dir}/store", tokenizer_path(), 2, block_tokens=500)
    got = sorted(read_token_store(spark, f"{scratch_dir}/store").collect(), key=lambda r: r["start"])
    keys = [r["doc_id"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    at = 0
    for r, (_, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0]))):
        ids = direct(text, 2)
        assert (r["start"], r["n_tokens"], r["ids"]) == (at, len(ids), np.array(ids, ID).tobytes())
        at += len(ids)


def test_store_of_no_documents(spark, make_docs, scratch_dir):
    write_token_store(make_docs([]), f"{scratch_dir}/store", tokenizer_path(), 2)
    assert read_token_store(spark, f"{scratch_dir}/store").count() == 0


def test_grammar_shrinks_repeats_and_decodes_one_document():
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, 6, n).astype(ID) for n in rng.integers(1, 900, 60)]
    block = compress(np.concatenate(docs), np.array([len(d) for d in docs]))
    assert len(block["symbols"]) // 2 < sum(map(len, docs)) // 2
    assert all((a == b).all() for a, b in zip(decode(block), docs))
    assert (next(decode(block, [17])) == docs[17]).all()


def test_wide_symbols():
    ids = np.array([70_000, 1, 2] * 50, ID)
    block = compress(ids, np.array([75, 75]))
    assert block["wide"] and (np.concatenate(list(decode(block))) == ids).all()


def fewest(sizes, capacity):
    """The fewest bins, by trying every packing."""
    best = [len(sizes)]

    def place(i, bins):
        if len(bins) >= best[0]:
            return
        if i == len(sizes):
            best[0] = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity and bins[b] not in bins[:b]:
                place(i + 1, bins[:b] + [bins[b] + sizes[i]] + bins[b + 1:])
        place(i + 1, bins + [sizes[i]])

    place(0, [])
    return best[0]


def test_packing_is_near_the_best():
    rng = np.random.default_rng(2)
    extra = 0
    for _ in range(40):
        sizes = rng.integers(1, 21, 10)
        where, offset = pack_sizes(sizes, 20)
        for b in set(where):
            own = sorted(zip(offset[where == b], sizes[where == b]))
            assert [o for o, _ in own] == np.cumsum([0, *(s for _, s in own)])[:-1].tolist()
            assert sum(s for _, s in own) <= 20
        extra += len(set(where)) - fewest(sizes.tolist(), 20)
    assert extra <= 1


def test_exchange_empties_a_bin():
    # Best fit leaves 3 bins (8+2, 7+2, 4): 4 fits after 2 and 2 change places with it.
    where, _ = pack_sizes(np.array([6, 5, 5, 4, 4, 3, 3]), 10)
    assert len(set(where)) == 3


def test_sizes_that_never_fit_end_soon():
    begin = time.process_time()
    for sizes in (np.full(30_000, 700), np.full(30_000, 1100), np.random.default_rng(5).integers(690, 1010, 30_000)):
        where, _ = pack_sizes(sizes, 2048)
        assert np.bincount(where, sizes).max() <= 2048
        assert len(set(where)) <= (15_000 if sizes[0] != 1100 else 30_000)
    assert time.process_time() - begin < 120


def test_pack_pieces_keeps_rows_and_columns(spark):
    rows = [("a", 7, 5), ("a", 7, 5), (None, None, 10), ("b", 1, 1)]
    packed = pack_pieces(spark.createDataFrame(rows, "name string, other int, length bigint"), 10,
                         shard_pieces=2)
    assert sorted(map(str, packed.select("name", "other", "length").collect())) == sorted(
        map(str, spark.createDataFrame(rows, "name string, other int, length bigint").collect()))
    assert packed.where("offset + length > 10").count() == 0
    with pytest.raises(ValueError):
        pack_pieces(packed, 10)
    assert pack_pieces(packed.drop("sequence_id", "offset").limit(0), 10).count() == 0
