"""Near copies of texts and vectors, and shared passages, against brute force."""

from __future__ import annotations

import random

import numpy as np

from sieve.llm.neighbours import _recall, _settled, near_duplicate_vectors
from sieve.llm.passages import (
    common_core, cut_shared_passages, edit_distances, shared_passages, spanning_links, tune_bands, without_spans)
from sieve.llm.text_join import drop_similar_texts, join_similar_texts


def edited(text, n, seed):
    rng, out = random.Random(seed), text.split()
    for _ in range(n):
        out[rng.randrange(len(out))] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


def jaccard(a, b):
    runs = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
            for w in (a.split(), b.split())]
    return len(runs[0] & runs[1]) / max(1, len(runs[0] | runs[1]))


def components(pairs, keys):
    label = {k: k for k in keys}
    for _ in keys:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_text_join_finds_exactly_the_links(make_docs, words):
    rows = [(i, words(i, 120)) for i in range(40)]
    rows += [(100 + i, edited(words(i % 8, 120), i % 6, i)) for i in range(60)]
    rows += [(300, rows[3][1]), (301, rows[3][1] + " more words at the end here")]
    got = {r["doc_id"]: r for r in join_similar_texts(make_docs(rows)).collect()}
    pairs = [(a, b) for i, (a, x) in enumerate(rows) for b, y in rows[:i] if jaccard(x, y) >= 0.8]
    want = components(pairs, [k for k, _ in rows])
    for key, _ in rows:
        assert got[key]["n_links"] == sum(key in p for p in pairs)
        assert (got[key]["class_id"], got[key]["kept"]) == (want[key], want[key] == key)


def test_text_join_splits_large_buckets(make_docs, words, monkeypatch):
    monkeypatch.setattr("sieve.llm.text_join.BUCKET_ROWS", 10)
    monkeypatch.setattr("sieve.llm.linking.BLOCK_ROWS", 10)
    rows = [(i, edited(words(1, 200), 1, i)) for i in range(60)]
    got = join_similar_texts(make_docs(rows)).collect()
    assert {(r["n_links"], r["class_id"]) for r in got} == {(59, 0)}


def test_text_join_of_odd_rows(make_docs, odd_rows):
    got = {(r["doc_id"], r["text_key"]): r for r in join_similar_texts(make_docs(odd_rows)).collect()}
    by_key = {k: r for (k, _), r in got.items()}
    assert (by_key[4]["n_links"], by_key[5]["class_id"], by_key[5]["kept"]) == (1, 4, False)
    assert all(by_key[k]["n_links"] == 0 and by_key[k]["kept"] for k in (1, 2, 3, 6, 7, 8, None))
    left = drop_similar_texts(make_docs(odd_rows))
    assert sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 1, 2, 3, 4, 6, 7, 8]
    assert join_similar_texts(make_docs([])).count() == 0


def test_passages_of_more_than_fifty_words(make_docs, words):
    passage, line = words(900, 51), words(901, 12)
    rows = [(i, f"{words(i, 60 + i)} {line}\n{words(50 + i, 40)}") for i in range(12)]
    rows += [(20 + i, f"{words(200 + i, 7 * i + 3)} {passage} {words(300 + i, 30)}") for i in range(12)]
    found = shared_passages(make_docs(rows)).collect()
    assert {r["doc_id"] for r in found} == {20 + i for i in range(12)}
    assert {r["doc_id"] for r in found if not r["removed"]} == {20}
    assert {r["first_doc"] for r in found} == {20}
    texts = {r["doc_id"]: r["text"] for r in cut_shared_passages(make_docs(rows)).collect()}
    assert sum(passage in t for t in texts.values()) == 1
    for key, text in rows:
        if key <= 20:
            assert texts[key] == text
        else:
            assert texts[key].startswith(text[:10]) and texts[key].endswith(text[-100:])


def test_only_shared_words_are_cut(make_docs, words):
    """Every document's own words stay, also those next to the passage."""
    passage = words(900, 51)
    rows = [(i, f"{words(2 * i, 45)} {passage} {words(2 * i + 1, 45)}") for i in range(30)]
    left = {r["doc_id"]: r["text"] for r in cut_shared_passages(make_docs(rows)).collect()}
    assert left[0] == rows[0][1]
    for i, text in rows[1:]:
        own, kept = text.split(), left[i].split()
        assert kept[:45] == own[:45] and kept[-45:] == own[-45:]
        assert len(kept) <= 90 + 19


def test_passages_of_tables_with_clashing_columns(make_docs, words):
    passage = words(900, 60)
    docs = make_docs([(i, f"{words(i, 40)} {passage}") for i in range(3)]).selectExpr(
        "*", "1 AS __spans", "2 AS spans", "3 AS row", "4 AS name", "5 AS doc", "6 AS `a.b`")
    cut = cut_shared_passages(docs)
    assert cut.columns == docs.columns
    assert [tuple(r)[5:] for r in cut.collect()] == [(1, 2, 3, 4, 5, 6)] * 3
    assert sum(passage in r["text"] for r in cut.collect()) == 1


def test_common_core():
    x = np.array([[91, 92, 1, 2, 3, 4, 5, 6], [1, 2, 3, 4, 5, 6, 7, 8]])
    y = np.array([[1, 2, 3, 4, 5, 6, 93, 94], [1, 2, 3, 90, 5, 6, 7, 91]])
    assert [e.tolist() for e in common_core(x, y, 2)] == [[2, 0], [8, 7], [0, 0], [6, 7]]


def test_lightly_edited_passages_are_linked(make_docs, words):
    passage = words(900, 150)
    rows = [(1, words(1, 50) + " " + passage), (2, words(2, 80) + " " + edited(passage, 2, 5))]
    assert {r["doc_id"] for r in shared_passages(make_docs(rows)).collect()} == {1, 2}


def test_short_passages_with_a_changed_word_are_linked(make_docs, words):
    rows = []
    for i in range(20):
        passage = words(900 + i, 55).split()
        rows.append((2 * i, " ".join([words(i, 40), *passage, words(100 + i, 40)])))
        passage[27] = "changed"
        rows.append((2 * i + 1, " ".join([words(200 + i, 30), *passage, words(300 + i, 50)])))
    assert len({r["doc_id"] for r in shared_passages(make_docs(rows)).collect()}) >= 38


def test_short_passages_with_an_added_word_are_linked(make_docs, words):
    rows = []
    for i in range(60):
        passage = words(900 + i, 52).split()
        rows.append((2 * i, " ".join([words(i, 40), *passage, words(100 + i, 40)])))
        passage.insert(26, "added")
        rows.append((2 * i + 1, " ".join([words(200 + i, 30), *passage, words(300 + i, 50)])))
    assert len({r["doc_id"] for r in shared_passages(make_docs(rows)).collect()}) >= 116


def test_edit_distances():
    x = np.array([[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 4]])
    y = np.array([[1, 2, 3, 4], [1, 9, 3, 4], [2, 3, 4, 5], [5, 6, 7, 8]])
    assert edit_distances(x, y).tolist() == [0, 1, 2, 4]


def test_every_colliding_paragraph_is_compared():
    """Links among rows that are unlike the first and the last of their group count,
    in one block and between two."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 10**6, (12, 32)).astype("int32")
    words = base[rng.integers(0, 12, 150)]
    for row in words:
        row[rng.integers(0, 32, rng.integers(0, 6))] = rng.integers(0, 10**6)
    group = np.sort(rng.integers(0, 5, 150))
    for side in (np.full(150, -1), rng.integers(0, 2, 150)):
        near = [(i, j) for i in range(150) for j in range(i) if group[i] == group[j]
                and (side[i] != side[j] or side[i] < 0) and edit_distances(words[i:i + 1], words[j:j + 1])[0] <= 6]
        found = list(zip(*(ends.tolist() for ends in spanning_links(group, side, words, 6))))
        assert components(found, range(150)) == components(near, range(150))
        assert {(max(p), min(p)) for p in found} <= set(near)


def copies_around_one_line(words):
    """Passages that all hold one frequent line; only two copies of each are alike."""
    line, rows = words(900, 12), []
    for i in range(30):
        passage = f"{words(1000 + i, 24)} {line} {words(2000 + i, 24)}".split()
        rows.append((2 * i, " ".join([words(i, 40), *passage, words(100 + i, 40)])))
        passage[4] = passage[-5] = "changed"
        rows.append((2 * i + 1, " ".join([words(200 + i, 30), *passage, words(300 + i, 50)])))
    return rows


def test_near_copies_unlike_the_others_of_their_band_are_linked(make_docs, words):
    rows = copies_around_one_line(words)
    found = {r["doc_id"]: r["first_doc"] for r in shared_passages(make_docs(rows)).collect()}
    assert len(found) >= 58 and all(first == key // 2 * 2 for key, first in found.items())


def test_near_copies_unlike_the_others_of_their_band_are_cut(make_docs, words):
    rows = copies_around_one_line(words)
    left = {r["doc_id"]: r["text"].split() for r in cut_shared_passages(make_docs(rows)).collect()}
    assert all(left[key] == text.split() for key, text in rows if key % 2 == 0)
    assert sum(len(left[key]) < len(text.split()) for key, text in rows if key % 2) >= 29
    assert all(left[key][:30] == text.split()[:30] and left[key][-50:] == text.split()[-50:]
               for key, text in rows if key % 2)


def test_passages_of_odd_rows(make_docs, odd_rows):
    assert shared_passages(make_docs(odd_rows)).count() == 0
    same = cut_shared_passages(make_docs(odd_rows))
    assert sorted(map(str, same.collect())) == sorted(map(str, make_docs(odd_rows).collect()))
    assert shared_passages(make_docs([])).count() == 0


def test_cutting_words():
    assert without_spans("a b\n c d", [(1, 2)]) == "a d"
    assert without_spans("é b c", [(0, 1), (2, 9)]) == "b "
    bands, rows = tune_bands(0.8, 6, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** (6 * bands) >= 0.99


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((300, 16))
    near = base[rng.integers(0, 20, 500)] + rng.standard_normal((500, 16)) * 0.22
    vectors = np.concatenate([base, near, near[:40], near[:5] * 3]).astype("float32")
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, rows[0][1]), (5000, None), (5001, []), (5002, [0.0] * 16), (5003, [1.0, None]),
           (5004, [float("nan")] * 16), (5005, [1.0] * 3), (5006, [float("inf")] + [1.0] * 15)]
    table = spark.createDataFrame(rows[1:] + odd, "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table).collect()}
    unit = vectors.astype("float64") / np.linalg.norm(vectors.astype("float64"), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    for i in range(1, len(vectors)):
        assert got[i]["n_links"] == linked[i].sum()
    label = components(np.argwhere(linked[1:, 1:]) + 1, range(1, len(vectors)))
    apart = [i for i in label if not linked[i, 0]]
    assert all(got[i]["component_id"] == label[i] for i in apart)
    for i in range(5000, 5007):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_missed_pairs_weigh_as_much_as_a_large_group(spark):
    """Fifty connected vectors don't hide ten pairs that aren't."""
    axes = np.eye(16, dtype="float32")
    marks = [axes[0]] * 50 + [axes[1 + i // 2] for i in range(20)]
    units = spark.createDataFrame([(i, bytearray(m.tobytes()), 64) for i, m in enumerate(marks)],
                                  "row bigint, mark binary, size int")
    groups = spark.createDataFrame([(i, 0) for i in range(50)], "node bigint, component bigint")
    assert abs(_recall(units, groups, 0.95, 0) - 50 / 70) < 1e-9
    assert not _settled(1, 0, 10, 0.99) and not _settled(2, 5, 10, 0.99) and _settled(2, 0, 10, 0.99)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_duplicate_vectors(table).count() == 0
