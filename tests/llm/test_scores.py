"""Classifier, language model and quality rules: held-out accuracy, plain
counts, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sieve.llm import language_model, recurrent, toxicity
from sieve.llm.quality import Rule, learn_rules, text_statistics, verdict
from sieve.llm.words import NumberedWords


@pytest.fixture(scope="module")
def marked(spark, words):
    """Made-up texts; those with one of a few made-up insults are marked."""
    rng, rows = random.Random(8), []
    for i in range(600):
        own, bad = words(i % 150, 60).split(), i % 5 == 0
        rng.shuffle(own)
        if bad:
            own[rng.randrange(60)] = rng.choice(["Zorgle!", "zorgle", "blarfing", "blarfed."])
        rows.append((i, " ".join(own), int(bad)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")


def test_classifier_on_texts_it_has_not_seen(marked):
    labels = marked.select("doc_id", "toxic")
    model = toxicity.train(marked, labels.where("doc_id % 3 != 0"))
    assert len(model.index) < 3000
    held_out = toxicity.score(marked.where("doc_id % 3 = 0"), model).collect()
    right = sum((r["score"] >= 0.5) == bool(r["toxic"]) for r in held_out)
    assert right >= 0.97 * len(held_out)
    again = toxicity.score(marked.where("doc_id % 3 = 0"), model).collect()
    assert sorted(map(str, again)) == sorted(map(str, held_out))


def test_classifier_with_odd_rows_and_labels(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows)
    for rows in ([], [(4, 1), (4, 1), (None, 1), (5, None), (77, 0)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, toxic int")
        scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
        assert len(scored) == len(odd_rows) and all(0 <= r["score"] <= 1 for r in scored)
    with pytest.raises(ValueError):
        toxicity.score(docs.withColumnRenamed("lang", "Score"), toxicity.train(docs, labels))


def test_gradients_of_the_network():
    rng = np.random.default_rng(0)
    w = {k: v.astype("float64") for k, v in
         recurrent.start_weights(rng.integers(1, 50, 128).astype(float), 30).items()}
    w["class"], w["word"] = (rng.standard_normal(w[k].shape) * 0.3 for k in ("class", "word"))
    seen, target = rng.integers(0, 130, (5, 7)), rng.integers(-1, 129, (5, 7))
    h = rng.standard_normal((7, recurrent.HIDDEN)) * 0.1
    g = recurrent.gradients(w, seen, target, h)[0]
    for name, x in w.items():
        at = (seen[2, 3], 1) if name == "words" else tuple(s // 2 for s in x.shape)
        kept, loss = x[at], []
        for step in (1e-5, -1e-5):
            x[at] = kept + step
            loss.append(recurrent.gradients(w, seen, target, h)[2])
        x[at] = kept
        assert math.isclose((loss[0] - loss[1]) / 2e-5, g[name][at], rel_tol=1e-3, abs_tol=1e-6)


def test_gradients_of_classes_with_many_and_few_rows():
    rng = np.random.default_rng(2)
    w = {k: v.astype("float64") for k, v in
         recurrent.start_weights(rng.integers(1, 50, 256).astype(float), 30).items()}
    w["class"], w["word"], w["in_bias"] = (rng.standard_normal(w[k].shape) * 0.3
                                           for k in ("class", "word", "in_bias"))
    target = np.where(rng.random((6, 12)) < 0.6, rng.integers(64, 128, (6, 12)), rng.integers(128, 257, (6, 12)))
    seen, h = rng.integers(0, 258, (6, 12)), np.zeros((12, recurrent.HIDDEN))
    kept = {k: v.copy() for k, v in w.items()}
    g = recurrent.gradients(w, seen, target, h)[0]
    assert all((w[k] == kept[k]).all() for k in w)
    for name, at in (*(("word", (c, 5, 7)) for c in range(4)), *(("word", (c, -1, 9)) for c in range(4)),
                     *(("in_bias", k) for k in (3, 40, 70)), ("class", (-1, 2))):
        loss = []
        for step in (1e-5, -1e-5):
            w[name][at] = kept[name][at] + step
            loss.append(recurrent.gradients(w, seen, target, h)[2])
        w[name][at] = kept[name][at]
        assert math.isclose((loss[0] - loss[1]) / 2e-5, g[name][at], rel_tol=1e-3, abs_tol=1e-6)


def test_a_task_looks_every_word_up_once():
    met = NumberedWords(language_model.END)
    texts = ["One two ONE", None, "x" * 100 + " two " + "X" * 100]
    numbers, ends = met.of(texts)
    assert numbers.tolist() == [0, 1, 0, 2, 2, 3, 1, 3, 2] and ends.tolist() == [4, 5, 9]
    assert (met.after(0)[numbers] == np.concatenate([language_model.tokens(x) for x in texts])).all()
    assert len(met.after(3)) == 1


def test_scores_don_t_depend_on_neighbours_or_windows():
    rng = np.random.default_rng(1)
    w = recurrent.start_weights(rng.integers(1, 50, 128).astype(float), 30)
    w["class"], w["word"] = (rng.standard_normal(w[k].shape).astype("float32") for k in ("class", "word"))
    texts = [rng.integers(0, 129, n).astype("int32") for n in rng.integers(1, 90, 40)]
    together = recurrent.score(w, texts, lanes=7)
    assert np.allclose(together, [recurrent.score(w, [t])[0] for t in texts], rtol=1e-4)


def test_language_model_counts_and_gains(spark, words):
    rng = random.Random(3)
    order = words(1, 40).split()
    phrases = [" ".join(order[k:k + 4]) for k in range(0, 40, 4)]
    rows = [(i, " ".join(rng.choices(phrases, k=30)) + " A b.") for i in range(1400)] + [(1900, None), (1901, ""), (1902, "Never seen"), (None, "a a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = language_model.train(docs.where("doc_id < 1350"))
    counts = Counter(w for i, t in rows if i is not None and i < 1350 for w in [*t.lower().split(), None])
    total = sum(counts.values())
    gained = 0
    texts = dict(rows)
    for r in language_model.score(docs, model).collect():
        seen = [*(texts[r["doc_id"]] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in seen)
        assert (r["n_tokens"], r["n_known"]) == (len(seen), sum(counts[w] > 0 for w in seen))
        assert math.isclose(r["base_score"], base, rel_tol=1e-6)
        gained += r["doc_id"] is not None and 1350 <= r["doc_id"] < 1400 and r["score"] > base
    assert gained == 50


def test_language_model_learns_from_whole_texts(spark, words):
    """A few long made-up texts hold enough to learn their phrases from."""
    rng, order = random.Random(4), words(1, 40).split()
    phrases = [" ".join(order[k:k + 4]) for k in range(0, 40, 4)]
    rows = [(i, " ".join(rng.choices(phrases, k=4000 if i < 8 else 50))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = language_model.train(docs.where("doc_id < 8"))
    for r in language_model.score(docs.where("doc_id >= 8"), model).collect():
        assert r["score"] > 0.7 * r["base_score"]


def test_language_model_probabilities_add_up(spark):
    known = [f"w{i}" for i in range(99)]
    docs = spark.createDataFrame([(" ".join(known[:k]),) for k in range(1, 99)], "text string")
    model = language_model.train(docs, network_words=64, common_words=80)
    texts = spark.createDataFrame([(w, w) for w in ["", *known[:98], "unseen"]], "name string, text string")
    total = 0
    for r in language_model.score(texts, model).collect():
        numbers = model.numbers(language_model.tokens(r["name"]))
        # What the end of a text adds after a word is taken away again.
        whole, first = (recurrent.score(model.weights, [x])[0] for x in (numbers, numbers[:1]))
        total += 10 ** (r["score"] - whole + first)
    assert math.isclose(total, 1, rel_tol=1e-3)


def test_language_model_without_texts(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    model = language_model.train(none)
    assert language_model.score(none, model).count() == 0
    some = language_model.score(spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), model)
    row = some.first()
    assert row["n_known"] == 0 and math.isfinite(row["score"])


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)),
            "n_symbols": sum(c in "#*$%&|<>" for c in text or ""), "n_lines": len(lines),
            "n_dup_lines": len(lines) - len(set(lines)), "n_distinct_words": len(set(words)),
            "n_repeat_words": len({i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)})}


def test_text_statistics(spark, odd_rows):
    rng = random.Random(2)
    rows = odd_rows + [(100 + i, "".join(rng.choices(["a", "b", "é", "#", "|", "𝒳", " ", " ", "\n", "\t",
                                                      "\x0b", "\u00a0"], k=rng.randint(0, 60))))
                       for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = text_statistics(docs).collect()
    want = [(k, *plain_statistics(t).values()) for k, t in rows]
    names = list(plain_statistics("").keys())
    assert sorted(map(str, [(r["doc_id"], *(r[n] for n in names)) for r in got])) == sorted(map(str, want))


def test_rules_learnt_from_labels(spark, words):
    rng, rows = random.Random(6), []
    for i in range(900):
        text = words(i, rng.randint(20, 200))
        kind = i % 9
        if kind == 0:
            text = text.replace(" ", "### ")
        elif kind == 1:
            text = text.upper()
        rows.append((i, text, int(kind > 1)))
    labelled = text_statistics(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    rules = learn_rules(labelled.where("doc_id < 600"), "label")
    assert 1 <= len(rules) <= 4
    found = labelled.where("doc_id >= 600").select("label", verdict(rules).alias("kept")).collect()
    assert sum(bool(r["label"]) == r["kept"] for r in found) >= 0.99 * len(found)


def test_rules_without_labels(spark):
    none = text_statistics(spark.createDataFrame([(1, "a", None)], "doc_id bigint, text string, label int"))
    assert learn_rules(none, "label") == []
    assert none.select(verdict([]).alias("kept")).first()["kept"]
    assert not none.select(verdict([Rule((("words", "<=", 1.0),))]).alias("kept")).first()["kept"]
