"""Every stage of the corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.fixture()
def folder(spark, make_docs, odd_rows, words, scratch_dir):
    passage = words(900, 70)
    rows = odd_rows + [(1000 + i, words(i, 80) + (" zorgle" if i % 4 == 0 else "")) for i in range(120)]
    rows += [(2000, words(1, 80)), (2001, words(500, 40) + " " + passage), (2002, words(501, 90) + " " + passage)]
    make_docs(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(1000 + i, 1, int(i % 4 == 0)) for i in range(120)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_stages_take_effect_and_keep_columns(spark, folder, words):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns, name
            kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    toxic, copies, passages, _ = kept
    assert not any("zorgle" in (t or "") for t in toxic.values()) and 1001 in toxic and 1 in toxic
    assert 2000 not in copies and 1001 in copies and copies.keys() >= {1, 2, 2001, 2002}
    assert sum(words(900, 70) in (t or "") for t in passages.values()) == 1
    assert passages.keys() == copies.keys()
    assert docs.where("offset + length > 2048").count() == 0


def test_no_documents(spark, make_docs, folder, scratch_dir):
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0
        docs = out if out.columns == docs.columns else docs
