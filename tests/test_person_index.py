"""The person index against a plain replay of submissions."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sieve.plans import person_index
from sieve.plans.person_index import merge_log, person_merge_log, persons_known, run_person_index
from sieve.plans.persons import created_and_matched, normalised_people
from sieve.sources.tables import Tables


def replay(tables):
    """Merges, and the records of each person, by joining groups one submission at
    a time."""
    first = {r["pk"]: r["at"] for r in tables.submissions.groupBy("pk").agg(F.min("uploaded_at").alias("at")).collect()}
    by_pk = {}
    for r in normalised_people(tables.person_records).collect():
        by_pk.setdefault(r["pk"], []).append({k for k in (r["ssn_key"], r["person"]) if k is not None})
    order = sorted(by_pk, key=lambda pk: (pk not in first, first.get(pk) or 0, pk))
    groups, log = [], []  # [keys, records, place of the first submission]
    for place, pk in enumerate(order):
        fresh = [[set(keys), 1, None, []] for keys in by_pk[pk]]
        pool = [[set(g[0]), 0, g[2], [g]] for g in groups] + fresh
        joined = []
        for item in pool:
            hit = [j for j in joined if j[0] & item[0]]
            joined = [j for j in joined if not any(j is h for h in hit)]
            for j in hit:
                item = [item[0] | j[0], item[1] + j[1], None, item[3] + j[3]]
            joined.append(item)
        groups = []
        for keys, new, _, before in joined:
            kept, *lost = sorted(before, key=lambda g: (g[2], -g[1])) or [[None, 0, place]]
            log += [(pk, order[kept[2]], order[g[2]], g[1]) for g in lost]
            groups.append([keys, new + sum(g[1] for g in before), kept[2]])
    return Counter(log), Counter((order[g[2]], g[1]) for g in groups)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merges_and_persons_equal_a_replay(spark, data_dir, scratch_dir, folder):
    tables = Tables(spark, f"{data_dir}/{folder}")
    run_person_index(spark, tables, scratch_dir)
    merges, persons = replay(tables)
    got = merge_log(spark, scratch_dir).select("pk", "kept_since", "lost_since", "n_lost").collect()
    assert Counter(map(tuple, got)) == merges
    known = persons_known(spark, scratch_dir)
    assert Counter(map(tuple, known.select("since", "n_records").collect())) == persons
    assert known.select("person_id").distinct().count() == known.count()


def test_merges_account_for_the_persons_created(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    tables = Tables(spark, root)
    persons = created_and_matched(tables.person_records, tables.submissions).agg(F.sum("n_created")).first()[0]
    merges, groups = replay(tables)
    assert Counter(map(tuple, person_merge_log(spark, root).collect())) == merges and merges
    assert sum(groups.values()) == persons


def test_added_submissions_change_no_id_but_by_a_merge(spark, data_dir, scratch_dir):
    tables = Tables(spark, f"{data_dir}/sf0.01")
    uploaded = tables.submissions.groupBy("pk").agg(F.min("uploaded_at").alias("at"))
    half = tables.person_records.select("pk").distinct().join(uploaded, "pk").orderBy("at", "pk").limit(
        tables.person_records.select("pk").distinct().count() // 2).select("pk").cache()
    early = tables.with_frames(person_records=tables.person_records.join(half, "pk", "left_semi"))
    assert run_person_index(spark, early, f"{scratch_dir}/grown") == 0
    before = {r["person_id"] for r in persons_known(spark, f"{scratch_dir}/grown").collect()}
    assert run_person_index(spark, tables, f"{scratch_dir}/grown") == 1
    assert run_person_index(spark, tables, f"{scratch_dir}/grown") is None
    after = persons_known(spark, f"{scratch_dir}/grown")
    lost = {r["lost_id"] for r in merge_log(spark, f"{scratch_dir}/grown").collect()}
    assert before - {r["person_id"] for r in after.collect()} <= lost
    run_person_index(spark, tables, f"{scratch_dir}/whole")
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, persons_known(spark, f"{scratch_dir}/whole").collect()))
    di = spark.read.parquet(f"{scratch_dir}/grown/di")
    assert di.count() == tables.person_records.count()
    assert di.join(after, "person_id", "left_anti").select("person_id").distinct().count() <= len(lost)


def test_many_persons_are_replayed_at_once(monkeypatch):
    """A batch of rows takes about one replay however many persons it holds, and
    one whose rows lie in two batches is still one person."""
    rows = pd.DataFrame([(f"s:{i:03}", False, t, t, f"s:{i:03}", None, None, 1) for i in range(100) for t in (1, 2, 3)],
                        columns=["component", *person_index._ROWS])
    one_by_one = pd.concat([person_index._replay(group) for _, group in rows.groupby("component")])
    calls, replay_rows = [], person_index._replay
    monkeypatch.setattr(person_index, "_replay", lambda part: calls.append(len(part)) or replay_rows(part))
    found = pd.concat(person_index._replay_all(iter([rows[:100], rows[100:200], rows[200:]])))
    assert len(calls) <= 4 and sum(calls) == len(rows)
    assert sorted(map(str, found.itertuples(index=False))) == sorted(map(str, one_by_one.itertuples(index=False)))
    assert set(found.loc[found["kind"] == "person", "n_records"]) == {3}
