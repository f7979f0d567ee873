"""Production history against a replay of every approval, one moment after the
other."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from sieve.plans.history import as_of, production_history, run_history
from sieve.plans.production import KEY, SINK_COLUMNS, approved_pks, loadable_rows, production_upsert, sink_shape
from sieve.sources.tables import Tables


def test_current_rows_are_the_upserted_table(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    columns = [*SINK_COLUMNS, "pk"]
    current = production_history(spark, root).where("valid_to IS NULL").select(columns)
    want = production_upsert(spark, root).select(columns)
    assert sorted(map(str, current.collect())) == sorted(map(str, want.collect()))


def test_every_state_equals_a_replay(spark, data_dir):
    root = f"{data_dir}/odd"
    t = Tables(spark, root)
    ok = approved_pks(t.submissions, t.approvals)
    approved = sink_shape(t.buildings).join(ok.select("pk"), "pk")
    moments = {r["pk"]: r["at"] for r in t.approvals.groupBy("pk").agg(F.max("decided_at").alias("at")).collect()}
    loads = [(moments[r["pk"]], r["row"]["uploaded_at"], r["pk"], tuple(r[k] for k in KEY))
             for r in loadable_rows(approved, ok).collect()]
    registry = [(tuple((r[k] or "").strip(" ") for k in KEY), r["pk"], r["loaded_at"])
                for r in t.building_registry.collect()]
    history = production_history(spark, root).cache()
    times = sorted({m for m, *_ in loads})
    for at in (times[0], times[len(times) // 2], times[-1]):
        latest = {}
        for moment, uploaded, pk, key in loads:
            if moment <= at:
                latest[key] = max(latest.get(key, (uploaded, pk)), (uploaded, pk))
        want = [(*key, pk) for key, (_, pk) in latest.items()]
        want += [(*key, pk) for key, pk, loaded in registry if key not in latest and loaded <= at]
        got = as_of(history, at).select(*[F.trim(F.coalesce(k, F.lit(""))) for k in KEY], "pk")
        assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_run_writes_only_changed_institutions(spark, data_dir, scratch_dir):
    root, out = f"{scratch_dir}/tables", f"{scratch_dir}/history"
    os.mkdir(root)
    for name in ("building_registry", "submissions", "approvals", "buildings"):
        shutil.copyfile(f"{data_dir}/sf0.01/{name}.parquet", f"{root}/{name}.parquet")
    stored = lambda: {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{out}/institution=*/*.parquet")}
    assert run_history(spark, root, out) > 1
    before = stored()
    assert run_history(spark, root, out) == 0 and stored() == before
    approvals = spark.read.parquet(f"{data_dir}/sf0.01/approvals.parquet")
    pk, inst = approved_pks(Tables(spark, root).submissions, approvals).orderBy("pk").first()[:2]
    approvals.where(F.col("pk") != pk).coalesce(1).write.parquet(f"{scratch_dir}/fewer")
    shutil.copy(glob.glob(f"{scratch_dir}/fewer/*.parquet")[0], f"{root}/approvals.parquet")
    assert run_history(spark, root, out) == 1
    after = stored()
    assert {p for p in before if after.get(p) != before[p]} == {p for p in before if f"institution={inst}/" in p}
    want = production_history(spark, root)
    got = spark.read.parquet(out).select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
