"""Properties: trimming is idempotent, and a batch of submissions gives the
same findings as each submission checked on its own."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sieve.operators.clean import trim_strings
from sieve.plans.buildings import validate_buildings
from sieve.sources.tables import Tables


@pytest.mark.parametrize("table", ["courses", "buildings", "rooms"])
def test_trim_is_idempotent(spark, data_dir, table):
    df = spark.read.parquet(f"{data_dir}/odd/{table}.parquet")
    once = trim_strings(df)
    twice = trim_strings(once)
    assert once.schema == df.schema
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == df.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subset_of_submissions_gives_subset_of_findings(spark, data_dir, folder):
    tables = Tables(spark, f"{data_dir}/{folder}")
    full = Counter(tuple(r) for r in validate_buildings(tables).collect())
    pks = [r.pk for r in tables.buildings.select("pk").distinct().orderBy("pk").collect()]
    chosen = spark.createDataFrame([(p,) for p in pks[::3]], "pk bigint")
    subset = tables.with_frames(buildings=tables.buildings.join(chosen, "pk", "left_semi"))
    part = Counter(tuple(r) for r in validate_buildings(subset).collect())
    keep = set(pks[::3])
    assert part == Counter({k: v for k, v in full.items() if k[0] in keep})
    assert subset.buildings.where(~F.col("pk").isin(list(keep))).count() == 0
