"""The named lookups against SQL, and the lookups offered whole."""

from __future__ import annotations

import duckdb
import pytest

from sieve.plans.lookups_sql import REFERENCE_LOOKUP_PRESETS_SQL
from sieve.plans.production import reference_lookup_presets
from sieve.sources.lookups import REFERENCE_PRESETS, WHOLE_LOOKUPS, whole_lookup
from sieve.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_presets(spark, data_dir, folder):
    root, con = f"{data_dir}/{folder}", duckdb.connect()
    for t in ("student_lists", "institutions", "code_lists"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = list(map(tuple, reference_lookup_presets(spark, root).collect()))
    assert sorted(got, key=str) == sorted(con.sql(REFERENCE_LOOKUP_PRESETS_SQL).fetchall(), key=str)
    assert {r[0] for r in got} == {p[0] for p in REFERENCE_PRESETS}
    assert all(whole_lookup(Tables(spark, root), name).count() for name in WHOLE_LOOKUPS)
