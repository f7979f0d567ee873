"""Profiles: approximate distinct counts within their error bound, the cast
report against a plain count, and the completeness profile's totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sieve.plans import courses, packs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    df = spark.read.parquet(f"{root}/courses.parquet")
    cols = [c for c in df.columns if c != "pk"]
    exact = df.select([F.count_distinct(F.when(F.trim(c) != "", F.trim(c))).alias(c)
                       for c in cols]).first().asDict()
    approx = {r.column_name: r.approx_distinct
              for r in courses.approx_distinct_profile(spark, root).collect()}
    assert set(approx) == set(cols)
    for c in cols:
        if exact[c] == 0:
            assert approx[c] == 0
        else:
            assert abs(approx[c] - exact[c]) <= 0.05 * exact[c], c


def test_conform_report_matches_conformed_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{root}/courses.parquet")
    report = {r.column_name: r for r in courses.conform_to_sink_report(spark, root).collect()}
    for c in courses.COURSE_COLUMNS:
        present = raw.where(F.trim(c) != "").count()
        assert report[c].n_present == present
        if courses.sink_type(c) == "string":
            assert report[c].n_failed == 0
    # Failed casts equal present values whose conformed value is NULL.
    with_ids = raw.withColumn("_id", F.monotonically_increasing_id())
    conf = courses.conform_courses(with_ids.drop("_id")).withColumn(
        "_id", F.monotonically_increasing_id())
    for c in ("C_INST", "C_MIN_CREDIT", "C_START_DATE", "C_DAYS3"):
        present = with_ids.select("_id", (F.trim(c) != "").alias("p"))
        failed = present.join(conf.select("_id", F.col(c).isNull().alias("n")), "_id").where(
            "p AND n").count()
        assert report[c].n_failed == failed, c


def test_completeness_totals(spark, data_dir):
    root = f"{data_dir}/odd"
    prof = packs.column_profile(spark, root).collect()
    for table in ("buildings", "rooms", "courses"):
        df = spark.read.parquet(f"{root}/{table}.parquet")
        rows = {r.column_name: r for r in prof if r.table_name == table}
        assert set(rows) == set(df.columns)
        n = df.count()
        for c in df.columns:
            assert rows[c].n_rows == n
            assert rows[c].n_null == df.where(F.col(c).isNull()).count()
            assert rows[c].n_distinct == df.where(F.col(c).isNotNull()).select(c).distinct().count()
