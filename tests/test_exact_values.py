"""Credits compared as written, profiles of zeros and empty tables, and jobs in
a session without a checkpoint folder."""

from __future__ import annotations

import subprocess
import sys
import textwrap

from sieve.plans import courses, packs


def test_credits_differ_beyond_two_decimals(spark, data_dir, scratch_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/courses.parquet").limit(1).drop("C_MIN_CREDIT", "C_MAX_CREDIT")
    pairs = spark.createDataFrame([("3.004", "3.001"), ("3.001", "3.004"), (" 123456789 ", "5"), ("x", "1")],
                                  "C_MIN_CREDIT string, C_MAX_CREDIT string")
    table.join(pairs).write.parquet(f"{scratch_dir}/courses.parquet")
    got = courses.courses_credit_range_inverted(spark, scratch_dir).select("min_credit", "max_credit").collect()
    assert sorted(map(str, got)) == sorted([
        "Row(min_credit=Decimal('3.00'), max_credit=Decimal('3.00'))",
        "Row(min_credit=None, max_credit=Decimal('5.00'))"])


def test_profiles_of_zeros_and_of_no_rows(spark):
    zeros = spark.createDataFrame([(0.0, ""), (-0.0, "a")], "x double, y string")
    assert {r["column_name"]: r["n_distinct"] for r in packs.completeness(zeros, "t").collect()} == {"x": 1, "y": 2}
    none = packs.completeness(zeros.limit(0), "t").collect()
    assert {tuple(r) for r in none} == {("t", "x", 0, 0, 0, 0), ("t", "y", 0, 0, 0, 0)}


def test_messages_without_a_checkpoint_setting(data_dir):
    job = f"""
        from sieve.session import build_session, checkpoint_root
        from sieve.plans.reports import findings_messages
        spark = build_session("local[2]", shuffle_partitions=2)
        assert findings_messages(spark, "{data_dir}/sf0.001").count() > 0
        assert checkpoint_root(spark) == checkpoint_root(spark)
    """
    subprocess.run([sys.executable, "-c", textwrap.dedent(job)], check=True, timeout=300)
