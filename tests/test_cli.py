"""The command line lists the jobs and runs one to Parquet."""

from __future__ import annotations

from sieve.__main__ import main
from sieve.queries import QUERIES


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in QUERIES)


def test_run_writes_parquet(spark, data_dir, scratch_dir):
    out = f"{scratch_dir}/b06b"
    assert main(["run", "rule_b06b", f"{data_dir}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["pk", "B_INST", "B_NUMBER", "count"]
