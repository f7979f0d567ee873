"""Publishing that fails midway, and validation runs of coded rules."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sieve.plans import runs
from sieve.plans.rule_packs import COURSES, ROOMS, rule_codes, run_pack
from sieve.sinks import writers
from sieve.sinks.writers import current_findings, publish_outbox
from sieve.sources.tables import Tables


def sender(folder, fail_at=None):
    """Notes each key it is given in a file, and fails at one of them."""
    def publish(key, message):
        with open(f"{folder}/sent", "a") as f:
            f.write(key + "\n")
        if key == fail_at and not os.path.exists(f"{folder}/failed"):
            open(f"{folder}/failed", "w").close()
            raise ConnectionError("the line went dead")
        return f"ack-{key}"

    return publish


def sent(folder):
    with open(f"{folder}/sent") as f:
        return f.read().split()


def test_a_failed_run_resends_at_most_one_group(spark, scratch_dir):
    outbox = spark.range(100).select(F.col("id").alias("pk"), F.lit("b01a").alias("code"), F.lit(0).alias("chunk"),
                                     F.lit("{}").alias("message")).coalesce(1)
    acks = f"{scratch_dir}/acks"
    with pytest.raises(PythonException):
        publish_outbox(outbox, sender(scratch_dir, "50:b01a:0"), acks, group=7)
    publish_outbox(outbox, sender(scratch_dir), acks, group=7)
    keys = sent(scratch_dir)
    assert len(set(keys)) == 100 and len(keys) - 100 <= 7 * 8  # tasks cut off by the failure count too
    assert publish_outbox(outbox, sender(scratch_dir), acks, group=7) == 0
    got = spark.read.parquet(acks).collect()
    assert sorted(r["ack"] for r in got) == sorted(f"ack-{i}:b01a:0" for i in range(100))


def test_the_next_attempt_of_a_task_finds_acknowledgements(scratch_dir):
    keys = [f"k{i:02}" for i in range(40)]
    batches = [pa.RecordBatch.from_pydict({"message_key": keys[a:b], "message": keys[a:b]})
               for a, b in ((0, 5), (5, 33), (33, 40))]
    send = writers._publisher(sender(scratch_dir, "k23"), f"{scratch_dir}/acks", 10)
    with pytest.raises(ConnectionError):
        list(send(batches))
    assert next(send(batches)).to_pydict() == {"sent": [20]}
    assert sent(scratch_dir) == keys[:24] + keys[20:]


@pytest.mark.parametrize("pack", [ROOMS, COURSES], ids=lambda p: p.table)
def test_coded_rules_write_all_their_outputs(spark, data_dir, scratch_dir, pack):
    root = f"{data_dir}/sf0.001"
    out = runs.ValidationOutputs(findings=f"{scratch_dir}/findings", outbox=f"outbox_{pack.table}",
                                 status_table=f"status_{pack.table}")
    for table in (out.outbox, out.status_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    for _ in range(2):
        runs.run_pack_validation(spark, root, pack, out, f"{scratch_dir}/unusable")
    tables = Tables(spark, root)
    want = run_pack(tables, pack)
    got = current_findings(spark, out.findings)
    columns = ["pk", "code", "severity", "record"]
    assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))
    messages = spark.table(out.outbox).collect()
    assert {(m["pk"], m["code"]) for m in messages} == {(r["pk"], r["code"]) for r in want.collect()}
    for m in messages[:200]:
        told = json.loads(m["message"])
        assert (told["pk"], told["code"], len(told["data"])) == (m["pk"], m["code"], m["n_rows"])
        assert all(set(pack.identity) <= set(record) for record in told["data"])
    assert spark.table(out.status_table).count() == tables[pack.table].select("pk").distinct().count()
    unusable = spark.read.parquet(f"{scratch_dir}/unusable")
    assert unusable.count() == rule_codes(tables, pack).where("active AND state IN ('broken', 'undefined')").count() > 0
    for table in (out.outbox, out.status_table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
