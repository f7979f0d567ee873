"""Idempotent writers for staging Parquet, warehouse tables, the message
outbox and status events.

Every writer can be rerun after a failure without duplicating data:
partitioned Parquet is written with dynamic partition overwrite (a rerun
replaces a submission's partition), and appends to tables first remove the
keys the table already holds with an anti join.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Messages sent before their acknowledgements are stored.
ACK_GROUP = 500


def write_partitioned(df: DataFrame, path: str, partition_cols: Iterable[str]) -> None:
    """Write Parquet partitioned by the given columns; partitions present in
    ``df`` are replaced, others are left alone."""
    cols = list(partition_cols)
    (df.repartition(*[F.col(c) for c in cols]).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def write_run(findings: DataFrame, checked: DataFrame, path: str) -> int:
    """Write what one validation run found, as partition ``run=<n>`` of
    ``path``, and which submissions (``pk``) it checked, beside it; returns the
    run's number.  A submission without findings is thus known to be clean, and
    a run costs a few files however many submissions it checks.  The list of
    submissions comes last: without it, the findings of a run don't count."""
    spark = findings.sparkSession
    log = f"{path.rstrip('/')}_checked"
    number = 1 + max((run for run, _ in complete_runs(spark, log)), default=0)
    findings.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run={number}")
    checked.select("pk").distinct().write.mode("overwrite").parquet(f"{log}/run={number}")
    return number


def complete_runs(spark: SparkSession, log: str) -> list[tuple[int, str]]:
    """Numbers and folders of the runs whose folder ``run=<n>`` under ``log`` is complete."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("run=")]
    done = lambda p: fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    return [(int(p.getName()[4:]), p.toString()) for p in found if done(p)]


def current_findings(spark: SparkSession, path: str) -> DataFrame:
    """The findings of the latest run that checked each submission."""
    checked = spark.read.parquet(f"{path.rstrip('/')}_checked")
    latest = checked.groupBy("pk").agg(F.max("run").alias("run"))
    return spark.read.parquet(path).join(latest, ["pk", "run"]).drop("run")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def append_new_keys(df: DataFrame, table: str, keys: Iterable[str]) -> int:
    """Append the rows of ``df`` whose key the table does not hold yet (the
    table is created on first use).  Returns the number of keys added.

    Loading the same submissions twice therefore adds nothing the second
    time."""
    keys = list(keys)
    spark = df.sparkSession
    if table_exists(spark, table):
        held = spark.table(table).select(*keys).distinct()
        new = df.join(held, keys, "left_anti")
        added = new.select(*keys).distinct().count()
        if added:
            new.select(*spark.table(table).columns).write.insertInto(table)
        return added
    df.write.saveAsTable(table)
    return df.select(*keys).distinct().count()


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write a complete new version of a table under ``root/version=<n>``;
    earlier versions stay readable.  The version folder is only read once
    its commit marker exists, so readers see the old or the new table, never
    a mix."""
    path = f"{root.rstrip('/')}/version={version:06d}"
    df.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The newest committed version of a versioned table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_root = jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_root.getFileSystem(conf)
    if not fs.exists(fs_root):
        return None
    best = None
    for st in fs.listStatus(fs_root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            n = int(name.split("=", 1)[1])
            if best is None or n > best[0]:
                best = (n, st.getPath().toString())
    return best


def table_folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(conf).exists(fs_path)


def _publisher(publish: Callable[[str, str], str], acks_path: str, group: int):
    """Sends a partition's messages in groups, and keeps the acknowledgements of a
    group before the next one goes out, under a name made of its keys."""
    def send_group(store: FileSystem, folder: str, keys: list[str], messages: list[str]) -> int:
        name = hashlib.sha256("\n".join(keys).encode()).hexdigest()[:32]
        if store.get_file_info(f"{folder}/{name}.parquet").type == FileType.File:
            return 0
        acks = pa.table({"message_key": keys, "ack": [publish(k, m) for k, m in zip(keys, messages)]},
                        pa.schema([("message_key", pa.string()), ("ack", pa.string())]))
        partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
        pq.write_table(acks, partial, filesystem=store)
        store.move(partial, f"{folder}/{name}.parquet")
        return len(keys)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(acks_path)
        store.create_dir(folder, recursive=True)
        keys: list[str] = []
        messages: list[str] = []
        sent = 0
        for batch in batches:
            keys += batch.column(0).to_pylist()
            messages += batch.column(1).to_pylist()
            while len(keys) >= group:
                sent += send_group(store, folder, keys[:group], messages[:group])
                del keys[:group], messages[:group]
        if keys:
            sent += send_group(store, folder, keys, messages)
        yield pa.RecordBatch.from_pydict({"sent": pa.array([sent], pa.int64())})

    return send


def publish_outbox(outbox: DataFrame, publisher: Callable[[str, str], str],
                   acks_path: str, group: int = ACK_GROUP) -> int:
    """Hand each message to ``publisher(key, message)`` from the executors and
    record its acknowledgement; returns how many were sent.

    Messages go out in the order of their keys, ``group`` at a time, and each
    group's acknowledgements are stored before the next one is sent.  A task that
    fails midway and starts again finds them, as does a later run, so at most one
    group is sent twice, under the same keys.  ``acks_path`` is an absolute path of
    a shared mount or the address of a store.  Only keys and counts are logged,
    never payloads."""
    spark = outbox.sparkSession
    keyed = outbox.withColumn(
        "message_key", F.concat_ws(":", "pk", "code", "chunk"))
    if table_folder_exists(spark, acks_path):
        done = spark.read.schema("message_key string, ack string").parquet(acks_path)
        keyed = keyed.join(done.select("message_key"), "message_key", "left_anti")
    sent = keyed.select("message_key", "message").repartition("message_key").sortWithinPartitions(
        "message_key").mapInArrow(_publisher(publisher, acks_path, group), "sent bigint")
    return sent.agg(F.sum("sent")).first()[0] or 0
