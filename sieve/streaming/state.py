"""Keyed state for streaming jobs, kept in per-epoch partitions.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
state changed.  ``foreachBatch`` writes them under ``epoch=<batch id>`` with
dynamic partition overwrite, so a micro-batch that is replayed after a
failure replaces its own output instead of adding to it.  The current state
of a key is its row from the highest epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Micro-batches after which the state is written as one row per key.
COMPACT_EVERY = 20


def write_epoch(df: DataFrame, epoch_id: int, path: str) -> None:
    """Write one micro-batch's rows as partition ``epoch=<epoch_id>``,
    replacing that partition if it was written before."""
    (df.withColumn("epoch", F.lit(int(epoch_id)).cast("bigint"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("epoch")
       .parquet(path))


def write_state(df: DataFrame, epoch_id: int, path: str, keys: list[str],
                compact_every: int = COMPACT_EVERY) -> None:
    """Write the keys that changed in one micro-batch.  Every ``compact_every``
    epochs the current row of each key is written beside them, so that readers
    start from there and never go back further."""
    write_epoch(df, epoch_id, path)
    if (epoch_id + 1) % compact_every == 0:
        write_epoch(current_state(df.sparkSession, path, keys, epoch_id), epoch_id,
                    f"{path.rstrip('/')}_compact")


def current_state(spark: SparkSession, path: str, keys: list[str],
                  upto: int | None = None) -> DataFrame | None:
    """The current row of every key; ``None`` when nothing was written yet."""
    df = epochs(spark, path)
    if df is None:
        return None
    if upto is not None:
        df = df.where(F.col("epoch") <= upto)
    compact = f"{path.rstrip('/')}_compact"
    before = [e for e in written_epochs(spark, compact) if upto is None or e < upto]
    if before:
        kept = spark.read.parquet(compact).where(F.col("epoch") == max(before))
        df = df.where(F.col("epoch") > max(before)).unionByName(kept)
    return latest_by_key(df, keys)


def written_epochs(spark: SparkSession, path: str) -> list[int]:
    """The epochs that have a partition under ``path`` (any file system Spark
    can reach)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(conf)
    if not fs.exists(fs_path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(fs_path)]
    return [int(name[6:]) for name in names if name.startswith("epoch=")]


def epochs(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of every epoch (or of those before ``before``); ``None`` when
    nothing was written yet."""
    if not written_epochs(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("epoch") < before)
    return df


def latest_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its highest epoch (an aggregate, so no window over
    a hot key)."""
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    latest = F.max_by(F.struct(*values), F.col("epoch"))
    return df.groupBy(*keys).agg(latest.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(conf).getFileStatus(fs_path).isDirectory()


def stream_source(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over a single Parquet file
    (watched as the only matching name in its folder)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)
