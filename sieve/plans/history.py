"""The production buildings with the time that each row was current.

A building key is taken over by every approved submission that was uploaded later
than those approved before it.  So each row that was ever current has a start and,
unless it still is, an end, and any earlier state of production can be read.
The table is stored by institution, and a run writes only those that changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import trim_spaces
from sieve.plans.production import KEY, SINK_COLUMNS, approved_pks, loadable_rows, sink_shape
from sieve.session import checkpoint_root
from sieve.sinks.writers import table_folder_exists
from sieve.sources.tables import Tables

# Files that the rows of one institution are written to by as many tasks.
FILES_PER_INSTITUTION = 16


def building_history(registry: DataFrame, approved: DataFrame, uploaded: DataFrame,
                     approvals: DataFrame) -> DataFrame:
    """Production rows with ``valid_from`` and ``valid_to`` (NULL: still current).

    ``approved`` has the rows of approved submissions in the sink's shape,
    ``uploaded`` their ``pk`` and ``uploaded_at``.  Of submissions approved at the
    same moment, the latest upload counts (ties: the larger pk).  Registry rows are
    current until the first approved submission takes over their key."""
    moments = approvals.groupBy("pk").agg(F.max("decided_at").alias("valid_from"))
    order = F.struct("row.uploaded_at", "pk")
    by_key = Window.partitionBy(*KEY).orderBy("valid_from")
    # Up to a moment, all that was approved at it included.
    taken = loadable_rows(approved, uploaded).join(moments, "pk").withColumn(
        "latest", F.max(order).over(by_key)).where(order == F.col("latest"))
    taken = taken.withColumn("valid_to", F.lead("valid_from").over(by_key))
    first = taken.groupBy(*[F.col(c).alias(f"_{c}") for c in KEY]).agg(F.min("valid_from").alias("valid_to"))
    same = [trim_spaces(c) == F.col(f"_{c}") for c in KEY]
    before = registry.join(first, same, "left").select(
        *SINK_COLUMNS, "pk", F.col("loaded_at").alias("valid_from"), "valid_to")
    return before.unionByName(taken.select(*[F.col(f"row.{c}").alias(c) for c in SINK_COLUMNS], "pk",
                                           "valid_from", "valid_to"))


def as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The production table as it was at a moment."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop(
        "valid_from", "valid_to")


def _fingerprints(history: DataFrame, name: str) -> DataFrame:
    """A number per institution that depends on its rows, not on their order."""
    rows = F.xxhash64(*sorted(c for c in history.columns if c != "institution")).cast("decimal(20,0)")
    return history.groupBy("institution").agg(F.struct(F.count(F.lit(1)), F.sum(rows)).alias(name))


def run_history(spark: SparkSession, root: str, out: str) -> int:
    """Bring the stored history up to date; returns how many institutions changed.
    The stored files of all others stay as they are."""
    checkpoint_root(spark)
    new = production_history(spark, root).withColumn(
        "institution", F.coalesce(F.nullif(trim_spaces("B_INST"), F.lit("")), F.lit("none"))).checkpoint()
    changed = _fingerprints(new, "now")
    if table_folder_exists(spark, out):
        stored = spark.read.schema(new.schema).parquet(out)
        changed = changed.join(_fingerprints(stored, "before"), "institution", "left").where(
            ~F.col("now").eqNullSafe(F.col("before")))
    changed = changed.select("institution").checkpoint()
    salt = F.pmod(F.xxhash64("B_KEY"), F.lit(FILES_PER_INSTITUTION))
    new.join(changed, "institution").repartition("institution", salt).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("institution").parquet(out)
    return changed.count()


def production_history(spark: SparkSession, root: str) -> DataFrame:
    """Every row that was ever current in production, and when."""
    t = Tables(spark, root)
    ok = approved_pks(t.submissions, t.approvals)
    approved = sink_shape(t.buildings).join(ok.select("pk"), "pk")
    return building_history(t.building_registry, approved, ok, t.approvals)
