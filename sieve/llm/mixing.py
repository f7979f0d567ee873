"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import scratch_path

# White space is the six ASCII characters; everything else belongs to words.
WORD = r"[^\x20\x09-\x0D]+"

# Draws are numbers of 63 bits.  Where a source's draws are cut is sought among
# 2**12 slots first.
SLOT_SHIFT = 63 - 12

def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (source, size, weight) with ``target``.

    The total size is shared by weight; a source stops at ``max_epochs`` times
    its size, and the excess goes to the others by weight until none is above.
    Ordered by how soon a source is full, the full ones come first, so the
    rounds of redistribution are running sums over the sources.  A source
    without a positive weight gets nothing.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    cap = F.col("size") * F.lit(float(max_epochs))
    order = Window.orderBy(F.when(weight > 0, cap / weight).asc_nulls_last(), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    total = F.sum("size").over(every).cast("double")
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    level = (total - zero(F.sum(cap).over(before))) / (
        F.sum(weight).over(every) - zero(F.sum(weight).over(before)))
    marked = sources.select("*", F.when(weight > 0, level * weight >= cap).otherwise(False)
                            .alias("full"))
    left = lambda c: F.sum(F.when(F.col("full"), 0.0).otherwise(c)).over(every)
    spare = total - F.sum(F.when(F.col("full"), cap).otherwise(0.0)).over(every)
    return marked.select("*", F.when(F.col("full"), cap).when(weight > 0, F.least(
        cap, spare * weight / left(weight))).otherwise(0.0).alias("target")).drop("full")


def _cut(rows: DataFrame, goals: DataFrame) -> DataFrame:
    """``(mix, below)``: the draw up to which the sizes of ``rows`` (mix, draw,
    size) come nearest to ``goals`` (mix, goal); no row where a goal takes all.
    Sizes are added up by slot, and only the slot that holds the cut is ordered
    row by row."""
    rows = rows.select("mix", "draw", "size", F.shiftright("draw", SLOT_SHIFT).alias("slot"))
    cut = rows.groupBy("mix", "slot").agg(F.sum("size").alias("held")).withColumn(
        "before", F.sum("held").over(Window.partitionBy("mix").orderBy("slot")) - F.col("held")) \
        .join(goals, "mix").where("before <= goal AND before + held > goal")
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("mix").orderBy("draw"))
    return rows.join(cut.select("mix", "slot", "before", "goal"), ["mix", "slot"]).withColumn(
        "upto", upto).groupBy("mix").agg(F.coalesce(
            F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("goal"), F.col("draw"))),
            F.min("draw") - 1).alias("below"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per row of ``docs``: its columns, ``size`` (words), ``source_size``,
    ``target`` (its source's share in words) and ``copies`` (times to take it).

    ``weights`` has ``source`` and ``weight``; a source it lacks is left out
    (target 0), and a NULL source is one of its own.  Targets are those of
    :func:`water_fill`.  A source taken 2.3 times repeats every document twice
    and a seeded selection once more: first among the documents longer than
    its mean, then among the others, which make up for what the long ones left
    over or took too much, so the words taken miss the target by about half a
    short document.  The draw depends on the seed, key and text alone, so
    reruns agree; equal rows share one fate.  Empty and NULL texts have size 0
    and follow their draw.  An empty table gives an empty table.

    Only sources' sums are ordered in one place; documents are ordered within
    one slot of one source.
    """
    clash = {"size", "source_size", "target", "copies"} & {
        c.lower() for c in docs.columns}
    if clash:
        raise ValueError(f"columns {sorted(clash)} are written by the mix; rename them first")
    spark = docs.sparkSession
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    marked = docs.select(
        F.struct("*").alias("doc"), named(source).alias("mix"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1).alias("draw"),
        word_count(F.col(text)).alias("size"))
    path = scratch_path(spark, "sizes")
    marked.select("mix", "draw", "size").write.parquet(path)
    rows = spark.read.schema("mix string, draw bigint, size bigint").parquet(path)

    sums = rows.groupBy("mix").agg(F.sum("size").alias("size"), F.avg("size").alias("mean"))
    given = weights.groupBy(named("source").alias("mix")).agg(F.max("weight").alias("weight"))
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0)
    plan = water_fill(sums.join(given, "mix", "left").withColumnRenamed("mix", "source"),
                      max_epochs).select(
        F.col("source").alias("mix"), F.col("size").alias("source_size"), "mean", "target",
        whole.alias("whole"), (F.col("target") - whole * F.col("size")).alias("part")).checkpoint()

    drawn = rows.join(plan.where("part > 0"), "mix")
    long, short = drawn.where("size > mean"), drawn.where("size <= mean")
    goals = long.groupBy("mix").agg(
        (F.sum("size") * F.first("part") / F.first("source_size")).alias("goal"))
    long_cut = _cut(long, goals).withColumnRenamed("below", "long_below").checkpoint()
    got = long.join(long_cut, "mix").where("draw <= long_below").groupBy("mix").agg(
        F.sum("size").alias("got"))
    goals = plan.where("part > 0").join(got, "mix", "left").select(
        "mix", F.greatest(F.lit(0.0), F.col("part") - F.coalesce("got", F.lit(0))).alias("goal"))
    plan = plan.join(long_cut, "mix", "left").join(
        _cut(short, goals).withColumnRenamed("below", "short_below"), "mix", "left").checkpoint()

    last = F.when(F.col("size") > F.col("mean"), F.col("long_below")).otherwise(F.col("short_below"))
    once_more = (F.col("part") > 0) & (F.col("draw") <= F.coalesce(last, F.col("draw")))
    return marked.join(plan, "mix").select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns], "size", "source_size", "target",
        (F.col("whole") + once_more.cast("int")).cast("int").alias("copies"))
