"""Large delimited files, read by many tasks.

Spark's text source reads a file in byte ranges.  Lines are numbered without
moving them: ids grow by one from line to line within a range, so a line's
number is its distance from the range's first line plus the lines in all ranges
before it.  Only one row per range is added up and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import path_segment
from sieve.sources.landing import (
    CONTROL,
    DELIMITERS,
    SAMPLE_LINES,
    count_text,
    declared_header,
    folder_above,
    split_fields,
    widest_delimiter,
)


def numbered_lines(spark: SparkSession, folder: str, above_bytes: int) -> DataFrame:
    """``(path, pos, raw)`` of every line of the files under ``folder`` that are
    larger than ``above_bytes``; ``raw`` has the bytes of the file, ``pos`` counts
    from 0.  Lines end with LF, CR or CRLF."""
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .where(F.col("_metadata.file_size") > above_bytes)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("id"), F.col("value").cast("binary").alias("raw")))
    ranges = lines.groupBy("file", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("file", "start", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    path = F.replace("file", F.lit(folder_above(spark, folder)), F.lit(""))
    return lines.join(ranges, ["file", "start"]).select(
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("path"), (F.col("id") + F.col("shift")).alias("pos"), "raw")


def large_text_rows(spark: SparkSession, folder: str, above_bytes: int) -> DataFrame:
    """``(path, row_no, fields, raw)`` of the text files larger than
    ``above_bytes``: the same rows that :func:`sieve.sources.landing.text_rows`
    gives for small ones.  Files that aren't text are left out."""
    lines = numbered_lines(spark, folder, above_bytes)
    latin = F.decode("raw", "ISO-8859-1")
    utf8 = F.regexp_replace(F.make_valid_utf8(F.col("raw").cast("string")), "^\\x{FEFF}", "")
    sample = F.col("pos") < SAMPLE_LINES
    files = lines.groupBy("path").agg(
        F.bool_and(~latin.rlike(CONTROL) & ~latin.startswith("PAR1") & ~latin.startswith("PK\x03\x04")).alias("is_text"),
        F.bool_and(F.is_valid_utf8(F.col("raw").cast("string"))).alias("is_utf8"),
        F.max(F.when(F.col("pos") == 0, F.hex(F.substring("raw", 1, 3)) == "EFBBBF")).alias("marked"),
        F.max(F.when(F.col("pos") == 0, F.struct(utf8.alias("utf8"), latin.alias("latin")))).alias("first"),
        *[F.sum(F.when(sample, count_text(latin, d))).alias(f"n{i}") for i, d in enumerate(DELIMITERS)])
    decodes = F.col("is_utf8") | F.coalesce("marked", F.lit(False))
    known = files.where("is_text").select(
        "path", decodes.alias("decodes"), F.when(decodes, F.col("first.utf8")).otherwise(F.col("first.latin")).alias("head"),
        widest_delimiter([F.col(f"n{i}") for i in range(len(DELIMITERS))]).alias("delimiter"))
    known = known.withColumn("has_header", declared_header("head", "delimiter", path_segment("path", 2))).drop("head")
    text = F.when(F.col("decodes"), F.when(F.col("pos") == 0, utf8).otherwise(
        F.make_valid_utf8(F.col("raw").cast("string")))).otherwise(latin)
    rows = lines.join(known, "path").where(~F.col("has_header") | (F.col("pos") > 0)).select(
        "path", (F.col("pos") + F.when(F.col("has_header"), 0).otherwise(1)).cast("int").alias("row_no"), "delimiter",
        text.alias("raw"))
    return rows.select("path", "row_no", split_fields(F.col("raw"), F.col("delimiter")).alias("fields"), "raw")
