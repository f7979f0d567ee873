"""Jobs over the landing folder: file profiles, typed loads of buildings and
rooms files of any format, the raw-file archive and the schema check of
uploaded Parquet files."""

from __future__ import annotations

import hashlib
import posixpath

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import grouped_integer, path_segment, plain_double
from sieve.session import checkpoint_root
from sieve.sources.landing import (
    DECLARED,
    binary_rows,
    file_format,
    parquet_columns,
    profile_files,
    read_landing,
    text_rows,
    unquote,
)
from sieve.sources.large_text import large_text_rows
from sieve.sources.tables import Tables

# Text files larger than this are read in byte ranges.
LARGE_BYTES = 64_000_000

DECLARED_TYPES = {
    "buildings": {"B_REPLACE_COST": "float", "B_GROSS": "float", "B_COST_MYR": "float"},
    "rooms": {"R_STATIONS": "bigint", "R_AREA": "bigint", "R_PRORATED_AREA": "bigint"},
}


def declared_type(kind: str, column: str) -> str:
    return DECLARED_TYPES[kind].get(column, "string")


def landing_rows(files: DataFrame, kind: str) -> DataFrame:
    """``(path, row_no, fields, raw, error, is_text)`` of every file of one kind
    (path segment 2); a damaged file is one row with its ``error`` only."""
    mine = files.where(path_segment(F.col("path"), 2) == kind)
    text = text_rows(profile_files(mine)).withColumns(
        {"error": F.lit(None).cast("string"), "is_text": F.lit(True)})
    binary = binary_rows(mine).withColumn("is_text", F.lit(False))
    return text.unionByName(binary)


def damaged_files(files: DataFrame) -> DataFrame:
    """``(path, error)`` of workbooks and Parquet files that can't be decoded;
    the loads leave them out."""
    return binary_rows(files).where("error IS NOT NULL").select("path", "error")


def load_kind(files: DataFrame, kind: str, damaged: bool = False) -> DataFrame:
    """One typed row per data row of every file of a kind, taking columns by
    position; ``malformed`` marks text rows without exactly the declared
    number of fields and ``raw`` keeps their text for review.  With ``damaged``,
    each file that can't be decoded is a row with its ``error``."""
    rows = landing_rows(files, kind)
    if not damaged:
        rows = rows.where("error IS NULL")
    return _typed(rows, kind, damaged)


def load_folder(spark: SparkSession, folder: str, kind: str, large_bytes: int = LARGE_BYTES) -> DataFrame:
    """What :func:`load_kind` gives for the files under a folder, of any size: text
    files larger than ``large_bytes`` are read by many tasks each.  Workbooks and
    Parquet files of that size are left out (Spark reads the latter by itself)."""
    small = landing_rows(read_landing(spark, folder, large_bytes), kind).where("error IS NULL")
    large = large_text_rows(spark, folder, large_bytes).where(path_segment(F.col("path"), 2) == kind).withColumns(
        {"error": F.lit(None).cast("string"), "is_text": F.lit(True)})
    return _typed(small.unionByName(large), kind)


def _typed(rows: DataFrame, kind: str, damaged: bool = False) -> DataFrame:
    cols = DECLARED[kind]
    typed = []
    for i, c in enumerate(cols, start=1):
        raw = F.try_element_at(F.col("fields"), F.lit(i))
        cell = F.when(F.col("is_text"), unquote(raw)).otherwise(raw)
        kind_type = declared_type(kind, c)
        if kind_type == "float":
            cell = plain_double(cell).cast("float")
        elif kind_type == "bigint":
            cell = grouped_integer(cell)
        typed.append(cell.alias(c))
    pk_text = path_segment(F.col("path"), 7)
    malformed = F.col("is_text") & (F.size("fields") != len(cols))
    return rows.select(
        "path", F.col("row_no").cast("int").alias("row_no"),
        F.when(pk_text.rlike("^[0-9]+$"), pk_text.try_cast("bigint")).alias("pk"),
        *typed, malformed.alias("malformed"), F.when(malformed, F.col("raw")).alias("raw"),
        *(["error"] if damaged else []),
    )


def schema_differences(files: DataFrame) -> DataFrame:
    """Every difference between an uploaded Parquet file's columns and the
    declared schema of its kind: 'missing', 'extra', 'retyped', 'moved'.
    Names match case-insensitively; nullability and metadata are ignored."""
    spark = files.sparkSession
    checkpoint_root(spark)
    declared = spark.createDataFrame(
        [(kind, i + 1, c, declared_type(kind, c)) for kind, cols in DECLARED.items()
         for i, c in enumerate(cols)],
        "kind string, expected_pos int, declared_name string, expected_type string")
    # Read once: the footers are decoded from whole files.
    actual = parquet_columns(files).where("error IS NULL").drop("error").withColumn(
        "kind", path_segment(F.col("path"), 2)).checkpoint()
    kinds = actual.select("path", "kind").distinct()
    expected = kinds.join(F.broadcast(declared), "kind")
    a = actual.withColumn("_key", F.lower("column_name"))
    e = expected.withColumn("_key", F.lower("declared_name"))
    both = a.join(e, ["path", "kind", "_key"], "full_outer")
    name = F.coalesce("declared_name", "column_name")
    issues = F.filter(F.array(
        F.when(F.col("column_name").isNull(), F.lit("missing")),
        F.when(F.col("declared_name").isNull(), F.lit("extra")),
        F.when(F.col("column_name").isNotNull() & F.col("declared_name").isNotNull()
               & (F.col("actual_type") != F.col("expected_type")), F.lit("retyped")),
        F.when(F.col("column_name").isNotNull() & F.col("declared_name").isNotNull()
               & (F.col("actual_pos") != F.col("expected_pos")), F.lit("moved")),
    ), lambda x: x.isNotNull())
    return both.where(F.col("kind").isin(*DECLARED)).select(
        "path", name.alias("column_name"), F.explode(issues).alias("issue"),
        "expected_type", "actual_type", "expected_pos", "actual_pos")


def check_files_strict(files: DataFrame) -> None:
    """Strict mode: raise when any uploaded Parquet file differs from its
    declared schema."""
    bad = schema_differences(files).select("path").distinct().limit(20).collect()
    if bad:
        raise ValueError("schema differs in: " + ", ".join(r.path for r in bad))


def readable(content: Column, length: Column) -> Column:
    """Whether a file has content of a known format."""
    return ~file_format(content, length).isin("empty", "unknown")


def archive_manifest(files: DataFrame) -> DataFrame:
    """Where each file is kept -- 'archive' when readable, 'error' when empty
    or of unknown format -- with its length and SHA-256."""
    zone = F.when(readable(F.col("content"), F.col("length")), "archive").otherwise("error")
    return files.select("path", zone.alias("zone"), "length",
                        F.sha2(F.col("content"), 256).alias("sha256"))


def _write_files(archive_root: str, error_root: str):
    def write(batches):
        for pdf in batches:
            written = []
            for path, zone, content in zip(pdf["path"], pdf["zone"], pdf["content"]):
                data = bytes(content)
                root = archive_root if zone == "archive" else error_root
                store, folder = FileSystem.from_uri(root)
                target = f"{folder.rstrip('/')}/{path}"
                there = store.get_file_info(target)
                if there.type == FileType.File and there.size == len(data):
                    with store.open_input_stream(target) as stream:
                        if stream.read() == data:
                            written.append((path, False))
                            continue
                store.create_dir(posixpath.dirname(target), recursive=True)
                partial = f"{target}.partial-{hashlib.sha256(data).hexdigest()[:12]}"
                with store.open_output_stream(partial) as stream:
                    stream.write(data)
                store.move(partial, target)
                written.append((path, True))
            yield pd.DataFrame(written, columns=["path", "written"])
    return write


def archive_files(files: DataFrame, archive_root: str, error_root: str,
                  zones: DataFrame | None = None) -> DataFrame:
    """Copy every file byte for byte under its zone root with the same
    relative path; a file already there with the same content is not written
    again.  Runs on the executors; the roots are absolute paths of a shared mount
    or addresses of a store (``s3://``, ``gs://``, ``hdfs://``).  ``zones`` gives the
    ``zone`` of each ``path`` where it is known better than by format."""
    if zones is None:
        zone = F.when(readable(F.col("content"), F.col("length")), "archive").otherwise("error")
        files = files.withColumn("zone", zone)
    else:
        files = files.join(zones.select("path", "zone"), "path")
    return files.select("path", "zone", "content").mapInPandas(
        _write_files(archive_root, error_root), "path string, written boolean")


# Query entry points: each takes a session and the folder holding the tables.

def landing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Format, character set, line end, delimiter and header of every file."""
    files = Tables(spark, root).landing_files
    return profile_files(files).select("path", "format", "encoding", "line_end",
                                       "delimiter", "has_header")


def load_landing_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Every buildings file of the landing folder as one typed table."""
    return load_kind(Tables(spark, root).landing_files, "buildings").drop("raw")


def load_landing_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Every rooms file of the landing folder as one typed table."""
    return load_kind(Tables(spark, root).landing_files, "rooms").drop("raw")


def archive_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """The zone, length and SHA-256 of every uploaded file."""
    return archive_manifest(Tables(spark, root).landing_files)


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    """Differences between each uploaded Parquet file and its declared schema."""
    return schema_differences(Tables(spark, root).landing_files)
