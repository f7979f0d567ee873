"""Schema checks: compare a table's columns with a declared schema.

Names match case-insensitively; nullability and metadata are ignored.  The
result lists each difference -- 'missing', 'extra', 'retyped', 'moved' --
the same shape as the check of uploaded Parquet files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

DIFF_SCHEMA = ("source string, column_name string, issue string, expected_type string, "
               "actual_type string, expected_pos int, actual_pos int")


def schema_issues(actual: Sequence[tuple[str, str]],
                  declared: Sequence[tuple[str, str]]) -> list[tuple]:
    """Differences between ``(name, type)`` lists, in declared order then
    extras: ``(column, issue, expected_type, actual_type, expected_pos,
    actual_pos)``."""
    have = {n.lower(): (i + 1, n, t) for i, (n, t) in enumerate(actual)}
    want = {n.lower(): (i + 1, n, t) for i, (n, t) in enumerate(declared)}
    out = []
    for key, (pos, name, typ) in want.items():
        if key not in have:
            out.append((name, "missing", typ, None, pos, None))
            continue
        apos, _, atyp = have[key]
        if atyp != typ:
            out.append((name, "retyped", typ, atyp, pos, apos))
        if apos != pos:
            out.append((name, "moved", typ, atyp, pos, apos))
    for key, (apos, name, atyp) in have.items():
        if key not in want:
            out.append((name, "extra", None, atyp, None, apos))
    return out


def frame_schema_report(spark: SparkSession, frames: Mapping[str, DataFrame],
                        declared: Mapping[str, Sequence[tuple[str, str]]],
                        ignore: Sequence[str] = ("pk",)) -> DataFrame:
    """One row per difference between each named frame and its declared
    columns (schemas are metadata, read on the driver)."""
    rows = []
    for source, df in frames.items():
        actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields
                  if f.name not in ignore]
        rows += [(source, *issue) for issue in schema_issues(actual, declared[source])]
    return spark.createDataFrame(rows, DIFF_SCHEMA)
