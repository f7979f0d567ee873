"""Cleaning steps applied to a submission before its rules run."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sieve.functions import concat_key


def trim_strings(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trim leading and trailing spaces from every top-level string column but
    those in ``keep``.

    One projection: names, order, types and row count are kept, other types
    pass through, NULL stays NULL and '' stays ''.  Trimming twice equals
    trimming once.
    """
    cols = [
        F.trim(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) and f.name not in keep
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def with_key(df: DataFrame, name: str, *parts: str) -> DataFrame:
    """Add a key column: the parts as text with no separator, NULL if any part
    is NULL (so ``B_KEY`` is institution, year and number)."""
    return df.withColumn(name, concat_key(*parts))


def fill_for_report(df: DataFrame) -> DataFrame:
    """The report form of a finding: NULL and NaN numbers become 0 and NULL
    strings become ''; dates and booleans stay NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(0).cast(f.dataType)).otherwise(c)
        elif isinstance(f.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


_NAME_CHARS = re.compile(r"[()/]")


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace '(', ')' and '/' in column names with '_' (spaces and case are
    kept); raise if two columns end up with the same name."""
    names = [_NAME_CHARS.sub("_", n) for n in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after sanitising: {dupes}")
    return df.toDF(*names)
