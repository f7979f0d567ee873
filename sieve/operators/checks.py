"""Check primitives: each returns the offending rows (or a summary) as a lazy
``DataFrame``.

Rules are written with these.  None of them runs a job: they only add
filters, anti joins and aggregates to the plan, so a whole rule pack compiles
into one plan that Spark optimises together.  Grouped checks always carry the
submission key (``pk``) in their grouping when they run over many submissions
at once, so a resubmitted file is not mistaken for duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions import is_blank, not_blank
from sieve.sources.lookups import checked_broadcast


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def missing_condition(check_cols: Sequence[str], mode: str = "all") -> Column:
    """True when all (``mode='all'``) or any (``mode='any'``) of the columns
    are blank.  An empty list is true for 'all' and false for 'any'."""
    blanks = [is_blank(c) for c in check_cols]
    if not blanks:
        return F.lit(mode == "all")
    return reduce(and_ if mode == "all" else or_, blanks)


def check_missing(df: DataFrame, select_cols: Sequence[str], check_cols: Sequence[str],
                  mode: str = "all") -> DataFrame:
    """Rows whose checked columns are all blank (or any, with ``mode='any'``)."""
    return df.where(missing_condition(check_cols, mode)).select(*_cols(select_cols))


def check_invalid(df: DataFrame, select_cols: Sequence[str], col: str,
                  domain: DataFrame | Sequence[str]) -> DataFrame:
    """Non-blank values of ``col`` outside a domain, compared exactly.

    ``domain`` is either a short literal list or a one-column ``DataFrame`` of
    valid values; the latter is joined as a (size-checked) broadcast anti
    join.  NULLs in a domain are ignored, and blanks are never invalid.
    """
    present = df.where(not_blank(col))
    if isinstance(domain, DataFrame):
        values = domain.select(F.col(domain.columns[0]).alias("_valid")).where(
            F.col("_valid").isNotNull()
        ).distinct()
        invalid = present.join(
            checked_broadcast(values), F.col(col) == F.col("_valid"), "left_anti"
        )
    else:
        valid = [v for v in domain if v is not None]
        invalid = present.where(~F.col(col).isin(valid)) if valid else present
    return invalid.select(*_cols(select_cols))


def check_where(df: DataFrame, select_cols: Sequence[str], predicate: Column | str) -> DataFrame:
    """Rows for which a predicate (a ``Column`` or a Spark SQL string) is
    true; it may use columns that are not selected."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(cond).select(*_cols(select_cols))


def check_duplicates(df: DataFrame, cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """One row per key that occurs more than once, with its number of rows.
    NULL keys group together.  The count is aggregated map-side first, so a
    key holding a large share of the rows costs no more than any other."""
    return (
        df.groupBy(*_cols(cols))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_duplicate_keys(df: DataFrame, cols: Sequence[str], key_name: str,
                         key: Column, count_name: str = "count") -> DataFrame:
    """Like :func:`check_duplicates`, after adding a computed key column.

    The grouping uses the parts *and* the key, so parts that concatenate to
    the same text ('1'+'23' and '12'+'3') stay apart.
    """
    return check_duplicates(df.withColumn(key_name, key), [*cols, key_name], count_name)


def count_by(df: DataFrame, cols: Sequence[str], count_name: str) -> DataFrame:
    """Frequency table with a named count column; no filter."""
    return df.groupBy(*_cols(cols)).agg(F.count(F.lit(1)).alias(count_name))
