"""Column expressions for cleaning and typing submitted text.

Submissions arrive as text typed by people: padded with spaces, blank in two
ways (NULL or ''), numbers with leading zeros or thousands separators, dates in
two layouts.  Every helper here returns a Spark ``Column`` built from built-in
functions, so rules stay inside whole-stage code generation and never call
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Patterns for text that counts as a number or date in a submission.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
GROUPED_INTEGER = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other
    whitespace survive (Spark's ``trim`` strips the space character only)."""
    return F.trim(_col(c))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, or '' once spaces are trimmed.  Never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def not_blank(c: ColumnOrName) -> Column:
    return ~is_blank(c)


def lookup_text(c: ColumnOrName) -> Column:
    """A lookup cell: trimmed, with the literal text 'NULL' read as NULL."""
    return F.nullif(F.trim(_col(c)), F.lit("NULL"))


def plain_decimal(c: ColumnOrName, precision: int = 38, scale: int = 10) -> Column:
    """Trimmed text that is a plain decimal number ('3', '3.0', '.5'), else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def plain_double(c: ColumnOrName) -> Column:
    """Trimmed text that is a plain decimal number, as a double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def number_order(c: ColumnOrName) -> Column:
    """Text that sorts as the plain decimal numbers in a column do, whatever their
    number of digits; NULL where there is none."""
    t = F.trim(_col(c).cast("string"))
    whole = F.ltrim(F.regexp_extract(t, "^[+-]?([0-9]*)", 1), F.lit("0"))
    decimals = F.rtrim(F.regexp_extract(t, "[.]([0-9]*)$", 1), F.lit("0"))
    size = F.concat(F.lpad(F.length(whole).cast("string"), 9, "0"), whole, F.lit("."), decimals)
    # Of numbers below zero, the greater one has the smaller digits.
    below = F.concat(F.lit("0"), F.translate(size, "0123456789", "9876543210"), F.lit("~"))
    return F.when(t.rlike(PLAIN_DECIMAL), F.when(size == "000000000.", "1").when(
        t.startswith("-"), below).otherwise(F.concat(F.lit("2"), size)))


def plain_integer(c: ColumnOrName) -> Column:
    """Trimmed text made of an optional sign and digits, as a bigint, else NULL
    ('3.0' and overflowing values give NULL)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def grouped_integer(c: ColumnOrName) -> Column:
    """Like :func:`plain_integer` but also accepting commas as thousands
    separators ('2,097' is 2097)."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(GROUPED_INTEGER), F.regexp_replace(t, ",", "").try_cast("bigint")
    )


def two_layout_date(c: ColumnOrName) -> Column:
    """Trimmed text in yyyy-MM-dd or MM/dd/yyyy layout as a date, else NULL
    (impossible dates such as 02/30/2024 give NULL)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")).when(
        t.rlike(US_DATE), F.try_to_date(t, "MM/dd/yyyy")
    )


def concat_key(*cols: ColumnOrName) -> Column:
    """Parts joined with no separator; NULL when any part is NULL."""
    return F.concat(*[_col(c).cast("string") for c in cols])


def path_segment(path: ColumnOrName, position: int) -> Column:
    """1-based '/'-separated segment of a path; NULL when the path is shorter."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= position, F.element_at(parts, position))


# The same tests as SQL text, for jobs that build one statement or one
# projection from many columns (a single call to Spark instead of many).

def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def sql_plain_integer(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN {t} RLIKE {sql_string(PLAIN_INTEGER)} THEN try_cast({t} AS BIGINT) END"


def sql_plain_double(col: str) -> str:
    t = f"trim({col})"
    return f"CASE WHEN {t} RLIKE {sql_string(PLAIN_DECIMAL)} THEN try_cast({t} AS DOUBLE) END"


def sql_two_layout_date(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN {t} RLIKE {sql_string(ISO_DATE)} THEN try_to_date({t}, 'yyyy-MM-dd') "
            f"WHEN {t} RLIKE {sql_string(US_DATE)} THEN try_to_date({t}, 'MM/dd/yyyy') END")
