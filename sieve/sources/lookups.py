"""Lookup domains: the sets of valid codes that rules test against.

Lookups are small, fixed code lists (``code_lists``) and the institution
register (``institutions``).  Every cell is read trimmed, and the literal text
'NULL' counts as NULL, so it can never pass as a valid code.  A domain is a
one-column ``DataFrame`` of distinct values -- never a Python list -- so rules
test membership with a join that Spark can broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import lookup_text, trim_spaces

# Largest lookup, in rows, that a job broadcasts to every task.  Bigger domains
# are joined with an ordinary shuffle join instead.
BROADCAST_MAX_ROWS = 1_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is under ``max_rows``;
    larger inputs are returned unmarked and Spark chooses the join.

    ``known_rows`` is an upper bound already established (for instance the
    row count of the lookup table a domain is drawn from); without it the
    frame is counted, stopping early past the limit."""
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def read_lookup(spark, path: str) -> DataFrame:
    """A pipe-separated lookup file with a header line; every column is text
    and the literal 'NULL' is read as NULL."""
    return spark.read.csv(path, sep="|", header=True, inferSchema=False, nullValue="NULL")


def lookup_values(lookup: DataFrame, column: str, where: str | None = None) -> DataFrame:
    """Distinct non-NULL values of one lookup column (trimmed, 'NULL' read as
    NULL) under an optional Spark SQL filter -- the general form behind every
    named domain."""
    rows = lookup.where(where) if where else lookup
    return (rows.select(lookup_text(column).alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def code_domain(code_lists: DataFrame, list_name: str, active_only: bool = True) -> DataFrame:
    """Distinct codes of one list.  Active means the trimmed flag is exactly
    'N'; a code listed both active and retired is active."""
    rows = code_lists.where(lookup_text("list_name") == F.lit(list_name))
    if active_only:
        rows = rows.where(lookup_text("inactive") == F.lit("N"))
    return (
        rows.select(lookup_text("code").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def active_institution_ids(institutions: DataFrame) -> DataFrame:
    """Institution ids whose flag is not 'Y' (a NULL flag is not active)."""
    return (
        institutions.where(lookup_text("Inactive") != F.lit("Y"))
        .select(lookup_text("I_ID").alias("value"))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def lookup_presets(code_lists: DataFrame, institutions: DataFrame) -> DataFrame:
    """Every named domain the rule packs use, as one long ``(domain, value)``
    table.

    For each list X: ``active_X`` (flag 'N') and ``all_X`` (every code);
    ``space_site_type`` (site types that count toward space utilisation),
    ``retired_site_type`` (site types whose flag is not 'N', NULL included),
    ``active_inst`` (institutions not retired) and ``active_banner`` (banner
    codes of institutions flagged 'N').
    """
    lists = code_lists.select(
        lookup_text("list_name").alias("list_name"),
        lookup_text("code").alias("value"),
        lookup_text("inactive").alias("flag"),
        lookup_text("attr").alias("attr"),
    )
    active = lists.where(F.col("flag") == "N").select(
        F.concat(F.lit("active_"), "list_name").alias("domain"), "value"
    )
    every = lists.select(F.concat(F.lit("all_"), "list_name").alias("domain"), "value")
    site = lists.where(F.col("list_name") == "site_type")
    space = site.where((F.col("attr") == "Y") & (F.col("flag") == "N")).select(
        F.lit("space_site_type").alias("domain"), "value"
    )
    retired = site.where(~F.coalesce(F.col("flag") == "N", F.lit(False))).select(
        F.lit("retired_site_type").alias("domain"), "value"
    )
    inst = active_institution_ids(institutions).select(
        F.lit("active_inst").alias("domain"), "value"
    )
    banner = institutions.where(lookup_text("Inactive") == F.lit("N")).select(
        F.lit("active_banner").alias("domain"), lookup_text("I_Banner").alias("value")
    )
    parts = [active, every, space, retired, inst, banner]
    return (
        reduce(DataFrame.unionByName, parts)
        .where(F.col("value").isNotNull() & F.col("domain").isNotNull())
        .distinct()
    )


def scoped_banners(institutions: DataFrame, buildings: DataFrame) -> DataFrame:
    """Banner codes of active institutions (flag 'N') that occur as a trimmed
    ``B_INST`` in the building submissions.

    The submission side is reduced to its distinct institutions before the
    semi join, so the join never sees the submission's row count.
    """
    used = (
        buildings.select(trim_spaces("B_INST").alias("I_ID"))
        .where(F.col("I_ID").isNotNull())
        .distinct()
    )
    active = institutions.where(lookup_text("Inactive") == F.lit("N")).select(
        lookup_text("I_ID").alias("I_ID"), lookup_text("I_Banner").alias("I_Banner")
    )
    return (
        active.join(used, "I_ID", "left_semi")
        .where(F.col("I_Banner").isNotNull())
        .select("I_Banner")
        .distinct()
    )


# Named student, institution and county lookups: the table, what is its value,
# second and third value, and which rows count.  Text is trimmed and 'NULL' is
# NULL, which passes no test.
REFERENCE_PRESETS = (
    ("grade", "student_lists", ("code",), "list_name = 'grade' AND inactive = 'N'"),
    ("ipeds_award", "student_lists", ("code",), "list_name = 'ipeds_award' AND inactive = 'N'"),
    ("degree_type", "student_lists", ("code",), "list_name = 'degree_type' AND inactive = 'N'"),
    ("highschool", "student_lists", ("code",), "list_name = 'highschool' AND inactive = 'N'"),
    ("highschool_state", "student_lists", ("code",), "list_name = 'highschool' AND state = 'UT'"),
    ("highschool_state_active", "student_lists", ("code",),
     "list_name = 'highschool' AND state = 'UT' AND inactive = 'N' AND group_code IN ('B', 'C', 'D')"),
    ("finaid_type", "student_lists", ("code", "group_code"), "list_name = 'finaid_type' AND inactive = 'N'"),
    ("finaid_retired", "student_lists", ("code",), "list_name = 'finaid_type' AND inactive <> 'N'"),
    ("enrolment_objective", "student_lists", ("code",),
     "list_name = 'enrolment_objective' AND inactive <> 'Y'"),
    ("cip", "student_lists", ("code",), "list_name = 'cip' AND inactive <> 'Y'"),
    ("cip_real", "student_lists", ("code",),
     "list_name = 'cip' AND inactive <> 'Y' AND code NOT IN ('', '000000', '999999')"),
    ("inst", "institutions", ("I_ID", "I_Inst_Type", "Inactive"), "Inactive = 'N'"),
    ("inst_banner", "institutions", ("I_ID", "I_Banner"), "Inactive <> 'Y'"),
    ("county_prefixed", "code_lists", ("'UT' || code",), "list_name = 'county'"),
)

# Lookups offered whole, with all their columns.
WHOLE_LOOKUPS = {
    "degree_types": ("student_lists", "list_name = 'degree_type'"),
    "room_groups": ("code_lists", "list_name = 'room_group'"),
    "room_uses": ("code_lists", "list_name = 'room_use_code'"),
    "institutions": ("institutions", "true"),
}


def _cleaned(lookup: DataFrame) -> DataFrame:
    return lookup.select(*[lookup_text(c).alias(c) for c in lookup.columns])


def reference_presets(tables) -> DataFrame:
    """All of REFERENCE_PRESETS as one table of distinct ``(preset, value,
    value2, value3)``."""
    parts = []
    for preset, table, values, where in REFERENCE_PRESETS:
        columns = [*values, *["CAST(NULL AS STRING)"] * (3 - len(values))]
        parts.append(_cleaned(tables[table]).where(where).selectExpr(
            f"'{preset}' AS preset", *[f"{c} AS {n}" for c, n in zip(columns, ("value", "value2", "value3"))]))
    return reduce(DataFrame.union, parts).where("value IS NOT NULL").distinct()


def whole_lookup(tables, name: str) -> DataFrame:
    """A lookup by its name in WHOLE_LOOKUPS, text trimmed and 'NULL' as NULL."""
    table, where = WHOLE_LOOKUPS[name]
    return _cleaned(tables[table]).where(where)
