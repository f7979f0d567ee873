"""The building rule pack: 29 coded checks over building submissions.

Rules are data, not methods.  A *row rule* is a predicate over one trimmed
building row; a *group rule* counts rows per key; a *sibling rule* compares a
building with the rooms file uploaded in the same batch.  Each rule can run
alone (``rule_frame``) or in the fused suite (``building_findings``), which

* evaluates every row rule in a single projection over one scan: each row
  yields an array of its findings, exploded into ``(pk, code, record)``;
* answers the three group rules from one shared pre-aggregation on
  ``(pk, B_INST, B_YEAR, B_NUMBER)``;
* answers the two sibling rules from one join against room totals that were
  aggregated before the join.

Lookup rules test membership with broadcast left joins that add a flag
column, so the suite never collects a domain to the driver.  Every grouping
includes ``pk``, so all submissions are checked in one run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import concat_key
from sieve.operators.clean import trim_strings
from sieve.operators.siblings import buildings_with_room_totals
from sieve.plans.building_suite import record_forms, run_suite
from sieve.sources.lookups import active_institution_ids, checked_broadcast, code_domain
from sieve.sources.tables import Tables

# Declared column order of a buildings submission (after the pk of its file).
BUILDING_COLUMNS = (
    "B_INST", "B_LOCATION", "B_OWNERSHIP", "B_YEAR", "B_NAME", "B_NUMBER", "B_SNAME",
    "B_YEAR_CONS", "B_YEAR_REM", "B_REPLACE_COST", "B_CONDITION", "B_GROSS",
    "B_COST_MYR", "B_RSKNBR", "B_AUX",
)
BUILDING_MEASURES = ("B_REPLACE_COST", "B_GROSS", "B_COST_MYR")


@dataclass(frozen=True)
class RuleParams:
    """Run parameters: the reporting year under validation and the
    replacement-cost threshold between minor and major buildings."""

    year: str = "2024"
    cost_threshold: float = 3_500_000.0


# Flag columns added by lookup joins, keyed by the lookup they need.
LOOKUP_FLAGS = {
    "institution": ("B_INST", "_inst_known"),
    "building_location": ("B_LOCATION", "_location_known"),
    "building_ownership": ("B_OWNERSHIP", "_ownership_known"),
    "building_condition": ("B_CONDITION", "_condition_known"),
}


def _known(lookup: str) -> str:
    return f"coalesce({LOOKUP_FLAGS[lookup][1]}, false)"


def _blank(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '')"


def _present(col: str) -> str:
    return f"NOT {_blank(col)}"


_OWNED = "(B_OWNERSHIP = 'O' AND B_AUX = 'N')"


def _major(p: RuleParams) -> str:
    return f"B_REPLACE_COST > {float(p.cost_threshold)!r}D"


def _minor(p: RuleParams) -> str:
    return f"B_REPLACE_COST <= {float(p.cost_threshold)!r}D"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class RowRule:
    """A check of one building row.  ``predicate`` gives a Spark SQL boolean
    expression over the trimmed row (and its lookup flags) for the run's
    parameters."""

    code: str
    severity: str
    columns: tuple[str, ...]
    predicate: Callable[[RuleParams], str]
    lookups: tuple[str, ...] = ()


_LOC4 = ("B_INST", "B_LOCATION", "B_NUMBER", "B_YEAR")
_OWN4 = ("B_INST", "B_OWNERSHIP", "B_NUMBER", "B_YEAR")
_COST_YEAR = ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME", "B_REPLACE_COST", "B_AUX", "B_YEAR_CONS")
_COST_COND = ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME", "B_REPLACE_COST", "B_AUX", "B_CONDITION")
_GROSS = ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME", "B_AUX", "B_GROSS")
_RISK = ("B_INST", "B_LOCATION", "B_OWNERSHIP", "B_NUMBER", "B_NAME", "B_REPLACE_COST", "B_AUX", "B_RSKNBR")
_AUX = ("B_INST", "B_LOCATION", "B_OWNERSHIP", "B_NUMBER", "B_NAME", "B_AUX")

ROW_RULES: tuple[RowRule, ...] = (
    RowRule("b01a", "fatal", _LOC4,
            lambda p: f"{_blank('B_INST')} OR NOT {_known('institution')}", ("institution",)),
    RowRule("b02a", "fatal", _LOC4, lambda p: _blank("B_LOCATION")),
    RowRule("b02b", "fatal", _LOC4,
            lambda p: f"{_present('B_LOCATION')} AND NOT {_known('building_location')}",
            ("building_location",)),
    RowRule("b03a", "fatal", _OWN4, lambda p: _blank("B_OWNERSHIP")),
    RowRule("b03b", "fatal", _OWN4,
            lambda p: f"{_present('B_OWNERSHIP')} AND NOT {_known('building_ownership')}",
            ("building_ownership",)),
    RowRule("b03d", "notice", ("B_INST", "B_OWNERSHIP", "B_LOCATION", "B_NUMBER"),
            lambda p: "B_OWNERSHIP = 'L'"),
    RowRule("b04a", "fatal", _LOC4, lambda p: _blank("B_YEAR")),
    RowRule("b04b", "fatal", _LOC4,
            lambda p: f"{_present('B_YEAR')} AND B_YEAR <> {_quote(p.year)}"),
    RowRule("b05a", "fatal", ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME"),
            lambda p: _blank("B_NAME")),
    RowRule("b06a", "fatal", ("B_INST", "B_LOCATION", "B_NAME", "B_NUMBER"),
            lambda p: _blank("B_NUMBER")),
    RowRule("b07a", "fatal", ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME", "B_SNAME"),
            lambda p: _blank("B_SNAME")),
    RowRule("b08a", "fatal", _COST_YEAR,
            lambda p: f"{_OWNED} AND {_major(p)} AND {_blank('B_YEAR_CONS')}"),
    RowRule("b08b", "explanation", _COST_YEAR,
            lambda p: f"{_OWNED} AND {_minor(p)} AND {_blank('B_YEAR_CONS')}"),
    RowRule("b10a", "explanation",
            ("B_INST", "B_LOCATION", "B_NUMBER", "B_YEAR_CONS", "B_AUX", "B_REPLACE_COST"),
            lambda p: f"{_OWNED} AND B_REPLACE_COST IS NULL"),
    RowRule("b11a", "fatal", _COST_COND,
            lambda p: f"{_OWNED} AND {_major(p)} AND {_blank('B_CONDITION')}"),
    RowRule("b11b", "fatal", ("B_INST", "B_NUMBER", "B_NAME", "B_REPLACE_COST", "B_CONDITION"),
            lambda p: f"{_present('B_CONDITION')} AND NOT {_known('building_condition')}",
            ("building_condition",)),
    RowRule("b11c", "explanation",
            ("B_INST", "B_LOCATION", "B_NUMBER", "B_NAME", "B_REPLACE_COST", "B_CONDITION"),
            lambda p: f"{_OWNED} AND {_minor(p)} AND {_blank('B_CONDITION')}"),
    RowRule("b12a", "fatal", _GROSS, lambda p: f"{_OWNED} AND B_GROSS IS NULL"),
    RowRule("b12b", "fatal", _GROSS, lambda p: f"{_OWNED} AND B_GROSS = 0"),
    RowRule("b14a", "fatal", _RISK,
            lambda p: f"{_OWNED} AND {_major(p)} AND {_blank('B_RSKNBR')}"),
    RowRule("b14b", "explanation", _RISK,
            lambda p: f"{_OWNED} AND {_minor(p)} AND {_blank('B_RSKNBR')}"),
    RowRule("b15a", "fatal", _AUX, lambda p: _blank("B_AUX")),
    RowRule("b15b", "fatal", _AUX,
            lambda p: f"{_present('B_AUX')} AND B_AUX NOT IN ('A', 'N')"),
    RowRule("b15c", "notice", _AUX, lambda p: "B_AUX = 'A'"),
)

# Rules answered from the per-key pre-aggregation, and from the sibling rooms.
GROUP_RULES = {
    "b03c": ("notice", ("B_INST", "LEASE_SPACE")),
    "b06b": ("fatal", ("B_INST", "B_NUMBER", "count")),
    "b99a": ("fatal", ("B_INST", "B_YEAR", "B_NUMBER", "B_KEY", "count")),
}
SIBLING_RULES = {
    "b12c": ("notice", ("B_INST", "B_NUMBER", "B_NAME", "B_Gross_Area", "Sum_Rooms_Area",
                        "Sum_Prorated_Area", "Sum_NonPro_Area")),
    "b99b": ("fatal", ("B_INST", "B_LOCATION", "B_OWNERSHIP", "B_NUMBER")),
}

ROW_RULES_BY_CODE = {r.code: r for r in ROW_RULES}
RULE_SEVERITY = {
    **{r.code: r.severity for r in ROW_RULES},
    **{c: v[0] for c, v in GROUP_RULES.items()},
    **{c: v[0] for c, v in SIBLING_RULES.items()},
}
RULE_CODES = tuple(sorted(RULE_SEVERITY))


def rule_columns(code: str) -> tuple[str, ...]:
    """Output columns of a rule after ``pk``."""
    if code in ROW_RULES_BY_CODE:
        return ROW_RULES_BY_CODE[code].columns
    if code in GROUP_RULES:
        return GROUP_RULES[code][1]
    return SIBLING_RULES[code][1]


LOOKUP_TABLE = {lookup: "code_lists" for lookup in LOOKUP_FLAGS}
LOOKUP_TABLE["institution"] = "institutions"


def lookup_domain(tables: Tables, lookup: str) -> DataFrame:
    if lookup == "institution":
        return active_institution_ids(tables.institutions)
    return code_domain(tables.code_lists, lookup)


def clean_buildings(buildings: DataFrame) -> DataFrame:
    """Trimmed building rows in declared order, measures as given."""
    return trim_strings(buildings.select("pk", *BUILDING_COLUMNS))


def with_lookup_flags(buildings: DataFrame, tables: Tables, lookups) -> DataFrame:
    """Add a boolean ``_<lookup>_known`` column per lookup with a broadcast
    left join against its (distinct, size-checked) domain."""
    out = buildings
    for lookup in sorted(set(lookups)):
        col, flag = LOOKUP_FLAGS[lookup]
        domain = lookup_domain(tables, lookup).select(
            F.col("value").alias(f"_{flag}_value"), F.lit(True).alias(flag)
        )
        bound = tables.row_count(LOOKUP_TABLE[lookup])
        out = out.join(
            checked_broadcast(domain, known_rows=bound),
            F.col(col) == F.col(f"_{flag}_value"), "left"
        ).drop(f"_{flag}_value")
    return out


def _key_counts(b: DataFrame) -> DataFrame:
    """Rows and leased rows per (pk, B_INST, B_YEAR, B_NUMBER): the one
    shuffle behind all three group rules."""
    return b.groupBy("pk", "B_INST", "B_YEAR", "B_NUMBER").agg(
        F.count(F.lit(1)).alias("count"),
        F.count(F.when(F.col("B_OWNERSHIP") == "L", 1)).alias("leased"),
    )


def _group_rule(code: str, counts: DataFrame) -> DataFrame:
    if code == "b99a":
        return counts.where(F.col("count") > 1).select(
            "pk", "B_INST", "B_YEAR", "B_NUMBER",
            concat_key("B_INST", "B_YEAR", "B_NUMBER").alias("B_KEY"), "count",
        )
    if code == "b06b":
        return (
            counts.groupBy("pk", "B_INST", "B_NUMBER")
            .agg(F.sum("count").cast("bigint").alias("count"))
            .where(F.col("count") > 1)
        )
    if code == "b03c":
        return (
            counts.groupBy("pk", "B_INST")
            .agg(F.sum("leased").cast("bigint").alias("LEASE_SPACE"))
            .where(F.col("LEASE_SPACE") > 0)
        )
    raise KeyError(code)


def _sibling_frame(b: DataFrame, tables: Tables) -> DataFrame:
    narrow = b.select("pk", "B_INST", "B_YEAR", "B_NUMBER", "B_NAME", "B_LOCATION",
                      "B_OWNERSHIP", "B_GROSS")
    return buildings_with_room_totals(narrow, tables.rooms, tables.submissions)


def _sibling_rule(code: str, joined: DataFrame) -> DataFrame:
    if code == "b99b":
        return joined.where(F.coalesce(F.col("n_numbered"), F.lit(0)) == 0).select(
            "pk", "B_INST", "B_LOCATION", "B_OWNERSHIP", "B_NUMBER"
        )
    if code == "b12c":
        pro = F.coalesce(F.col("sum_prorated"), F.lit(0)).cast("double")
        nonpro = F.coalesce(F.col("sum_nonpro"), F.lit(0)).cast("double")
        total = pro + nonpro
        return joined.where(
            (F.col("B_OWNERSHIP") == "O") & F.col("B_GROSS").isNotNull()
            & (F.col("B_GROSS") < total)
        ).select(
            "pk", "B_INST", "B_NUMBER", "B_NAME",
            F.col("B_GROSS").cast("double").alias("B_Gross_Area"),
            total.alias("Sum_Rooms_Area"),
            pro.alias("Sum_Prorated_Area"),
            nonpro.alias("Sum_NonPro_Area"),
        )
    raise KeyError(code)


def rule_frame(tables: Tables, code: str, params: RuleParams = RuleParams()) -> DataFrame:
    """One rule alone, as its typed output (``pk`` then the rule's columns)."""
    b = clean_buildings(tables.buildings)
    if code in ROW_RULES_BY_CODE:
        rule = ROW_RULES_BY_CODE[code]
        flagged = with_lookup_flags(b, tables, rule.lookups)
        return flagged.where(F.expr(rule.predicate(params))).select("pk", *rule.columns)
    if code in GROUP_RULES:
        return _group_rule(code, _key_counts(b))
    if code in SIBLING_RULES:
        return _sibling_rule(code, _sibling_frame(b, tables))
    raise KeyError(f"unknown building rule {code!r}")


def _field_sql(col: str, filled: bool) -> str:
    if not filled:
        return col
    if col in BUILDING_MEASURES:
        return f"CASE WHEN {col} IS NULL OR isnan({col}) THEN CAST(0 AS FLOAT) ELSE {col} END"
    return f"coalesce({col}, '')"


def row_findings_sql(rules, params: RuleParams, filled: bool | None = False) -> str:
    """One SQL expression giving, per row, an array with one ``(code,
    record)`` entry per rule, NULL where the rule does not fire (callers drop
    the NULLs after exploding, which keeps the projection in generated
    code).  With
    ``filled``, NULL strings become '' and NULL or NaN measures 0 in the
    record, the form reviewers receive; with None, the entry has both forms."""
    cases = []
    for r in rules:
        record = lambda filled: "to_json(named_struct(" + ", ".join(
            f"'{c}', {_field_sql(c, filled)}" for c in r.columns) + "))"
        cases.append(f"CASE WHEN {r.predicate(params)} THEN named_struct('code', '{r.code}', "
                     f"{record_forms(record, filled)}) END")
    return "array(" + ", ".join(cases) + ")"


def _suite(tables: Tables, params: RuleParams, codes, filled: bool | None, label: bool) -> DataFrame:
    codes = set(RULE_CODES if codes is None else codes)
    return run_suite(
        tables,
        [r for r in ROW_RULES if r.code in codes],
        sorted(codes & set(GROUP_RULES)),
        sorted(codes & set(SIBLING_RULES)),
        params, RULE_SEVERITY, filled, row_findings_sql, label,
    )


def building_findings(tables: Tables, params: RuleParams = RuleParams(),
                      codes=None, filled: bool = False) -> DataFrame:
    """``(pk, code, record)`` for every finding of the chosen rules (all 29 by
    default), without catalog labels; ``record`` is the JSON of the rule's
    output columns with NULL fields left out (or, with ``filled``, NULLs shown
    as 0 or '')."""
    return _suite(tables, params, codes, filled, label=False)


def validate_buildings(tables: Tables, params: RuleParams = RuleParams(),
                       filled: bool | None = False, codes=None) -> DataFrame:
    """The findings table of a building validation run:
    ``(pk, code, severity, record)``.  Severities come from the rule catalog,
    normalised (a catalog row without one gives NULL; a code the catalog lacks
    keeps the rule's own severity); rules the catalog marks inactive are
    skipped.  With ``filled``, records show NULLs as 0 or ''; with None, they
    have both forms, the second as ``filled``.  ``codes`` chooses rules."""
    return _suite(tables, params, codes, filled, label=True)


# Query entry points: each takes a session and the folder holding the tables.

def validate_building_batch(spark: SparkSession, root: str) -> DataFrame:
    return validate_buildings(Tables(spark, root))


def _rule_query(code: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return rule_frame(Tables(spark, root), code)
    query.__name__ = f"rule_{code}"
    query.__doc__ = f"Rows flagged by building rule {code}."
    return query


rule_b01a = _rule_query("b01a")
rule_b02a = _rule_query("b02a")
rule_b02b = _rule_query("b02b")
rule_b03a = _rule_query("b03a")
rule_b03b = _rule_query("b03b")
rule_b03c = _rule_query("b03c")
rule_b03d = _rule_query("b03d")
rule_b04a = _rule_query("b04a")
rule_b04b = _rule_query("b04b")
rule_b05a = _rule_query("b05a")
rule_b06a = _rule_query("b06a")
rule_b06b = _rule_query("b06b")
rule_b07a = _rule_query("b07a")
rule_b08a = _rule_query("b08a")
rule_b08b = _rule_query("b08b")
rule_b10a = _rule_query("b10a")
rule_b11a = _rule_query("b11a")
rule_b11b = _rule_query("b11b")
rule_b11c = _rule_query("b11c")
rule_b12a = _rule_query("b12a")
rule_b12b = _rule_query("b12b")
rule_b12c = _rule_query("b12c")
rule_b14a = _rule_query("b14a")
rule_b14b = _rule_query("b14b")
rule_b15a = _rule_query("b15a")
rule_b15b = _rule_query("b15b")
rule_b15c = _rule_query("b15c")
rule_b99a = _rule_query("b99a")
rule_b99b = _rule_query("b99b")
