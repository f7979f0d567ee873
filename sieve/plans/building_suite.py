"""The fused building validation as one Spark SQL statement.

The whole suite -- lookup domains, row rules, group rules, sibling-room rules
and the catalog labels -- is one query over DataFrame parameters, so Spark
analyses and optimises it once and shares scans and exchanges between the
rules.  Its pieces:

* ``b``: the trimmed building rows;
* ``dom_*``: distinct active codes of each lookup, broadcast when the lookup
  table's row count proves them small;
* ``row_found``: every row rule evaluated in one projection, each row giving
  an array with one entry per rule (exploded, NULL entries dropped after the
  explode so the projection stays in generated code);
* ``key_counts``: one aggregation with grouping sets at the three grains of
  the group rules, so they share a single shuffle;
* ``room_totals``: rooms aggregated per building key and batch *before* the
  one join to the buildings of the same batch, which yields both sibling
  rules from a single pass;
* ``catalog``: one row per rule code with its severity and active flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sieve.sources.lookups import BROADCAST_MAX_ROWS
from sieve.sources.tables import Tables

BUILDING_COLUMNS = (
    "B_INST", "B_LOCATION", "B_OWNERSHIP", "B_YEAR", "B_NAME", "B_NUMBER", "B_SNAME",
    "B_YEAR_CONS", "B_YEAR_REM", "B_REPLACE_COST", "B_CONDITION", "B_GROSS",
    "B_COST_MYR", "B_RSKNBR", "B_AUX",
)
MEASURES = ("B_REPLACE_COST", "B_GROSS", "B_COST_MYR")
LOOKUP_COLUMNS = {
    "institution": ("B_INST", "_inst_known"),
    "building_location": ("B_LOCATION", "_location_known"),
    "building_ownership": ("B_OWNERSHIP", "_ownership_known"),
    "building_condition": ("B_CONDITION", "_condition_known"),
}


def _lookup_text(col: str) -> str:
    return f"nullif(trim({col}), 'NULL')"


def _domain_sql(lookup: str) -> str:
    if lookup == "institution":
        return (f"SELECT DISTINCT {_lookup_text('I_ID')} AS v FROM {{institutions}} "
                f"WHERE {_lookup_text('Inactive')} <> 'Y' AND {_lookup_text('I_ID')} IS NOT NULL")
    return (f"SELECT DISTINCT {_lookup_text('code')} AS v FROM {{code_lists}} "
            f"WHERE {_lookup_text('list_name')} = '{lookup}' "
            f"AND {_lookup_text('inactive')} = 'N' AND {_lookup_text('code')} IS NOT NULL")


def record_forms(record, filled: bool | None) -> str:
    """The ``record`` entry of a finding's ``named_struct``, from a function that
    gives it with NULLs left out or filled; both, the second as ``filled``, when
    ``filled`` is None."""
    if filled is None:
        return f"'record', {record(False)}, 'filled', {record(True)}"
    return f"'record', {record(filled)}"


def _record(fields, filled: bool | None, numeric=()) -> str:
    """``to_json(named_struct(...))`` of the given ``(name, expression)``
    pairs; filled, NULL text becomes '' and NULL numbers 0."""
    def record(filled: bool) -> str:
        blank = lambda name: "0" if name in numeric else "''"
        parts = (f"'{n}', " + (f"coalesce({e}, {blank(n)})" if filled else e) for n, e in fields)
        return f"to_json(named_struct({', '.join(parts)}))"

    return record_forms(record, filled)


def suite_sql(row_rules, group_codes, sibling_codes, params, severities: dict,
              broadcast_lookups: bool, broadcast_catalog: bool, filled: bool | None,
              row_findings_sql, label: bool = True) -> str:
    """The SQL text of the fused suite for the chosen rules; with ``label``
    the findings carry their catalog severity and rules the catalog marks
    inactive are dropped.  ``filled`` is that of :func:`record_forms`."""
    forms = ("record", "filled") if filled is None else ("record",)
    found = ", ".join(["pk", "f.code AS code", *(f"f.{c} AS {c}" for c in forms)])
    records = ", ".join(forms)
    trimmed = ", ".join(c if c in MEASURES else f"trim({c}) AS {c}" for c in BUILDING_COLUMNS)
    ctes = [f"b AS (SELECT pk, {trimmed} FROM {{buildings}})"]
    parts = []
    lookups = sorted({lk for r in row_rules for lk in r.lookups})
    if row_rules:
        joins, flags = [], []
        for lk in lookups:
            col, flag = LOOKUP_COLUMNS[lk]
            ctes.append(f"dom_{lk} AS ({_domain_sql(lk)})")
            joins.append(f"LEFT JOIN dom_{lk} ON b.{col} = dom_{lk}.v")
            flags.append(f"dom_{lk}.v IS NOT NULL AS {flag}")
        hint = (f"/*+ BROADCAST({', '.join(f'dom_{lk}' for lk in lookups)}) */ "
                if lookups and broadcast_lookups else "")
        ctes.append(
            f"flagged AS (SELECT {hint}b.*{''.join(', ' + f for f in flags)} "
            f"FROM b {' '.join(joins)})")
        ctes.append(
            f"row_found AS (SELECT {found} FROM flagged "
            f"LATERAL VIEW explode({row_findings_sql(row_rules, params, filled)}) t AS f "
            "WHERE f IS NOT NULL)")
        parts.append(f"SELECT pk, code, {records} FROM row_found")
    if group_codes:
        # One aggregation at three grains (grouping_id 0: institution, year
        # and number; 2: institution and number; 3: institution), so the
        # three group rules share a single shuffle of the building keys.
        ctes.append(
            "key_counts AS (SELECT pk, B_INST, B_YEAR, B_NUMBER, grouping_id() AS g, "
            "count(1) AS n, count(CASE WHEN B_OWNERSHIP = 'L' THEN 1 END) AS leased FROM b "
            "GROUP BY pk, B_INST, B_YEAR, B_NUMBER GROUPING SETS ("
            "(pk, B_INST, B_YEAR, B_NUMBER), (pk, B_INST, B_NUMBER), (pk, B_INST)))")
        cases = []
        if "b99a" in group_codes:
            rec = _record([("B_INST", "B_INST"), ("B_YEAR", "B_YEAR"), ("B_NUMBER", "B_NUMBER"),
                           ("B_KEY", "concat(B_INST, B_YEAR, B_NUMBER)"), ("count", "n")],
                          filled, numeric=("count",))
            cases.append(f"CASE WHEN g = 0 AND n > 1 THEN named_struct('code', 'b99a', "
                         f"{rec}) END")
        if "b06b" in group_codes:
            rec = _record([("B_INST", "B_INST"), ("B_NUMBER", "B_NUMBER"), ("count", "n")],
                          filled, numeric=("count",))
            cases.append(f"CASE WHEN g = 2 AND n > 1 THEN named_struct('code', 'b06b', "
                         f"{rec}) END")
        if "b03c" in group_codes:
            rec = _record([("B_INST", "B_INST"), ("LEASE_SPACE", "leased")], filled,
                          numeric=("LEASE_SPACE",))
            cases.append(f"CASE WHEN g = 3 AND leased > 0 THEN named_struct('code', 'b03c', "
                         f"{rec}) END")
        ctes.append(
            f"group_found AS (SELECT {found} FROM key_counts "
            f"LATERAL VIEW explode(array({', '.join(cases)})) t AS f WHERE f IS NOT NULL)")
        parts.append(f"SELECT pk, code, {records} FROM group_found")
    if sibling_codes:
        ctes.append("batches AS (SELECT DISTINCT pk, batch_id FROM {submissions})")
        ctes.append(
            "room_keys AS (SELECT pk, trim(R_INST) AS ri, trim(R_YEAR) AS ry, "
            "trim(R_BUILD_NUMBER) AS rn, "
            "sum(CASE WHEN R_NUMBER IS NOT NULL AND trim(R_NUMBER) <> '' THEN 1 ELSE 0 END) AS numbered, "
            "sum(CASE WHEN coalesce(trim(R_PRORATION) = 'Y', false) "
            "THEN coalesce(R_PRORATED_AREA, 0) ELSE 0 END) AS pro, "
            "sum(CASE WHEN coalesce(trim(R_PRORATION) = 'Y', false) "
            "THEN 0 ELSE coalesce(R_AREA, 0) END) AS nonpro "
            "FROM {rooms} GROUP BY pk, trim(R_INST), trim(R_YEAR), trim(R_BUILD_NUMBER))")
        ctes.append(
            "room_totals AS (SELECT s.batch_id, ri, ry, rn, sum(numbered) AS numbered, "
            "sum(pro) AS pro, sum(nonpro) AS nonpro FROM room_keys r JOIN batches s ON r.pk = s.pk "
            "WHERE ri IS NOT NULL AND ry IS NOT NULL AND rn IS NOT NULL "
            "GROUP BY s.batch_id, ri, ry, rn)")
        ctes.append(
            "sib AS (SELECT bb.*, coalesce(t.numbered, 0) AS numbered, "
            "CAST(coalesce(t.pro, 0) AS DOUBLE) AS pro, CAST(coalesce(t.nonpro, 0) AS DOUBLE) AS nonpro "
            "FROM (SELECT b.pk, B_INST, B_YEAR, B_NUMBER, B_NAME, B_LOCATION, B_OWNERSHIP, B_GROSS, "
            "s.batch_id FROM b LEFT JOIN batches s ON b.pk = s.pk) bb "
            "LEFT JOIN room_totals t ON bb.batch_id = t.batch_id AND bb.B_INST = t.ri "
            "AND bb.B_YEAR = t.ry AND bb.B_NUMBER = t.rn)")
        cases = []
        if "b12c" in sibling_codes:
            rec = _record([("B_INST", "B_INST"), ("B_NUMBER", "B_NUMBER"), ("B_NAME", "B_NAME"),
                           ("B_Gross_Area", "CAST(B_GROSS AS DOUBLE)"),
                           ("Sum_Rooms_Area", "pro + nonpro"), ("Sum_Prorated_Area", "pro"),
                           ("Sum_NonPro_Area", "nonpro")], filled,
                          numeric=("B_Gross_Area", "Sum_Rooms_Area", "Sum_Prorated_Area",
                                   "Sum_NonPro_Area"))
            cases.append(
                "CASE WHEN B_OWNERSHIP = 'O' AND B_GROSS IS NOT NULL AND B_GROSS < pro + nonpro "
                f"THEN named_struct('code', 'b12c', {rec}) END")
        if "b99b" in sibling_codes:
            rec = _record([("B_INST", "B_INST"), ("B_LOCATION", "B_LOCATION"),
                           ("B_OWNERSHIP", "B_OWNERSHIP"), ("B_NUMBER", "B_NUMBER")], filled)
            cases.append(f"CASE WHEN numbered = 0 THEN named_struct('code', 'b99b', {rec}) END")
        ctes.append(
            f"sib_found AS (SELECT {found} FROM sib "
            f"LATERAL VIEW explode(array({', '.join(cases)})) t AS f WHERE f IS NOT NULL)")
        parts.append(f"SELECT pk, code, {records} FROM sib_found")
    ctes.append("findings AS (" + " UNION ALL ".join(parts) + ")")
    if not label:
        return "WITH " + ",\n".join(ctes) + f"\nSELECT pk, code, {records} FROM findings"
    severity = (
        "CASE WHEN lower(trim(Results)) IN ('explaination', 'explantion') THEN 'explanation' "
        "ELSE lower(trim(Results)) END")
    ctes.append(
        "catalog AS (SELECT code, min_by(named_struct('severity', severity, 'active', active), "
        "table_order) AS e FROM (SELECT lower(trim(Table_Name)) AS code, trim(Table_Order) AS "
        f"table_order, {severity} AS severity, coalesce({_lookup_text('Inactive')} = 'N' "
        f"AND NOT coalesce({severity} = 'removed', false), false) AS active "
        "FROM {rule_catalog}) GROUP BY code)")
    default = ", ".join(f"'{c}', '{s}'" for c, s in sorted(severities.items()))
    hint = "/*+ BROADCAST(catalog) */ " if broadcast_catalog else ""
    return (
        "WITH " + ",\n".join(ctes) + "\n"
        f"SELECT {hint}f.pk, f.code, CASE WHEN catalog.code IS NULL THEN map({default})[f.code] "
        f"ELSE catalog.e.severity END AS severity, {', '.join(f'f.{c}' for c in forms)} "
        "FROM findings f LEFT JOIN catalog ON f.code = catalog.code "
        "WHERE coalesce(catalog.e.active, true)"
    )


def run_suite(tables: Tables, row_rules, group_codes, sibling_codes, params, severities,
              filled: bool | None, row_findings_sql, label: bool = True) -> DataFrame:
    """The findings table ``(pk, code, severity, record)`` of the chosen
    rules, planned as one statement."""
    small_lookups = all(tables.row_count(t) <= BROADCAST_MAX_ROWS
                        for t in ("code_lists", "institutions"))
    small_catalog = tables.row_count("rule_catalog") <= BROADCAST_MAX_ROWS
    text = suite_sql(row_rules, group_codes, sibling_codes, params, severities,
                     small_lookups, small_catalog, filled, row_findings_sql, label)
    frames = {"buildings": tables.buildings, "institutions": tables.institutions,
              "code_lists": tables.code_lists, "rule_catalog": tables.rule_catalog}
    if sibling_codes:
        frames.update(rooms=tables.rooms, submissions=tables.submissions)
    return tables.spark.sql(text, **frames)
