"""The rule catalog: codes, display order, severity and the active flag.

The catalog has no predicates; it only says how serious each coded finding is
and whether the rule is in use.  Severities are typed by hand and come in many
spellings, so they are normalised before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions import lookup_text

# Misspelt severities in the catalog and the spelling they stand for.
SEVERITY_SPELLINGS = {"explaination": "explanation", "explantion": "explanation"}


def normalise_severity(c) -> F.Column:
    lowered = F.lower(F.trim(c))
    out = lowered
    for wrong, right in SEVERITY_SPELLINGS.items():
        out = F.when(lowered == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def clean_rule_catalog(rule_catalog: DataFrame) -> DataFrame:
    """One row per catalog row: ``code`` (trimmed, lower case), ``table_order``,
    normalised ``severity``, ``prefix`` (leading letters of the code) and
    ``active`` (flag exactly 'N' and the rule not marked removed)."""
    code = F.lower(F.trim("Table_Name"))
    severity = normalise_severity(F.col("Results"))
    return rule_catalog.select(
        code.alias("code"),
        F.trim("Table_Order").alias("table_order"),
        severity.alias("severity"),
        F.regexp_extract(code, r"^([a-z]*)", 1).alias("prefix"),
        F.coalesce(
            (lookup_text("Inactive") == F.lit("N"))
            & ~F.coalesce(severity == F.lit("removed"), F.lit(False)),
            F.lit(False),
        ).alias("active"),
    )


def catalog_by_code(rule_catalog: DataFrame) -> DataFrame:
    """One row per code: the catalog row with the smallest display order."""
    clean = clean_rule_catalog(rule_catalog)
    return clean.groupBy("code").agg(
        F.min_by(
            F.struct("table_order", "severity", "active"), F.col("table_order")
        ).alias("entry")
    ).select(
        "code",
        F.col("entry.table_order").alias("table_order"),
        F.col("entry.severity").alias("severity"),
        F.col("entry.active").alias("active"),
    )
