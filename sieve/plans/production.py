"""Production comparisons, promotion of approved submissions, the
production upsert and the space inventory.

A submission is approved when its latest review decisions are all
'approved'.  Promotion loads only those submissions, in the warehouse shape;
the upsert replaces each building key in production by the newest approved
version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions import concat_key, lookup_text, trim_spaces
from sieve.operators.clean import trim_strings
from sieve.plans.buildings import BUILDING_COLUMNS, BUILDING_MEASURES
from sieve.plans.submissions import normalised_decisions, submission_facts
from sieve.session import scratch_path
from sieve.sources.lookups import lookup_presets, reference_presets, scoped_banners
from sieve.sources.tables import Tables

KEY = ("B_INST", "B_YEAR", "B_NUMBER")
SINK_COLUMNS = (*BUILDING_COLUMNS, "B_KEY")


def decided_approved(approvals: DataFrame) -> DataFrame:
    """``pk`` of submissions whose latest decisions (greatest ``decided_at``) are
    all 'approved'.  One aggregate per pk: the largest ``(decided_at, not
    approved)`` pair is 'not approved' exactly when some decision at the latest
    time is not an approval."""
    return normalised_decisions(approvals).groupBy("pk").agg(
        F.max(F.struct("decided_at", (F.col("decision") != "approved").alias("blocked")))
        .alias("latest")
    ).where(~F.col("latest.blocked")).select("pk")


def approved_pks(submissions: DataFrame, approvals: DataFrame,
                 file_type: str | None = "buildings") -> DataFrame:
    """``(pk, inst_id, uploaded_at)`` of approved submissions."""
    facts = submission_facts(submissions)
    if file_type is not None:
        facts = facts.where(F.col("file_type") == file_type)
    return facts.join(decided_approved(approvals), "pk").select("pk", "inst_id", "uploaded_at")


def sink_shape(buildings: DataFrame) -> DataFrame:
    """Building rows in the warehouse shape: trimmed text, measures as double,
    and ``B_KEY``."""
    b = trim_strings(buildings.select("pk", *BUILDING_COLUMNS))
    cols = [F.col(c).cast("double").alias(c) if c in BUILDING_MEASURES else F.col(c)
            for c in BUILDING_COLUMNS]
    return b.select("pk", *cols, concat_key(*KEY).alias("B_KEY"))


def approved_buildings(tables: Tables) -> DataFrame:
    """Rows of approved buildings submissions in the sink shape, with the
    submission's pk and institution."""
    ok = approved_pks(tables.submissions, tables.approvals).select("pk", "inst_id")
    return sink_shape(tables.buildings).join(ok, "pk").select("pk", "inst_id", *SINK_COLUMNS)


def loadable_rows(approved: DataFrame, uploaded: DataFrame) -> DataFrame:
    """``(pk, B_INST, B_YEAR, B_NUMBER, row)`` of the approved rows that production
    takes: those with a full key that occurs once within its pk.  ``row`` has the
    sink's columns and ``uploaded_at``."""
    a = approved.join(uploaded.select("pk", "uploaded_at"), "pk")
    a = a.where(F.col("B_INST").isNotNull() & (F.col("B_INST") != "")
                & F.col("B_YEAR").isNotNull() & (F.col("B_YEAR") != "")
                & F.col("B_NUMBER").isNotNull() & (F.col("B_NUMBER") != ""))
    return a.groupBy("pk", *KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.first(F.struct("uploaded_at", *SINK_COLUMNS)).alias("row"),
    ).where(F.col("n") == 1).drop("n")


def upsert_registry(registry: DataFrame, approved: DataFrame, uploaded: DataFrame,
                    load_time=None) -> DataFrame:
    """The registry after merging approved rows, one current row per key.

    Candidate rows have no blank key part and a key that occurs once within
    its pk; the winner per key is the candidate of the latest upload (ties:
    larger pk).  Registry rows of winning keys are replaced by the winner,
    except that a winner already loaded from the same pk keeps its registry
    row, so a rerun changes nothing.  Both steps are aggregates and joins on
    the key; nothing is ranked within a hot key."""
    load_time = F.current_timestamp() if load_time is None else load_time
    per_pk = loadable_rows(approved, uploaded)
    winners = per_pk.groupBy(*KEY).agg(
        F.max_by(F.struct("pk", "row"), F.struct("row.uploaded_at", "pk")).alias("w")
    ).select(*[F.col(f"w.row.{c}").alias(c) for c in SINK_COLUMNS], F.col("w.pk").alias("pk"))
    reg = registry.select(*SINK_COLUMNS, "pk", "loaded_at").withColumns(
        {f"_k_{c}": trim_spaces(c) for c in KEY})
    w_keys = winners.select(*[F.col(c).alias(f"_w_{c}") for c in KEY], F.col("pk").alias("_w_pk"))
    cond = ((F.col("_k_B_INST") == F.col("_w_B_INST")) & (F.col("_k_B_YEAR") == F.col("_w_B_YEAR"))
            & (F.col("_k_B_NUMBER") == F.col("_w_B_NUMBER")))
    # Registry rows of keys that are not being replaced stay as they are.
    untouched = reg.join(w_keys, cond, "left_anti").select(*SINK_COLUMNS, "pk", "loaded_at")
    # A winner that production already holds from the same pk keeps its
    # original load time, so loading the same approvals twice changes nothing.
    prior = reg.join(w_keys, cond & (F.col("pk") == F.col("_w_pk"))).groupBy(
        *[f"_w_{c}" for c in KEY], "_w_pk").agg(F.min("loaded_at").alias("_prior_loaded"))
    fresh = winners.join(
        prior,
        (F.col("B_INST") == F.col("_w_B_INST")) & (F.col("B_YEAR") == F.col("_w_B_YEAR"))
        & (F.col("B_NUMBER") == F.col("_w_B_NUMBER")) & (F.col("pk") == F.col("_w_pk")),
        "left",
    ).select(*SINK_COLUMNS, "pk",
             F.coalesce(F.col("_prior_loaded"), load_time).alias("loaded_at"))
    return untouched.unionByName(fresh)


def inventory(registry: DataFrame) -> DataFrame:
    """Space inventory per trimmed institution and year over distinct rows."""
    r = registry.distinct()
    number = trim_spaces("B_NUMBER")
    return r.groupBy(trim_spaces("B_INST").alias("B_INST"), trim_spaces("B_YEAR").alias("B_YEAR")).agg(
        F.count_distinct(F.when(number != "", number)).alias("n_buildings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("B_GROSS").alias("total_gross"),
        F.sum("B_REPLACE_COST").alias("total_replace_cost"),
        F.count(F.when(trim_spaces("B_OWNERSHIP") == "O", 1)).alias("n_owned"),
    )


def audit(approved: DataFrame, staged: DataFrame, loaded: DataFrame, production: DataFrame,
          rows: DataFrame) -> DataFrame:
    """Per approved submission: its rows in staging, in the warehouse and in
    production, why its other rows are not in production, and whether the
    three loads agree.

    ``approved`` has pk and inst_id; the next three are the tables that the
    loads wrote, ``rows`` the submitted buildings."""
    ok = approved.select("pk", "inst_id").distinct()
    count = lambda df, name: df.groupBy("pk").agg(F.count(F.lit(1)).alias(name))
    full = F.lit(True)
    for c in KEY:
        full = full & (F.coalesce(c, F.lit("")) != "")
    per_key = trim_strings(rows.select("pk", *KEY)).join(ok.select("pk"), "pk").groupBy("pk", *KEY).agg(
        F.count(F.lit(1)).alias("n")).withColumn("full", full)
    won = production.select("pk", *KEY, F.lit(True).alias("won")).distinct()
    fates = per_key.join(won, ["pk", *KEY], "left").groupBy("pk").agg(
        F.sum(F.when(~F.col("full"), F.col("n"))).alias("n_blank_key"),
        F.sum(F.when(F.col("full") & (F.col("n") > 1), F.col("n"))).alias("n_repeated_key"),
        F.sum(F.when(F.col("full") & (F.col("n") == 1) & F.col("won").isNull(), F.col("n")))
        .alias("n_superseded"))
    found = ok
    for table in (count(staged, "n_staged"), count(loaded, "n_loaded"), count(production, "n_merged"), fates):
        found = found.join(table, "pk", "left")
    found = found.fillna(0, [c for c in found.columns if c.startswith("n_")])
    return found.withColumn("balanced", F.expr(
        "n_staged = n_loaded AND n_loaded = n_merged + n_blank_key + n_repeated_key + n_superseded"))


# Query entry points: each takes a session and the folder holding the tables.

def lookup_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every named lookup domain as ``(domain, value)``."""
    t = Tables(spark, root)
    return lookup_presets(t.code_lists, t.institutions)


def scoped_domain(spark: SparkSession, root: str) -> DataFrame:
    """Banner codes of active institutions that occur in building submissions."""
    t = Tables(spark, root)
    return scoped_banners(t.institutions, t.buildings)


def _production_keys(registry: DataFrame, cols) -> DataFrame:
    return registry.select(*[lookup_text(c).alias(f"_p_{c}") for c in cols])


def buildings_new_to_production(spark: SparkSession, root: str) -> DataFrame:
    """Submitted buildings whose institution and number production has never
    held, in any year."""
    t = Tables(spark, root)
    b = trim_strings(t.buildings.select("pk", "B_INST", "B_YEAR", "B_NUMBER", "B_NAME"))
    b = b.where((F.col("B_INST") != "") & (F.col("B_NUMBER") != ""))
    prod = _production_keys(t.building_registry, ("B_INST", "B_NUMBER")).distinct()
    cond = (F.col("B_INST") == F.col("_p_B_INST")) & (F.col("B_NUMBER") == F.col("_p_B_NUMBER"))
    return b.join(prod, cond, "left_anti").select("pk", "B_INST", "B_YEAR", "B_NUMBER", "B_NAME")


def buildings_already_in_production(spark: SparkSession, root: str) -> DataFrame:
    """Submitted buildings whose institution, year and number are already
    loaded, with the number of production rows holding them.  Production is
    pre-aggregated to one row per key before the join."""
    t = Tables(spark, root)
    b = trim_strings(t.buildings.select("pk", *KEY))
    b = b.where((F.col("B_INST") != "") & (F.col("B_YEAR") != "") & (F.col("B_NUMBER") != ""))
    prod = _production_keys(t.building_registry, KEY).groupBy(
        *[f"_p_{c}" for c in KEY]).agg(F.count(F.lit(1)).alias("n_loaded"))
    cond = ((F.col("B_INST") == F.col("_p_B_INST")) & (F.col("B_YEAR") == F.col("_p_B_YEAR"))
            & (F.col("B_NUMBER") == F.col("_p_B_NUMBER")))
    return b.join(prod, cond).select("pk", *KEY, "n_loaded")


def promote_approved(spark: SparkSession, root: str) -> DataFrame:
    """Rows of approved buildings submissions in the warehouse shape."""
    return approved_buildings(Tables(spark, root))


def production_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The production building table after merging approved submissions."""
    t = Tables(spark, root)
    ok = approved_pks(t.submissions, t.approvals)
    approved = sink_shape(t.buildings).join(ok.select("pk"), "pk")
    return upsert_registry(t.building_registry, approved, ok)


def promotion_audit(spark: SparkSession, root: str) -> DataFrame:
    """Load the approved submissions into fresh tables, and reconcile the rows
    that each load wrote."""
    t = Tables(spark, root)
    written = {}
    for name, load in (("staged", promote_approved(spark, root)), ("production", production_upsert(spark, root))):
        path = scratch_path(spark, name)
        load.write.parquet(path)
        written[name] = spark.read.parquet(path)
    path = scratch_path(spark, "loaded")
    written["staged"].write.parquet(path)
    return audit(approved_pks(t.submissions, t.approvals), written["staged"], spark.read.parquet(path),
                 written["production"], t.buildings)


def space_inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Production space inventory per institution and year."""
    return inventory(Tables(spark, root).building_registry)


def reference_lookup_presets(spark: SparkSession, root: str) -> DataFrame:
    """The named student, institution and county lookups as one table."""
    return reference_presets(Tables(spark, root))
