"""Person records: manifest routing into master-person (MPI) and DI outputs,
and clustering of records that describe the same person.

The column manifest is configuration: a handful of rows naming, for each
source column, its MPI and DI output names.  It is read on the driver to
build two projections; the person data itself never leaves the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.functions import lookup_text, two_layout_date
from sieve.operators.components import connected_components
from sieve.session import checkpoint_root
from sieve.sources.tables import Tables

ROW_KEY = "pk"


def data_column_name(label: str) -> str:
    """The data column of a manifest label: lower case, each run of
    non-alphanumeric characters made one '_', no '_' at either end."""
    return re.sub(r"[^0-9a-z]+", "_", label.lower()).strip("_")


def manifest_routes(manifest: DataFrame, source_table: str, columns) -> tuple[list, list]:
    """``(mpi, di)`` lists of ``(data column, output name)`` in manifest
    position order.  A column set for both goes to MPI; a column with neither
    output, or absent from the data, is skipped.  Raises when two labels
    sanitise to the same data column."""
    rows = (
        manifest.where(F.trim("source_table") == source_table)
        .select("position", "column_name", lookup_text("mpi_output").alias("mpi"),
                lookup_text("di_output").alias("di"))
        .distinct()
        .orderBy("position")
        .collect()
    )
    seen: dict[str, tuple] = {}
    mpi, di = [], []
    present = set(columns)
    for r in rows:
        name = data_column_name(r["column_name"])
        route_of = (r["column_name"], r["mpi"], r["di"])
        if name in seen:
            # A repeated manifest row adds nothing; two different rows for
            # one data column are a conflict.
            if seen[name] == route_of:
                continue
            raise ValueError(f"manifest labels {seen[name][0]!r} and {r['column_name']!r} "
                             f"both name column {name!r}")
        seen[name] = route_of
        if name not in present:
            continue
        if r["mpi"]:
            mpi.append((name, r["mpi"]))
        elif r["di"]:
            di.append((name, r["di"]))
    return mpi, di


def route(records: DataFrame, manifest: DataFrame, source_table: str = "person_records",
          row_key: str = ROW_KEY) -> tuple[DataFrame, DataFrame]:
    """The MPI and DI projections of a person table; both carry ``row_key``
    so they rejoin to the input."""
    mpi, di = manifest_routes(manifest, source_table, records.columns)
    mpi_cols = [F.col(src).alias(dst) for src, dst in mpi]
    di_cols = [F.col(src).alias(dst) for src, dst in di]
    return records.select(row_key, *mpi_cols), records.select(row_key, *di_cols)


def normalised_people(records: DataFrame, *kept: str) -> DataFrame:
    """Per record: the columns ``kept`` (default: pk), the SSN's digits when there are exactly nine, and, when all
    three are known, trimmed lower-case names with the parsed birth date, as a
    key of three parts and as text."""
    digits = F.regexp_replace(F.col("ssn"), r"[^0-9]", "")
    first = F.lower(F.trim("first_name"))
    last = F.lower(F.trim("last_name_surname"))
    dob = two_layout_date("date_of_birth")
    known = (first != "") & (last != "") & dob.isNotNull()
    return records.select(
        *(kept or ("pk",)),
        F.when(F.length(digits) == 9, digits).alias("ssn_key"),
        F.when(known, F.struct(last.alias("last"), first.alias("first"), dob.alias("dob")))
        .alias("person"),
        F.when(known, F.concat_ws("|", last, first, F.date_format(dob, "yyyy-MM-dd")))
        .alias("name_key"),
    )


def connected_records(people: DataFrame) -> DataFrame:
    """``people`` with a record number ``rid`` and the ``label`` of its cluster.

    Records with the same SSN, or the same name and birth date, are linked with
    the first of them, which is one row per record and key however many share
    it.  Clusters are the connected components of these links."""
    recs = people.withColumn("rid", F.monotonically_increasing_id()).checkpoint()
    links = None
    for key in ("ssn_key", "person"):
        keyed = recs.where(F.col(key).isNotNull()).select("rid", F.col(key).alias("key"))
        heads = keyed.groupBy("key").agg(F.min("rid").alias("head"))
        own = keyed.join(heads, "key").select("rid", "head")
        links = own if links is None else links.union(own)
    found = connected_components(links, "rid", "head")
    return recs.join(found.withColumnRenamed("node", "rid"), "rid", "left").withColumn(
        "label", F.coalesce("component", "rid")).drop("component")


def clusters(records: DataFrame) -> DataFrame:
    """One row per cluster of two or more records."""
    checkpoint_root(records.sparkSession)
    return connected_records(normalised_people(records)).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("pk").alias("n_submissions"),
        F.count_distinct("ssn_key").alias("n_ssn"),
        F.min("ssn_key").alias("ssn"),
        F.min("name_key").alias("name_key"),
    ).where(F.col("n_records") >= 2).drop("label")


def created_and_matched(records: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per submission: its records, the persons among them, and how many of
    these no earlier submission had (created) or had (matched).

    Persons are the clusters over all records, single ones included, so what a
    later record links is one person from the start.  Submissions go by their
    first upload, those missing from the log last."""
    checkpoint_root(records.sparkSession)
    uploaded = submissions.groupBy("pk").agg(F.min("uploaded_at").alias("at"))
    found = connected_records(normalised_people(records)).groupBy("pk", "label").agg(
        F.count(F.lit(1)).alias("n")).join(uploaded, "pk", "left").withColumn(
        "turn", F.struct(F.col("at").isNull().alias("unknown"), "at", "pk"))
    first = found.groupBy("label").agg(F.min("turn").alias("first"))
    created = F.count_if(F.col("first.pk") == F.col("pk"))
    persons = F.count(F.lit(1))
    return found.join(first, "label").groupBy("pk").agg(
        F.sum("n").alias("n_records"), persons.alias("n_persons"), created.alias("n_created"),
        (persons - created).alias("n_matched"))


def person_ids(records: DataFrame) -> DataFrame:
    """``records`` with ``person_id``.  The id comes from the person's records
    alone (equal ones are numbered), so a rerun keeps every id."""
    checkpoint_root(records.sparkSession)
    text = F.sha2(F.to_json(F.struct(*sorted(records.columns)), {"ignoreNullFields": "false"}), 256)
    keyed = connected_records(normalised_people(records, *records.columns)).withColumn("text", text)
    copy = F.row_number().over(Window.partitionBy("text").orderBy("rid"))
    ids = keyed.withColumn("own", F.sha2(F.concat_ws("#", "text", copy), 256))
    first = ids.groupBy("label").agg(F.min("own").alias("person_id"))
    return ids.join(first, "label").select(*records.columns, "person_id")


# Query entry points: each takes a session and the folder holding the tables.

def create_and_match_persons(spark: SparkSession, root: str) -> DataFrame:
    """Persons that each submission created or matched in the master index."""
    t = Tables(spark, root)
    return created_and_matched(t.person_records, t.submissions)


def route_person_records(spark: SparkSession, root: str) -> DataFrame:
    """The MPI output of the manifest routing of person records."""
    t = Tables(spark, root)
    return route(t.person_records, t.column_manifest)[0]


def person_di_split(spark: SparkSession, root: str) -> DataFrame:
    """The DI output of the manifest routing of person records."""
    t = Tables(spark, root)
    return route(t.person_records, t.column_manifest)[1]


def person_match(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of person records that describe the same person."""
    return clusters(Tables(spark, root).person_records)
