"""The master person index, grown submission by submission.

The index knows which person each SSN, and each name with birth date, belongs to.
New submissions are taken in their order of upload.  A record whose keys are all
new makes a person; one whose keys belong to several persons shows that they are
the same, and the person known longest keeps its id.  Every such merge is logged,
and nothing else ever changes an id.

A run reads only the persons that its records touch.  What it changes lies under
its number, and the list of submissions taken in is written last: until then the
run doesn't count, and the next one takes the same number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sieve.operators.components import connected_components
from sieve.plans.persons import manifest_routes, normalised_people
from sieve.session import checkpoint_root, scratch_path
from sieve.sources.tables import Tables
from sieve.streaming.state import current_state, epochs, write_epoch, write_state, written_epochs

_ROWS = ["unknown", "at", "pk", "ssn", "name", "person_id", "n"]
_MERGES = ("pk bigint, kept_since bigint, lost_since bigint, n_lost bigint, kept_id string, lost_id string, "
           "now_id string")
_CHANGES = ("kind string, pk bigint, kept_since bigint, lost_since bigint, n_lost bigint, kept_id string, "
            "lost_id string, key string, person_id string, unknown boolean, at bigint, n_records bigint")


def _replay(rows: pd.DataFrame) -> pd.DataFrame:
    """Take in the new records of persons that are linked, in order of upload.
    Rows with a ``person_id`` are what the index knows of one of their keys."""
    above: dict[str, str] = {}

    def top(key: str) -> str:
        while above.setdefault(key, key) != key:
            above[key] = key = above[above[key]]
        return key

    def join(keys: list[str]) -> tuple[str, set[str]]:
        tops = {top(k) for k in keys}
        first = min(tops)
        above.update(dict.fromkeys(tops, first))
        return first, tops

    persons: dict[str, tuple] = {}  # by their top key: known since, records, id
    changes, known, new = [], defaultdict(list), defaultdict(list)
    for unknown, at, pk, ssn, name, person, n in rows[_ROWS].itertuples(index=False, name=None):
        keys = [k for k in (ssn, name) if isinstance(k, str)]
        turn = (bool(unknown), 0 if pd.isna(at) else int(at), int(pk))
        if isinstance(person, str):
            known[turn, int(n), person] += keys
        else:
            new[turn].append((keys, int(n)))
    for (since, n, person), keys in known.items():
        persons[join(keys)[0]] = (since, n, person)
    for turn in sorted(new):
        met: dict[str, list] = {}  # by top key: the persons met, new records, smallest key
        for keys, n in new[turn]:
            first, tops = join(keys)
            before, records, least = [], n, min(keys)
            for t in tops:
                if t in persons:
                    before.append(persons.pop(t))
                if t in met:
                    others, more, key = met.pop(t)
                    before, records, least = before + others, records + more, min(least, key)
            met[first] = [before, records, least]
        for first, (before, records, least) in met.items():
            made = (turn, 0, sha256(f"{turn[2]}|{least}".encode()).hexdigest())
            kept, *lost = sorted(before, key=lambda p: (p[0], -p[1], p[2])) or [made]
            changes += [{"kind": "merge", "pk": turn[2], "kept_since": kept[0][2], "lost_since": since[2], "n_lost": n,
                         "kept_id": kept[2], "lost_id": person, "key": first} for since, n, person in lost]
            persons[first] = (kept[0], records + kept[1] + sum(n for _, n, _ in lost), kept[2])
    for merge in changes:  # whose the lost person's records are by now
        merge["person_id"] = persons[top(merge["key"])][2]
    changes += [{"kind": "key", "key": key, "person_id": persons[top(key)][2]} for key in list(above)]
    changes += [{"kind": "person", "person_id": person, "unknown": since[0], "at": since[1], "pk": since[2],
                 "n_records": n} for since, n, person in persons.values()]
    names = [field.split()[0] for field in _CHANGES.split(", ")]
    return pd.DataFrame([[c.get(name) for name in names] for c in changes], columns=names, dtype=object)


def _replay_all(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """:func:`_replay` for rows in order of their ``component``.  Persons that nothing
    links don't affect each other, so many are taken at once; only the last
    component of a batch waits for its other rows."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        if rows.empty:
            continue
        last = rows["component"].iloc[-1]
        if (held or [rows])[0]["component"].iloc[0] != last:
            open_rows = rows["component"] == last
            yield _replay(pd.concat([*held, rows[~open_rows]]))
            held, rows = [], rows[open_rows]
        held.append(rows)
    if held:
        yield _replay(pd.concat(held))


def _with_keys(records: DataFrame) -> DataFrame:
    """Records with the keys that link them, ``ssn`` and ``name``, and a number."""
    columns = [c for c in records.columns if c != "ssn"]
    people = normalised_people(records, *columns)
    return people.select(*columns, F.concat(F.lit("s:"), "ssn_key").alias("ssn_key"),
                         F.concat(F.lit("n:"), F.to_json("person")).alias("name_key"))


def grow_index(new: DataFrame, keys: DataFrame | None, persons: DataFrame | None) -> DataFrame:
    """The changes that new records bring: merges, and the new state of every key
    and person they touch.

    ``new`` has ``unknown, at, pk`` (the order of submissions), ``ssn_key`` and
    ``name_key``; ``keys`` and ``persons`` are the index so far.  Equal records of a
    submission are counted before they are moved, so one task holds no more of a
    person than its keys in each submission."""
    counted = new.where("ssn_key IS NOT NULL OR name_key IS NOT NULL").groupBy(
        "unknown", "at", "pk", F.col("ssn_key").alias("ssn"), F.col("name_key").alias("name")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("person_id", F.lit(None).cast("string")).checkpoint()
    links = counted.select(F.coalesce("ssn", "name").alias("a"), F.coalesce("name", "ssn").alias("b")).distinct()
    rows = counted.select(*_ROWS)
    if keys is not None:
        asked = links.select(F.col("a").alias("key")).union(links.select("b")).distinct()
        touched = keys.join(asked, "key").join(persons, "person_id").checkpoint()
        links = links.union(touched.select("key", F.concat(F.lit("p:"), "person_id")))
        rows = rows.unionByName(touched.select(
            "unknown", "at", "pk", F.col("key").alias("ssn"), F.lit(None).cast("string").alias("name"), "person_id",
            F.col("n_records").alias("n")))
    groups = connected_components(links).withColumnRenamed("node", "key")
    return rows.withColumn("key", F.coalesce("ssn", "name")).join(groups, "key").select("component", *_ROWS).repartition(
        "component").sortWithinPartitions("component").mapInPandas(_replay_all, _CHANGES)


def run_person_index(spark: SparkSession, tables: Tables, out: str) -> int | None:
    """Take the submissions that the index doesn't have yet into it, and write the
    DI columns of their records with the person each belongs to.  Returns the run's
    number, or None if there was nothing new."""
    checkpoint_root(spark)
    done = max(written_epochs(spark, f"{out}/submissions"), default=-1)
    run = done + 1
    records = tables.person_records
    state = lambda name, key: current_state(spark, f"{out}/{name}", [key], done) if run else None
    if run:
        taken = epochs(spark, f"{out}/submissions").select("pk")
        records = records.join(taken, "pk", "left_anti")
        if records.isEmpty():
            return None
    uploaded = tables.submissions.groupBy("pk").agg(F.min(F.unix_micros("uploaded_at")).alias("at"))
    di = [c for c, _ in manifest_routes(tables.column_manifest, "person_records", records.columns)[1] if c != "ssn"]
    text = F.sha2(F.to_json(F.struct(*sorted(records.columns)), {"ignoreNullFields": "false"}), 256)
    new = _with_keys(records.withColumn("text", text)).join(uploaded, "pk", "left").withColumn(
        "unknown", F.col("at").isNull()).select("pk", "unknown", "at", "ssn_key", "name_key", "text", *di).checkpoint()
    keys, persons = state("keys", "key"), state("persons", "person_id")
    changes = grow_index(new, keys, persons).checkpoint()

    merges = changes.where("kind = 'merge'").select(
        "pk", "kept_since", "lost_since", "n_lost", "kept_id", "lost_id", F.col("person_id").alias("now_id"))
    moved = changes.where("kind = 'key'").select("key", "person_id")
    if keys is not None:
        rest = keys.join(moved.select("key"), "key", "left_anti")
        moved = moved.unionByName(rest.join(merges, F.col("person_id") == F.col("lost_id")).select(
            "key", F.col("now_id").alias("person_id")))
    # Nothing links a record without keys, so equal ones are numbered.
    copy = F.row_number().over(Window.partitionBy("text").orderBy("pk"))
    alone = new.where("ssn_key IS NULL AND name_key IS NULL").withColumn(
        "person_id", F.sha2(F.concat_ws("#", "text", copy), 256)).checkpoint()
    now = changes.where("kind = 'person'").select("person_id", "unknown", "at", "pk", "n_records", F.lit(True).alias("alive"))
    made = alone.select("person_id", "unknown", "at", "pk", F.lit(1).cast("bigint").alias("n_records"), F.lit(True).alias("alive"))
    gone = merges.select(F.col("lost_id").alias("person_id"), F.lit(None).cast("boolean").alias("unknown"),
                         F.lit(None).cast("bigint").alias("at"), F.col("lost_since").alias("pk"),
                         F.col("n_lost").alias("n_records"), F.lit(False).alias("alive"))
    known = new.where("ssn_key IS NOT NULL OR name_key IS NOT NULL").withColumn("key", F.coalesce("ssn_key", "name_key"))
    owners = changes.where("kind = 'key'").select("key", "person_id")
    write_epoch(known.join(owners, "key").select("pk", "person_id", *di).unionByName(
        alone.select("pk", "person_id", *di)), run, f"{out}/di")
    write_epoch(merges, run, f"{out}/merges")
    write_state(moved, run, f"{out}/keys", ["key"])
    write_state(now.unionByName(made).unionByName(gone), run, f"{out}/persons", ["person_id"])
    write_epoch(new.select("pk").distinct(), run, f"{out}/submissions")
    return run


def persons_known(spark: SparkSession, out: str) -> DataFrame:
    """The index: one row per person with its id, the submission it is known since
    and its number of records."""
    done = max(written_epochs(spark, f"{out}/submissions"), default=-1)
    persons = current_state(spark, f"{out}/persons", ["person_id"], done)
    if persons is None:
        return spark.createDataFrame([], "person_id string, since bigint, n_records bigint")
    return persons.where("alive").select("person_id", F.col("pk").alias("since"), "n_records")


def merge_log(spark: SparkSession, out: str) -> DataFrame:
    """Every merge of complete runs: the submission that showed it, both ids, and the
    id that the lost person's records had at the end of that run."""
    done = max(written_epochs(spark, f"{out}/submissions"), default=-1)
    merges = epochs(spark, f"{out}/merges", before=done + 1)
    return spark.createDataFrame([], _MERGES) if merges is None else merges.drop("epoch")


def person_merge_log(spark: SparkSession, root: str) -> DataFrame:
    """Grow an index from all submissions, and return which known persons turned out
    to be another."""
    out = scratch_path(spark, "persons")
    run_person_index(spark, Tables(spark, root), out)
    return merge_log(spark, out).select("pk", "kept_since", "lost_since", "n_lost")
