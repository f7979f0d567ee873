"""Person routing and clustering, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sieve.plans import persons


def _norm_date(text):
    text = (text or "").strip()
    for pattern, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}/\d{2}/\d{4}$", "%m/%d/%Y")):
        if re.match(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date().isoformat()
            except ValueError:
                return None
    return None


def brute_force_clusters(rows):
    """Union-find over record indexes, linking every pair that shares a key."""
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    keys = []
    for r in rows:
        digits = re.sub(r"[^0-9]", "", r.ssn or "")
        ssn = digits if len(digits) == 9 else None
        first = (r.first_name or "").strip().lower()
        last = (r.last_name_surname or "").strip().lower()
        dob = _norm_date(r.date_of_birth)
        name = f"{last}|{first}|{dob}" if first and last and dob else None
        keys.append((ssn, name))
    for a in range(len(rows)):
        for b in range(a + 1, len(rows)):
            sa, na = keys[a]
            sb, nb = keys[b]
            if (sa and sa == sb) or (na and na == nb):
                parent[find(a)] = find(b)
    groups: dict = {}
    for i in range(len(rows)):
        groups.setdefault(find(i), []).append(i)
    out = []
    for members in groups.values():
        if len(members) < 2:
            continue
        ssns = {keys[i][0] for i in members if keys[i][0]}
        names = [keys[i][1] for i in members if keys[i][1]]
        out.append((len(members), len({rows[i].pk for i in members}), len(ssns),
                    min(ssns) if ssns else None, min(names) if names else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_brute_force(spark, data_dir, folder):
    records = spark.read.parquet(f"{data_dir}/{folder}/person_records.parquet")
    got = sorted((tuple(r) for r in persons.clusters(records).collect()), key=repr)
    assert got == brute_force_clusters(records.collect())


def test_routing_splits_and_rejoins(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{root}/person_records.parquet")
    manifest = spark.read.parquet(f"{root}/column_manifest.parquet")
    mpi, di = persons.route(records, manifest)
    assert mpi.columns == ["pk", "first_name", "last_name", "birth_date", "ssn"]
    assert "blood_type" not in di.columns and "ssn" not in di.columns
    assert mpi.count() == di.count() == records.count()


def test_sanitised_name_collision_fails(spark):
    # Two made-up labels that both map to column 'a_b'.
    manifest = spark.createDataFrame(
        [("t", 1, "A B", "x", None), ("t", 2, "a/b", None, "y")],
        "source_table string, position int, column_name string, mpi_output string, di_output string")
    with pytest.raises(ValueError):
        persons.manifest_routes(manifest, "t", ["a_b"])


PERSON = "pk bigint, first_name string, last_name_surname string, date_of_birth string, ssn string"


def test_long_chain_is_one_cluster(spark):
    # Record i shares its SSN with one neighbour and its name with the other.
    rows = [(i, f"f{(i + 1) // 2}", "x", "2000-01-01", f"{900000000 + i // 2}") for i in range(1000)]
    got = persons.clusters(spark.createDataFrame(rows, PERSON)).collect()
    assert [(r["n_records"], r["n_ssn"]) for r in got] == [(1000, 500)]


def test_names_with_a_bar_stay_apart(spark):
    rows = [(1, "c", "a|b", "2000-01-01", None), (2, "b|c", "a", "2000-01-01", None)]
    assert persons.clusters(spark.createDataFrame(rows, PERSON)).count() == 0


def test_created_and_matched_persons(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        root = f"{data_dir}/{folder}"
        records = spark.read.parquet(f"{root}/person_records.parquet").collect()
        first = {}
        for s in spark.read.parquet(f"{root}/submissions.parquet").collect():
            first[s["pk"]] = min(first.get(s["pk"], s["uploaded_at"]), s["uploaded_at"])
        parent = list(range(len(records)))

        def find(i):
            while parent[i] != i:
                i = parent[i]
            return i

        seen = {}
        for i, r in enumerate(records):
            digits = re.sub("[^0-9]", "", r["ssn"] or "")
            name = [(r[c] or "").strip().lower() for c in ("first_name", "last_name_surname")]
            dob = _norm_date(r["date_of_birth"])
            keys = [digits] * (len(digits) == 9) + [(*name, dob)] * bool(all(name) and dob)
            for k in keys:
                a, b = find(seen.setdefault(k, i)), find(i)
                parent[max(a, b)] = min(a, b)
        known, want = set(), {}
        for pk in sorted({r["pk"] for r in records}, key=lambda k: (k not in first, first.get(k, dt.datetime.min), k)):
            own = [find(i) for i, r in enumerate(records) if r["pk"] == pk]
            new = set(own) - known
            want[pk] = (len(own), len(set(own)), len(new), len(set(own)) - len(new))
            known |= new
        got = {r["pk"]: tuple(r)[1:] for r in persons.create_and_match_persons(spark, root).collect()}
        assert got == want


def test_person_ids_survive_a_rerun(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/odd/person_records.parquet")
    ids = [sorted(map(str, persons.person_ids(r).collect())) for r in (records, records.repartition(5))]
    assert ids[0] == ids[1] and len(ids[0]) == records.count()
    assert persons.person_ids(records).select("person_id").distinct().count() == sum(
        r["n_created"] for r in persons.create_and_match_persons(spark, f"{data_dir}/odd").collect())
