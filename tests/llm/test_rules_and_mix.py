"""Address rules and source mixing against plain versions."""

from __future__ import annotations

import itertools

import duckdb
import pytest

from sieve.llm.mixing import mix_sources, water_fill
from sieve.llm.url_rules import judge_urls
from sieve.llm.url_rules_sql import LONGEST_RULE_SQL

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("org", "", "block"), ("a.org", "/x/yz", "allow"), ("org", "/x/", "allow")]
URLS = [f"{scheme}{host}{path}{tail}"
        for scheme in ("http://", "HTTPS://")
        for host in ("com", "example.com", "WWW.Example.com", "badexample.com", "x.www.example.com", "a.net",
                     "a.org", "b.a.org", "org", "")
        for path in ("", "/", "/en", "/en/", "/en/x", "/es/1/2/3", "/x/yz1", "/x/y", "/EN/")
        for tail in ("", "?q=/en/", "#/es/")]


def test_longest_rule_wins(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    con = duckdb.connect()
    con.execute("CREATE TABLE pages (url VARCHAR); CREATE TABLE rules (host VARCHAR, path VARCHAR, verdict VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?)", [(u,) for u in URLS])
    con.executemany("INSERT INTO rules VALUES (?, ?, ?)", RULES)
    got = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert got == sorted(con.sql(LONGEST_RULE_SQL).fetchall(), key=str)


def test_odd_addresses_and_no_rules(spark):
    rows = [(1, None), (1, None), (2, ""), (3, "no scheme/en/"), (4, "http://" + "a." * 3000 + "com/" + "b/" * 3000),
            (5, "x://y://com/"), (6, "http://com/\nen/")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert judge_urls(pages, rules).count() == len(rows)
    assert all((got[i]["host"], got[i]["path"], got[i]["rule"]) == ("", "", None) for i in (1, 2, 3))
    assert got[4]["rule"] == "com/" and got[5]["host"] == "y:" and got[6]["path"] == "/\nen/"
    none = judge_urls(pages, rules.limit(0), default="block")
    assert {(r["rule"], r["verdict"]) for r in none.collect()} == {(None, "block")}
    with pytest.raises(ValueError):
        judge_urls(none, rules)


def filled(sizes, weights, epochs):
    """Round by round: share, clamp what is above, share the rest again."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        full = {s for s in free if share[s] >= epochs * sizes[s]}
        if not full:
            return target | share
        target |= {s: float(epochs * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


def test_water_fill_round_by_round(spark):
    for sizes in ((100, 10, 1, 50), (5, 5, 5, 5), (1, 1, 1000, 1), (0, 3, 9, 0)):
        for weights in itertools.permutations((5, 2, 1, 8)):
            own = {f"s{i}": v for i, v in enumerate(sizes)}
            ws = {f"s{i}": v for i, v in enumerate(weights)}
            if weights[0] != 5:
                continue
            table = spark.createDataFrame([(s, own[s], ws[s]) for s in own],
                                          "source string, size bigint, weight int")
            got = {r["source"]: r["target"] for r in water_fill(table, 3).collect()}
            want = filled(own, ws, 3)
            assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in own)


def test_mix_meets_targets_and_repeats_itself(spark, words):
    rows = [(i, words(i, 5 + (i * 37) % 200 + 3000 * (i % 97 == 0)), ("a", "b", None)[i % 3]) for i in range(900)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, "x y", "unknown"), (None, "z", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = spark.createDataFrame([("a", 9), ("b", 2), (None, 1)], "source string, weight int")
    mixed = mix_sources(docs, weights).collect()
    assert len(mixed) == len(rows)
    assert sorted(map(str, mix_sources(docs.repartition(7), weights).collect())) == sorted(map(str, mixed))
    for source in ("a", "b", None):
        own = [r for r in mixed if r["source"] == source]
        size = sum(len((r["text"] or "").split()) for r in own)
        taken = sum(r["size"] * r["copies"] for r in own)
        assert {r["source_size"] for r in own} == {size}
        assert abs(taken - own[0]["target"]) <= 200 and max(r["copies"] for r in own) <= 3
    assert [r["copies"] for r in mixed if r["source"] == "unknown"] == [0]
    assert mix_sources(docs.limit(0), weights).count() == 0


def test_mix_of_tables_with_clashing_columns(spark):
    docs = spark.sql("""SELECT id AS doc_id, 'some words' AS text, 'web' AS source, 1 AS part, 2 AS mean,
                        3 AS whole, 4 AS short_below, 5 AS mix, 6 AS draw, 7 AS doc FROM range(5)""")
    mixed = mix_sources(docs, spark.sql("SELECT 'web' AS source, 1 AS weight"))
    assert mixed.columns == [*docs.columns, "size", "source_size", "target", "copies"]
    assert {tuple(r)[3:10] for r in mixed.collect()} == {(1, 2, 3, 4, 5, 6, 7)}
