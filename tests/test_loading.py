"""All-or-nothing and first-wins loads, checked against a plain sequential version."""

from __future__ import annotations

import random

from tessera.functions.graph import connected_components
from tessera.operators import competing
from tessera.plans.entries import LINE_RULES, file_verdicts, ignore_new_entries
from tessera.plans.prizes import ingest_scripts, parse_scripts
from tessera.sources.delimited import parse_tab_lines


def _brute_force_strict(existing: set[str], files: dict[str, list[tuple]]):
    table = set(existing)
    accepted, refused = [], {}
    for name in sorted(files):
        lines = files[name]
        rule = None
        for _, id_, name_ in lines:
            if id_ is None or name_ is None or len(id_) > 60 or len(name_) > 60:
                rule = "bad"
        ids = [i for _, i, _ in lines if i is not None]
        if rule is None and len(ids) != len(set(ids)):
            rule = "repeated_id"
        if rule is None and set(ids) & table:
            rule = "id_exists"
        if rule is None:
            accepted.append(name)
            table |= set(ids)
        else:
            refused[name] = rule
    return accepted, refused


def test_strict_load_matches_sequential_rules(spark):
    files = {
        "a.tsv": [(1, "x1", "A"), (2, "x2", "B")],
        "b.tsv": [(1, "x2", "C")],
        "c.tsv": [(1, "x9", "D"), (2, "x9", "E")],
        "d.tsv": [(1, "x3", "F"), (2, "old", "G")],
        "e.tsv": [(1, "x3", "H")],
        "f.tsv": [(1, "x3", "I"), (2, "x4", "J")],
        "g.tsv": [(1, "x5", "y" * 61)],
    }
    lines = spark.createDataFrame(
        [(f, n, f"{name}\t{i}") for f, rows in files.items() for n, i, name in rows] + [("a.tsv", 2, "B\tx2")],
        "file string, line_no long, line string",
    )
    candidates = spark.createDataFrame([("old", "Old", None)], "id string, name string, prize_id long")
    verdicts = dict(map(tuple, file_verdicts(candidates, parse_tab_lines(lines)).collect()))
    accepted = sorted(f for f, rule in verdicts.items() if rule is None)
    refused = {f: rule for f, rule in verdicts.items() if rule is not None}
    want_acc, want_ref = _brute_force_strict({"old"}, {f: [(n, i, nm) for n, i, nm in r] for f, r in files.items()})
    assert accepted == want_acc == ["a.tsv", "e.tsv"]
    assert {f: ("bad" if r in LINE_RULES else r) for f, r in refused.items()} == want_ref


def test_ignore_load_keeps_existing_then_first_line(spark):
    lines = spark.createDataFrame(
        [("b.tsv", 1, "Late\tn1"), ("a.tsv", 5, "Early\tn1"), ("a.tsv", 9, "Dup\told"), ("a.tsv", 10, "bad line"),
         ("a.tsv", 11, "\\N\tn2")],
        "file string, line_no long, line string",
    )
    candidates = spark.createDataFrame([("old", "Old", 3)], "id string, name string, prize_id long")
    table, quarantine = ignore_new_entries(candidates, parse_tab_lines(lines))
    assert sorted(map(tuple, table.collect())) == [("n1", "Early", None), ("old", "Old", 3)]
    assert sorted(map(tuple, quarantine.collect())) == [("a.tsv", 10, "field_count"), ("a.tsv", 11, "name_null")]
    again, _ = ignore_new_entries(table, parse_tab_lines(lines))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, table.collect()))


def test_prize_scripts_accept_or_refuse_alone(spark):
    prizes = spark.createDataFrame([(7, 1, "T", "Taken", 1, "art")], "id long, level long, type string, name string, count long, art_name string")
    body = "insert into prize (level, type, name, count, art_name) values({level}, 'T', {name}, 1, 'art')"
    scripts = spark.createDataFrame(
        [("1.sql", body.format(level=1, name="'New'")), ("2.sql", body.format(level=1, name="'New'")),
         ("3.sql", body.format(level=-1, name="'Neg'")), ("4.sql", body.format(level=1, name="'Taken'")),
         ("5.sql", body.format(level=1, name="NULL")), ("6.sql", "garbage"), ("7.sql", body.format(level=2, name="'Other'"))],
        "path string, body string",
    )
    rows, failures = parse_scripts(scripts)
    table, refusals = ingest_scripts(prizes, rows, failures)
    assert sorted((r["id"], r["name"]) for r in table.collect()) == [(7, "Taken"), (8, "New"), (9, "Other")]
    assert dict(map(tuple, refusals.collect())) == {
        "2.sql": "name_exists", "3.sql": "level_negative", "4.sql": "name_exists", "5.sql": "name_null", "6.sql": "unparsed"
    }


def _sequential(claims):
    """Refused batches, one batch after the other."""
    taken, refused, wanted = set(), set(), {}
    for batch, key in claims:
        wanted.setdefault(batch, set()).add(key)
    for batch in sorted(wanted):
        if wanted[batch] & taken:
            refused.add(batch)
        else:
            taken |= wanted[batch]
    return refused


def test_a_long_chain_of_files_is_settled_at_once(spark, monkeypatch):
    chain = [(f"f{i:04}", f"id{k}") for i in range(1000) for k in (i, i + 1)]
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("chain", "chained files")
    try:
        got = {r.batch for r in competing.refused_batches(spark.createDataFrame(chain, "batch string, key string")).collect()}
        assert len(tracker.getJobIdsForGroup("chain")) < 10
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert got == _sequential(chain) == {f"f{i:04}" for i in range(1, 1000, 2)}


def test_groups_of_competing_files_of_any_size(spark, monkeypatch):
    pick = random.Random(4)
    claims = sorted({(f"{g}-{pick.randrange(30)}", f"{g}.{pick.randrange(40)}") for g in range(6) for _ in range(10 + 12 * g)})
    rows = spark.createDataFrame(claims, "batch string, key string").repartition(5)
    for most in (1000, 40, 0):  # one task, a task for each small group, rounds for all
        monkeypatch.setattr(competing, "TASK_CLAIMS", most)
        assert {r.batch for r in competing.refused_batches(rows).collect()} == _sequential(claims)


def test_components_of_a_sorted_chain(spark):
    edges = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200) if i != 99] + [("x", "y"), ("x", "x")]
    got = dict(connected_components(spark.createDataFrame(edges, "a string, b string")).collect())
    sides = [{got[f"n{i:03}"] for i in part} for part in (range(100), range(100, 201))]
    assert [len(s) for s in sides] == [1, 1] and sides[0] != sides[1] and got["x"] == got["y"] and len(got) == 203
