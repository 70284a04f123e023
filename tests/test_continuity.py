"""Jobs continue from each other, publish at once and read what the files hold now."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from tessera.operators.constraints import ColumnRule, TableSpec, domain_rule
from tessera.plans import draws, quiz
from tessera.sources.question_bank import parse_bank_documents
from tessera.sources.sql_dump import parse_statements, raw_values, typed_values
from tessera.tables import TableStore


def _draw_tables(spark, folder) -> None:
    people = [(f"p{i}", f"Person {i}", None) for i in range(6)] + [("old", "Old", 1)]
    spark.createDataFrame(people, "id string, name string, prize_id bigint").write.parquet(f"{folder}/candidate.parquet")
    spark.createDataFrame([(1, 1, "T", "Mug", 5, "")], "id bigint, level bigint, type string, name string, count bigint, art_name string").write.parquet(f"{folder}/prize.parquet")


def test_a_report_and_a_second_draw_follow_the_first(spark, tmp_path):
    folder, root = str(tmp_path / "in"), str(tmp_path / "root")
    _draw_tables(spark, folder)
    first = {r.id for r in draws.draw_round(spark, folder, "Mug", 2, root=root).collect()}
    second = {r.id for r in draws.draw_round(spark, folder, "Mug", 2, root=root).collect()}
    assert len(first | second) == 4
    assert {r.id for r in draws.winner_report(spark, folder, root).collect()} == first | second | {"old"}
    assert [r.id for r in draws.winner_report(spark, folder).collect()] == ["old"]
    assert draws.draw_round(spark, folder, "Mug", 1, root=root).first().ERROR is not None


def test_logged_awards_equal_new_table_versions(spark, tmp_path):
    folder, logged, written = str(tmp_path / "in"), str(tmp_path / "logged"), str(tmp_path / "written")
    _draw_tables(spark, folder)
    for prize, count in (("Mug", 2), ("Mug", 9), ("Mug", 1)):
        reports = [draws.draw_round(spark, folder, prize, count, root=r, new_version=r == written).collect() for r in (logged, written)]
        assert sorted(reports[0]) == sorted(reports[1])
    log, table = TableStore(spark, logged), TableStore(spark, written)
    assert not log.exists("candidate") and log.read_log(draws.AWARDS).count() == 3
    assert table.exists("candidate") and table.read_log(draws.AWARDS) is None

    def people(df):
        return sorted(map(tuple, df.collect()))

    assert people(draws.winner_report(spark, folder, logged)) == people(draws.winner_report(spark, folder, written))
    assert people(draws.publish_candidates(spark, folder, log)) == people(table.read("candidate"))
    assert log.read_log(draws.AWARDS) is None
    assert people(draws.current_candidates(spark, folder, logged)) == people(table.read("candidate"))


def test_staged_tables_stay_unseen_until_the_manifest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    one, two = spark.range(1), spark.range(2)
    store.write_all({"a": one, "b": one})
    staged = {t: store.stage(two, t) for t in "ab"}
    assert [store.read(t).count() for t in "ab"] == [1, 1]
    store.publish_all(staged)
    assert [store.read(t).count() for t in "ab"] == [2, 2]


SPEC = TableSpec("t", (ColumnRule("a", "int"), ColumnRule("b", "decimal", precision=4, scale=1), ColumnRule("c", "text", 20)), key=("a",))


def test_statements_as_written(spark):
    lines = [
        (1, "INSERT INTO t VALUES (1, 12.34, 'x')"),
        (2, "INSERT INTO t VALUES (2, 12.3, 'one\\\ntwo')"),
        (3, "INSERT INTO `t` (`a`, `c`) VALUES (3, 'cut"),
    ]
    parsed = parse_statements(spark.createDataFrame(lines, "n int, line string"), "line", {"t": SPEC}, ["n"])
    rows = typed_values(raw_values(parsed, SPEC, ["n"]), SPEC, ["n"]).collect()
    assert sorted((r.n, r.a, r.b and str(r.b), r.c) for r in rows) == [(1, 1, None, "x"), (2, 2, "12.3", "one\ntwo")]
    cut = parsed.where("NOT well_formed").collect()
    assert [(r.n, r.values_found, r.values_expected) for r in cut] == [(3, None, 2)]


@pytest.mark.parametrize(
    ("kind", "text", "rule"),
    [("int", "9" * 40, "range"), ("int", "-" + "9" * 40, "range"), ("int", "0" * 40 + "7", None), ("unsigned", "-" + "9" * 40, "unsigned"),
     ("unsigned", "9" * 40, "range"), ("int", "2147483648", "range"), ("int", "x", None)],
)
def test_integers_of_any_length(spark, kind, text, rule):
    row = spark.createDataFrame([(text,)], "v string")
    assert row.select(domain_rule(ColumnRule("v", kind), row["v"])).first()[0] == rule


def test_only_whole_json_documents_give_questions(spark):
    good = '{"questionsData": [{"id": "1", "title": "T", "title": "U"}]}'
    bodies = {"a": good, "b": good + " junk", "c": good[:-1], "d": f" {good}\n", "e": "", "f": None, "g": good + good, "h": "[1]", "i": good + "}"}
    questions, unreadable = parse_bank_documents(spark.createDataFrame(list(bodies.items()), "path string, body string"))
    assert sorted((r.path, r.title) for r in questions.collect()) == [("a", "U"), ("d", "U")]
    assert sorted(r.path for r in unreadable.collect()) == ["b", "c", "e", "f", "g", "i"]


def test_timeline_compares_scored_attempts(spark, data_root):
    rows = quiz.participant_attempt_timeline(spark, f"{data_root}/sf0.001").collect()
    people = {}
    for r in sorted(rows, key=lambda r: (r.participant, r.sitting)):
        people.setdefault(r.participant, []).append(r)
    for own in people.values():
        assert [r.sitting for r in own] == list(range(1, len(own) + 1))
        scores = [r.score for r in own if r.score is not None]
        assert sum(r.score_change or 0 for r in own) == (scores[-1] - scores[0] if scores else 0)


def test_winners_name_the_line_that_added_them(spark, tmp_path):
    folder = str(tmp_path)
    _draw_tables(spark, folder)
    lines = [("b.tsv", 1, "New\tn1"), ("a.tsv", 2, "First\tn1"), ("a.tsv", 3, "Again\told"), ("c.tsv", 1, "Two\tn2")]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(f"{folder}/entry_line.parquet")
    spark.createDataFrame([(1, "Mug", 4)], "request_id bigint, prize_name string, draw_count bigint").write.parquet(f"{folder}/draw_request.parquet")
    got = {r.id: (r.name, r.prize_id, r.request_id, r.file, r.line_no) for r in draws.winners_by_entry_file(spark, folder).collect()}
    possible = {"n1": ("First", 1, 1, "a.tsv", 2), "n2": ("Two", 1, 1, "c.tsv", 1)}
    assert all(possible[i] == row for i, row in got.items())
