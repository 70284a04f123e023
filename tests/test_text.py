"""Parsing hazards of load lines, SQL literals and JSON bank documents, on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import decode_sql_string, sql_value
from tessera.plans.prizes import parse_scripts
from tessera.sources.delimited import parse_tab_lines
from tessera.sources.question_bank import parse_bank_documents, upsert_questions


def test_tab_lines_keep_text_and_decode_escapes(spark):
    lines = spark.createDataFrame(
        [
            ("f", 1, "Ann\tx1"),
            ("f", 2, '"Bo Li\tx2\r'),
            ("f", 3, "\\N\tx3"),
            ("f", 4, "Tab\\there\tx\\\\4"),
            ("f", 5, "a\\\\tb\tx5"),
            ("f", 6, "only-one-field"),
            ("f", 7, "a\tb\tc"),
            ("f", 8, ""),
            ("f", 9, " padded \t"),
            ("f", 1, "Ann\tx1"),
        ],
        "file string, line_no long, line string",
    )
    got = {r["line_no"]: (r["name"], r["id"], r["status"]) for r in parse_tab_lines(lines).collect()}
    assert len(got) == 9
    assert got[1] == ("Ann", "x1", "ok")
    assert got[2] == ('"Bo Li', "x2\r", "ok")
    assert got[3] == (None, "x3", "ok")
    assert got[4] == ("Tab\there", "x\\4", "ok")
    assert got[5] == ("a\\tb", "x5", "ok")
    assert got[6] == (None, None, "malformed")
    assert got[7] == (None, None, "malformed")
    assert got[8] == (None, None, "malformed")
    assert got[9] == (" padded ", "", "ok")


def test_sql_literals_unquote_exactly(spark):
    cases = [
        ("'Bo\\'s Landing'", "Bo's Landing"),
        ("'It''s'", "It's"),
        ("'back\\\\slash'", "back\\slash"),
        ("'a,b (c); -- d # e'", "a,b (c); -- d # e"),
        ("'NULL'", "NULL"),
        ("NULL", None),
        ("null", None),
        ("-42", "-42"),
        ("''", ""),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "tok string")
    got = [r[0] for r in df.select(sql_value(F.col("tok"))).collect()]
    assert got == [want for _, want in cases]
    assert df.select(decode_sql_string(F.lit("'x\\ny'"))).first()[0] == "xny"


def test_prize_scripts_with_comments_and_multiline_art(spark):
    # Made-up scripts for the test.
    art = "line one;\n-- not a comment\n# hash \\\\ and It''s \\'quoted\\'\n  trailing  "
    scripts = spark.createDataFrame(
        [
            ("a.sql", f"-- header\n\ninsert into prize (name, count, level, type, art_name)\n values('A', 3, 1, 'T', '{art}');\n"),
            ("b.sql", "insert into prize (level, type, name, count, art_name) values(2, 'T', NULL, 1, 'x')"),
            ("c.sql", "insert into prize (level, type, name, count, art_name) values(2, 'T', 'C', 1)"),
            ("d.sql", "this is not sql"),
        ],
        "path string, body string",
    )
    rows, failures = parse_scripts(scripts)
    got = {r["path"]: r for r in rows.collect()}
    assert sorted(got) == ["a.sql", "b.sql"]
    assert got["a.sql"]["art_name"] == "line one;\n-- not a comment\n# hash \\ and It's 'quoted'\n  trailing  "
    assert (got["a.sql"]["level"], got["a.sql"]["count"], got["a.sql"]["name"]) == (1, 3, "A")
    assert got["b.sql"]["name"] is None
    assert sorted(r["path"] for r in failures.collect()) == ["c.sql", "d.sql"]


def test_bank_documents_tolerate_absent_and_unknown_fields(spark):
    docs = spark.createDataFrame(
        [
            ("b1.json", '{"questionsData": [{"id": "1", "title": "Say \\"hi\\"", "extra": 1, "answers": [{"content": "a"}, {"content": "b", "isCorrect": true}]}]}'),
            ("b2.json", '{"questionsData": []}'),
            ("b3.json", '{"questionsData": [{"id": "2", "title": "cut'),
            ("b4.json", '{"questionsData": [{"id": "1", "title": "new"}, {"id": "1", "title": "newer"}]}'),
        ],
        "path string, body string",
    )
    questions, unreadable = parse_bank_documents(docs)
    rows = sorted((r["path"], r["ordinal"], r["question_id"], r["title"]) for r in questions.collect())
    assert rows == [("b1.json", 1, "1", 'Say "hi"'), ("b4.json", 1, "1", "new"), ("b4.json", 2, "1", "newer")]
    first = questions.where("path = 'b1.json'").first()
    assert [(a["content"], a["isCorrect"]) for a in first["answers"]] == [("a", None), ("b", True)]
    assert first["level"] is None
    assert [r[0] for r in unreadable.collect()] == ["b3.json"]
    bank = questions.where("path = 'b1.json'").select("question_id", "title", "description", "level", "type", "answers")
    merged = upsert_questions(bank.where("false"), questions)
    assert [(r["question_id"], r["title"]) for r in merged.collect()] == [("1", "newer")]
