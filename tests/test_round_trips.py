"""File readers: Spark writes each format from given or built rows, the reader reads it back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tessera.operators.constraints import ColumnRule, TableSpec
from tessera.sources.delimited import load_delimited
from tessera.sources.question_bank import read_question_bank
from tessera.sources.sql_dump import read_insert_dump, read_insert_scripts
from tests.conftest import normal

CUSTOMER = TableSpec(
    "customer",
    (
        ColumnRule("c_custkey", "bigint", required=True),
        ColumnRule("c_name", "text", 25),
        ColumnRule("c_mktsegment", "text", 10),
        ColumnRule("c_acctbal", "decimal", precision=15, scale=2),
    ),
)


def _tab_escape(col):
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(col, r"\\", r"\\\\"), "\t", r"\\t"), "\n", r"\\n")
    return F.when(col.isNull(), F.lit("\\N")).otherwise(escaped)


def _sql_literal(col):
    quoted = F.concat(F.lit("'"), F.regexp_replace(F.regexp_replace(col, r"\\", r"\\\\"), "'", r"\\'"), F.lit("'"))
    return F.when(col.isNull(), F.lit("NULL")).otherwise(quoted)


def test_delimited_round_trip(spark, data_root, tmp_path):
    odd = spark.createDataFrame(
        [("Tab\there", "t1"), ("back\\slash\\t", "t2"), (None, "t3"), ('"quoted', "t4"), ("", "t5"), ("line\nbreak", "t6"),
         (" spaced ", "t7"), ("\\N", "t8")],
        "name string, id string",
    )
    given = spark.read.parquet(f"{data_root}/sf0.001/customer.parquet").select(
        F.col("c_name").alias("name"), F.col("c_custkey").cast("string").alias("id")
    )
    rows = given.unionByName(odd)
    rows.select(F.concat(_tab_escape(F.col("name")), F.lit("\t"), _tab_escape(F.col("id"))).alias("value")).repartition(3).write.text(
        str(tmp_path / "entries")
    )
    back = load_delimited(spark, str(tmp_path / "entries"))
    assert back.where("status <> 'ok'").count() == 0
    want = sorted(map(tuple, rows.collect()), key=repr)
    got = sorted(((r["name"], r["id"]) for r in back.collect()), key=repr)
    assert got == want


def test_insert_dump_round_trip(spark, data_root, tmp_path):
    customers = spark.read.parquet(f"{data_root}/sf0.001/customer.parquet").select(
        "c_custkey", "c_name", "c_mktsegment", F.col("c_acctbal").cast("decimal(15,2)").alias("c_acctbal")
    )
    odd = spark.createDataFrame(
        [(-1, "O'Brien, (Jr.); -- x", "a\\b", None), (-2, None, "it''s 'NULL'", -0.5)],
        "c_custkey long, c_name string, c_mktsegment string, c_acctbal double",
    ).withColumn("c_acctbal", F.col("c_acctbal").cast("decimal(15,2)"))
    rows = customers.unionByName(odd)
    statements = rows.select(
        F.concat(
            F.lit("INSERT INTO `customer` VALUES ("),
            F.concat_ws(",", F.col("c_custkey").cast("string"), _sql_literal(F.col("c_name")), _sql_literal(F.col("c_mktsegment")),
                        F.coalesce(F.col("c_acctbal").cast("string"), F.lit("NULL"))),
            F.lit(");"),
        ).alias("value")
    )
    noise = spark.createDataFrame([("-- dump header",), ("CREATE TABLE `customer` (",), ("INSERT INTO `nation` VALUES (1,'x');",)], "value string")
    noise.unionByName(statements).coalesce(1).write.text(str(tmp_path / "dump"))
    back = read_insert_dump(spark, str(tmp_path / "dump"), CUSTOMER).drop("file", "line_no")
    assert sorted(map(lambda r: repr(normal(tuple(r))), back.collect())) == sorted(
        map(lambda r: repr(normal(tuple(r))), rows.collect())
    )


def test_insert_scripts_round_trip(spark, tmp_path):
    # Made-up prize art for the test: spaces, newlines and SQL-looking text inside literals.
    arts = ["  a;b\n-- c\n# d  ", "It's \\ here\n\n", "x"]
    for i, art in enumerate(arts):
        literal = art.replace("\\", "\\\\").replace("'", "''")
        body = f"-- prize {i}\ninsert into prize (name, count, art_name)\nvalues('P{i}', {i}, '{literal}');"
        (tmp_path / f"p{i}.sql").write_text(body + ("\n" if i else ""))
    spec = TableSpec("prize", (ColumnRule("level", "bigint"), ColumnRule("name", "text"), ColumnRule("count", "bigint"), ColumnRule("art_name", "text")))
    back = sorted((r["name"], r["count"], r["art_name"], r["level"]) for r in read_insert_scripts(spark, str(tmp_path), spec).collect())
    assert back == [(f"P{i}", i, art, None) for i, art in enumerate(arts)]


def test_question_bank_round_trip(spark, tmp_path):
    questions = [
        {"id": "1", "title": 'Quote "me", ok?', "level": "1", "type": "SingleChoice",
         "answers": [{"content": "是", "isCorrect": True}, {"content": "no"}]},
        {"id": "2", "title": "Empty", "answers": [], "extra": {"x": 1}},
    ]
    (tmp_path / "bank.json").write_text(json.dumps({"questionsData": questions}, ensure_ascii=False, indent=2))
    rows = sorted(read_question_bank(spark, str(tmp_path / "bank.json")).collect(), key=lambda r: r["ordinal"])
    assert [(r["ordinal"], r["question_id"], r["title"], r["level"], r["type"]) for r in rows] == [
        (1, "1", 'Quote "me", ok?', "1", "SingleChoice"),
        (2, "2", "Empty", None, None),
    ]
    assert [(a["content"], a["isCorrect"]) for a in rows[0]["answers"]] == [("是", True), ("no", None)]


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up load files: blank lines, carriage returns, no final newline.
    lines_a = [f"name {i}\\tid{i}" if i % 7 else "" for i in range(1, 400)] + ["last\r"]
    (tmp_path / "a.tsv").write_text("\n".join(lines_a))
    (tmp_path / "b.tsv").write_text("x\ty\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        from tessera.sources.delimited import read_lines

        rows = {(r["file"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in read_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {k: v for k, v in rows.items() if k[0] == "a.tsv"} == {("a.tsv", i + 1): v for i, v in enumerate(lines_a)}
    assert {k: v for k, v in rows.items() if k[0] == "b.tsv"} == {("b.tsv", 1): "x\ty"}
