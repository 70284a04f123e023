"""Key, required-column, domain, default and id rules on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.constraints import (
    ColumnRule,
    TableSpec,
    apply_defaults,
    assign_ids,
    domain_violations,
    duplicate_keys,
    null_violations,
)

SPEC = TableSpec(
    "t",
    (
        ColumnRule("code", "text", 3, required=True, default=""),
        ColumnRule("kind", "text", values=("T", "F"), required=True, default="F"),
        ColumnRule("small", "smallint"),
        ColumnRule("big", "int", required=True, default="0"),
        ColumnRule("ratio", "decimal", precision=4, scale=1, required=True, default="0.0"),
        ColumnRule("level", "unsigned"),
    ),
    key=("code", "kind"),
)


def _raw(spark, rows):
    return spark.createDataFrame(rows, "row long, code string, kind string, small string, big string, ratio string, level string")


def test_domain_rules(spark):
    raw = _raw(
        spark,
        [
            (1, "ABCD", "T", "-32768", "2147483647", "999.9", "0"),
            (2, "ab", "t", "32768", "-2147483649", "1000.0", "-1"),
            (3, "é中x", "F", None, "12", "12.34", None),
            (4, "", "Y", "007", "0", "0099.9", "5"),
        ],
    )
    got = sorted(map(tuple, domain_violations(raw, SPEC, ["row"]).collect()))
    assert got == [
        (1, "code", "length"),
        (2, "big", "range"),
        (2, "kind", "enum"),
        (2, "level", "unsigned"),
        (2, "ratio", "decimal"),
        (2, "small", "range"),
        (3, "ratio", "decimal"),
        (4, "kind", "enum"),
    ]


def test_required_columns_and_keys(spark):
    raw = _raw(spark, [(1, "A", None, None, "1", "1.0", None), (2, "", "T", None, None, "1.0", None), (3, "A", "T", None, "1", "1.0", None),
                       (4, "A", "T", None, "2", "2.0", None), (5, None, "F", None, "1", "1.0", None)])
    nulls = sorted(map(tuple, null_violations(raw, SPEC, ["row"]).collect()))
    assert nulls == [(1, "kind"), (2, "big"), (5, "code")]
    keys = sorted(map(tuple, duplicate_keys(raw, ["code", "kind"]).collect()))
    assert keys == [("A", "T", 2)]


def test_defaults_fill_only_omitted_columns(spark):
    raw = _raw(spark, [(1, "A", None, None, None, None, None)])
    given = F.array(F.lit("code"), F.lit("kind"))
    row = apply_defaults(raw, SPEC, given).first()
    assert (row["code"], row["kind"], row["big"], row["ratio"], row["small"]) == ("A", None, "0", "0.0", None)


def test_ids_follow_the_largest_explicit_one(spark):
    rows = spark.createDataFrame(
        [("b", 2, None), ("a", 9, None), ("a", 1, 7), ("a", 3, 0), ("c", 1, None)], "file string, line_no long, ID int"
    )
    got = sorted((r["file"], r["line_no"], r["ID"]) for r in assign_ids(rows.repartition(3), "ID", [F.col("file"), F.col("line_no")]).collect())
    assert got == [("a", 1, 7), ("a", 3, 0), ("a", 9, 8), ("b", 2, 9), ("c", 1, 10)]
